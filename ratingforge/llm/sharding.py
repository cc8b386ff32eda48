"""Contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ratingforge.llm.tables import documents, settle

# monotonically_increasing_id keeps the partition index above bit 33.
_ROW_BITS = 33


def balanced_shards(docs: DataFrame, shards: int, id_column: str = "doc_id",
                    text_column: str = "text", row_bytes: int = 16) -> DataFrame:
    """Cuts the rows, in id order, into ``shards`` runs of nearly equal bytes.

    A row weighs the UTF-8 bytes of its text plus ``row_bytes``.  Narrow rows are range-sorted
    once; per-partition totals give each partition's offset, and a running sum inside it each
    row's place among all bytes.  A row goes to the shard that holds its middle byte, so no shard
    is off its equal share by more than one row.

    Returns the id column, ``size``, ``text_crc32``, ``shard`` and ``slot`` (place in the shard,
    from 0).  A null text weighs as an empty one, null ids come first, repeated rows stay apart,
    other columns are dropped, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"),
                       (F.octet_length(text) + row_bytes).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.monotonically_increasing_id().alias("tie"))
    ordered = settle(rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").drop("tie")
                     .withColumn("pos", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("part", F.shiftright("pos", _ROW_BITS))

    # One row per partition, so one task can add them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ordered.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    offsets = totals.select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
                            F.sum("bytes").over(Window.partitionBy()).alias("total"))

    running = F.sum("size").over(Window.partitionBy("part").orderBy("pos"))
    placed = (ordered.withColumn("running", running).join(F.broadcast(offsets), "part")
              .withColumn("shard", F.expr(
                  f"{shards} * (2 * (bytes_before + running) - size) div (2 * total)").cast("int"))
              .withColumn("row", F.col("rows_before") + F.col("pos").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))))
    first = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    shards = balanced_shards(documents(spark, folder), 40)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
