"""Dense numbering of rows in a global order, without moving all rows to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from ratingforge.session import checkpoint_root

_POS = "_rf_pos"
_PART = "_rf_part"
_OFFSET = "_rf_offset"
# monotonically_increasing_id keeps the partition index above bit 33.
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1
# Groups whose first numbers are sent to their rows, about 12 MB; beyond that the rows are shuffled.
SENT_GROUPS = 500_000


def number_in_order_counted(df: DataFrame, order: Sequence[Column | str], name: str,
                            start: int = 1) -> tuple[DataFrame, int]:
    """Adds column ``name`` = start, start + 1, ... following ``order``, with no gaps,
    and returns the numbered rows with their count.

    ``order`` should be a total order (unique keys) so the numbering is
    deterministic.  One range shuffle sorts the rows; each sorted partition
    numbers its rows locally.  The per-partition row counts, one small row
    per partition and never more, are collected and turned into offsets
    that are broadcast back.  The sorted rows are checkpointed to the
    shared checkpoint folder so the counting pass and the numbering pass see
    identical partitions, even if an executor is lost in between.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ordered = df.orderBy(*order).withColumn(_POS, F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col(_POS), _ROW_BITS)
    counts = sorted(tuple(r) for r in ordered.groupBy(part.alias(_PART)).count().collect())
    offsets, running = [], start
    for partition, count in counts:
        offsets.append((partition, running))
        running += count
    table = spark.createDataFrame(offsets, f"{_PART} long, {_OFFSET} long")
    numbered = ordered.join(F.broadcast(table), part == table[_PART])
    result = numbered.select(
        *[ordered[c] for c in df.columns],
        (F.col(_OFFSET) + F.col(_POS).bitwiseAND(F.lit(_ROW_MASK))).alias(name))
    return result, running - start


def running_total(df: DataFrame, order: Sequence[Column | str], size: str, name: str,
                  start: int = 0) -> tuple[DataFrame, int]:
    """Adds column ``name``: ``start`` plus the sum of ``size`` over all earlier rows in ``order``.

    Works as ``number_in_order_counted``, with sums instead of counts; returns the total, too.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ordered = df.orderBy(*order).withColumn(_POS, F.monotonically_increasing_id()).checkpoint(eager=True)
    ordered = ordered.withColumn(_PART, F.shiftright(F.col(_POS), _ROW_BITS))
    offsets, running = [], start
    for partition, total in sorted(tuple(r) for r in ordered.groupBy(_PART).agg(F.sum(size)).collect()):
        offsets.append((partition, running))
        running += total
    table = spark.createDataFrame(offsets, f"{_PART} long, {_OFFSET} long")
    within = F.sum(size).over(Window.partitionBy(_PART).orderBy(_POS)) - F.col(size)
    summed = ordered.withColumn("_within", within).join(F.broadcast(table), _PART)
    return summed.select(*df.columns, (F.col(_OFFSET) + F.col("_within")).alias(name)), running - start


def number_in_groups(rows: DataFrame, group: Sequence[str], place: str, name: str, start: int = 1) -> tuple[DataFrame, int]:
    """Adds column ``name`` = start, start + 1, ... by ``group``, then ``place``, and returns the rows with
    their count.

    ``place`` counts from 1 within each group, so only the groups' sizes are sorted and added up; wide
    rows are neither sorted nor stored.  They stay where they are while the groups fit ``SENT_GROUPS``.
    Rows whose places have gaps or repeats are sorted themselves.
    """
    sizes = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_size"), F.countDistinct(place).alias("_places"), F.max(place).alias("_last"))
    offsets, total = running_total(sizes, group, "_size", "_before", start)
    groups, odd = offsets.agg(F.count(F.lit(1)), F.max((F.col("_places") != F.col("_size")) | (F.col("_last") != F.col("_size")))).first()
    if odd:
        return number_in_order_counted(rows, [*group, place], name, start)
    offsets = offsets.select(*group, "_before")
    placed = rows.join(F.broadcast(offsets) if groups <= SENT_GROUPS else offsets.hint("shuffle_hash"), list(group))
    return placed.select(*rows.columns, (F.col("_before") + F.col(place) - 1).alias(name)), total


def number_in_order(df: DataFrame, order: Sequence[Column | str], name: str,
                    start: int = 1) -> DataFrame:
    """``number_in_order_counted`` without the count."""
    return number_in_order_counted(df, order, name, start)[0]
