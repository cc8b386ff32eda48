"""A training mix that takes words from each source in proportion to its weight."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ratingforge.llm.tables import documents, settle
from ratingforge.operators.numbering import number_in_order

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
EPOCHS = 2  # how often a word may be taken
RUN = 4096  # slots that are mapped to blocks at a time


def target_sizes(sizes: np.ndarray, weights: Sequence[float], share: float) -> np.ndarray:
    """What to take of each source: ``share`` of all sizes by weight, but at most ``EPOCHS`` times its size.

    What that limit cuts off goes to the others by weight, until none is above it.  ``weights`` repeat.
    """
    weight, most = np.resize(np.asarray(weights, float), len(sizes)), EPOCHS * sizes.astype(float)
    target, full = np.zeros(len(sizes)), sizes == 0
    while not full.all():
        left = share * sizes.sum() - most[full].sum()
        target = np.where(full, most, left * weight / weight[~full].sum())
        over = ~full & (target > most)
        if not over.any():
            break
        full |= over
    return np.minimum(target, most)


def draw_shards(blocks: np.ndarray, shards: int, seed: int) -> list[tuple[int, int, int, int]]:
    """How many blocks of each source go to each output shard: shard, source, first (place among the source's), count.

    Each shard's counts are a multinomial draw by what its sources still have to give, so that the
    shards are equally large and the sums are exactly ``blocks``.
    """
    random, left, plan = np.random.default_rng(seed), blocks.copy(), []
    for shard in range(shards):
        size, taken = -(-int(left.sum()) // (shards - shard)), np.zeros_like(left)
        while short := size - int(taken.sum()):
            open_ = left - taken
            taken += np.minimum(random.multinomial(short, open_ / open_.sum()), open_)
        used = np.flatnonzero(taken)
        plan += zip([shard] * len(used), used.tolist(), (blocks - left)[used].tolist(), taken[used].tolist())
        left = left - taken
    return plan


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The places of ``index`` in a pseudorandom order of 0 to ``size`` - 1, computed without listing it.

    A Feistel network permutes a power of four that holds ``size``; places beyond go through it again.
    """
    half = np.uint64(max(1, -(-max(size - 1, 1).bit_length() // 2)))
    mask, out, todo = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        x = out[todo]
        left, right = x >> half, x & mask
        for turn in range(4):
            mixed = (right + np.uint64((key * 4 + turn) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        out[todo] = left << half | right
        todo = out >= size
    return out.astype(np.int64)


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the sum of ``size`` (the last column) over all earlier rows of the task."""
    total = 0
    for batch in batches:
        sums = total + np.cumsum(batch.columns[-1].to_numpy())
        if len(sums):
            total = int(sums[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums - batch.columns[-1].to_numpy())], [*batch.schema.names, "before"])


class SourceMix:
    """Words of ``docs`` mixed to target weights.

    Sources are ordered by name in UTF-8 bytes, null last, and weigh ``weights``, repeating.  Each
    source's documents, by id, make one row of words that is cut into blocks of ``block`` words.  Output
    shards draw how many blocks they take of each source; the n-th block taken of a source is the n-th of
    a pseudorandom order, and once all are taken, of another one.  So no word is taken more than twice.

    ``rows`` has a row for each document: ``row``, ``id``, ``size`` (words; none if the text is null),
    ``source_size`` and ``target``.  ``pieces()`` tells what the mix holds.  Rows that repeat an id count
    each; other columns are dropped.  Runs over the same rows agree.  The driver sees one size for each source.
    """

    def __init__(self, docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, block: int = 64, shards: int = 64,
                 seed: int = 7, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"):
        self.spark, self.block, self.seed = docs.sparkSession, block, seed
        text = F.col(text_column)
        sized = settle(docs.select(F.col(source_column).alias("source"), F.col(id_column).alias("id"), F.xxhash64(text).alias("tie"),
                                   F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
        totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = settle(number_in_order(totals, [F.asc_nulls_last("source")], "number", 0))
        found = sources.select("number", "source_size").orderBy("number").toPandas()
        sizes = found["source_size"].to_numpy(np.int64)
        targets = target_sizes(sizes, weights, share)

        # Blocks are as long as ``block`` but for a source's last one, which the mean length allows for.
        self.counts = -(-sizes // block)
        taken = np.rint(targets * self.counts / np.maximum(sizes, 1)).astype(np.int64)
        self.plan = draw_shards(np.minimum(taken, EPOCHS * self.counts), shards, seed)

        table = self.spark.createDataFrame(list(zip(found["number"].tolist(), targets.tolist())), "number long, target double")
        named = sources.join(table, "number").withColumnRenamed("source", "name")
        kind = docs.schema[id_column].dataType.simpleString()
        numbered = sized.join(named, F.col("source").eqNullSafe(F.col("name")))
        order = ["number", "id", "tie", "size"]
        ordered = settle(numbered.select("number", "id", "tie", "source_size", "target", "size").repartitionByRange(*order)
                         .sortWithinPartitions(*order).drop("tie")
                         .mapInArrow(_running, f"number long, id {kind}, source_size long, target double, size long, before long")
                         .withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()))
        # One row for each task that sorted.
        ends = ordered.groupBy("part").agg(F.sum("size").alias("words"))
        earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        offsets = ends.select("part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
        starts = self.spark.createDataFrame(list(zip(found["number"].tolist(), (np.cumsum(sizes) - sizes).tolist())), "number long, start long")
        self.rows = ordered.join(F.broadcast(offsets), "part").join(starts, "number").withColumn(
            "before", F.col("before") + F.col("offset") - F.col("start")).drop("part", "offset", "start")

    def slots(self) -> DataFrame:
        """The block in every slot of the mix: ``shard``, ``source`` (its number), ``block``."""
        counts, seed = self.counts, self.seed

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    size, source = int(counts[row["source"]]), row["source"]
                    place = np.arange(row["first"], row["first"] + row["count"])
                    blocks = np.concatenate([permuted(place[place // size == e] % size, size, (seed * 1_000_003 + source) * EPOCHS + e)
                                             for e in range(EPOCHS)])
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(place), x)) for x in (row["shard"], source)] + [pa.array(blocks)],
                                                     ["shard", "source", "block"])

        plan = self.spark.createDataFrame(self.plan, "shard long, source long, first long, count long")
        runs = plan.withColumn("skip", F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1, F.lit(RUN).cast("long"))))
        return runs.select("shard", "source", (F.col("first") + F.col("skip")).alias("first"),
                           F.least(F.lit(RUN), F.col("count") - F.col("skip")).alias("count")) \
            .repartition("shard", "source", "first").mapInArrow(choose, "shard long, source long, block long")

    def pieces(self) -> DataFrame:
        """What each slot holds: ``shard``, ``source``, ``block``, ``row``, ``id``, ``start`` (words of the document before) and ``words``."""
        last = F.col("before") + F.col("size") - 1
        cut = self.rows.where("size > 0").withColumn("block", F.explode(F.sequence(
            F.expr(f"before div {self.block}"), F.floor(last / self.block)))).withColumn(
            "start", F.greatest(F.col("block") * self.block - F.col("before"), F.lit(0)))
        held = cut.select(F.col("number").alias("source"), "block", "row", "id", "start", (F.least(
            (F.col("block") + 1) * self.block - F.col("before"), F.col("size")) - F.col("start")).alias("words"))
        # Slots are many times more than the plan they come from, by whose size the planner would broadcast them.
        return self.slots().hint("merge").join(held, ["source", "block"]).select("shard", "source", "block", "row", "id", "start", "words")

    def texts(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """The pieces with their ``text``, words joined by single spaces, ready to be written by shard.  Ids must be unique."""
        words = F.regexp_extract_all(text_column, F.lit(WORD), F.lit(0))
        texts = docs.select(F.col(id_column).alias("id"), words.alias("all"))
        return self.pieces().join(texts, "id").withColumn(
            "text", F.array_join(F.slice("all", (F.col("start") + 1).cast("int"), F.col("words").cast("int")), " ")).drop("all")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from every document."""
    mix = SourceMix(documents(spark, folder))
    taken = mix.pieces().groupBy("row").agg(F.sum("words").alias("taken"))
    return mix.rows.join(taken, "row", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
