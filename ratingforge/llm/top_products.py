"""Exact top-k by inner product over an index ordered by impact."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ratingforge.llm.near_vectors import lengths, usable
from ratingforge.llm.tables import embeddings, settle

BLOCK = 32_768  # indexed vectors, 8 MB at 64 components
QUERIES = 512  # queries sent to a block at a time
LANE = 16  # such groups of queries that one task takes through a block
LEVELS = 16  # of quantised impact, and of coarse values


class ImpactIndex:
    """Postings of a block of integer vectors, two segments for each component.

    One holds the values rounded down to a coarse step, the other what that leaves out.
    """

    def __init__(self, ids: np.ndarray, data: np.ndarray):
        self.ids, self.data = ids, data
        step = max(1, -(-int(data.max() - data.min()) // LEVELS))
        coarse = data // step * step
        self.segments = np.concatenate([coarse.T, (data - coarse).T]).astype(float, order="C")
        self.ends = np.stack([self.segments.min(1), self.segments.max(1)])

    def top(self, own: int, query: np.ndarray, k: int) -> np.ndarray:
        """Rows and exact scores of the best ``k`` vectors other than ``own``, ties to smaller ids.

        A segment's impact is the most by which it can set two scores apart.  Segments are added up
        by descending quantised impact.  A vector that trails the k-th best sum by more than the
        impact still open is proven out; once few are left, these are scored exactly.
        """
        n = len(self.ids)
        left = np.flatnonzero(self.ids != own)
        weights = np.tile(query, 2).astype(float)
        impact = np.abs(weights) * (self.ends[1] - self.ends[0])
        level = np.ceil(impact * (LEVELS / max(impact.max(), 1)))
        sums, product, still_open = np.zeros(n), np.empty(n), impact.sum()
        for current in np.unique(level[level > 0])[::-1]:
            if len(left) <= max(4 * k, n // 16):
                break
            for s in np.flatnonzero(level == current):
                sums += np.multiply(self.segments[s], weights[s], out=product)
                still_open -= impact[s]
            if still_open < sums.max() - sums.min():
                reached = sums[left]
                bar = np.partition(reached, len(left) - k)[len(left) - k]
                left = left[reached + still_open >= bar]
        scores = self.data[left] @ query
        best = np.lexsort((self.ids[left], -scores))[:k]
        return np.stack([self.ids[left][best], scores[best]])


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64,
                 id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that ``is_query`` selects.

    Components become floor(``scale`` * x) and scores are integers.  Vectors are packed into
    blocks, and each block of queries visits each of them, where an impact-ordered index finds the
    block's best; the best of these are a query's result.

    Returns ``query_id``, ``rank`` (from 1, ties to the smaller id), the id column and ``score``.
    A row isn't its own result.  Vectors are compared with those of their length.  Those that are null,
    empty or with null or non-finite components take no part.  Ids are unique.  Scores and their partial
    sums stay below 2**53.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v"), is_query.alias("q")) \
        .where(usable("v") & F.col("id").isNotNull())
    ints = settle(rows.select("id", "q", F.transform("v", lambda x: F.floor(x.cast("double") * scale)).alias("v")))
    found = reduce(DataFrame.union, [_candidates(ints.where(F.size("v") == n), k) for n in lengths(ints, "v")],
                   vectors.sparkSession.createDataFrame([], "query_id long, id long, score long"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")


def _candidates(ints: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of each block for every query among vectors (id, q, v) that are alike in length."""
    n = ints.count()

    def pack(size: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            waiting: list[pa.RecordBatch] = []

            def packed(rows: pa.Table) -> pa.RecordBatch:
                data = rows.column("v").combine_chunks().flatten().to_numpy()
                return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in
                                                   (rows.column("id").to_numpy(), data)], ["ids", "data"])

            for batch in batches:
                waiting.append(batch)
                table = pa.Table.from_batches(waiting)
                while table.num_rows >= size:
                    yield packed(table.slice(0, size))
                    table = table.slice(size)
                waiting = table.to_batches()
            if waiting and (table := pa.Table.from_batches(waiting)).num_rows:
                yield packed(table)
        return run

    parts = -(-n // BLOCK) or 1
    blocks = settle(ints.select("id", "v").repartition(parts, "id").mapInArrow(pack(BLOCK), "ids binary, data binary")
                    .withColumn("block", F.monotonically_increasing_id()))
    groups = -(-n // (20 * QUERIES)) or 1
    lanes = -(-groups // LANE)
    # A lane takes whole partitions, so that one computed again never moves a query to another lane.
    asked = ints.where("q").select("id", "v").repartition(groups, "id") \
        .mapInArrow(pack(QUERIES), "ids binary, data binary").toDF("query_ids", "query_data") \
        .withColumn("lane", F.spark_partition_id() % lanes)
    # Every block of queries gets a row for each block of vectors.
    numbers = [r["block"] for r in blocks.select("block").collect()]
    visits = asked.withColumn("block", F.explode(F.array(*map(F.lit, numbers)).cast("array<long>")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, current = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] != current:
                    ids = np.frombuffer(row["ids"], np.int64)
                    current, index = row["block"], ImpactIndex(ids, np.frombuffer(row["data"], np.int64).reshape(len(ids), -1))
                queries = np.frombuffer(row["query_ids"], np.int64)
                best = [index.top(q, x, k) for q, x in zip(queries, np.frombuffer(row["query_data"], np.int64).reshape(len(queries), -1))]
                found = np.concatenate(best, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(queries, [b.shape[1] for b in best])),
                                                  pa.array(found[0]), pa.array(found[1])], ["query_id", "id", "score"])

    copies = blocks.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    # Merged, the visits of a task come block by block, and each index is built once.
    return copies.join(visits.hint("merge"), ["block", "lane"]).select("block", "ids", "data", "query_ids", "query_data") \
        .mapInArrow(search, "query_id long, id long, score long")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return top_products(embeddings(spark, folder), F.col("vec_id") % 20 == 0)
