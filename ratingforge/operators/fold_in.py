"""Vectors for users whom a fitted model does not know, from its item vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

BLOCK = 2048  # ratings of one user that are summed at a time

_SUMS = "user_id long, n long, gram array<double>, target array<double>"


def _sums(batches):
    """The normal equations of each block: V'V and V'r over its ratings."""
    for batch in batches:
        out = []
        for user, rated in zip(batch.column("user_id").to_pylist(), batch.column("rated")):
            vectors = rated.values.field("features")
            v = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
            out.append((user, len(v), (v.T @ v).ravel(), v.T @ rated.values.field("rating").to_numpy(zero_copy_only=False)))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["user_id", "n", "gram", "target"])


def _solve(reg_param: float):
    def run(batches):
        for batch in batches:
            out = []
            for user, parts in zip(batch.column("user_id").to_pylist(), batch.column("parts")):
                n, gram, target = (parts.values.field(c) for c in ("n", "gram", "target"))
                n, target = int(n.to_numpy().sum()), np.stack(target.to_numpy(zero_copy_only=False)).sum(0)
                gram = np.stack(gram.to_numpy(zero_copy_only=False)).sum(0).reshape(len(target), -1)
                out.append((user, n, np.linalg.solve(gram + reg_param * n * np.eye(len(target)), target).astype(np.float32)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["user_id", "ratings_used", "features"])
    return run


def fold_in_users(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame, reg_param: float = 0.1) -> DataFrame:
    """A vector for each user who rated an item with a vector but has none: user_id, ratings_used, features.

    It minimises the squared errors of the user's ratings plus ``reg_param`` times their number times its
    squared length, as a fit with the item vectors held fixed would.  Repeated ratings each count.

    The normal equations are sums over ratings.  A user's are summed in blocks, so that a very active one is
    spread over tasks; what is left to add up for a user is one small matrix for each ``BLOCK`` ratings.
    """
    rated = (ratings.select("rating_id", "user_id", "item_id", "rating").where("rating is not null")
             .join(user_factors.select("user_id"), "user_id", "left_anti").join(item_factors.select("item_id", "features"), "item_id"))
    many = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > BLOCK)
    # Only users with more than a block of ratings have a row here; the planner checks its size.
    split = rated.join(many, "user_id", "left").withColumn("_block", F.pmod(
        F.xxhash64("rating_id"), F.coalesce(F.ceil(F.col("_n") / BLOCK), F.lit(1))))
    blocks = split.groupBy("user_id", "_block").agg(F.array_sort(F.collect_list(F.struct("rating_id", "rating", "features"))).alias("rated"))
    sums = blocks.select("user_id", "rated").mapInArrow(_sums, _SUMS)
    whole = sums.groupBy("user_id").agg(F.collect_list(F.struct("n", "gram", "target")).alias("parts"))
    return whole.mapInArrow(_solve(reg_param), "user_id long, ratings_used long, features array<float>")
