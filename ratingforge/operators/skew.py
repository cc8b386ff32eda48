"""Joins that stay balanced when a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def split_hot_join(big: DataFrame, dim: DataFrame, key: str, weight: str,
                   max_hot: int = 1000, how: str = "inner", total: int | None = None) -> DataFrame:
    """Joins ``big`` to ``dim`` on ``key``; ``dim`` has one row per key and ``weight``
    counts the ``big`` rows of that key.

    Keys heavier than 1/``max_hot`` of the total are hot: there are at most
    ``max_hot`` of them, so their ``dim`` rows are broadcast and their ``big``
    rows are joined where they lie.  All other keys take a shuffle join whose
    partitions can no longer be dominated by one key.  ``weight`` is dropped.
    ``total`` is the sum of ``weight`` when the caller already knows it.
    """
    if total is None:
        total = dim.agg(F.sum(weight)).first()[0] or 0
    threshold = max(total // max_hot, 1)
    dim_cols = [c for c in dim.columns if c != weight]
    hot = dim.filter(F.col(weight) > threshold).select(*dim_cols)
    cold = dim.filter(F.col(weight) <= threshold).select(*dim_cols)
    if hot.limit(1).count() == 0:
        # No key is heavy enough to dominate a partition: one plain join, one scan of ``big``.
        return big.join(cold, key, how)
    hot_part = big.join(F.broadcast(hot), key, how)
    cold_part = big.join(F.broadcast(hot.select(key)), key, "left_anti").join(cold, key, how)
    return hot_part.unionByName(cold_part)
