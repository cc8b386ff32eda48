"""The most similar items by the direction of their vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ratingforge.operators.topk import ITEM_BLOCK, USER_BLOCK, recommend_top_k


def similar_items(item_factors: DataFrame, k: int = 10, block: int = ITEM_BLOCK) -> DataFrame:
    """For every (item_id, features) row, the ``k`` others whose vectors have the highest cosine with it.

    Ties go to the smaller id.  Items without a direction (all zeros) take no part.  The cosine is the dot
    product of vectors of length 1, so these are searched as in ``recommend_top_k``, in blocks of at most ``block``
    items.  Each item finds itself, too, hence one more than ``k``.

    Columns: item_id, rank (1..k), similar_item_id, similarity (a 32-bit float).
    """
    usable = item_factors.where(F.exists("features", lambda x: x != 0)).withColumn(
        "length", F.sqrt(F.aggregate("features", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))))
    vectors = usable.select("item_id", F.transform("features", lambda x: x.cast("double") / F.col("length")).alias("features"))
    found = recommend_top_k(vectors.withColumnRenamed("item_id", "user_id"), vectors, k + 1, min(block, USER_BLOCK), block)
    others = found.where("item_id != user_id").select(F.col("user_id").alias("item_id"), F.col("item_id").alias("similar_item_id"),
                                                      F.col("score").alias("similarity"), "rank")
    order = Window.partitionBy("item_id").orderBy("rank")
    ranked = others.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "similar_item_id", "similarity")
