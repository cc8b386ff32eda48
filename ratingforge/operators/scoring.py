"""Predictions from stored factor tables: resolved requests, scored pairs and their errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ratingforge.functions.vectors import dot_float
from ratingforge.operators.users import known_names


def _user_vectors(user_factors: DataFrame, alias: str = "_u") -> DataFrame:
    return user_factors.select("user_id", F.col("features").alias(alias))


def _item_vectors(item_factors: DataFrame, alias: str = "_v") -> DataFrame:
    return item_factors.select("item_id", F.col("features").alias(alias))


def resolve_requests(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Requests with a non-NULL name and item whose name is stored exactly; adds user_id
    (the smallest stored id of that name)."""
    asked = requests.filter(F.col("username").isNotNull() & F.col("item_id").isNotNull())
    return asked.join(known_names(ratings), "username", "inner")


def with_vectors(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Pairs that have both a user and an item vector, with the vectors as _u and _v.

    The factor tables are dimension tables: the planner broadcasts them when
    their measured size allows and otherwise shuffles, splitting hot user or
    item partitions through adaptive skew handling.
    """
    return pairs.join(_user_vectors(user_factors), "user_id").join(_item_vectors(item_factors), "item_id")


def score_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Adds ``prediction``, the 32-bit dot product of the pair's stored vectors; pairs
    without both vectors are dropped (cold start)."""
    scored = with_vectors(pairs, user_factors, item_factors)
    return scored.withColumn("prediction", dot_float(F.col("_u"), F.col("_v"))).drop("_u", "_v")


def score_requests(requests: DataFrame, ratings: DataFrame, user_factors: DataFrame,
                   item_factors: DataFrame) -> DataFrame:
    """request_id, user_id, item_id, prediction for every request the model can answer."""
    scored = with_vectors(resolve_requests(requests, ratings), user_factors, item_factors)
    return scored.select("request_id", "user_id", "item_id",
                         dot_float(F.col("_u"), F.col("_v")).alias("prediction"))


def score_rated_pairs(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Every stored rating with a user and an item vector: rating_id, user, item, rating, prediction."""
    rows = ratings.select("rating_id", "user_id", "item_id", "rating")
    scored = with_vectors(rows, user_factors, item_factors)
    return scored.select(
        "rating_id", F.col("user_id").cast("int").alias("user"),
        F.col("item_id").cast("int").alias("item"), F.col("rating").cast("float").alias("rating"),
        dot_float(F.col("_u"), F.col("_v")).alias("prediction"))


def join_predictions(ratings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Inner equi-join on (user_id, item_id); repeated pairs on both sides multiply."""
    left = ratings.select("rating_id", "user_id", "item_id", "rating")
    right = predictions.select("request_id", "user_id", "item_id", "prediction")
    return left.join(right, ["user_id", "item_id"], "inner").select(
        "rating_id", "request_id", "user_id", "item_id", "rating", "prediction")


def compare_models(requests: DataFrame, ratings: DataFrame, user_factors: DataFrame,
                   item_factors: DataFrame) -> DataFrame:
    """The stored model (A) against the same users with every item vector reversed (B)."""
    scored = with_vectors(resolve_requests(requests, ratings), user_factors, item_factors)
    return scored.select(
        "request_id", "user_id", "item_id",
        dot_float(F.col("_u"), F.col("_v")).alias("prediction_a"),
        dot_float(F.col("_u"), F.reverse(F.col("_v"))).alias("prediction_b"))


def cold_start_reasons(requests: DataFrame, ratings: DataFrame, user_factors: DataFrame,
                       item_factors: DataFrame) -> DataFrame:
    """Requests the stored model cannot answer, with the first reason that applies."""
    named = requests.join(known_names(ratings), "username", "left")
    users = user_factors.select("user_id", F.lit(True).alias("_has_u"))
    items = item_factors.select("item_id", F.lit(True).alias("_has_v"))
    checked = named.join(users, "user_id", "left").join(items, "item_id", "left")
    reason = (F.when(F.col("username").isNull() | F.col("item_id").isNull(), F.lit("null_input"))
              .when(F.col("user_id").isNull(), F.lit("unknown_user"))
              .when(F.col("_has_u").isNull(), F.lit("no_user_vector"))
              .when(F.col("_has_v").isNull(), F.lit("no_item_vector")))
    return checked.select("request_id", reason.alias("reason")).filter(F.col("reason").isNotNull())
