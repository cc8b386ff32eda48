"""Reports over the stored rating table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F



def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per item: rows, distinct users, mean, minimum and maximum rating."""
    return ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("user_id").alias("raters"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"))


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: smallest name, rows, distinct items and mean rating."""
    return ratings.groupBy("user_id").agg(
        F.min("username").alias("username"),
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("item_id").alias("items"),
        F.avg("rating").alias("mean_rating"))


def repeated_rating_pairs(ratings: DataFrame) -> DataFrame:
    """(user, item) pairs rated two or more times."""
    grouped = ratings.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("rating_id").alias("first_rating_id"),
        F.max(F.struct("rating_id", "rating")).alias("_last"),
        F.countDistinct("rating").alias("distinct_ratings"))
    return grouped.filter(F.col("copies") >= 2).select(
        "user_id", "item_id", "copies", "first_rating_id",
        F.col("_last.rating_id").alias("last_rating_id"),
        F.col("_last.rating").alias("last_rating"), "distinct_ratings")


def count_distinct_users(ratings: DataFrame) -> DataFrame:
    """One row: rows, distinct names, distinct user ids, distinct items, largest user id."""
    return ratings.agg(
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("username").alias("usernames"),
        F.countDistinct("user_id").alias("user_ids"),
        F.countDistinct("item_id").alias("items"),
        F.max("user_id").alias("max_user_id"))


def approx_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Per item: rows and the number of distinct user names.

    The number is exact: sketches of the size an estimate needs cost more
    than distinct (item, name) pairs, which combine before the shuffle.
    """
    return ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("username").cast("double").alias("raters_estimate"))


def _ranked_top(counts: DataFrame, key: str, k: int) -> DataFrame:
    top = counts.orderBy(F.col("ratings").desc(), F.col(key).asc()).limit(k)
    order = Window.orderBy(F.col("ratings").desc(), F.col(key).asc())
    return top.withColumn("rank", F.row_number().over(order).cast("int"))


def most_active_users(ratings: DataFrame, k: int = 100) -> DataFrame:
    """The k users with most rows, ties to the smaller user_id."""
    counts = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("ratings"),
                                            F.min("username").alias("username"))
    return _ranked_top(counts, "user_id", k).select("rank", "user_id", "username", "ratings")


def most_rated_items(ratings: DataFrame, current: DataFrame, k: int = 100) -> DataFrame:
    """The k items with most rows, named from the one-row-per-item catalogue."""
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("ratings"))
    top = _ranked_top(counts, "item_id", k)
    names = current.select("item_id", "name", F.col("ratings_count").alias("catalogue_count"))
    return top.join(names, "item_id", "left").select(
        "rank", "item_id", "ratings", "name", "catalogue_count")
