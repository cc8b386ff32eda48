"""Distinct raters over any range of days, from one small summary per game and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# 2^14 registers: estimates are within 5 percent at six standard errors, and a summary takes 16 KB at most.
REGISTERS = 14


def summarise_days(ratings: DataFrame) -> DataFrame:
    """One summary for each (item_id, day): the number of ratings and a sketch of who gave them.

    Names enter the sketch by their hash, as it would leave out the empty name.
    """
    return ratings.groupBy("item_id", "day").agg(
        F.count("*").alias("ratings"), F.hll_sketch_agg(F.xxhash64("username"), F.lit(REGISTERS)).alias("raters"))


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("ratings").alias("ratings"),
        F.hll_sketch_estimate(F.hll_union_agg("raters")).cast("double").alias("raters_estimate"))


def raters_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Ratings and estimated distinct raters of each game from day ``first`` to day ``last``, both included."""
    return _merged(summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))), "item_id")


def raters_in_windows(summaries: DataFrame, until, days: int = 7) -> DataFrame:
    """The same for every window of ``days`` days that holds a rating of the game and ends by ``until``.

    Columns: item_id, last_date (the window's last day), ratings, raters_estimate.
    """
    last = F.least(F.date_add("day", days - 1), F.lit(until).cast("date"))
    return _merged(summaries.withColumn("last_date", F.explode(F.sequence("day", last))), "item_id", "last_date")
