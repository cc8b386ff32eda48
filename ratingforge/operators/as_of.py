"""What was known at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ratingforge.functions.time import utc_hour


def known_by(asked: DataFrame, entries: DataFrame, key: str, at: str, entry: str) -> DataFrame:
    """For each (``key``, ``at``) of ``asked``, the ``entry`` of that key with the latest time not after it.

    ``entries`` has the columns ``key``, ``at`` and ``entry``, a struct; of several at one time the greatest
    counts.  The result has one row for each distinct key and time asked for, with a NULL entry if there was none.

    A key's history is cut into hours.  Each hour is searched on its own, and what held before an hour comes
    from the last entries of earlier hours, one row for each.  So a key with a large share of all rows is
    spread over tasks by the hour, and no entry meets every time that is asked for.
    """
    nothing = F.lit(None).cast(entries.schema[entry].dataType)
    both = entries.select(key, at, entry, F.lit(False).alias("_asked")).unionByName(
        asked.select(key, at, nothing.alias(entry), F.lit(True).alias("_asked")))
    moments = both.groupBy(key, at).agg(F.max(entry).alias(entry), F.bool_or("_asked").alias("_asked")).withColumn(
        "_hour", utc_hour(F.col(at)))
    within = Window.partitionBy(key, "_hour").orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    found = moments.withColumn(entry, F.last(entry, ignorenulls=True).over(within))
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy(key, "_hour").agg(F.max_by(entry, F.when(F.col(entry).isNotNull(), F.col(at))).alias("_last"))
    before = hours.select(key, "_hour", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    return found.where("_asked").join(before, [key, "_hour"]).select(key, at, F.coalesce(entry, "_before").alias(entry))
