"""Status counts by the hour, published once each hour is settled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratingforge.functions.time import HOUR, utc_hour
from ratingforge.sources.tables import read_or_empty

COUNTS = "hour timestamp, status string, attempts long"
PATIENCE = 2  # hours to wait after an hour's end
_SEEN = "newest long, batch_id long"


def publish_hours(out: str):
    """Writes the reports, the late rows and the open hours of each micro-batch under ``out``.

    An hour is published once a row has arrived that is ``PATIENCE`` hours or more after its end.  Rows for
    a published hour are counted apart as late; a watermark of Spark's own would drop them unseen.

    What one micro-batch leaves to the next is the counts of the open hours and the newest time seen, however
    long the crawl is.  A batch starts from what the one before it left and writes folders of its own, so one
    that is run again after a stop writes the same and counts nothing twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, before, into = batch.sparkSession, f"batch_id={batch_id - 1}", f"batch_id={batch_id}"
        counts = batch.groupBy(utc_hour(F.col("fetched_at")).alias("hour"), "status").agg(
            F.count("*").alias("attempts"), F.max(F.unix_micros("fetched_at")).alias("newest")).persist()
        seen = read_or_empty(spark, f"{out}/seen/{before}", "newest long").first()
        published = seen["newest"] if seen else None
        newest = max((t for t in (published, counts.agg(F.max("newest")).first()[0]) if t is not None), default=None)

        def settled_by(time: int | None):
            return F.lit(False) if time is None else F.coalesce(F.unix_micros("hour") + (1 + PATIENCE) * HOUR <= time, F.lit(False))

        waiting = counts.where(~settled_by(published)).select("hour", "status", "attempts").unionByName(
            read_or_empty(spark, f"{out}/open/{before}", COUNTS)).groupBy("hour", "status").agg(F.sum("attempts").alias("attempts"))
        tables = {"late": counts.where(settled_by(published)).select("hour", "status", "attempts"),
                  "reports": waiting.where(settled_by(newest)), "open": waiting.where(~settled_by(newest)),
                  "seen": spark.createDataFrame([(newest,)], "newest long")}
        for name, rows in tables.items():
            rows.coalesce(1).write.mode("overwrite").parquet(f"{out}/{name}/{into}")
        counts.unpersist()
    return write


def hourly_report(spark: SparkSession, out: str) -> DataFrame:
    """All attempts by hour and status, split into those published and those that came late.

    Hours that are still open count as published, as they will be when the crawl ends; their reports are
    not written yet, so a crawl that goes on can still add to them.
    """
    last = read_or_empty(spark, f"{out}/seen", _SEEN).agg(F.max("batch_id")).first()[0]
    parts = [(f"{out}/reports", "published"), (f"{out}/open/batch_id={last}", "published"), (f"{out}/late", "late")]
    rows = [read_or_empty(spark, path, COUNTS).select("hour", "status", "attempts", F.lit(kind).alias("kind")) for path, kind in parts]
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("attempts")).otherwise(0)).alias(kind)
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).groupBy("hour", "status").agg(
        F.sum("attempts").alias("attempts"), of("published"), of("late"))
