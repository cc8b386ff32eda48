"""Streaming jobs: live status counts, live rating counts, continuous parsing and export.

Each job reads a table as a file stream, keeps its progress (and any
aggregation state) in a checkpoint under the work folder, and writes every
micro-batch idempotently, so a restart resumes where it stopped without
losing or repeating rows.  ``run_*`` functions process what is available
and return the final result as a batch DataFrame; ``start`` runs the same
job continuously on a processing-time trigger.  ``files_per_batch`` bounds a
micro-batch; a new ``version`` starts afresh, as a replaced table needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from ratingforge import schemas
from ratingforge.functions.time import utc_hour
from ratingforge.operators import payloads
from ratingforge.operators.events import to_rate_events
from ratingforge.session import work_folder
from ratingforge.sources import events
from ratingforge.streaming.completeness import RESULT as COMPLETENESS, live_completeness
from ratingforge.streaming.hourly_report import hourly_report, publish_hours

_BATCH = "batch_id"
# Part of every stream's work-folder key: raise it when a job's state or
# output layout changes, so a new version never restarts from an old checkpoint.
STATE_VERSION = "2"
FILES_PER_BATCH = 1000


def stream_folder(spark: SparkSession, job: str, folder: str, version: str = "") -> str:
    """Where ``job`` over ``folder`` keeps its checkpoint and outputs."""
    return work_folder(spark, job, folder, STATE_VERSION, version)


def stream_table(spark: SparkSession, folder: str, name: str,
                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Table ``name`` of ``folder`` as a stream of its Parquet files.

    Files named ``name*.parquet`` are the table, and so are the part files in
    folders of such a name.  New files are picked up by the next micro-batch.
    Tables are append-only: a file that is replaced is not read again.
    """
    return (spark.readStream.schema(schemas.TABLES[name])
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{folder.rstrip('/')}/{name}*.parquet"))


def _batch_writer(path: str):
    """Writes each micro-batch to its own folder; a replayed batch overwrites its folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{_BATCH}={batch_id}")
    return write


def _read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The micro-batch outputs under ``path``, or no rows before the first batch."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], StructType(schema.fields + [StructField(_BATCH, LongType())]))


def latest_values(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the values of the last micro-batch that updated it."""
    values = [c for c in updates.columns if c not in keys and c != _BATCH]
    latest = updates.groupBy(*keys).agg(F.max(F.struct(_BATCH, *values)).alias("_l"))
    return latest.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in values])


def _writer_for(job: str, spark: SparkSession, folder: str, files_per_batch: int, version: str):
    """The configured (not yet started) stream writer of ``job`` and its output folder."""
    out = stream_folder(spark, job, folder, version)
    if job == "stream_fetch_status_counts":
        log = stream_table(spark, folder, "response_log", files_per_batch)
        counts = log.groupBy(utc_hour(F.col("fetched_at")).alias("hour"), "status").agg(
            F.count(F.lit(1)).alias("attempts"))
        writer = counts.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{out}/updates"))
    elif job == "stream_item_rating_counts":
        ratings = stream_table(spark, folder, "item_ratings", files_per_batch)
        counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("ratings"),
                                                F.avg("rating").alias("mean_rating"))
        writer = counts.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{out}/updates"))
    elif job == "stream_load_item_ratings":
        log = stream_table(spark, folder, "response_log", files_per_batch)
        writer = log.writeStream.foreachBatch(_parse_batches(out))
    elif job == "stream_crawl_completeness":
        games = live_completeness(stream_table(spark, folder, "response_log", files_per_batch))
        writer = games.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{out}/updates"))
    elif job == "stream_hourly_report":
        log = stream_table(spark, folder, "response_log", files_per_batch).select("fetched_at", "status")
        writer = log.writeStream.foreachBatch(publish_hours(out))
    elif job == "stream_rate_events":
        ratings = stream_table(spark, folder, "item_ratings", files_per_batch)
        writer = to_rate_events(ratings).writeStream.format("json").option("path", f"{out}/events")
    else:
        raise ValueError(f"unknown streaming job {job}")
    return writer.option("checkpointLocation", f"{out}/checkpoint").queryName(job), out


def start(job: str, spark: SparkSession, folder: str, interval: str = "1 minute",
          files_per_batch: int = FILES_PER_BATCH, version: str = ""):
    """Starts ``job`` as a continuous query with a micro-batch every ``interval``.

    Returns the running StreamingQuery; stop it with ``query.stop()``.  A
    later start resumes from the same checkpoint.
    """
    writer, _out = _writer_for(job, spark, folder, files_per_batch, version)
    return writer.trigger(processingTime=interval).start()


def _drain(job: str, spark: SparkSession, folder: str, files_per_batch: int, version: str) -> str:
    """Processes everything available to ``job`` now, then stops; returns its output folder."""
    writer, out = _writer_for(job, spark, folder, files_per_batch, version)
    writer.trigger(availableNow=True).start().awaitTermination()
    return out


def _parse_batches(out: str):
    ratings_out, rejected_out = _batch_writer(f"{out}/ratings"), _batch_writer(f"{out}/rejected")

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = payloads.checked_items(batch, payloads.rating_problem).persist()
        ratings_out(payloads.ratings_of(checked), batch_id)
        rejected_out(payloads.quarantine(checked), batch_id)
        checked.unpersist()
    return write


def run_fetch_status_counts(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH,
        version: str = "") -> DataFrame:
    """Attempts per UTC hour and exact status while the response log streams in.

    No watermark: a late row of any age still updates its hour.  The state
    holds one row per (hour, status).
    """
    out = _drain("stream_fetch_status_counts", spark, folder, files_per_batch, version)
    schema = StructType([StructField("hour", TimestampType()), StructField("status", StringType()),
                         StructField("attempts", LongType())])
    return latest_values(_read_batches(spark, f"{out}/updates", schema), ["hour", "status"])


def run_item_rating_counts(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH,
        version: str = "") -> DataFrame:
    """Running per-game rating counts and means while ratings stream in."""
    out = _drain("stream_item_rating_counts", spark, folder, files_per_batch, version)
    schema = StructType([StructField("item_id", LongType()), StructField("ratings", LongType()),
                         StructField("mean_rating", DoubleType())])
    return latest_values(_read_batches(spark, f"{out}/updates", schema), ["item_id"])


def run_load_item_ratings(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH,
        version: str = "") -> DataFrame:
    """Parses rating rows continuously as the log grows; rejected raw_ids go to a quarantine."""
    out = _drain("stream_load_item_ratings", spark, folder, files_per_batch, version)
    rows_schema = payloads.extract_ratings(payloads.clean_payloads(
        spark.createDataFrame([], schemas.RESPONSE_LOG))).schema
    return _read_batches(spark, f"{out}/ratings", rows_schema).drop(_BATCH)


def run_crawl_completeness(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH,
        version: str = "") -> DataFrame:
    """Comments claimed and collected per boardgame while the response log streams in."""
    out = _drain("stream_crawl_completeness", spark, folder, files_per_batch, version)
    return latest_values(_read_batches(spark, f"{out}/updates", StructType.fromDDL(COMPLETENESS)), ["item_id"])


def run_hourly_report(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH,
        version: str = "") -> DataFrame:
    """Status counts of each hour, published once it is settled, with later arrivals apart."""
    return hourly_report(spark, _drain("stream_hourly_report", spark, folder, files_per_batch, version))


def run_rate_events(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH,
        version: str = "") -> DataFrame:
    """Writes a rate event line per streamed rating; the file sink commits each batch once."""
    out = _drain("stream_rate_events", spark, folder, files_per_batch, version)
    return events.read_events_jsonl(spark, f"{out}/events")
