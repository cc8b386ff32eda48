"""JSON-lines event files."""

from pyspark.sql import DataFrame, SparkSession

from ratingforge import schemas


def write_events_jsonl(events: DataFrame, path: str) -> None:
    """Writes one JSON object per line, newline-terminated; a rerun replaces the folder."""
    events.write.mode("overwrite").option("ignoreNullFields", "true").json(path)


def read_events_jsonl(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.RATE_EVENTS).json(path)
