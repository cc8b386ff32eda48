"""Key/value pairs as a Hadoop SequenceFile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ALLOWED = (T.IntegerType, T.StringType)


def write_sequence_file(df: DataFrame, key: str, value: str, path: str) -> None:
    """Writes (key, value) rows as a SequenceFile of IntWritable or Text pairs.

    Only 32-bit integer and string columns are accepted, and this is checked
    before anything is written.  The output committer publishes the files
    only when the job succeeds.
    """
    for name in (key, value):
        kind = df.schema[name].dataType
        if not isinstance(kind, _ALLOWED):
            raise TypeError(f"column {name} is {kind.simpleString()}; use int or string")
    df.select(key, value).rdd.map(lambda row: (row[0], row[1])).saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str, key: str = "key", value: str = "value",
                       key_type: str = "int", value_type: str = "int") -> DataFrame:
    """Reads (key, value) pairs back as columns of the given types (int or string)."""
    pairs = spark.sparkContext.sequenceFile(path)
    return spark.createDataFrame(pairs, f"{key} {key_type}, {value} {value_type}")
