"""Tables that grow by whole rounds of fetched responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratingforge.sources.tables import read_or_empty

ROUND = "load_batch"
_COMMITS = f"{ROUND} string, last_rating_id long, last_user_id long"


def round_keys(rows: DataFrame, *by: str) -> DataFrame:
    """Names each round of ``rows`` (one, or one for each value of ``by``) after the raw_ids it holds.

    ``key`` has their range, their number and two hashes, whatever their order and repeats.
    """
    digest = [F.lpad(F.hex(F.bit_xor(x)), 16, "0") for x in (F.xxhash64("raw_id"), F.xxhash64(F.lit(1), "raw_id"))]
    return rows.select(*by, "raw_id").distinct().groupBy(*by).agg(
        F.concat_ws("-", F.min("raw_id"), F.max("raw_id"), F.count("raw_id"), *digest).alias("key"))


def round_key(rows: DataFrame) -> str:
    return round_keys(rows).first()["key"]


class Rounds:
    """A folder of tables to which each round adds a partition of its own.

    What a round wrote counts from its commit record on, which is written last.  A round that stopped
    before that is ignored by readers and written anew when it is run again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _read(self, table: str, schema: str) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/{table}", schema)

    def commits(self) -> DataFrame:
        """One row for each committed round, with the largest row key and user id given so far."""
        return self._read("rounds", _COMMITS)

    def holds(self, key: str) -> bool:
        return not self.commits().filter(F.col(ROUND) == key).isEmpty()

    def read(self, table: str, schema: str, key: str | None = None) -> DataFrame:
        """The rows of all committed rounds, or of round ``key`` alone whether committed or not.

        Files of other rounds are left out while planning, as a rerun may replace them before they are read.
        A table without files gives no rows for good: Spark would take up files that are added later, but not
        the column that names their round.
        """
        return self.read_written(table, schema, [key] if key else [r[ROUND] for r in self.commits().select(ROUND).collect()])  # one for each round

    def read_written(self, table: str, schema: str, keys: list[str]) -> DataFrame:
        """The rows of the rounds ``keys``, whether committed or not."""
        found = self._read(table, f"{schema}, {ROUND} string").filter(F.col(ROUND).isin(keys))
        return found if found.inputFiles() else self.spark.createDataFrame([], found.schema)

    def write(self, table: str, key: str | None, rows: DataFrame) -> None:
        """Replaces what round ``key``, or each round that ``rows`` name, wrote to ``table`` and nothing else."""
        rows = rows if key is None else rows.withColumn(ROUND, F.lit(key))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(ROUND).parquet(f"{self.path}/{table}"))

    def commit(self, key: str, last_rating_id: int, last_user_id: int) -> None:
        self.commit_all([(key, last_rating_id, last_user_id)])

    def commit_all(self, records: list[tuple[str, int, int]]) -> None:
        """Commits several rounds at once: their records are one file."""
        self.spark.createDataFrame(records, _COMMITS).coalesce(1).write.mode("append").parquet(f"{self.path}/rounds")
