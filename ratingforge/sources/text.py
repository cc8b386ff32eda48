"""Headerless ``user,item,rating`` text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratingforge import schemas
from ratingforge.functions import xml


def write_ratings_csv(ratings: DataFrame, path: str) -> None:
    """One line ``user_id,item_id,rating`` per row, decimal text, no header, no quoting."""
    lines = ratings.select(F.concat_ws(",", F.col("user_id").cast("string"),
                                       F.col("item_id").cast("string"),
                                       F.col("rating").cast("string")).alias("value"))
    lines.write.mode("overwrite").text(path)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads lines with the fixed schema user int, item int, rating float.

    A line with a wrong field count, an empty one included, or a field that
    is not a finite number fails the job, whichever columns it reads.
    """
    fields = F.split("value", ",", -1)
    user, item, rating = schemas.RATING_TRIPLES.fields
    values = [xml.integer_or_null(F.get(fields, 0)).try_cast("int").alias(user.name),
              xml.integer_or_null(F.get(fields, 1)).try_cast("int").alias(item.name),
              xml.number_or_null(F.get(fields, 2)).cast("float").alias(rating.name)]
    complete = (F.size(fields) == 3) & values[0].isNotNull() & values[1].isNotNull() & values[2].isNotNull()
    bad = F.raise_error(F.concat(F.lit("not a rating line: "), F.col("value"))).cast("boolean")
    return spark.read.text(path).where(F.when(complete, F.lit(True)).otherwise(bad)).select(*values)
