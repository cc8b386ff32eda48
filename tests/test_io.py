"""Sources and sinks: text lines, the database, factor datasets."""

import os

import pytest
from pyspark.sql import functions as F
from ratingforge.sources import  text
from ratingforge.sources.tables import read_table
from tests.conftest import sf_folder


def test_rating_lines_round_trip(spark, scratch_dir):
    ratings = read_table(spark, sf_folder("odd"), "item_ratings")
    path = os.path.join(scratch_dir, "lines")
    text.write_ratings_csv(ratings, path)
    back = text.read_ratings_csv(spark, path)
    want = ratings.select(F.col("user_id").cast("int").alias("user"), F.col("item_id").cast("int").alias("item"),
                          F.col("rating").cast("float").alias("rating"))
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


@pytest.mark.parametrize("line", ["1,2", "1,2,3,4", "1,x,3", "a,2,3.5"])
def test_malformed_line_fails_the_job(spark, scratch_dir, line):
    path = os.path.join(scratch_dir, "bad")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write("1,2,3.5\n" + line + "\n")
    with pytest.raises(Exception):
        text.read_ratings_csv(spark, path).collect()
