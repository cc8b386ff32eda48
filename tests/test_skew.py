"""Hot keys: a user name holding a large share of the rows."""

from pyspark.sql import functions as F

from ratingforge.operators.numbering import number_in_order
from ratingforge.operators.skew import split_hot_join
from ratingforge.operators.users import first_appearances


def _skewed_rows(spark):
    # Made-up rows: one name holds 40% of them, the rest are spread thin.
    rows = [(1, i // 50 + 1, i % 50 + 1, "hot" if i % 5 < 2 else f"user{i % 700}") for i in range(5000)]
    return spark.createDataFrame(rows, "raw_id long, item_pos int, comment_pos int, username string")


def test_hot_names_take_the_broadcast_side(spark):
    rows = _skewed_rows(spark)
    dictionary = first_appearances(rows).select(
        "username", F.xxhash64("username").alias("user_id"), "rows")
    joined = split_hot_join(rows, dictionary, "username", "rows", max_hot=20)
    plain = rows.join(dictionary.drop("rows"), "username")
    assert joined.exceptAll(plain).count() == 0 and plain.exceptAll(joined).count() == 0
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    hot = dictionary.filter(F.col("rows") > 5000 // 20).collect()
    assert [r.username for r in hot] == ["hot"]


def test_numbering_with_one_dominant_leading_key(spark):
    rows = _skewed_rows(spark).withColumn("raw_id", F.lit(7).cast("long"))
    numbered = number_in_order(rows, ["raw_id", "item_pos", "comment_pos"], "n")
    got = [r.n for r in numbered.orderBy("item_pos", "comment_pos").collect()]
    assert got == list(range(1, 5001))


def test_without_hot_names_the_join_is_plain(spark):
    rows = spark.createDataFrame([(i, f"user{i % 300}") for i in range(3000)], "raw_id long, username string")
    dictionary = first_appearances(rows.withColumn("item_pos", F.lit(1)).withColumn("comment_pos", F.lit(1))) \
        .select("username", F.xxhash64("username").alias("user_id"), "rows")
    joined = split_hot_join(rows, dictionary, "username", "rows", max_hot=10)
    assert joined.count() == 3000
    assert "Union" not in joined._jdf.queryExecution().executedPlan().toString()
