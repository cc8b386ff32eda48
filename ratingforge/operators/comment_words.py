"""The words that set the comments on one game apart from those on all games."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

_ANY = ""  # stands for "some word" and is no word itself


def typical_comment_words(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Per game, the ``k`` words with the highest score above 0, ties by code points.

    A word is a run of letters in lower case, and counts once for each comment that has it.  With n of the
    game's c comments and W of all T comments holding it, a word scores n * ln((n / c) / (W / T)).
    Comments without a word are not counted.

    One aggregate gives all four numbers, as each comment also counts for "some word".  It combines
    before the shuffle, so neither a much-rated game nor a frequent word weighs on one task.

    Columns: item_id, rank (from 1), word, comments (n), score.
    """
    words = F.array_distinct(F.transform(F.regexp_extract_all("comment", F.lit(r"\p{L}+"), F.lit(0)), F.lower))
    held = ratings.select("item_id", words.alias("words")).where(F.size("words") > 0)
    counts = held.select("item_id", F.explode(F.array_append("words", _ANY)).alias("word")).groupBy("item_id", "word").agg(
        F.count("*").alias("comments"))
    overall = counts.groupBy("word").agg(F.sum("comments").alias("everywhere"))
    totals = overall.where(F.col("word") == _ANY).select(F.col("everywhere").alias("total"))
    games = counts.where(F.col("word") == _ANY).select("item_id", F.col("comments").alias("of_game"))
    share = (F.col("comments") / F.col("of_game")) / (F.col("everywhere") / F.col("total"))
    scored = counts.where(F.col("word") != _ANY).join(overall, "word").join(games, "item_id").join(F.broadcast(totals)).select(
        "item_id", "word", "comments", F.round(F.col("comments") * F.log(share), 6).alias("score")).where("score > 0")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "item_id", "rank", "word", "comments", "score")
