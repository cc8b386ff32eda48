"""User-name dictionaries: dense ids by first appearance, lookups and extensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ratingforge.operators.numbering import number_in_order
from ratingforge.operators.skew import split_hot_join

ORDER = ("raw_id", "item_pos", "comment_pos")


def first_appearances(rows: DataFrame, key: str = "username",
                      order: tuple[str, ...] = ORDER) -> DataFrame:
    """One row per distinct ``key`` (exact text) with its earliest position and its row count.

    The minimum is combined per partition before the shuffle, so a very
    active user costs one partial row per partition.
    """
    return rows.groupBy(key).agg(F.min(F.struct(*order)).alias("first"),
                                 F.count(F.lit(1)).alias("rows"))


def user_dictionary(rows: DataFrame, start: int = 1) -> DataFrame:
    """Each distinct user name gets start, start + 1, ... in order of first appearance.

    Columns: username, user_id, first_raw_id, first_item_pos, first_comment_pos, rows.
    """
    return number_first_appearances(first_appearances(rows), start)


def number_first_appearances(firsts: DataFrame, start: int = 1, keep: tuple[str, ...] = ()) -> DataFrame:
    """Numbers the rows of ``first_appearances`` by their first position, of which the parts in ``keep`` stay, too."""
    numbered = number_in_order(firsts, [F.col("first")], "user_id", start)
    return numbered.select(
        "username", "user_id",
        F.col("first.raw_id").alias("first_raw_id"),
        F.col("first.item_pos").alias("first_item_pos"),
        F.col("first.comment_pos").alias("first_comment_pos"),
        "rows", *[F.col(f"first.{part}").alias(part) for part in keep])


def attach_user_ids(rows: DataFrame, dictionary: DataFrame, total: int | None = None) -> DataFrame:
    """Adds ``user_id`` to every row by exact name; hot names are joined by broadcast.

    ``dictionary`` carries ``rows``, the number of rows of each name, and
    ``total`` is their sum when known.
    """
    return split_hot_join(rows, dictionary.select("username", "user_id", "rows"),
                          "username", "rows", total=total)


def known_names(ratings: DataFrame, asked: DataFrame | None = None) -> DataFrame:
    """Distinct stored names with the smallest stored id of each (exact text).

    With ``asked`` (a batch's distinct names) only those are looked up, so that
    the rows of all other names end at the scan when the batch is small.
    """
    named = ratings.filter(F.col("username").isNotNull())
    if asked is not None:
        named = named.join(asked.select("username"), "username", "left_semi")
    return named.groupBy("username").agg(F.min("user_id").alias("user_id"))


def lookup_user_ids(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct non-NULL request names found exactly among stored names.

    Columns: username, user_id (smallest stored id), requests (request rows with that name).
    """
    asked = (requests.filter(F.col("username").isNotNull())
             .groupBy("username").agg(F.count(F.lit(1)).alias("requests")))
    return asked.join(known_names(ratings), "username", "inner").select(
        "username", "user_id", "requests")


def extend_dictionary(new_rows: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ids for names first seen in ``new_rows``, continuing after the largest stored id.

    Known names keep their ids and get no row.  Columns: username, user_id,
    first_raw_id, first_item_pos, first_comment_pos, rows.
    """
    start = (ratings.agg(F.max("user_id")).first()[0] or 0) + 1
    firsts = first_appearances(new_rows).persist()
    unknown = firsts.join(known_names(ratings, firsts), "username", "left_anti")
    numbered = number_first_appearances(unknown, start)
    firsts.unpersist()
    return numbered
