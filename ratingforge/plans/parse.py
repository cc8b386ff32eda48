"""Parse jobs: response-log payloads to the rating and item tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingforge.operators import payloads, users
from ratingforge.operators.numbering import number_in_groups
from ratingforge.session import work_folder
from ratingforge.sources.tables import read_table

RATING_COLUMNS = ["rating_id", "username", "user_id", "item_id", "rating", "comment"]
ITEM_COLUMNS = ["item_id", "item_type", "name", "year_published", "image", "thumbnail",
                "ratings_count"]


def rating_rows(log: DataFrame) -> DataFrame:
    """Extracted rating rows of a response log (see ``payloads.extract_ratings``)."""
    return payloads.extract_ratings(payloads.clean_payloads(log))


def rating_table(rows: DataFrame, first_rating_id: int = 1, first_user_id: int = 1) -> DataFrame:
    """Numbers extracted rows into the stored rating table.

    rating_id follows (raw_id, item_pos, comment_pos) without gaps; user_id
    numbers distinct names (exact text) by their first row.  Both are
    rebuilt from scratch, from the number of comments of each item and one
    aggregate per name.  ``rows`` is read several times, so the caller caches it.
    """
    numbered, total = number_in_groups(rows, users.ORDER[:2], users.ORDER[2], "rating_id", first_rating_id)
    dictionary = users.user_dictionary(rows, first_user_id)
    return users.attach_user_ids(numbered, dictionary, total).select(*RATING_COLUMNS)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Creates or replaces the Parquet table at ``path`` and returns it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _store_ratings(checked: DataFrame, target: str) -> DataFrame:
    write_table(payloads.quarantine(checked), f"{target}/rejected")
    return write_table(rating_table(payloads.ratings_of(checked)), f"{target}/item_ratings")


def _store_items(checked: DataFrame, target: str) -> DataFrame:
    write_table(payloads.quarantine(checked), f"{target}/rejected")
    return write_table(payloads.items_of(checked), f"{target}/items")


def load_item_ratings_into(log: DataFrame, target: str) -> DataFrame:
    """The main parse job: writes ``target``/item_ratings (replaced on every run) and
    ``target``/rejected, the raw_id and reason of every payload the rating
    rules reject.  Each payload is parsed once for both outputs."""
    checked = payloads.checked_items(log, payloads.rating_problem).persist()
    result = _store_ratings(checked, target)
    checked.unpersist()
    return result


def load_catalogue_into(log: DataFrame, target: str) -> DataFrame:
    """Writes ``target``/items (replaced on every run) and ``target``/rejected, the
    payloads the item rules reject.  Each payload is parsed once for both."""
    checked = payloads.checked_items(log, payloads.item_problem).persist()
    result = _store_items(checked, target)
    checked.unpersist()
    return result


def load_ratings_and_catalogue_into(log: DataFrame, ratings_target: str, catalogue_target: str) -> tuple[DataFrame, DataFrame]:
    """Writes the tables of both jobs above, each payload parsed once for all four, and returns ratings and items."""
    problems = {"rating_reason": payloads.rating_problem, "item_reason": payloads.item_problem}
    checked = payloads.items_checked_for(log, problems).persist()
    ratings = _store_ratings(payloads.verdict_of(checked, "rating_reason"), ratings_target)
    items = _store_items(payloads.verdict_of(checked, "item_reason"), catalogue_target)
    checked.unpersist()
    return ratings, items


# ---- jobs over a folder -------------------------------------------------------------


def clean_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Successful responses with their text repaired for parsing: raw_id, body."""
    return payloads.clean_payloads(read_table(spark, folder, "response_log"))


def extract_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every comment of every boardgame in the accepted payloads, as a rating row."""
    return rating_rows(read_table(spark, folder, "response_log"))


def user_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Dense user ids by first appearance among the extracted ratings."""
    rows = rating_rows(read_table(spark, folder, "response_log"))
    return users.user_dictionary(rows).drop("rows")


def load_item_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads to the stored rating table, replacing the previous one."""
    log = read_table(spark, folder, "response_log")
    return load_item_ratings_into(log, work_folder(spark, "load_item_ratings", folder))


def load_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads to the item table, replacing the previous one."""
    log = read_table(spark, folder, "response_log")
    return load_catalogue_into(log, work_folder(spark, "load_catalogue", folder))


def rejected_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine report of successful responses whose payload cannot be parsed."""
    return payloads.rejected_payloads(read_table(spark, folder, "response_log"))


def ratings_from_item_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings read with the item id taken from each request URL, any item type."""
    log = read_table(spark, folder, "response_log")
    return payloads.extract_item_ratings(payloads.clean_payloads(log, keep=("url",)))
