"""Response-log payloads to item and rating rows.

All parsing is one ``from_xml`` per payload; acceptance is decided per
payload with array predicates before any row is exploded, so a payload is
either used whole or reported whole.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, functions as F

from ratingforge.functions import text, xml

SUCCESS = "200"
# Item types that never become catalogue rows.
NON_GAME_TYPES = ("thing", "videogamehardware")
# The only item type whose comments become ratings.
RATED_TYPE = "boardgame"
# The first id in a request URL's `id=` list.
FIRST_URL_ID = r"[?&]id=([0-9]+)"

_DOC = "_doc"


def successful_payloads(log: DataFrame) -> DataFrame:
    """Rows whose status is exactly the text 200; never compared as a number."""
    return log.filter(F.col("status") == F.lit(SUCCESS))


def spread(rows: DataFrame) -> DataFrame:
    """Hash-spreads payload rows by raw_id when the scan gives fewer partitions than cores.

    A payload row holds up to 100 items with 100 comments each, so a small
    log of few, large rows would otherwise be parsed by a handful of tasks.
    A large log already arrives in many splits and is left where it lies.  What a stream brings at a time is small.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if not rows.isStreaming and rows.rdd.getNumPartitions() >= cores:
        return rows
    return rows.repartition(cores, "raw_id")


def clean_payloads(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Successful rows with a body, the body repaired for parsing."""
    return (spread(successful_payloads(log)).filter(F.col("body").isNotNull())
            .select("raw_id", *keep, text.repair_payload(F.col("body")).alias("body")))


def _parsed(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumn(_DOC, xml.parse_payload(F.col("body"))).drop("body")


def _is_rated(item: Column) -> Column:
    return item["_type"] == F.lit(RATED_TYPE)


def _is_kept(item: Column) -> Column:
    return ~xml.or_empty(item["_type"]).isin(*NON_GAME_TYPES)


def _bad_rating(comment: Column) -> Column:
    return xml.number_or_null(comment["_rating"]).isNull()


def _bad_id(item: Column) -> Column:
    return xml.integer_or_null(item["_id"]).isNull()


def _no_name(item: Column) -> Column:
    return F.size(F.coalesce(item["name"], F.array())) == 0


def rating_problem(doc: Column) -> Column:
    """Why the rating parser rejects a parsed payload, or NULL when it accepts it."""
    rated = F.filter(xml.items_of(doc), _is_rated)
    return (F.when(~xml.is_well_formed(doc), F.lit("not well-formed XML"))
            .when(F.exists(rated, _bad_id), F.lit("boardgame without an integer id"))
            .when(F.exists(rated, lambda it: F.exists(xml.comments_of(it), _bad_rating)),
                  F.lit("comment rating missing or not a number")))


def item_problem(doc: Column) -> Column:
    """Why the item parser rejects a parsed payload, or NULL when it accepts it."""
    kept = F.filter(xml.items_of(doc), _is_kept)
    return (F.when(~xml.is_well_formed(doc), F.lit("not well-formed XML"))
            .when(F.exists(kept, _bad_id), F.lit("item without an integer id"))
            .when(F.exists(kept, _no_name), F.lit("item without a name")))


def any_rating_problem(doc: Column) -> Column:
    """Rejection by the per-item parser: malformed, or any comment of any item badly rated."""
    return (F.when(~xml.is_well_formed(doc), F.lit("not well-formed XML"))
            .when(F.exists(xml.items_of(doc),
                           lambda it: F.exists(xml.comments_of(it), _bad_rating)),
                  F.lit("comment rating missing or not a number")))


def _explode_items(parsed: DataFrame, problem, keep: tuple[str, ...]) -> DataFrame:
    """Item rows of the payloads ``problem`` accepts.

    The parse and the acceptance test live in one projection, and a rejected
    payload explodes no items.  Any filter on the parsed struct, including
    the one Spark infers for a plain explode, would be pushed below the
    parse and parse every payload again; the outer explode and a filter on
    its output keep it to one parse.
    """
    doc = F.col(_DOC)
    checked = parsed.select(
        "raw_id", *keep, F.when(problem(doc).isNull(), xml.items_of(doc)).alias("_items"))
    items = checked.select("raw_id", *keep, F.posexplode_outer("_items").alias("_ip", "item"))
    return items.filter(F.col("_ip").isNotNull())


def checked_items(log: DataFrame, problem, keep: tuple[str, ...] = (), scanned: bool = True) -> DataFrame:
    """One parse per successful log row, with the verdict of ``problem`` on it.

    A rejected payload (including a NULL or empty body) gives one row with
    its ``reason`` and no item; an accepted payload gives one row per root
    item with ``reason`` NULL, ``_ip`` (0-based position) and ``item``.
    Loaders read their rows and their quarantine from this one parse.
    Rows that come from a shuffle rather than a scan (not ``scanned``) are parsed where they lie.
    """
    return items_checked_for(log, {"reason": problem}, keep, scanned)


def items_checked_for(log: DataFrame, problems: dict, keep: tuple[str, ...] = (), scanned: bool = True) -> DataFrame:
    """One parse per successful log row for several parsers, with the verdict of each in the column named as in ``problems``.

    A payload that any of them accepts gives one row per root item, any other gives one row without an item.
    ``verdict_of`` takes the rows of a single parser from it.
    """
    ok = successful_payloads(log)
    ok = (spread(ok) if scanned else ok).select("raw_id", *keep, "body")
    doc = xml.parse_payload(text.repair_payload(F.col("body")))
    parsed = ok.select("raw_id", *keep, F.col("body").alias("_body"), doc.alias(_DOC))
    d = F.col(_DOC)
    empty = F.when(F.col("_body").isNull() | (F.col("_body") == ""), F.lit("empty body"))
    reasons = {name: empty.otherwise(problem(d)) for name, problem in problems.items()}
    accepted = reduce(or_, (reason.isNull() for reason in reasons.values()))
    checked = parsed.select("raw_id", *keep, *(reason.alias(name) for name, reason in reasons.items()),
                            F.when(accepted, xml.items_of(d)).alias("_items"))
    rows = checked.select("raw_id", *keep, *reasons,
                          F.posexplode_outer("_items").alias("_ip", "item"))
    return rows.filter(reduce(or_, (F.col(name).isNotNull() for name in reasons)) | F.col("_ip").isNotNull())


def verdict_of(checked: DataFrame, name: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The rows of ``checked_items`` for the parser ``name`` of ``items_checked_for``, whose result the caller caches."""
    reason, place = F.col(name), F.col("_ip")
    # A payload that only another parser accepts has a row for each item, and is rejected once.
    rows = checked.filter(F.when(reason.isNull(), place.isNotNull()).otherwise(F.coalesce(place, F.lit(0)) == 0))
    return rows.select("raw_id", *keep, reason.alias("reason"), F.when(reason.isNull(), place).alias("_ip"), "item")


def quarantine(checked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """raw_id and reason of the payloads rejected in ``checked_items``.

    Only rejected payloads lack an item position there; filtering on that
    generated column (not on ``reason``) keeps the filter above the parse.
    """
    return checked.filter(F.col("_ip").isNull()).select("raw_id", *keep, "reason")


def ratings_of(items: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rating rows from accepted item rows (raw_id, _ip, item)."""
    rated = items.filter(F.col("_ip").isNotNull()).filter(_is_rated(F.col("item")))
    comments = rated.select(
        "raw_id", *keep, (F.col("_ip") + 1).alias("item_pos"),
        xml.integer_or_null(F.col("item._id")).alias("item_id"),
        F.posexplode(xml.comments_of(F.col("item"))).alias("_cp", "c"))
    return comments.select(
        "raw_id", *keep, F.col("item_pos").cast("int").alias("item_pos"),
        (F.col("_cp") + 1).cast("int").alias("comment_pos"),
        xml.or_empty(F.col("c._username")).alias("username"),
        "item_id",
        xml.number_or_null(F.col("c._rating")).alias("rating"),
        xml.or_empty(F.col("c._value")).alias("comment"))


def items_of(items: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Catalogue rows from accepted item rows (raw_id, _ip, item), non-game types skipped."""
    kept = items.filter(F.col("_ip").isNotNull()).filter(_is_kept(F.col("item")))
    total = F.col("item.comments._totalitems")
    count = F.when(total.isNull() | (total == ""), F.lit(0)).otherwise(
        xml.integer_or_null(total).cast("int"))
    return kept.select(
        "raw_id", *keep,
        (F.col("_ip") + 1).cast("int").alias("item_pos"),
        xml.integer_or_null(F.col("item._id")).alias("item_id"),
        xml.or_empty(F.col("item._type")).alias("item_type"),
        xml.or_empty(F.col("item.name")[0]["_value"]).alias("name"),
        xml.or_empty(F.col("item.yearpublished._value")).alias("year_published"),
        xml.or_empty(F.col("item.image")).alias("image"),
        xml.or_empty(F.col("item.thumbnail")).alias("thumbnail"),
        count.alias("ratings_count"))


def extract_ratings(cleaned: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per comment of each boardgame item in the accepted payloads.

    Columns: raw_id, item_pos, comment_pos, username, item_id, rating, comment.
    """
    return ratings_of(_explode_items(_parsed(cleaned), rating_problem, keep), keep)


def extract_items(cleaned: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per kept item of each accepted payload (types `thing` and
    `videogamehardware` skipped; a missing type is `""` and kept)."""
    return items_of(_explode_items(_parsed(cleaned), item_problem, keep), keep)


def extract_item_ratings(cleaned_with_url: DataFrame) -> DataFrame:
    """Ratings of payloads whose item id the caller supplies as the first id of the URL.

    Every comment of every item counts, whatever the item type; the item's own
    id attribute is ignored.
    """
    parsed = _parsed(cleaned_with_url).withColumn(
        "_supplied", F.regexp_extract("url", FIRST_URL_ID, 1))
    items = _explode_items(parsed, any_rating_problem, ("_supplied",))
    comments = items.select(
        "raw_id", (F.col("_ip") + 1).cast("int").alias("item_pos"),
        F.col("_supplied").try_cast("bigint").alias("item_id"),
        F.posexplode(xml.comments_of(F.col("item"))).alias("_cp", "c"))
    return comments.select(
        "raw_id", "item_pos", (F.col("_cp") + 1).cast("int").alias("comment_pos"), "item_id",
        xml.or_empty(F.col("c._username")).alias("username"),
        xml.number_or_null(F.col("c._rating")).alias("rating"))


def rejected_payloads(log: DataFrame) -> DataFrame:
    """Successful log rows that the item or the rating parser rejects, with a reason.

    Columns: raw_id, reason, body (the original, uncleaned body).  Each
    payload is parsed once; a rejected one explodes into its single report
    row, an accepted one into none.
    """
    ok = spread(successful_payloads(log)).select(
        "raw_id", "body", xml.parse_payload(text.repair_payload(F.col("body"))).alias(_DOC))
    doc = F.col(_DOC)
    reason = (F.when(F.col("body").isNull() | (F.col("body") == ""), F.lit("empty body"))
              .otherwise(F.coalesce(item_problem(doc), rating_problem(doc))))
    reported = ok.select("raw_id", "body", F.when(reason.isNotNull(), F.array(reason)).alias("_r"))
    rows = reported.select("raw_id", F.explode_outer("_r").alias("reason"), "body")
    return rows.filter(F.col("reason").isNotNull())
