"""Reports over the response log and appending new fetch outcomes to it.

Every report is a grouped aggregate whose partial form is combined before
the shuffle, so a url or status holding a large share of the log costs one
partial row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ratingforge.functions import text, xml
from ratingforge.operators import payloads


def _is_success():
    return F.col("status") == F.lit(payloads.SUCCESS)


def fetch_status_summary(log: DataFrame) -> DataFrame:
    """Attempts, distinct urls and rows with a body per exact status text."""
    return log.groupBy("status").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.countDistinct("url").alias("urls"),
        F.count("body").alias("with_body"))


def retry_candidates(log: DataFrame) -> DataFrame:
    """Urls whose latest attempt (largest raw_id) did not succeed."""
    latest = F.max(F.struct("raw_id", "status"))
    return (log.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.when(_is_success(), 0).otherwise(1)).cast("long").alias("failures"),
        latest.alias("_latest"))
        .filter(F.col("_latest.status") != F.lit(payloads.SUCCESS))
        .select("url", "attempts", "failures",
                F.col("_latest.raw_id").alias("last_raw_id"),
                F.col("_latest.status").alias("last_status")))


def repeated_fetches(log: DataFrame) -> DataFrame:
    """Urls fetched successfully two or more times, and whether the bodies agree.

    Bodies agree if the least and greatest of two 64-bit hashes do, so none is
    sorted or leaves its partition.
    """
    ok = payloads.successful_payloads(log).select(
        "url", "raw_id", F.when(F.col("body").isNotNull(), F.xxhash64("body")).alias("_x"),
        F.when(F.col("body").isNotNull(), F.xxhash64(F.lit(1), "body")).alias("_y"))
    grouped = ok.groupBy("url").agg(
        F.count(F.lit(1)).alias("successes"),
        F.min("raw_id").alias("first_raw_id"),
        F.max("raw_id").alias("last_raw_id"),
        F.count("_x").alias("_with_body"),
        *[f(c).alias(f"{c}_{f.__name__}") for c in ("_x", "_y") for f in (F.min, F.max)])
    same = ((F.col("_with_body") == 0)
            | ((F.col("_with_body") == F.col("successes"))
               & (F.col("_x_min") == F.col("_x_max")) & (F.col("_y_min") == F.col("_y_max"))))
    return (grouped.filter(F.col("successes") >= 2)
            .select("url", "successes", "first_raw_id", "last_raw_id", same.alias("same_body")))


def latest_successful_payloads(log: DataFrame) -> DataFrame:
    """Per url the successful row with the largest raw_id, and the number of successes.

    The rows to keep are found without their bodies, which then pass one hash join and are never
    sorted.  A raw_id stands for one row of the log.
    """
    ok = payloads.successful_payloads(log)
    newest = ok.groupBy("url").agg(F.max("raw_id").alias("raw_id"), F.count(F.lit(1)).alias("successes"))
    return (ok.join(newest.hint("shuffle_hash"), ["url", "raw_id"])
            .select("raw_id", "url", "body", "fetched_at", "successes"))


def outcomes_as_log_rows(outcomes: DataFrame) -> DataFrame:
    """Fetch outcomes in log form: status is the code as text, else the error text;
    the body is kept only for code 200.  A redelivered raw_id is kept once."""
    once = outcomes.dropDuplicates(["raw_id"])
    return once.select(
        "raw_id", "url",
        F.coalesce(F.col("code").cast("string"), F.col("error")).alias("status"),
        F.when(F.col("code") == 200, F.col("body")).alias("body"),
        "fetched_at")


def new_log_rows(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Outcome rows whose raw_id the log does not hold yet."""
    return outcomes_as_log_rows(outcomes).join(log.select("raw_id"), "raw_id", "left_anti")


def successful_outcome_payloads(outcomes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Outcomes with code 200 and a body, one per raw_id, repaired for parsing."""
    once = (outcomes.filter((F.col("code") == 200) & F.col("body").isNotNull())
            .dropDuplicates(["raw_id"]))
    return once.select("raw_id", *keep, text.repair_payload(F.col("body")).alias("body"))


def fetched_pages(log: DataFrame) -> DataFrame:
    """Which items and page each successful response was asked for, and whether the rating rules accept it.

    Columns: raw_id, ids, page, accepted.
    """
    ok = payloads.spread(payloads.successful_payloads(log))
    doc = xml.parse_payload(text.repair_payload(F.col("body")))
    listed = F.split(F.regexp_extract("url", r"[?&]id=([0-9,]*)", 1), ",")
    return ok.select(
        "raw_id", F.transform(listed, lambda i: i.try_cast("bigint")).alias("ids"),
        F.regexp_extract("url", r"[?&]page=([0-9]+)", 1).try_cast("int").alias("page"),
        payloads.rating_problem(doc).isNull().alias("accepted"))


def page_elements(log: DataFrame) -> DataFrame:
    """One row for each boardgame element of the accepted payloads: raw_id, item_id, page, the total of
    comments that it claims, and the number of comments that it holds."""
    cleaned = payloads.clean_payloads(log)
    parsed = cleaned.select("raw_id", xml.parse_payload(F.col("body")).alias("_doc"))
    doc = F.col("_doc")
    accepted = parsed.select(
        "raw_id", F.when(payloads.rating_problem(doc).isNull(), xml.items_of(doc)).alias("_items"))
    items = (accepted.select("raw_id", F.explode_outer("_items").alias("item"))
             .filter(F.col("item._type") == F.lit(payloads.RATED_TYPE)))
    total = F.col("item.comments._totalitems")
    return items.select(
        "raw_id",
        xml.integer_or_null(F.col("item._id")).alias("item_id"),
        F.col("item.comments._page").alias("page"),
        F.when(total.isNull() | (total == ""), F.lit(0))
        .otherwise(xml.integer_or_null(total)).cast("int").alias("total"),
        F.size(xml.comments_of(F.col("item"))).cast("long").alias("comments"))


def crawl_completeness(log: DataFrame) -> DataFrame:
    """Per boardgame: the largest comment total that any fetch claimed against the comments held on
    the latest fetch of each page."""
    per_payload = page_elements(log).groupBy("item_id", "page", "raw_id").agg(
        F.sum("comments").alias("comments"), F.max("total").alias("total"))
    kept = per_payload.groupBy("item_id", "page").agg(
        F.max(F.struct("raw_id", "comments")).alias("_k"), F.max("total").alias("total"))
    per_item = kept.groupBy("item_id").agg(
        F.max("total").alias("total_items"),
        F.count("page").cast("int").alias("pages_seen"),
        F.sum("_k.comments").cast("long").alias("comments_seen"))
    return per_item.select(
        "item_id", F.coalesce("total_items", F.lit(0)).cast("int").alias("total_items"),
        "pages_seen", "comments_seen",
        (F.floor(F.coalesce("total_items", F.lit(0)) / 100) + 1).cast("int").alias("pages_expected"))
