"""Request plans: the id sweep and the paged rating crawl, as tables of URLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ratingforge.operators.catalogue import PAGED_MIN_COUNT
from ratingforge.operators.numbering import number_in_order

PAGE_SIZE = 100
BATCH_SIZE = 100
PAGED_TYPE = "boardgame"
# Defaults of the first crawl: ids 1 .. 173,000 in 1,730 requests of 100.
SWEEP_START = 1
SWEEP_BATCHES = 1730
SWEEP_SIZE = 100


def request_url(base: str, ids: Column, page: Column, include_stats: Column) -> Column:
    """``base`` + id=<comma list>&ratingcomments=1&stats=<1|0>&pagesize=100&page=<n>."""
    return F.concat(
        F.lit(base), F.lit("id="), F.array_join(ids.cast("array<string>"), ","),
        F.lit("&ratingcomments=1&stats="), F.when(include_stats, "1").otherwise("0"),
        F.lit(f"&pagesize={PAGE_SIZE}&page="), page.cast("string"))


def plan_id_batches(spark: SparkSession, base: str, start: int = SWEEP_START,
                   batches: int = SWEEP_BATCHES, size: int = SWEEP_SIZE) -> DataFrame:
    """Consecutive id batches for page 1 with statistics on; seq equals batch."""
    lo = F.lit(start).cast("long") + F.col("id") * size
    plan = spark.range(batches).select(
        F.col("id").alias("seq"), F.lit(1).alias("page"), F.col("id").alias("batch"),
        F.sequence(lo, lo + (size - 1)).alias("ids"), F.lit(True).alias("include_stats"))
    return plan.withColumn("url", request_url(base, F.col("ids"), F.col("page"),
                                              F.col("include_stats")))


def select_paged_items(current: DataFrame, item_type: str = PAGED_TYPE,
                       min_count: int = PAGED_MIN_COUNT) -> DataFrame:
    """Items of exactly ``item_type`` with more than ``min_count`` ratings."""
    return current.filter((F.col("item_type") == F.lit(item_type))
                          & (F.col("ratings_count") > min_count))


def expand_pages(items: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """One row per item and further page 2 .. count div page_size + 1 (none if that is below 2)."""
    last = (F.floor(F.col("ratings_count") / page_size) + 1).cast("int")
    pages = F.when(last >= 2, F.sequence(F.lit(2), last)).otherwise(F.array().cast("array<int>"))
    return items.select("item_id", F.explode(pages).alias("page"), "ratings_count")


def batch_by_page(pages: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Per page, ids ascending cut into batches of ``size`` numbered from 0.

    Page 2 holds every selected item, so positions within a page come from
    one global numbering in (page, item_id) order minus each page's first
    position, never from a window over one page.
    """
    numbered = number_in_order(pages.select("page", "item_id"), ["page", "item_id"], "_n", 0)
    firsts = numbered.groupBy("page").agg(F.min("_n").alias("_first"))
    located = numbered.join(firsts, "page")
    batched = located.withColumn(
        "batch", F.floor((F.col("_n") - F.col("_first")) / size).cast("long"))
    return batched.groupBy("page", "batch").agg(F.array_sort(F.collect_list("item_id")).alias("ids"))


def order_requests(batches: DataFrame) -> DataFrame:
    """Numbers batches seq from 0 in fetch order: highest page first, then batch."""
    return number_in_order(batches, [F.col("page").desc(), F.col("batch").asc()], "seq", 0)


def build_request_urls(requests: DataFrame, base: str, include_stats: bool = False) -> DataFrame:
    """Renders each batch as a request URL under ``base``."""
    stats = F.lit(include_stats)
    return requests.select(
        "seq", F.col("page").cast("int").alias("page"), "batch", "ids",
        stats.alias("include_stats"),
        request_url(base, F.col("ids"), F.col("page"), stats).alias("url"))


def rating_page_requests(current: DataFrame, base: str) -> DataFrame:
    """The rating crawl plan from a one-row-per-item catalogue."""
    batches = batch_by_page(expand_pages(select_paged_items(current)))
    return build_request_urls(order_requests(batches), base)


def request_base(log: DataFrame) -> str:
    """The text before ``id=`` in the log's request URLs (the smallest if several).

    Without one, no request could be formed, which is an error.
    """
    base = log.where(F.contains("url", F.lit("id="))).agg(F.min(F.substring_index("url", "id=", 1))).first()[0]
    if not base:
        raise ValueError("the response log holds no request URL with an id list")
    return base


def remaining_requests(plan: DataFrame, log: DataFrame) -> DataFrame:
    """Planned requests whose url no successful log row holds (exact text)."""
    done = log.filter(F.col("status") == F.lit("200")).select("url").distinct()
    return plan.join(done, "url", "left_anti").select(*plan.columns)
