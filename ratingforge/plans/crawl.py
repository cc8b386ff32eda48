"""Crawl planning jobs: which requests to send, and which are still missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingforge.operators import catalogue, crawl_plan
from ratingforge.plans.parse import write_table
from ratingforge.plans.reports import CURRENT_CATALOGUE_SQL
from ratingforge.session import work_folder
from ratingforge.sources.tables import read_table


def _current(spark, folder):
    return catalogue.current_catalogue(read_table(spark, folder, "catalogue"))


def item_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each further comment page a popular boardgame needs."""
    return crawl_plan.expand_pages(crawl_plan.select_paged_items(_current(spark, folder)))


def rating_request_plan(spark: SparkSession, folder: str, base: str) -> DataFrame:
    """The rating crawl plan with URLs under ``base``, written to the work folder."""
    plan = crawl_plan.rating_page_requests(_current(spark, folder), base)
    return write_table(plan, f"{work_folder(spark, 'rating_page_requests', folder, base)}/requests")


def rating_page_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The rating crawl plan, with the URL prefix the crawl log uses."""
    base = crawl_plan.request_base(read_table(spark, folder, "response_log"))
    return rating_request_plan(spark, folder, base)


def resume_rating_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Planned rating requests the log does not hold as successful responses."""
    log = read_table(spark, folder, "response_log")
    plan = crawl_plan.rating_page_requests(_current(spark, folder), crawl_plan.request_base(log))
    remaining = crawl_plan.remaining_requests(plan, log)
    return write_table(remaining, f"{work_folder(spark, 'resume_rating_crawl', folder)}/requests")


def item_sweep_requests(spark: SparkSession, folder: str, start: int = crawl_plan.SWEEP_START,
                        batches: int = crawl_plan.SWEEP_BATCHES,
                        size: int = crawl_plan.SWEEP_SIZE) -> DataFrame:
    """The first crawl's id-sweep plan, with the URL prefix the crawl log uses."""
    base = crawl_plan.request_base(read_table(spark, folder, "response_log"))
    plan = crawl_plan.plan_id_batches(spark, base, start, batches, size)
    return write_table(plan, f"{work_folder(spark, 'item_sweep_requests', folder)}/requests")


def resume_item_sweep(spark: SparkSession, folder: str, start: int = crawl_plan.SWEEP_START,
                      batches: int = crawl_plan.SWEEP_BATCHES,
                      size: int = crawl_plan.SWEEP_SIZE) -> DataFrame:
    """Id-sweep requests the log does not hold as successful responses."""
    log = read_table(spark, folder, "response_log")
    plan = crawl_plan.plan_id_batches(spark, crawl_plan.request_base(log), start, batches, size)
    remaining = crawl_plan.remaining_requests(plan, log)
    return write_table(remaining, f"{work_folder(spark, 'resume_item_sweep', folder)}/requests")


# ---- the same plans in plain SQL (DuckDB dialect), over tables registered by name ----

ITEM_PAGES_SQL = f"""
WITH cur AS ({CURRENT_CATALOGUE_SQL}),
sel AS (SELECT item_id, ratings_count FROM cur
        WHERE item_type = 'boardgame' AND ratings_count > 100)
SELECT item_id, CAST(unnest(range(2, ratings_count // 100 + 2)) AS INTEGER) AS page, ratings_count
FROM sel
"""

_RATING_PLAN_SQL = f"""
WITH pages AS ({ITEM_PAGES_SQL}),
b AS (SELECT page, item_id, (row_number() OVER (PARTITION BY page ORDER BY item_id) - 1) // 100 AS batch
      FROM pages),
g AS (SELECT page, batch, list(item_id ORDER BY item_id) AS ids FROM b GROUP BY page, batch),
base AS (SELECT min(split_part(url, 'id=', 1)) AS base FROM response_log)
SELECT row_number() OVER (ORDER BY page DESC, batch) - 1 AS seq, page, batch, ids,
       false AS include_stats,
       base || 'id=' || array_to_string(ids, ',') || '&ratingcomments=1&stats=0&pagesize=100&page='
         || CAST(page AS VARCHAR) AS url
FROM g, base
"""

RATING_PAGE_REQUESTS_SQL = _RATING_PLAN_SQL

RESUME_RATING_CRAWL_SQL = f"""
SELECT * FROM ({_RATING_PLAN_SQL})
WHERE url NOT IN (SELECT url FROM response_log WHERE status = '200')
"""

RESUME_ITEM_SWEEP_SQL = """
WITH base AS (SELECT min(split_part(url, 'id=', 1)) AS base FROM response_log),
plan AS (SELECT b AS seq, 1 AS page, b AS batch, range(1 + b * 100, 1 + b * 100 + 100) AS ids,
                true AS include_stats
         FROM range(0, 1730) t(b)),
urls AS (SELECT plan.*, base || 'id=' || array_to_string(ids, ',')
                || '&ratingcomments=1&stats=1&pagesize=100&page=1' AS url FROM plan, base)
SELECT seq, page, batch, ids, include_stats, url FROM urls
WHERE url NOT IN (SELECT url FROM response_log WHERE status = '200')
"""
