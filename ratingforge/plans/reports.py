"""Report jobs over the response log, the catalogue and the rating table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingforge.operators import catalogue, crawl_log, stats
from ratingforge.sources.tables import read_table


def fetch_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How often the remote service failed, and how: attempts per exact status text."""
    return crawl_log.fetch_status_summary(read_table(spark, folder, "response_log"))


def retry_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Urls whose latest logged attempt did not succeed."""
    return crawl_log.retry_candidates(read_table(spark, folder, "response_log"))


def repeated_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Requests fetched successfully more than once."""
    return crawl_log.repeated_fetches(read_table(spark, folder, "response_log"))


def latest_successful_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """One payload per url: its most recent success."""
    return crawl_log.latest_successful_payloads(read_table(spark, folder, "response_log"))


def crawl_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Claimed comment totals against comments collected, per boardgame."""
    return crawl_log.crawl_completeness(read_table(spark, folder, "response_log"))


def current_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The item table reduced to one row per item."""
    return catalogue.current_catalogue(read_table(spark, folder, "catalogue"))


def catalogue_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Items per type and how many qualify for paged crawling."""
    return catalogue.type_counts(catalogue.current_catalogue(read_table(spark, folder, "catalogue")))


def item_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per game: ratings, distinct raters and rating range."""
    return stats.item_rating_stats(read_table(spark, folder, "item_ratings"))


def user_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: ratings, distinct games and mean rating."""
    return stats.user_rating_stats(read_table(spark, folder, "item_ratings"))


def repeated_rating_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Users who rated the same game more than once."""
    return stats.repeated_rating_pairs(read_table(spark, folder, "item_ratings"))


def count_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users and games of the rating table."""
    return stats.count_distinct_users(read_table(spark, folder, "item_ratings"))


def approx_distinct_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Per game, a sketch estimate of distinct raters."""
    return stats.approx_distinct_raters(read_table(spark, folder, "item_ratings"))


def most_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 users with the most ratings."""
    return stats.most_active_users(read_table(spark, folder, "item_ratings"))


def most_rated_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most rated games with catalogue names."""
    current = catalogue.current_catalogue(read_table(spark, folder, "catalogue"))
    return stats.most_rated_items(read_table(spark, folder, "item_ratings"), current)


# ---- the same reports in plain SQL (DuckDB dialect), over tables registered by name ----

CURRENT_CATALOGUE_SQL = """
SELECT item_id, item_type, name, year_published, image, thumbnail, ratings_count
FROM (SELECT *, row_number() OVER (
        PARTITION BY item_id
        ORDER BY ratings_count DESC, name DESC NULLS LAST, year_published DESC NULLS LAST,
                 image DESC NULLS LAST, thumbnail DESC NULLS LAST, item_type DESC NULLS LAST) AS rn
      FROM catalogue)
WHERE rn = 1
"""

FETCH_STATUS_SUMMARY_SQL = """
SELECT status, count(*) AS attempts, count(DISTINCT url) AS urls, count(body) AS with_body
FROM response_log GROUP BY status
"""

RETRY_CANDIDATES_SQL = """
WITH a AS (
  SELECT url, raw_id, status,
         count(*) OVER (PARTITION BY url) AS attempts,
         count(*) FILTER (WHERE status <> '200') OVER (PARTITION BY url) AS failures,
         row_number() OVER (PARTITION BY url ORDER BY raw_id DESC) AS rn
  FROM response_log)
SELECT url, attempts, failures, raw_id AS last_raw_id, status AS last_status
FROM a WHERE rn = 1 AND status <> '200'
"""

REPEATED_FETCHES_SQL = """
SELECT url, count(*) AS successes, min(raw_id) AS first_raw_id, max(raw_id) AS last_raw_id,
       (count(body) = 0 OR (count(body) = count(*) AND count(DISTINCT body) = 1)) AS same_body
FROM response_log WHERE status = '200'
GROUP BY url HAVING count(*) >= 2
"""

LATEST_SUCCESSFUL_PAYLOADS_SQL = """
WITH s AS (
  SELECT raw_id, url, body, fetched_at, count(*) OVER (PARTITION BY url) AS successes,
         row_number() OVER (PARTITION BY url ORDER BY raw_id DESC) AS rn
  FROM response_log WHERE status = '200')
SELECT raw_id, url, body, fetched_at, successes FROM s WHERE rn = 1
"""

CATALOGUE_TYPE_COUNTS_SQL = f"""
WITH cur AS ({CURRENT_CATALOGUE_SQL})
SELECT item_type, count(*) AS items, count(*) FILTER (WHERE ratings_count > 100) AS paged,
       sum(ratings_count) AS total_ratings
FROM cur GROUP BY item_type
"""

ITEM_RATING_STATS_SQL = """
SELECT item_id, count(*) AS ratings, count(DISTINCT user_id) AS raters, avg(rating) AS mean_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM item_ratings GROUP BY item_id
"""

USER_RATING_STATS_SQL = """
SELECT user_id, min(username) AS username, count(*) AS ratings, count(DISTINCT item_id) AS items,
       avg(rating) AS mean_rating
FROM item_ratings GROUP BY user_id
"""

REPEATED_RATING_PAIRS_SQL = """
WITH g AS (
  SELECT user_id, item_id, rating_id, rating,
         count(*) OVER (PARTITION BY user_id, item_id) AS copies,
         min(rating_id) OVER (PARTITION BY user_id, item_id) AS first_rating_id,
         row_number() OVER (PARTITION BY user_id, item_id ORDER BY rating_id DESC) AS rn
  FROM item_ratings),
d AS (SELECT user_id, item_id, count(DISTINCT rating) AS distinct_ratings
      FROM item_ratings GROUP BY user_id, item_id)
SELECT g.user_id, g.item_id, copies, first_rating_id, rating_id AS last_rating_id,
       rating AS last_rating, distinct_ratings
FROM g JOIN d ON g.user_id = d.user_id AND g.item_id = d.item_id
WHERE rn = 1 AND copies >= 2
"""

COUNT_DISTINCT_USERS_SQL = """
SELECT count(*) AS ratings, count(DISTINCT username) AS usernames, count(DISTINCT user_id) AS user_ids,
       count(DISTINCT item_id) AS items, max(user_id) AS max_user_id
FROM item_ratings
"""

MOST_ACTIVE_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ratings DESC, user_id) AS INTEGER) AS rank,
       user_id, username, ratings
FROM (SELECT user_id, min(username) AS username, count(*) AS ratings
      FROM item_ratings GROUP BY user_id)
ORDER BY ratings DESC, user_id LIMIT 100
"""

MOST_RATED_ITEMS_SQL = f"""
WITH cur AS ({CURRENT_CATALOGUE_SQL}),
top AS (SELECT item_id, count(*) AS ratings FROM item_ratings GROUP BY item_id
        ORDER BY ratings DESC, item_id LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY top.ratings DESC, top.item_id) AS INTEGER) AS rank,
       top.item_id, top.ratings, cur.name, cur.ratings_count AS catalogue_count
FROM top LEFT JOIN cur ON top.item_id = cur.item_id
"""

STREAM_ITEM_RATING_COUNTS_SQL = """
SELECT item_id, count(*) AS ratings, avg(rating) AS mean_rating FROM item_ratings GROUP BY item_id
"""

STREAM_FETCH_STATUS_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour, status, count(*) AS attempts
FROM response_log GROUP BY 1, 2
"""
