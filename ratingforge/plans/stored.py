"""Jobs over the stored factor model: scoring, errors, comparisons and top-k lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratingforge.operators import catalogue, evaluation, fold_in, scoring, similar, topk, users
from ratingforge.plans.reports import CURRENT_CATALOGUE_SQL
from ratingforge.session import work_folder
from ratingforge.sources import factors
from ratingforge.sources.tables import read_table

# Popularity floor of named recommendations: more than this many ratings.
NAMED_MIN_RATINGS = 10
TOP_K_REQUESTED = 100
TOP_K_EVERYONE = 10


def _tables(spark, folder, *names):
    return [read_table(spark, folder, n) for n in names]


def lookup_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Request names resolved to stored user ids; unknown names give no row."""
    requests, ratings = _tables(spark, folder, "score_requests", "item_ratings")
    return users.lookup_user_ids(requests, ratings)


def score_requests_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions for the requested pairs the stored model can score."""
    return scoring.score_requests(*_tables(spark, folder, "score_requests", "item_ratings",
                                           "user_factors", "item_factors"))


def score_rated_pairs_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored rating next to the stored model's prediction."""
    return scoring.score_rated_pairs(*_tables(spark, folder, "item_ratings", "user_factors",
                                              "item_factors"))


def join_actual_predicted(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ratings joined to request predictions on (user, item)."""
    ratings = read_table(spark, folder, "item_ratings")
    return scoring.join_predictions(ratings, score_requests_stored(spark, folder))


def mse_stored_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared error of the stored model over the ratings it can score."""
    return evaluation.mean_squared_error(score_rated_pairs_stored(spark, folder))


def negative_sse_stored_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Minus the summed squared error of the stored model."""
    return evaluation.negative_sse(score_rated_pairs_stored(spark, folder))


def compare_factor_models(spark: SparkSession, folder: str) -> DataFrame:
    """The stored model against one with reversed item vectors, on the same requests."""
    return scoring.compare_models(*_tables(spark, folder, "score_requests", "item_ratings",
                                           "user_factors", "item_factors"))


def cold_start_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Which scoring requests the stored model cannot answer, and why."""
    return scoring.cold_start_reasons(*_tables(spark, folder, "score_requests", "item_ratings",
                                               "user_factors", "item_factors"))


def requested_users_with_vectors(requests: DataFrame, ratings: DataFrame,
                                 user_factors: DataFrame) -> DataFrame:
    """Distinct resolved user ids of the requests that have a stored vector."""
    asked = users.lookup_user_ids(requests, ratings).select("user_id").distinct()
    return user_factors.join(asked, "user_id", "left_semi")


def top_k_stored_factors(spark: SparkSession, folder: str, k: int = TOP_K_REQUESTED) -> DataFrame:
    """The k best items for each requested user under the stored model."""
    requests, ratings, uf, itf = _tables(spark, folder, "score_requests", "item_ratings",
                                         "user_factors", "item_factors")
    return topk.recommend_top_k(requested_users_with_vectors(requests, ratings, uf), itf, k)


def fold_in_users(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors for rated users without one, stored beside those of the model, which stay as they are.

    A run replaces the folded-in vectors of the run before, as ratings may have come since.
    """
    ratings, known, items = (read_table(spark, folder, name) for name in ("item_ratings", "user_factors", "item_factors"))
    path = f"{work_folder(spark, 'fold_in_users', folder)}/folded_users"
    fold_in.fold_in_users(ratings, known, items).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def similar_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar games of every game in the stored model."""
    return similar.similar_items(read_table(spark, folder, "item_factors"))


def name_recommendations(recs: DataFrame, current: DataFrame,
                         min_ratings: int = NAMED_MIN_RATINGS) -> DataFrame:
    """Joins top-k rows to catalogue names, keeping items with more than ``min_ratings``.

    The filter runs after the top k were chosen: dropped rows are not replaced.
    """
    popular = current.filter(F.col("ratings_count") > min_ratings).select(
        "item_id", "name", "ratings_count")
    return recs.join(popular, "item_id", "inner").select(
        "user_id", "rank", "item_id", "score", "name", "ratings_count")


def named_top_k_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Each requested user's top 100, then only catalogue games with more than 10 ratings."""
    current = catalogue.current_catalogue(read_table(spark, folder, "catalogue"))
    return name_recommendations(top_k_stored_factors(spark, folder), current)


def top_k_all_users_stored(spark: SparkSession, folder: str, k: int = TOP_K_EVERYONE) -> DataFrame:
    """The k best items for every user with a stored vector."""
    uf, itf = _tables(spark, folder, "user_factors", "item_factors")
    return topk.recommend_top_k(uf, itf, k)


def factor_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Stores both factor tables as datasets, loads them back, and lists every vector."""
    uf, itf = _tables(spark, folder, "user_factors", "item_factors")
    path = work_folder(spark, "factor_round_trip", folder)
    factors.save_factors(uf.withColumnRenamed("user_id", "id"),
                         itf.withColumnRenamed("item_id", "id"), path)
    users_back, items_back = factors.load_factors(spark, path)
    return (users_back.select(F.lit("user").alias("kind"), "id", "rank", "features")
            .unionByName(items_back.select(F.lit("item").alias("kind"), "id", "rank", "features")))


# ---- the same jobs in plain SQL (DuckDB dialect), over tables registered by name ----

_NAMES_SQL = "SELECT username, min(user_id) AS user_id FROM item_ratings GROUP BY username"


def _dot_sql(u: str, v: str) -> str:
    return f"CAST(list_dot_product(CAST({u} AS DOUBLE[]), CAST({v} AS DOUBLE[])) AS FLOAT)"


LOOKUP_USER_IDS_SQL = f"""
SELECT r.username, n.user_id, r.requests
FROM (SELECT username, count(*) AS requests FROM score_requests
      WHERE username IS NOT NULL GROUP BY username) r
JOIN ({_NAMES_SQL}) n ON r.username = n.username
"""

SCORE_REQUESTS_STORED_SQL = f"""
SELECT r.request_id, n.user_id, r.item_id, {_dot_sql('u.features', 'v.features')} AS prediction
FROM score_requests r
JOIN ({_NAMES_SQL}) n ON r.username = n.username
JOIN user_factors u ON u.user_id = n.user_id
JOIN item_factors v ON v.item_id = r.item_id
"""

SCORE_RATED_PAIRS_STORED_SQL = f"""
SELECT r.rating_id, CAST(r.user_id AS INTEGER) AS "user", CAST(r.item_id AS INTEGER) AS item,
       CAST(r.rating AS FLOAT) AS rating, {_dot_sql('u.features', 'v.features')} AS prediction
FROM item_ratings r
JOIN user_factors u ON u.user_id = r.user_id
JOIN item_factors v ON v.item_id = r.item_id
"""

JOIN_ACTUAL_PREDICTED_SQL = f"""
SELECT r.rating_id, p.request_id, r.user_id, r.item_id, r.rating, p.prediction
FROM item_ratings r JOIN ({SCORE_REQUESTS_STORED_SQL}) p
  ON r.user_id = p.user_id AND r.item_id = p.item_id
"""

MSE_STORED_FACTORS_SQL = f"""
SELECT count(*) AS pairs,
       avg((CAST(rating AS DOUBLE) - CAST(prediction AS DOUBLE)) ^ 2) AS mse
FROM ({SCORE_RATED_PAIRS_STORED_SQL})
"""

NEGATIVE_SSE_STORED_FACTORS_SQL = f"""
SELECT count(*) AS pairs,
       coalesce(-sum((CAST(rating AS DOUBLE) - CAST(prediction AS DOUBLE)) ^ 2), 0.0) AS negative_sse
FROM ({SCORE_RATED_PAIRS_STORED_SQL})
"""

COMPARE_FACTOR_MODELS_SQL = f"""
SELECT r.request_id, n.user_id, r.item_id,
       {_dot_sql('u.features', 'v.features')} AS prediction_a,
       {_dot_sql('u.features', 'list_reverse(v.features)')} AS prediction_b
FROM score_requests r
JOIN ({_NAMES_SQL}) n ON r.username = n.username
JOIN user_factors u ON u.user_id = n.user_id
JOIN item_factors v ON v.item_id = r.item_id
"""

COLD_START_REQUESTS_SQL = f"""
SELECT request_id, reason FROM (
  SELECT r.request_id,
         CASE WHEN r.username IS NULL OR r.item_id IS NULL THEN 'null_input'
              WHEN n.user_id IS NULL THEN 'unknown_user'
              WHEN u.user_id IS NULL THEN 'no_user_vector'
              WHEN v.item_id IS NULL THEN 'no_item_vector' END AS reason
  FROM score_requests r
  LEFT JOIN ({_NAMES_SQL}) n ON r.username = n.username
  LEFT JOIN user_factors u ON u.user_id = n.user_id
  LEFT JOIN item_factors v ON v.item_id = r.item_id)
WHERE reason IS NOT NULL
"""


def _top_k_sql(users_sql: str, k: int) -> str:
    return f"""
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM (
  SELECT u.user_id, v.item_id, {_dot_sql('u.features', 'v.features')} AS score,
         row_number() OVER (PARTITION BY u.user_id
                            ORDER BY {_dot_sql('u.features', 'v.features')} DESC, v.item_id) AS rank
  FROM ({users_sql}) u, item_factors v)
WHERE rank <= {k}
"""


_REQUESTED_USERS_SQL = f"""
SELECT * FROM user_factors WHERE user_id IN (
  SELECT n.user_id FROM score_requests r JOIN ({_NAMES_SQL}) n ON r.username = n.username)
"""

TOP_K_STORED_FACTORS_SQL = _top_k_sql(_REQUESTED_USERS_SQL, TOP_K_REQUESTED)

TOP_K_ALL_USERS_STORED_SQL = _top_k_sql("SELECT * FROM user_factors", TOP_K_EVERYONE)

NAMED_TOP_K_STORED_SQL = f"""
WITH cur AS ({CURRENT_CATALOGUE_SQL})
SELECT t.user_id, t.rank, t.item_id, t.score, cur.name, cur.ratings_count
FROM ({TOP_K_STORED_FACTORS_SQL}) t JOIN cur ON t.item_id = cur.item_id
WHERE cur.ratings_count > {NAMED_MIN_RATINGS}
"""

FACTOR_ROUND_TRIP_SQL = """
SELECT 'user' AS kind, user_id AS id, CAST(len(features) AS INTEGER) AS rank, features FROM user_factors
UNION ALL
SELECT 'item' AS kind, item_id AS id, CAST(len(features) AS INTEGER) AS rank, features FROM item_factors
"""
