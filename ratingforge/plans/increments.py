"""Jobs for a new batch of fetch outcomes: log append, dictionary, ratings, catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratingforge.operators import catalogue, crawl_log, crawl_plan, payloads, users
from ratingforge.operators.numbering import number_in_groups
from ratingforge.plans.parse import RATING_COLUMNS, write_table
from ratingforge.session import work_folder
from ratingforge.sources.rounds import ROUND, Rounds, round_key, round_keys
from ratingforge.sources.tables import read_table

NAMES = "username string, user_id long"
ADDED = "rating_id long, username string, user_id long, item_id long, rating double, comment string, source_raw_id long"
FETCHED = "raw_id long, ids array<long>, page int, accepted boolean"
PLAN = "seq long, page int, batch long, ids array<long>, include_stats boolean, url string"
ITEMS = ("fetched_at timestamp, raw_id long, item_pos int, item_id long, item_type string, name string, year_published string, "
         "image string, thumbnail string, ratings_count int")
LOG = "raw_id long, url string, status string, body string, fetched_at timestamp"


def append_fetch_log(spark: SparkSession, outcomes: DataFrame, log_path: str) -> DataFrame:
    """Appends outcomes to the Parquet log at ``log_path`` in place and returns the log.

    Only raw_ids the log does not hold are appended, so a rerun after a stop
    adds nothing twice; existing rows are never rewritten.
    """
    log = spark.read.parquet(log_path)
    fresh = crawl_log.new_log_rows(log, outcomes)
    # Materialise before appending: the anti-join reads the folder being appended to.
    fresh = fresh.checkpoint(eager=True)
    fresh.write.mode("append").parquet(log_path)
    return spark.read.parquet(log_path)


def outcome_rating_rows(outcomes: DataFrame) -> DataFrame:
    """Rating rows of the successful outcomes, one parse per redelivered raw_id."""
    return payloads.extract_ratings(crawl_log.successful_outcome_payloads(outcomes))


def extend_user_dictionary_into(ratings: DataFrame, outcomes: DataFrame, target: str) -> DataFrame:
    """Adds the names first seen in ``outcomes`` to the dictionary kept in ``target``.

    Ids continue after the largest stored id; known names (exact text) keep
    theirs and get no row.  Known are the names of ``ratings`` and of all
    rounds before.  A rerun of a round returns its names as they are.
    """
    rounds, key = Rounds(ratings.sparkSession, target), round_key(outcomes)
    if not rounds.holds(key):
        known = ratings.select("username", "user_id").unionByName(rounds.read("dictionary", NAMES).select("username", "user_id"))
        added = users.extend_dictionary(outcome_rating_rows(outcomes), known)
        rounds.write("dictionary", key, added.select("username", "user_id"))
        last = rounds.read("dictionary", NAMES, key).agg(F.max("user_id")).first()[0]
        rounds.commit(key, 0, last or 0)
    return rounds.read("dictionary", NAMES, key).select("username", "user_id")


def extend_user_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Ids for users first seen in the new fetch outcomes, after the largest stored id."""
    return extend_user_dictionary_into(read_table(spark, folder, "item_ratings"),
                                       read_table(spark, folder, "fetch_outcomes"),
                                       work_folder(spark, "extend_user_dictionary", folder))


def add_ratings(rounds: Rounds, ratings: DataFrame | None, log_rows: DataFrame) -> tuple[int, int]:
    """Writes what one or more rounds add to the rating table, the dictionary and the quarantine, and returns the
    largest row key and user id after them.  The caller commits the rounds.

    ``log_rows`` are their responses in log form, with the round of each; those that an earlier round loaded
    are skipped.  ``ratings`` are the ratings stored before the first round, if any.  rating_id continues after
    the largest id, round by round; known names keep their smallest id, and new ones continue the numbering by
    first appearance.
    """
    earlier, stored = rounds.read("ratings", ADDED), rounds.read("dictionary", NAMES).select("username", "user_id")
    last_rating, last_user = rounds.commits().agg(F.max("last_rating_id"), F.max("last_user_id")).first()
    if ratings is not None:
        stored = ratings.select("username", "user_id").unionByName(stored)
        if last_rating is None:
            last_rating, last_user = ratings.agg(F.max("rating_id"), F.max("user_id")).first()
    last_rating, last_user = last_rating or 0, last_user or 0

    # Spread over the cores by raw_id, which the steps up to the parse keep.
    pending = payloads.spread(log_rows).join(earlier.select(F.col("source_raw_id").alias("raw_id")).distinct(), "raw_id", "left_anti")
    # One parse of the pending responses serves the rows and the quarantine.
    checked = payloads.checked_items(pending, payloads.rating_problem, (ROUND,), scanned=False)
    rows = payloads.ratings_of(checked, (ROUND,))
    batch = users.first_appearances(rows, order=(ROUND, *users.ORDER))
    known = users.known_names(stored, batch)
    cached = [checked, batch, known]
    try:
        for part in cached:
            part.persist()
        numbered, total = number_in_groups(rows, (ROUND, *users.ORDER[:2]), users.ORDER[2], "rating_id", last_rating + 1)
        # The rounds' names are looked up once among the stored ones; the rest are new.
        fresh = users.number_first_appearances(batch.join(known, "username", "left_anti"), last_user + 1, (ROUND,))
        names = known.unionByName(fresh.select("username", "user_id")).join(batch.select("username", "rows"), "username")
        joined = users.attach_user_ids(numbered, names, total)
        rounds.write("dictionary", None, fresh.select("username", "user_id", ROUND))
        rounds.write("rejected", None, payloads.quarantine(checked, (ROUND,)))
        rounds.write("ratings", None, joined.select(*RATING_COLUMNS, F.col("raw_id").alias("source_raw_id"), ROUND))
        return last_rating + total, last_user + fresh.count()
    finally:
        # Also when the rounds are stopped: a later run must not meet what was cached from files it replaces.
        for part in cached:
            part.unpersist()


def append_outcome_ratings_into(ratings: DataFrame, outcomes: DataFrame, target: str) -> DataFrame:
    """Loads the ratings of a round of fetch outcomes after the stored ones and returns the new rows.

    ``target`` keeps the added rows, the added dictionary names and the
    quarantine by round.  A round is known by its raw_ids: a rerun returns
    its rows as they are, and outcomes that an earlier round loaded are
    skipped, so that none is loaded twice.
    """
    rounds, key = Rounds(ratings.sparkSession, target), round_key(outcomes)
    if not rounds.holds(key):
        rounds.commit(key, *add_ratings(rounds, ratings, crawl_log.outcomes_as_log_rows(outcomes).withColumn(ROUND, F.lit(key))))
    return rounds.read("ratings", ADDED, key).select(*RATING_COLUMNS)


def append_outcome_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The ratings of the new fetch outcomes, continuing the stored row keys and user ids."""
    return append_outcome_ratings_into(read_table(spark, folder, "item_ratings"),
                                       read_table(spark, folder, "fetch_outcomes"),
                                       work_folder(spark, "append_outcome_ratings", folder))


def upsert_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Merges the items of the new fetch outcomes into the item table, newest fetch winning."""
    current = catalogue.current_catalogue(read_table(spark, folder, "catalogue"))
    cleaned = crawl_log.successful_outcome_payloads(read_table(spark, folder, "fetch_outcomes"),
                                                    keep=("fetched_at",))
    merged = catalogue.upsert(current, payloads.extract_items(cleaned, keep=("fetched_at",)))
    return write_table(merged, f"{work_folder(spark, 'upsert_catalogue', folder)}/catalogue")


def load_ratings_by_day_into(log: DataFrame, target: str) -> DataFrame:
    """Loads the log day by day (UTC) into the tables kept in ``target`` and returns the rating table.

    Each day is a round with the dictionary that the days before it left.  A day that is loaded changes
    nothing, whatever day comes next; responses that reach the log late are a new round of their day.
    Days that wait together are read, parsed and numbered in one pass, in their order, which gives each
    the rows and ids that it would get alone.
    """
    rounds = Rounds(log.sparkSession, target)
    dated = log.withColumn("day", F.to_date("fetched_at"))
    found = round_keys(dated, "day").select("day", F.concat_ws(".", "day", "key").alias(ROUND))
    waiting = found.join(rounds.commits(), ROUND, "left_anti").select("day", ROUND).orderBy("day").collect()  # one row for each new day
    for days in _passes(dated, waiting):
        named = log.sparkSession.createDataFrame(days, f"day date, {ROUND} string")
        last = rounds.commits().agg(F.max("last_rating_id"), F.max("last_user_id")).first()
        add_ratings(rounds, None, dated.join(F.broadcast(named), "day").drop("day"))
        rounds.commit_all(_last_ids(rounds, [key for _, key in days], last[0] or 0, last[1] or 0))
    return rounds.read("ratings", ADDED).withColumn("load_date", F.to_date(F.substring_index(ROUND, ".", 1))).select(
        "rating_id", "load_date", *RATING_COLUMNS[1:])


def _passes(dated: DataFrame, waiting: list) -> list[list]:
    """All waiting days together, or each alone if a raw_id is missing or lies in several: only the first of those loads it."""
    if not waiting:
        return []
    days = dated.where(F.col("day").isin([day for day, _ in waiting])).groupBy("raw_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    return [waiting] if days.where("raw_id IS NULL OR first < last").isEmpty() else [[day] for day in waiting]


def _last_ids(rounds: Rounds, keys: list[str], last_rating: int, last_user: int) -> list[tuple[str, int, int]]:
    """The commit record of each round just written, in their order; a round without rows keeps the ids before it."""
    ratings, names = ({r[0]: r[1] for r in rounds.read_written(table, schema, keys).groupBy(ROUND).agg(F.max(column)).collect()}
                      for table, schema, column in (("ratings", ADDED, "rating_id"), ("dictionary", NAMES, "user_id")))
    records = []
    for key in keys:
        last_rating, last_user = ratings.get(key, last_rating), names.get(key, last_user)
        records.append((key, last_rating, last_user))
    return records


def load_ratings_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The crawl's ratings loaded day by day, as a nightly job does."""
    return load_ratings_by_day_into(read_table(spark, folder, "response_log"), work_folder(spark, "load_ratings_by_day", folder))


def ingest_fetch_round_into(current: DataFrame, log: DataFrame, outcomes: DataFrame, ratings: DataFrame, target: str) -> DataFrame:
    """Takes in one round of fetch outcomes and returns the requests for what is still to be fetched.

    Under one commit record, the round adds its rows to the log, the parsed items, the ratings, the
    dictionary and the quarantine kept in ``target``, beside the tables given.  Which pages a response
    holds is noted once, so later rounds parse their own outcomes only.  Returns the round's request plan;
    a rerun changes nothing and returns the same.
    """
    rounds, key = Rounds(log.sparkSession, target), round_key(outcomes)
    if rounds.holds(key):
        return rounds.read("requests", PLAN, key).drop(ROUND)
    earlier = rounds.read("log", LOG).drop(ROUND)
    rounds.write("log", key, crawl_log.new_log_rows(log.select("raw_id").unionByName(earlier.select("raw_id")), outcomes))
    added = rounds.read("log", LOG, key).drop(ROUND)

    parsed = payloads.extract_items(payloads.clean_payloads(added, keep=("fetched_at",)), keep=("fetched_at",))
    rounds.write("items", key, parsed)
    items = rounds.read("items", ITEMS).unionByName(rounds.read("items", ITEMS, key)).drop(ROUND)
    merged = catalogue.upsert(catalogue.current_catalogue(current), items)
    last = add_ratings(rounds, ratings, added.withColumn(ROUND, F.lit(key)))

    seen = rounds.read("fetched", FETCHED)
    whole_log = log.unionByName(earlier).unionByName(added)
    rounds.write("fetched", key, crawl_log.fetched_pages(whole_log.join(seen.select("raw_id"), "raw_id", "left_anti")))
    fetched = seen.unionByName(rounds.read("fetched", FETCHED, key)).where("accepted")
    held = fetched.select(F.explode("ids").alias("item_id"), "page").distinct()
    needed = crawl_plan.expand_pages(crawl_plan.select_paged_items(merged)).join(held, ["item_id", "page"], "left_anti")
    requests = crawl_plan.order_requests(crawl_plan.batch_by_page(needed))
    rounds.write("requests", key, crawl_plan.build_request_urls(requests, crawl_plan.request_base(whole_log)))
    rounds.commit(key, *last)
    return rounds.read("requests", PLAN, key).drop(ROUND)


def ingest_fetch_round(spark: SparkSession, folder: str) -> DataFrame:
    """One whole crawl round: outcomes stored, tables updated, and the pages still missing planned."""
    return ingest_fetch_round_into(*[read_table(spark, folder, name) for name in ("catalogue", "response_log", "fetch_outcomes", "item_ratings")],
                                   work_folder(spark, "ingest_fetch_round", folder))
