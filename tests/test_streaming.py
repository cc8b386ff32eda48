"""Streaming jobs: the final result equals the batch result, across a restart with new files."""

import os

import duckdb

from ratingforge.plans import parse, reports
from ratingforge.streaming import jobs
from tests import brute_force
from tests.conftest import sf_folder
from tests.sql_compare import assert_same, normalised


def _split_table(source_folder, table, key, target):
    """Writes the table as two files, split by key, to mimic a crawler appending."""
    os.makedirs(target, exist_ok=True)
    con = duckdb.connect()
    src = f"{source_folder}/{table}.parquet"
    median = con.execute(f"select median({key}) from '{src}'").fetchone()[0]
    con.execute(f"copy (select * from '{src}' where {key} <= {median}) to '{target}/{table}-0.parquet'")
    return lambda: con.execute(
        f"copy (select * from '{src}' where {key} > {median}) to '{target}/{table}-1.parquet'")


def _same_rows(a, b):
    assert normalised(a.collect()) == normalised(b.select(*a.columns).collect())


def test_item_rating_counts_survive_restart(spark, scratch_dir):
    source = sf_folder("sf0.01")
    add_rest = _split_table(source, "item_ratings", "rating_id", scratch_dir)
    first = jobs.run_item_rating_counts(spark, scratch_dir)
    assert first.count() > 0
    add_rest()
    final = jobs.run_item_rating_counts(spark, scratch_dir)
    _same_rows(final, reports.item_rating_stats(spark, source).select("item_id", "ratings", "mean_rating"))
    _same_rows(jobs.run_item_rating_counts(spark, scratch_dir), final)


def test_fetch_status_counts_match_batch(spark, scratch_dir):
    source = sf_folder("sf0.01")
    add_rest = _split_table(source, "response_log", "raw_id", scratch_dir)
    jobs.run_fetch_status_counts(spark, scratch_dir)
    add_rest()
    assert_same(jobs.run_fetch_status_counts(spark, scratch_dir), source,
                reports.STREAM_FETCH_STATUS_COUNTS_SQL)


def test_streamed_parse_equals_batch_parse(spark, scratch_dir):
    source = sf_folder("odd")
    add_rest = _split_table(source, "response_log", "raw_id", scratch_dir)
    jobs.run_load_item_ratings(spark, scratch_dir)
    add_rest()
    streamed = jobs.run_load_item_ratings(spark, scratch_dir)
    _same_rows(streamed, parse.extract_ratings(spark, source))
    rejected = {r.raw_id for r in spark.read.parquet(
        f"{jobs.stream_folder(spark, 'stream_load_item_ratings', scratch_dir)}/rejected").collect()}
    assert rejected == brute_force.rejected_by_rating_rules(brute_force.successful_log(source))


def test_hour_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(1,)], "x int").selectExpr(
            "timestamp_micros(1772409600000000 + 1800000000) AS ts")
        hour = df.select(jobs.utc_hour(df.ts).alias("h")).selectExpr("unix_micros(h)").first()[0]
        assert hour == 1772409600000000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_empty_streams_give_empty_results(spark, scratch_dir):
    assert jobs.run_item_rating_counts(spark, scratch_dir).count() == 0
    assert jobs.run_load_item_ratings(spark, scratch_dir).count() == 0
    assert jobs.run_fetch_status_counts(spark, scratch_dir).count() == 0
