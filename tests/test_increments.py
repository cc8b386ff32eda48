"""New fetch increments: log append, dictionary extension, rating append and catalogue merge."""

import os

import pytest
from pyspark.sql import functions as F

from ratingforge.plans import increments
from ratingforge.sources.tables import read_table
from tests import brute_force
from tests.conftest import sf_folder

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", FOLDERS)
def test_append_outcome_ratings_continues_keys_and_ids(spark, name, scratch_dir):
    folder = sf_folder(name)
    want, _ = brute_force.append_outcome_ratings(folder)
    ratings, outcomes = read_table(spark, folder, "item_ratings"), read_table(spark, folder, "fetch_outcomes")
    got = increments.append_outcome_ratings_into(ratings, outcomes, scratch_dir)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    again = increments.append_outcome_ratings_into(ratings, outcomes, scratch_dir)
    assert again.count() == len(want)
    assert spark.read.parquet(f"{scratch_dir}/ratings").count() == len(want)


def test_a_later_batch_skips_outcomes_already_loaded(spark, scratch_dir):
    folder = sf_folder("sf0.01")
    ratings, outcomes = read_table(spark, folder, "item_ratings"), read_table(spark, folder, "fetch_outcomes")
    first = increments.append_outcome_ratings_into(ratings, outcomes, scratch_dir).count()
    overlapping = outcomes.filter(F.col("raw_id") >= outcomes.agg(F.avg("raw_id")).first()[0])
    assert increments.append_outcome_ratings_into(ratings, overlapping, scratch_dir).count() == 0
    assert spark.read.parquet(f"{scratch_dir}/ratings").count() == first


@pytest.mark.parametrize("name", FOLDERS)
def test_extend_user_dictionary(spark, name):
    folder = sf_folder(name)
    _, fresh = brute_force.append_outcome_ratings(folder)
    got = sorted(tuple(r) for r in increments.extend_user_dictionary(spark, folder).collect())
    assert got == sorted(fresh.items())


@pytest.mark.parametrize("name", FOLDERS)
def test_upsert_catalogue(spark, name):
    folder = sf_folder(name)
    got = sorted(tuple(r) for r in increments.upsert_catalogue(spark, folder).collect())
    assert got == brute_force.upsert_catalogue(folder)


def test_append_fetch_outcomes_in_place_and_once(spark, scratch_dir):
    folder = sf_folder("odd")
    log_path = os.path.join(scratch_dir, "response_log")
    log = read_table(spark, folder, "response_log")
    log.write.parquet(log_path)
    outcomes = read_table(spark, folder, "fetch_outcomes")
    after = increments.append_fetch_log(spark, outcomes, log_path)
    new_ids = {r.raw_id for r in outcomes.select("raw_id").distinct().collect()}
    assert after.count() == log.count() + len(new_ids - {r.raw_id for r in log.collect()})
    assert increments.append_fetch_log(spark, outcomes, log_path).count() == after.count()
    assert after.select("raw_id").distinct().count() == after.count()


def test_dictionary_extension_is_appended_once(spark, scratch_dir):
    folder = sf_folder("sf0.01")
    ratings, outcomes = read_table(spark, folder, "item_ratings"), read_table(spark, folder, "fetch_outcomes")
    first = sorted(tuple(r) for r in increments.extend_user_dictionary_into(ratings, outcomes, scratch_dir).collect())
    again = sorted(tuple(r) for r in increments.extend_user_dictionary_into(ratings, outcomes, scratch_dir).collect())
    assert first == again
    assert spark.read.parquet(f"{scratch_dir}/dictionary").count() == len(first)
