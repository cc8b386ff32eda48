import pytest

from ratingforge.plans import parse
from ratingforge.plans.parse import load_item_ratings_into
from tests import brute_force
from tests.conftest import sf_folder

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("name", FOLDERS)
def test_extract_ratings_matches_plain_python(spark, name):
    folder = sf_folder(name)
    got = sorted(tuple(r) for r in parse.extract_ratings(spark, folder).collect())
    want = sorted(brute_force.extract_ratings(brute_force.successful_log(folder)))
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_load_catalogue_rows_match_plain_python(spark, name):
    folder = sf_folder(name)
    from ratingforge.operators import payloads
    from ratingforge.sources.tables import read_table
    items = payloads.extract_items(payloads.clean_payloads(read_table(spark, folder, "response_log")))
    got = sorted(tuple(r) for r in items.collect())
    want = sorted(brute_force.extract_items(brute_force.successful_log(folder)))
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_rejected_payloads_match_plain_python(spark, name):
    folder = sf_folder(name)
    got = {r.raw_id for r in parse.rejected_payloads(spark, folder).collect()}
    assert got == brute_force.rejected_ids(brute_force.successful_log(folder))


@pytest.mark.parametrize("name", FOLDERS)
def test_load_item_ratings_dense_ids(spark, name):
    folder = sf_folder(name)
    got = sorted(tuple(r) for r in parse.load_item_ratings(spark, folder).collect())
    want, _ = brute_force.dense_ids(brute_force.extract_ratings(brute_force.successful_log(folder)))
    assert got == sorted(want)


@pytest.mark.parametrize("name", FOLDERS)
def test_loaders_quarantine_what_their_rules_reject(spark, name, scratch_dir):
    from ratingforge.plans.parse import load_catalogue_into
    from ratingforge.sources.tables import read_table
    folder = sf_folder(name)
    log = read_table(spark, folder, "response_log")
    load_item_ratings_into(log, f"{scratch_dir}/ratings")
    load_catalogue_into(log, f"{scratch_dir}/items")
    successful = brute_force.successful_log(folder)
    got_r = {r.raw_id for r in spark.read.parquet(f"{scratch_dir}/ratings/rejected").collect()}
    got_i = {r.raw_id for r in spark.read.parquet(f"{scratch_dir}/items/rejected").collect()}
    assert got_r == brute_force.rejected_by_rating_rules(successful)
    assert got_i == brute_force.rejected_by_item_rules(successful)


@pytest.mark.parametrize("name", FOLDERS)
def test_ratings_and_catalogue_from_one_parse_equal_those_of_the_separate_jobs(spark, name, scratch_dir):
    from ratingforge.sources.tables import read_table
    log = read_table(spark, sf_folder(name), "response_log")
    parse.load_ratings_and_catalogue_into(log, f"{scratch_dir}/both/ratings", f"{scratch_dir}/both/items")
    load_item_ratings_into(log, f"{scratch_dir}/each/ratings")
    parse.load_catalogue_into(log, f"{scratch_dir}/each/items")
    for table in ("ratings/item_ratings", "ratings/rejected", "items/items", "items/rejected"):
        both, each = (sorted(map(tuple, spark.read.parquet(f"{scratch_dir}/{way}/{table}").collect())) for way in ("both", "each"))
        assert both == each


def test_a_payload_that_only_one_parser_accepts_is_rejected_once_by_the_other(spark, scratch_dir):
    # Made up for the test: a rating that is no number, a game without a name, and neither.
    game = '<item type="boardgame" id="{}">{}<comments><comment username="a" rating="{}" value=""/></comments></item>'
    name = '<name value="n"/>'
    bodies = [game.format(1, name, "x") + game.format(2, name, 5), game.format(3, "", 5) + game.format(4, name, 5), game.format(5, "", "x"), ""]
    log = spark.createDataFrame([(i, "200", f"<items>{b}</items>" if b else b) for i, b in enumerate(bodies)], "raw_id long, status string, body string")
    ratings, items = parse.load_ratings_and_catalogue_into(log, f"{scratch_dir}/ratings", f"{scratch_dir}/items")
    assert sorted(r.item_id for r in ratings.collect()) == [3, 4] and sorted(r.item_id for r in items.collect()) == [1, 2]
    rejected = lambda part: sorted(r.raw_id for r in spark.read.parquet(f"{scratch_dir}/{part}/rejected").collect())
    assert rejected("ratings") == [0, 2, 3] and rejected("items") == [1, 2, 3]
