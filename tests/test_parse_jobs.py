"""Parse jobs over the given tables against the plain-Python versions of their rules."""

import pytest

from ratingforge.plans import parse, reports
from tests import brute_force
from tests.conftest import sf_folder

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", FOLDERS)
def test_ratings_from_item_payloads(spark, name):
    folder = sf_folder(name)
    got = sorted(tuple(r) for r in parse.ratings_from_item_payloads(spark, folder).collect())
    want = sorted(brute_force.ratings_from_item_payloads(brute_force.successful_log(folder)))
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_crawl_completeness(spark, name):
    folder = sf_folder(name)
    got = sorted(tuple(r) for r in reports.crawl_completeness(spark, folder).collect())
    assert got == brute_force.crawl_completeness(brute_force.successful_log(folder))


@pytest.mark.parametrize("name", FOLDERS)
def test_user_dictionary(spark, name):
    folder = sf_folder(name)
    rows = brute_force.extract_ratings(brute_force.successful_log(folder))
    _, ids = brute_force.dense_ids(rows)
    first = {}
    for r in sorted(rows):
        first.setdefault(r[3], r[:3])
    want = sorted((u, ids[u], *first[u]) for u in ids)
    got = sorted(tuple(r) for r in parse.user_dictionary(spark, folder).collect())
    assert got == want


def test_user_ids_do_not_depend_on_partitioning(spark):
    folder = sf_folder("sf0.01")
    rows = parse.extract_ratings(spark, folder)
    from ratingforge.operators import users
    a = sorted(tuple(r) for r in users.user_dictionary(rows).collect())
    b = sorted(tuple(r) for r in users.user_dictionary(rows.repartition(13, "username")).collect())
    assert a == b


def test_clean_payloads_match_plain_python(spark):
    folder = sf_folder("odd")
    got = sorted((r.raw_id, r.body) for r in parse.clean_payloads(spark, folder).collect())
    want = sorted((r[0], brute_force.repair(r[3])) for r in brute_force.successful_log(folder)
                  if r[3] is not None)
    assert got == want


def test_load_catalogue_replaces_its_table(spark):
    folder = sf_folder("sf0.01")
    first = parse.load_catalogue(spark, folder).count()
    assert parse.load_catalogue(spark, folder).count() == first


def test_approx_distinct_raters_within_five_percent(spark):
    folder = sf_folder("sf0.1")
    rows = reports.approx_distinct_raters(spark, folder).collect()
    exact = {}
    for item, user in brute_force.rows(folder, "item_ratings", "item_id, username"):
        exact.setdefault(item, set()).add(user)
    assert len(rows) == len(exact)
    for r in rows:
        n = len(exact[r.item_id])
        assert abs(r.raters_estimate - n) <= 0.05 * n
