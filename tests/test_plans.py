"""Physical plans: one XML parse per payload, pushed filters, pruned scans, no Python rows."""

import pytest

from ratingforge.operators import crawl_log, payloads
from ratingforge.plans import parse, reports, stored
from ratingforge.sources.tables import read_table
from tests.conftest import sf_folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def log(spark):
    return read_table(spark, sf_folder("sf0.01"), "response_log")


def test_each_payload_is_parsed_once(log):
    checked = payloads.checked_items(log, payloads.rating_problem)
    cleaned = payloads.clean_payloads(log)
    plans = {
        "extract_ratings": payloads.extract_ratings(cleaned),
        "extract_items": payloads.extract_items(cleaned),
        "extract_item_ratings": payloads.extract_item_ratings(payloads.clean_payloads(log, keep=("url",))),
        "rejected_payloads": payloads.rejected_payloads(log),
        "ratings_of": payloads.ratings_of(checked),
        "quarantine": payloads.quarantine(checked),
        "crawl_completeness": crawl_log.crawl_completeness(log),
    }
    for name, df in plans.items():
        assert _plan(df).count("from_xml(") == 1, name


def test_success_filter_reaches_the_scan(log):
    plan = _plan(payloads.clean_payloads(log))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,200), IsNotNull(body)]" in plan


def test_scans_read_only_the_columns_they_use(spark):
    folder = sf_folder("sf0.01")
    assert "ReadSchema: struct<url:string,status:string,body:string>" in _plan(
        reports.fetch_status_summary(spark, folder))
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:double>" in _plan(
        reports.item_rating_stats(spark, folder))


def test_no_python_rows_in_sql_jobs(spark):
    folder = sf_folder("sf0.01")
    for job in (parse.extract_ratings, parse.rejected_payloads, reports.crawl_completeness,
                stored.score_rated_pairs_stored, stored.cold_start_requests):
        plan = _plan(job(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_top_lists_rank_after_a_partial_limit(spark):
    plan = _plan(reports.most_active_users(spark, sf_folder("sf0.01")))
    assert plan.index("Window") < plan.index("TakeOrderedAndProject")


def test_repeated_fetches_move_no_bodies(log):
    plan = _plan(crawl_log.repeated_fetches(log))
    assert "SortAggregate" not in plan and "min(body" not in plan
