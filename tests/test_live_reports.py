"""Live completeness and the hourly report, however the stream is cut.  All small rows are made up."""

import datetime as dt
import os

import duckdb
import pytest

from ratingforge import schemas
from ratingforge.plans import reports
from ratingforge.streaming import hourly_report, jobs
from tests.conftest import sf_folder
from tests.sql_compare import normalised


def _file_adder(source, parts, target, order):
    """Writes part n of the response log, cut in the given order, as a file of its own."""
    os.makedirs(target, exist_ok=True)
    con = duckdb.connect()
    con.execute(f"create table t as select *, ntile({parts}) over (order by {order}) as part from '{source}/response_log.parquet'")
    return lambda n: con.execute(f"copy (select * exclude part from t where part = {n}) to '{target}/response_log-{n}.parquet'")


@pytest.mark.parametrize("name, order", [("odd", "raw_id"), ("odd", "raw_id desc"), ("sf0.01", "hash(raw_id)")])
def test_completeness_equals_the_batch_report(spark, scratch_dir, name, order):
    add = _file_adder(sf_folder(name), 3, scratch_dir, order)
    for n in (1, 2, 3):
        add(n)
        found = jobs.run_crawl_completeness(spark, scratch_dir)
    want = reports.crawl_completeness(spark, sf_folder(name))
    assert want.count() and normalised(found.select(want.columns).collect()) == normalised(want.collect())


@pytest.mark.parametrize("name, order", [("odd", "raw_id"), ("sf0.01", "raw_id"), ("sf0.01", "hash(raw_id)")])
def test_every_attempt_is_published_or_late(spark, scratch_dir, name, order):
    add = _file_adder(sf_folder(name), 4, scratch_dir, order)
    for n in (1, 2, 3, 4):
        add(n)
        found = jobs.run_hourly_report(spark, scratch_dir).collect()
    assert all(r.published + r.late == r.attempts for r in found)
    want = jobs.run_fetch_status_counts(spark, scratch_dir).select("hour", "status", "attempts").collect()
    assert normalised([r[:3] for r in found]) == normalised(want)
    assert order == "raw_id" or any(r.late for r in found)


def _log(spark, *minutes):
    start = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([(i, "", "200", None, start + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)], schemas.RESPONSE_LOG)


def test_an_hour_is_published_two_hours_after_its_end(spark, scratch_dir):
    write = hourly_report.publish_hours(scratch_dir)
    counts = lambda: {r.hour.hour: (r.published, r.late) for r in hourly_report.hourly_report(spark, scratch_dir).collect()}
    written = lambda: sorted(r.hour.hour for r in spark.read.parquet(f"{scratch_dir}/reports").collect())
    write(_log(spark, 5, 179), 0)
    assert written() == [] and counts() == {0: (1, 0), 2: (1, 0)}
    write(_log(spark, 10, 180), 1)  # the row that lets the first hour be published comes with one of that hour
    assert written() == [0] and counts() == {0: (2, 0), 2: (1, 0), 3: (1, 0)}
    for _ in range(2):  # a batch that is run again after a stop counts once
        write(_log(spark, 59, 60, 300), 2)
        assert written() == [0, 1, 2]
        assert counts() == {0: (2, 1), 1: (1, 0), 2: (1, 0), 3: (1, 0), 5: (1, 0)}
    write(_log(spark), 3)
    assert counts() == {0: (2, 1), 1: (1, 0), 2: (1, 0), 3: (1, 0), 5: (1, 0)}


def test_empty_streams_give_empty_reports(spark, scratch_dir):
    assert jobs.run_hourly_report(spark, scratch_dir).count() == 0
    assert jobs.run_crawl_completeness(spark, scratch_dir).count() == 0
