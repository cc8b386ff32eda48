"""Edge cases of the crawl, parse, id, event, scoring and metric rules, on small built rows.

All payloads, names and URLs below are made up for the tests.
"""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from ratingforge import schemas
from ratingforge.functions import text
from ratingforge.operators import (crawl_log, crawl_plan, payloads,
                                   scoring, users)
from ratingforge.operators.events import to_rate_events
from ratingforge.plans.parse import rating_table
from ratingforge.plans.stored import name_recommendations
from ratingforge.sources.events import write_events_jsonl
from ratingforge.sources.sequence_file import read_sequence_file, write_sequence_file

TS = dt.datetime(2026, 3, 2, 0, 0, 0)


def _log(spark, bodies, status="200"):
    rows = [(i + 1, f"https://api.example.test/thing?id={i + 1}", status, b, TS)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.RESPONSE_LOG)


def _items(spark, counts, item_type="boardgame"):
    return spark.createDataFrame(
        [(i + 1, item_type, f"G{i}", "", "", "", c) for i, c in enumerate(counts)], schemas.CATALOGUE)


def test_page_counts(spark):
    pages = crawl_plan.expand_pages(crawl_plan.select_paged_items(_items(spark, [100, 101, 199, 200])))
    got = sorted((r.item_id, r.page) for r in pages.collect())
    assert got == [(2, 2), (3, 2), (4, 2), (4, 3)]


def test_small_count_passed_straight_gives_no_pages(spark):
    assert crawl_plan.expand_pages(_items(spark, [50])).count() == 0


def test_batches_of_201_ids_on_one_page(spark):
    pages = spark.createDataFrame([(i, 2) for i in range(1, 202)], "item_id long, page int")
    sizes = sorted((r.batch, len(r.ids)) for r in crawl_plan.batch_by_page(pages).collect())
    assert sizes == [(0, 100), (1, 100), (2, 1)]


def test_request_order_and_url(spark):
    items = _items(spark, [250, 150, 420])
    plan = crawl_plan.rating_page_requests(items, "https://api.example.test/thing?").orderBy("seq").collect()
    assert [r.page for r in plan] == [5, 4, 3, 2]
    assert plan[-1].ids == [1, 2, 3]
    assert plan[-1].url == ("https://api.example.test/thing?id=1,2,3&ratingcomments=1&stats=0"
                            "&pagesize=100&page=2")
    assert not plan[0].include_stats


@pytest.mark.parametrize("raw,want", [
    ("..a\nb", "ab"),
    ("\u0001..a", "..a"),
    ("a\u200bb\ufeffc\u00a0d&#10;", "abc\u00a0d&#10;"),
    ("...\t<x/>", "<x/>"),
])
def test_cleaning_order(spark, raw, want):
    df = spark.createDataFrame([(raw,)], "t string")
    assert df.select(text.repair_payload(F.col("t"))).first()[0] == want


def test_exception_status_is_filtered_without_cast_error(spark):
    log = _log(spark, ["<items/>"], status="java.net.SocketTimeoutException: Read timed out")
    assert payloads.clean_payloads(log).count() == 0
    assert crawl_log.fetch_status_summary(log).first().status.startswith("java.net")


ITEM_PAYLOAD = (
    '<?xml version="1.0" encoding="utf-8"?><items>'
    '<item type="boardgame" id="10"><name type="alternate" value="Second"/>'
    '<name type="primary" value="First"/>'
    '<comments page="1" totalitems="731">'
    '<comment username=" x " rating="6.25" value=""/>'
    '<comment username="007" rating="7" value="a&#10;b"/>'
    '<comment username="A &amp; B" rating=" 8 "/></comments></item>'
    '<item id="11"><name value="Untyped"/></item>'
    '<item type="thing" id="12"/>'
    '<item type="boardgameexpansion" id="13"><name value="Exp"/>'
    '<comments page="1" totalitems="5"><comment username="y" rating="6"/></comments></item>'
    '</items>')


def test_items_of_one_payload(spark):
    items = payloads.extract_items(payloads.clean_payloads(_log(spark, [ITEM_PAYLOAD])))
    got = sorted(tuple(r)[1:] for r in items.collect())
    assert got == [
        (1, 10, "boardgame", "Second", "", "", "", 731),
        (2, 11, "", "Untyped", "", "", "", 0),
        (4, 13, "boardgameexpansion", "Exp", "", "", "", 5),
    ]


def test_ratings_of_one_payload(spark):
    rows = payloads.extract_ratings(payloads.clean_payloads(_log(spark, [ITEM_PAYLOAD]))).collect()
    got = [(r.item_pos, r.comment_pos, r.username, r.item_id, r.rating, r.comment) for r in rows]
    assert sorted(got) == [(1, 1, " x ", 10, 6.25, ""), (1, 2, "007", 10, 7.0, "a\nb"),
                           (1, 3, "A & B", 10, 8.0, "")]


@pytest.mark.parametrize("body,rejected_by_items,rejected_by_ratings", [
    ('<items><item type="boardgame" id="1"/></items>', True, False),
    ('<items><item type="thing" id="1"/></items>', False, False),
    ('<items><item type="boardgame" id="1"><name value="n"/><comments>'
     '<comment username="u" rating="N/A"/></comments></item></items>', False, True),
    ('<items><item type="boardgame" id="1"><name value="n"/>', True, True),
    ('', True, True),
    ('\u0001...<items/>', True, True),
    ('<items></items>', False, False),
])
def test_acceptance_rules(spark, body, rejected_by_items, rejected_by_ratings):
    log = _log(spark, [body])
    cleaned = payloads.clean_payloads(log)
    parsed = cleaned.select(payloads.item_problem(F.from_xml("body", schemas.PAYLOAD, schemas.PAYLOAD_OPTIONS)).alias("i"),
                            payloads.rating_problem(F.from_xml("body", schemas.PAYLOAD, schemas.PAYLOAD_OPTIONS)).alias("r")).first()
    assert (parsed.i is not None) == rejected_by_items
    assert (parsed.r is not None) == rejected_by_ratings
    reported = payloads.rejected_payloads(log).collect()
    assert (len(reported) == 1) == (rejected_by_items or rejected_by_ratings)
    if reported:
        assert reported[0].reason and reported[0].body == body


def test_null_body_with_success_is_reported(spark):
    reported = payloads.rejected_payloads(_log(spark, [None])).collect()
    assert [(r.raw_id, r.reason) for r in reported] == [(1, "empty body")]


def test_dense_user_ids_follow_first_appearance(spark):
    rows = spark.createDataFrame(
        [(1, 1, c, n, 5, 1.0, "") for c, n in enumerate(["b", "a", "b", "B"], 1)],
        "raw_id long, item_pos int, comment_pos int, username string, item_id long, rating double, comment string")
    got = [(r.rating_id, r.username, r.user_id) for r in rating_table(rows).orderBy("rating_id").collect()]
    assert got == [(1, "b", 1), (2, "a", 2), (3, "b", 1), (4, "B", 3)]


def test_dictionary_extension_keeps_known_ids(spark):
    stored = spark.createDataFrame([(1, "Mira", 7, 1, 5.0, "")], schemas.ITEM_RATINGS)
    rows = spark.createDataFrame(
        [(9, 1, 1, "mira"), (9, 1, 2, "Mira"), (9, 1, 3, "new "), (10, 1, 1, "mira")],
        "raw_id long, item_pos int, comment_pos int, username string")
    got = sorted((r.username, r.user_id) for r in users.extend_dictionary(rows, stored).collect())
    assert got == [("mira", 8), ("new ", 9)]


def test_rate_event_lines(spark, scratch_dir):
    ratings = spark.createDataFrame([(1, "u", 3, 4, 10.0, ""), (2, "v", 5, 6, 9.989999771118164, None)],
                                    schemas.ITEM_RATINGS)
    path = os.path.join(scratch_dir, "events")
    write_events_jsonl(to_rate_events(ratings), path)
    write_events_jsonl(to_rate_events(ratings), path)
    lines = sorted(line for f in os.listdir(path) if f.endswith(".json")
                   for line in open(os.path.join(path, f)))
    assert lines == [
        '{"event":"rate","entityType":"user","entityId":"3","targetEntityType":"item",'
        '"targetEntityId":"4","properties":{"rating":10.0}}\n',
        '{"event":"rate","entityType":"user","entityId":"5","targetEntityType":"item",'
        '"targetEntityId":"6","properties":{"rating":9.99}}\n',
    ]
    assert [json.loads(x)["event"] for x in lines] == ["rate", "rate"]


def _factors(spark):
    uf = spark.createDataFrame([(1, [0.5, 0.25]), (2, [1.0, 0.0])], schemas.USER_FACTORS)
    itf = spark.createDataFrame([(10, [0.5, 0.5]), (11, [0.0, 1.0])], schemas.ITEM_FACTORS)
    return uf, itf


def test_unknown_user_gives_no_prediction(spark):
    uf, itf = _factors(spark)
    ratings = spark.createDataFrame([(1, "a", 1, 10, 4.0, ""), (2, "b", 2, 11, 3.0, "")], schemas.ITEM_RATINGS)
    requests = spark.createDataFrame([(1, "a", 10), (2, "A", 10), (3, None, 10), (4, "b", None),
                                      (5, "b", 99)], schemas.SCORE_REQUESTS)
    got = [(r.request_id, r.prediction) for r in scoring.score_requests(requests, ratings, uf, itf).collect()]
    assert got == [(1, 0.375)]
    reasons = dict((r.request_id, r.reason) for r in
                   scoring.cold_start_reasons(requests, ratings, uf, itf).collect())
    assert reasons == {2: "unknown_user", 3: "null_input", 4: "null_input", 5: "no_item_vector"}


def test_repeated_pairs_multiply_in_the_join(spark):
    ratings = spark.createDataFrame([(1, "a", 1, 10, 4.0, ""), (2, "a", 1, 10, 5.0, "")], schemas.ITEM_RATINGS)
    predictions = spark.createDataFrame([(7, 1, 10, 1.0), (8, 1, 10, 1.0)],
                                        "request_id long, user_id long, item_id long, prediction float")
    assert scoring.join_predictions(ratings, predictions).count() == 4


def test_popularity_filter_runs_after_top_k(spark):
    recs = spark.createDataFrame([(1, 1, 10, 2.0), (1, 2, 11, 1.0)],
                                 "user_id long, rank int, item_id long, score float")
    current = spark.createDataFrame([(10, "boardgame", "Ten", "", "", "", 10),
                                     (11, "boardgame", "Eleven", "", "", "", 11)], schemas.CATALOGUE)
    got = [(r.rank, r.item_id) for r in name_recommendations(recs, current).collect()]
    assert got == [(2, 11)]


def test_outcomes_in_log_form(spark):
    outcomes = spark.createDataFrame(
        [(5, "u1", 200, "<items/>", None, TS), (5, "u1", 200, "<items/>", None, TS),
         (6, "u2", 503, "<html>busy</html>", None, TS), (7, "u3", None, None, "java.io.IOException: x", TS)],
        schemas.FETCH_OUTCOMES)
    got = sorted((r.raw_id, r.status, r.body) for r in crawl_log.outcomes_as_log_rows(outcomes).collect())
    assert got == [(5, "200", "<items/>"), (6, "503", None), (7, "java.io.IOException: x", None)]


def test_sequence_file_round_trip_and_type_check(spark, scratch_dir):
    squares = spark.range(1, 101).select(F.col("id").cast("int").alias("key"),
                                         (F.col("id") * F.col("id")).cast("int").alias("value"))
    path = os.path.join(scratch_dir, "squares")
    write_sequence_file(squares, "key", "value", path)
    back = read_sequence_file(spark, path)
    assert back.count() == 100 and back.agg(F.sum("value")).first()[0] == 338350
    with pytest.raises(TypeError):
        write_sequence_file(spark.range(3).select(F.col("id").alias("key"), F.col("id").alias("value")),
                            "key", "value", os.path.join(scratch_dir, "wide"))
    assert not os.path.exists(os.path.join(scratch_dir, "wide"))


def test_retry_and_latest_rules(spark):
    rows = [(3, "u", "200", "b", TS), (1, "u", "503", None, TS), (2, "v", "200", "x", TS),
            (4, "v", "429", None, TS), (5, "w", "200", None, TS), (6, "w", "200", None, TS)]
    log = spark.createDataFrame(rows, schemas.RESPONSE_LOG)
    retry = [(r.url, r.attempts, r.failures, r.last_raw_id, r.last_status)
             for r in crawl_log.retry_candidates(log).collect()]
    assert retry == [("v", 2, 1, 4, "429")]
    latest = sorted((r.url, r.raw_id, r.successes) for r in crawl_log.latest_successful_payloads(log).collect())
    assert latest == [("u", 3, 1), ("v", 2, 1), ("w", 6, 2)]
    repeated = [(r.url, r.same_body) for r in crawl_log.repeated_fetches(log).collect()]
    assert repeated == [("w", True)]


def test_id_sweep_plan(spark):
    plan = crawl_plan.plan_id_batches(spark, "https://api.example.test/thing?", start=1, batches=3, size=2)
    got = [(r.seq, r.page, r.batch, r.ids, r.include_stats, r.url) for r in plan.orderBy("seq").collect()]
    assert got[0] == (0, 1, 0, [1, 2], True,
                      "https://api.example.test/thing?id=1,2&ratingcomments=1&stats=1&pagesize=100&page=1")
    assert [r[3] for r in got] == [[1, 2], [3, 4], [5, 6]]


def test_sequence_file_with_text_values(spark, scratch_dir):
    # Made-up names keyed by a small id.
    pairs = spark.createDataFrame([(1, "Mira"), (2, " spaced "), (3, "宮本")], "key int, value string")
    path = os.path.join(scratch_dir, "names")
    write_sequence_file(pairs, "key", "value", path)
    back = read_sequence_file(spark, path, value_type="string")
    assert sorted(tuple(r) for r in back.collect()) == [(1, "Mira"), (2, " spaced "), (3, "宮本")]


def test_latest_payloads_are_found_without_sorting_bodies(spark):
    log = spark.createDataFrame([(1, "u", "200", "b", TS)], schemas.RESPONSE_LOG)
    plan = crawl_log.latest_successful_payloads(log)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
