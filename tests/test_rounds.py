"""Rounds of fetched responses: what they add, how they are told apart, and what a stop or a rerun does.

Payloads, names and URLs are made up for the tests.
"""

import datetime as dt

import pytest

from ratingforge import schemas
from ratingforge.operators import crawl_plan
from ratingforge.plans import increments, parse
from ratingforge.sources.rounds import Rounds, round_key
from ratingforge.sources.tables import read_table
from tests import brute_force
from tests.conftest import sf_folder

BASE = "https://api.example/things?"


def _payload(*items):
    """items: (id, names of the raters, total)."""
    parts = []
    for item, names, total in items:
        comments = "".join(f'<comment username="{n}" rating="7" value="text of {n}"/>' for n in names)
        parts.append(f'<item type="boardgame" id="{item}"><name type="primary" value="game {item}"/><comments page="1" totalitems="{total}">{comments}</comments></item>')
    return f"<items>{''.join(parts)}</items>"


def _url(ids, page=1):
    return f"{BASE}id={','.join(map(str, ids))}&ratingcomments=1&stats=1&pagesize=100&page={page}"


def _outcomes(spark, *rows):
    """rows: (raw_id, url, code, body)."""
    return spark.createDataFrame([(*r, None if r[2] == 200 else "timed out", dt.datetime(2024, 5, 1, r[0] % 24)) for r in rows], schemas.FETCH_OUTCOMES)


def test_rounds_with_equal_range_and_size_both_load(spark, scratch_dir):
    ratings = spark.createDataFrame([(1, "ann", 1, 5, 8.0, "")], schemas.ITEM_RATINGS)
    row = lambda i: (i, _url([i]), 200, _payload((i, [f"u{i}", "ann"], 2)))
    first = increments.append_outcome_ratings_into(ratings, _outcomes(spark, row(1), row(2), row(4)), scratch_dir)
    assert sorted(r.item_id for r in first.collect()) == [1, 1, 2, 2, 4, 4]
    second = increments.append_outcome_ratings_into(ratings, _outcomes(spark, row(4), row(3), row(1), row(1)), scratch_dir)
    assert sorted(map(tuple, second.collect())) == [(8, "u3", 5, 3, 7.0, "text of u3"), (9, "ann", 1, 3, 7.0, "text of ann")]
    again = increments.append_outcome_ratings_into(ratings, _outcomes(spark, row(2), row(1), row(4)), scratch_dir)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    names = increments.extend_user_dictionary_into(ratings, _outcomes(spark, row(1), row(3)), f"{scratch_dir}/names")
    assert sorted(map(tuple, names.collect())) == [("u1", 2), ("u3", 3)]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_days_load_once_and_keep_earlier_ids(spark, scratch_dir, name):
    log = read_table(spark, sf_folder(name), "response_log")
    days = sorted({r.fetched_at.date() for r in log.select("fetched_at").collect()})
    early = log.where(log.fetched_at < dt.datetime.combine(days[2], dt.time()))
    before = sorted(map(tuple, increments.load_ratings_by_day_into(early, scratch_dir).collect()))
    rows = sorted(map(tuple, increments.load_ratings_by_day_into(log, scratch_dir).collect()))
    assert rows[:len(before)] == before
    dates, users, want = {r.raw_id: r.fetched_at.date() for r in log.collect()}, {}, []
    extracted = brute_force.extract_ratings(brute_force.successful_log(sf_folder(name)))
    for raw_id, _, _, username, item_id, rating, comment in sorted(extracted, key=lambda r: (dates[r[0]], *r[:3])):
        want.append((len(want) + 1, dates[raw_id], username, users.setdefault(username, len(users) + 1), item_id, rating, comment))
    assert rows == want
    rounds = Rounds(spark, scratch_dir).commits().count()
    assert increments.load_ratings_by_day_into(early, scratch_dir).count() == len(want) and Rounds(spark, scratch_dir).commits().count() == rounds


def test_waiting_days_are_loaded_in_one_pass_as_if_each_came_alone(spark, scratch_dir, monkeypatch):
    row = lambda raw_id, day, *names: (raw_id, _url([raw_id]), "200", _payload((raw_id, names, 2)), dt.datetime(2024, 4, day))
    rows = [row(1, 3, "ann", "bo"), row(2, 1, "cy", "ann"), row(3, 2), row(4, 3, "di", "cy"), row(5, 4, "ed")]
    passes, add = [], increments.add_ratings
    monkeypatch.setattr(increments, "add_ratings", lambda *given: passes.append(1) or add(*given))

    def load(folder, rows):
        found = increments.load_ratings_by_day_into(spark.createDataFrame(rows, schemas.RESPONSE_LOG), f"{scratch_dir}/{folder}")
        return sorted(map(tuple, found.collect())), sorted(map(tuple, Rounds(spark, f"{scratch_dir}/{folder}").commits().collect()))

    together = load("together", rows)
    assert len(passes) == 1 and [r[3:5] for r in together[0]] == [(1, 2), (2, 2), (2, 1), (3, 1), (4, 4), (1, 4), (5, 5)]
    for day in range(1, 5):
        alone = load("alone", [r for r in rows if r[-1].day <= day])
    assert alone == together and len(passes) == 5
    # A response that lies in two days is loaded with the first.
    assert load("twice", [*rows, row(2, 4, "cy", "ann")])[0] == together[0]


def _plan(df):
    return [(r.seq, r.page, r.batch, r.ids, r.url) for r in df.orderBy("seq").collect()]


def test_a_stopped_round_is_finished_whole(spark, scratch_dir, monkeypatch):
    log = spark.createDataFrame([(1, _url([1, 2]), "200", _payload((1, ["ann"], 350), (2, ["bo"], 150)), dt.datetime(2024, 4, 1)),
                                 (2, _url([1], 4), "200", "<broken", dt.datetime(2024, 4, 1)), (3, _url([2], 2), "503", None, dt.datetime(2024, 4, 1))], schemas.RESPONSE_LOG)
    catalogue = spark.createDataFrame([(1, "boardgame", "game 1", "", "", "", 350), (2, "boardgame", "game 2", "", "", "", 150)], schemas.CATALOGUE)
    ratings = spark.createDataFrame([(1, "ann", 1, 1, 7.0, ""), (2, "bo", 2, 2, 7.0, "")], schemas.ITEM_RATINGS)
    outcomes = _outcomes(spark, (4, _url([1], 3), 200, _payload((1, ["cy", "ann"], 350))), (5, _url([3]), 200, _payload((3, ["di"], 250))), (6, _url([1], 2), None, None))
    run = lambda folder, given=outcomes: increments.ingest_fetch_round_into(catalogue, log, given, ratings, folder)
    want = _plan(run(f"{scratch_dir}/whole"))
    # Page 3 of game 1 has come; its broken page 4 and all of game 3, which is new, have not.
    assert [(page, ids) for _, page, _, ids, _ in want] == [(4, [1]), (3, [3]), (2, [1, 2, 3])]
    assert want[0][-1] == f"{BASE}id=1&ratingcomments=1&stats=0&pagesize=100&page=4"

    write, folder = Rounds.write, f"{scratch_dir}/stopped"
    for tables in (1, 4, 6):
        done = []

        def stop(self, table, key, rows):
            if len(done) == tables:
                raise KeyboardInterrupt
            done.append(table)
            write(self, table, key, rows)

        monkeypatch.setattr(Rounds, "write", stop)
        with pytest.raises(KeyboardInterrupt):
            run(folder)
        assert Rounds(spark, folder).read("ratings", increments.ADDED).count() == 0
    monkeypatch.setattr(Rounds, "write", write)
    assert _plan(run(folder)) == want == _plan(run(folder))
    added = sorted((r.rating_id, r.username, r.user_id) for r in Rounds(spark, folder).read("ratings", increments.ADDED).collect())
    assert added == [(3, "cy", 3), (4, "ann", 1), (5, "di", 4)]
    later = _outcomes(spark, (5, _url([3]), 200, _payload((3, ["di"], 250))), (7, _url([1, 2, 3], 2), 200, _payload((2, ["ed"], 99))))
    assert [(page, ids) for _, page, _, ids, _ in _plan(run(folder, later))] == [(4, [1]), (3, [3])]
    assert Rounds(spark, folder).read("log", increments.LOG).count() == 4


def test_keys_do_not_depend_on_order(spark):
    ids = spark.createDataFrame([(i,) for i in (5, 3, 9, 3)], "raw_id long")
    assert round_key(ids) == round_key(ids.distinct().orderBy("raw_id")) != round_key(ids.replace(5, 4))
    assert round_key(ids.limit(0)).startswith("0")


def test_a_log_without_requests_gives_no_plan(spark):
    with pytest.raises(ValueError, match="no request URL"):
        crawl_plan.request_base(spark.createDataFrame([(1, "about", "200", None, None)], schemas.RESPONSE_LOG))


def test_no_comment_is_sorted_or_stored_to_number_ratings(spark):
    rows = parse.rating_rows(read_table(spark, sf_folder("sf0.001"), "response_log"))
    plan = parse.rating_table(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "comment" in plan and not any("comment" in line for line in plan.splitlines() if "Sort" in line or "LogicalRDD" in line)
