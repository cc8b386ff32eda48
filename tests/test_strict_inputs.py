"""Bad payloads and lines are rejected whole.  All texts here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from ratingforge.functions import xml
from ratingforge.operators import crawl_log, stats
from ratingforge.plans import increments
from ratingforge.sources import text
from ratingforge import schemas

GOOD = '<items><item type="boardgame" id="1"><comments page="1" totalitems="{}"><comment username="{}" rating="{}" value=""/></comments></item></items>'


@pytest.mark.parametrize("body, fine", [
    ("<items/>", True), ("<items></items>", True), ("<items></items>\n <!-- done --> <?end?>\n", True),
    ('<?xml version="1.0"?>\n<items a="b"/>\n', True), ("<items></items>tail", False), ("<items/>tail", False),
    ("<items><!-- </items> --></items>", True), ("<!-- <a> --><items>\n</items >", True), ("<items><![CDATA[</items>]]></items>", True),
    ("<items><items></items><items/></items>", True), ("<items a='/>' b=\"</\"/>", False), ("<items a='/>'></items>", True), ("<items/><items></items>", False),
    ("<items></items><!-- x --><b/>", False), ("<items></items><![CDATA[x]]>", False), ("<items><itemsize/></items>", True),
    ("<items></items><items></items>", False), ("<items></items><open>", False), ("<items>", False)])
def test_nothing_may_follow_the_root(spark, body, fine):
    df = spark.createDataFrame([(body,)], "t string")
    assert df.select(xml.is_well_formed(xml.parse_payload(F.col("t")))).first()[0] is fine


@pytest.mark.parametrize("value, want", [("7", 7.0), (" 7.5 ", 7.5), (".5", 0.5), ("1e1", 10.0), ("NaN", None), ("Infinity", None),
                                         ("1e400", None), ("7d", None), ("N/A", None), ("", None)])
def test_ratings_are_finite_decimals(spark, value, want):
    assert spark.createDataFrame([(value,)], "t string").select(xml.number_or_null(F.col("t"))).first()[0] == want


@pytest.mark.parametrize("line", ["1,,5", "1,2,NaN", "", "1,2", "1,2,3,4", "x,2,3"])
def test_every_bad_line_fails_every_read(spark, scratch_dir, line):
    path = f"{scratch_dir}/lines"
    spark.createDataFrame([("1,2,3.5",), (line,)], "value string").coalesce(1).write.text(path)
    rows = text.read_ratings_csv(spark, path)
    for action in (rows.collect, rows.count, rows.select(rows.columns[0]).collect):
        with pytest.raises(Exception, match="not a rating line"):
            action()


def _log(spark, bodies):
    return spark.createDataFrame([(i + 1, f"http://api/{i}", "200", b, None) for i, b in enumerate(bodies)], schemas.RESPONSE_LOG)


def test_a_refetch_with_a_lower_total_keeps_the_larger(spark):
    row = crawl_log.crawl_completeness(_log(spark, [GOOD.format(350, "a", 5), GOOD.format(90, "a", 5)])).first()
    assert (row.total_items, row.pages_seen, row.pages_expected) == (350, 1, 4)


def test_distinct_raters_of_many_small_items(spark):
    ratings = spark.range(240_000).select((F.col("id") % 20_000).alias("item_id"), F.col("id").cast("string").alias("username"))
    assert stats.approx_distinct_raters(ratings).where("raters_estimate <> 12").isEmpty()


def _outcomes(spark, first, *bodies):
    rows = [(first + i, "http://api", 200, b, None, None) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.TABLES["fetch_outcomes"])


def test_ids_stay_when_batches_follow_and_are_run_again(spark, scratch_dir):
    ratings = spark.createDataFrame([(1, "a", 1, 1, 5.0, "")], schemas.TABLES["item_ratings"])
    one, two = _outcomes(spark, 10, GOOD.format(1, "x", 5), GOOD.format(1, "y", 6)), _outcomes(spark, 20, GOOD.format(1, "z", 7))
    known, none = _outcomes(spark, 30, GOOD.format(1, "x", 8)), _outcomes(spark, 40, "<items/>")
    names = lambda batch: sorted(map(tuple, increments.extend_user_dictionary_into(ratings, batch, f"{scratch_dir}/names").collect()))
    rows = lambda batch: sorted((r.rating_id, r.username, r.user_id) for r in
                                increments.append_outcome_ratings_into(ratings, batch, f"{scratch_dir}/rows").collect())
    assert names(none) == [] and rows(none) == []
    for _ in range(2):
        assert [names(b) for b in (one, two, known)] == [[("x", 2), ("y", 3)], [("z", 4)], []]
        assert [rows(b) for b in (one, two, known)] == [[(2, "x", 2), (3, "y", 3)], [(4, "z", 4)], [(5, "x", 2)]]
