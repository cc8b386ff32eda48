"""Properties of request batching and dense numbering over generated inputs."""

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from ratingforge.operators import crawl_plan
from ratingforge.operators.numbering import number_in_order

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
counts = st.lists(st.integers(min_value=0, max_value=2500), min_size=0, max_size=40)


@SETTINGS
@given(counts=counts, size=st.integers(min_value=1, max_value=7))
def test_every_item_page_is_in_exactly_one_batch(spark, counts, size):
    items = spark.createDataFrame([(i + 1, c) for i, c in enumerate(counts)],
                                  "item_id long, ratings_count int")
    pages = crawl_plan.expand_pages(items)
    batches = crawl_plan.batch_by_page(pages, size).collect()
    seen = sorted((b.page, i) for b in batches for i in b.ids)
    want = sorted((p, i + 1) for i, c in enumerate(counts) for p in range(2, c // 100 + 2))
    assert seen == want
    by_page = {}
    for b in batches:
        assert 1 <= len(b.ids) <= size and b.ids == sorted(b.ids)
        by_page.setdefault(b.page, []).append(b)
    for page_batches in by_page.values():
        page_batches.sort(key=lambda b: b.batch)
        assert [b.batch for b in page_batches] == list(range(len(page_batches)))
        assert all(len(b.ids) == size for b in page_batches[:-1])
        flat = [i for b in page_batches for i in b.ids]
        assert flat == sorted(flat)


@SETTINGS
@given(keys=st.lists(st.integers(min_value=-10**12, max_value=10**12), unique=True, max_size=300),
       parts=st.integers(min_value=1, max_value=9), start=st.integers(min_value=0, max_value=5))
def test_numbering_is_dense_and_independent_of_partitioning(spark, keys, parts, start):
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    got = sorted((r.k, r.n) for r in number_in_order(df, ["k"], "n", start).collect())
    assert got == [(k, start + i) for i, k in enumerate(sorted(keys))]
    desc = number_in_order(df, [F.col("k").desc()], "n", start).collect()
    assert sorted((r.k, r.n) for r in desc) == sorted(
        (k, start + i) for i, k in enumerate(sorted(keys, reverse=True)))


ALPHABET = ".\u0001\u0007\t\n\u200b\ufeff\u00a0aZ<>&;#\u00e9\U0001f600 "


@SETTINGS
@given(texts=st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=60))
def test_cleaning_matches_the_plain_rule(spark, texts):
    from ratingforge.functions.text import repair_payload
    from tests.brute_force import repair
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", repair_payload(F.col("t")).alias("c")).collect()}
    assert got == {i: repair(t) for i, t in enumerate(texts)}
