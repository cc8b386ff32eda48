"""Near-duplicate documents by collisions of MinHash signature coordinates."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ratingforge.llm.components import components
from ratingforge.llm.tables import documents, keep_matching, settle, slices, text_bytes

SHINGLE = 5  # words
COORDINATES = 128
POSTED = 32  # coordinates by which texts meet
MISSED = 1.9e-5  # share of the pairs just similar enough that either match threshold may lose
BLOCK = 1024  # members of a posting list compared at a time

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNSTEP = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_PLACE = _RANDOM.integers(0, 2**64, SHINGLE, dtype=np.uint64) | np.uint64(1)
_HASH = (_RANDOM.integers(0, 2**64, COORDINATES, dtype=np.uint64) | np.uint64(1))[:, None]
_COORDINATE = np.arange(COORDINATES, dtype=np.uint64) * _STEP


def least_matches(coordinates: int, percent: int) -> int:
    """In how many of its coordinates a pair with a similarity of ``percent`` / 100 agrees, but for ``MISSED``."""
    p, below = percent / 100, 0.0
    for t in range(coordinates + 1):
        below += comb(coordinates, t) * p**t * (1 - p)**(coordinates - t)
        if below > MISSED:
            return t
    return coordinates


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct five-word shingles of each text as sorted 64-bit hashes.

    Words end at white space (space, tab to carriage return).  A text of fewer words has its whole
    sequence as its one shingle, one without words has none.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return [np.zeros(0, np.uint64)] * len(texts)
    inside = (data != 32) & ((data < 9) | (data > 13))
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets[:-1]] = True  # a word ends with its text
    begins = np.flatnonzero(inside & (fresh[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (np.concatenate([fresh[1:-1], [True]]) | ~np.concatenate([inside[1:], [False]]))) + 1
    # Polynomial hashes of all words from one running sum.
    power = np.full(len(data), _STEP)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * power)])
    power[1:] = _UNSTEP
    np.multiply.accumulate(power, out=power)
    words = _mix((total[ends] - total[begins]) * power[begins])
    first = np.searchsorted(begins, offsets)
    if len(words) >= SHINGLE:
        windows = _mix(sum(words[i:len(words) - SHINGLE + 1 + i] * _PLACE[i] for i in range(SHINGLE)))
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= SHINGLE:
            sets.append(np.unique(windows[a:b - SHINGLE + 1]))
        elif b > a:
            sets.append(_mix(np.sum(words[a:b] * _PLACE[:b - a], keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each coordinate's hash function."""
    least = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[None, i:i + 2048] * _HASH).min(1), out=least)
    return _mix(least + _COORDINATE)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, most_bytes=2 << 20):
        sets = shingle_sets(part.column(1))
        signs = np.stack([signature(s) for s in sets])
        prints = np.array([[_mix(s).sum(), np.bitwise_xor.reduce(_mix(s + _STEP))] for s in sets], np.uint64).view(np.int64)
        tokens = pa.FixedSizeListArray.from_arrays(pa.array(signs[:, :POSTED].ravel().view(np.int64)), POSTED)
        yield pa.RecordBatch.from_arrays(
            [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]),
             tokens.cast(pa.list_(pa.int64())), pa.array([s.tobytes() for s in signs.astype(np.uint8)], pa.binary())],
            ["id", "n", "print_a", "print_b", "tokens", "signature"])


def _shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, most_bytes=2 << 20):
        yield pa.RecordBatch.from_arrays(
            [part.column(0), pa.array([s.tobytes() for s in shingle_sets(part.column(1))], pa.binary())], ["id", "shingles"])


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share ``percent`` / 100 or more of their union."""
    small, large = min(len(x), len(y)), max(len(x), len(y))
    if 100 * small < percent * large:
        return False
    both = np.concatenate([x, y])
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (small + large - shared)


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets are similar enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [similar(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), percent)
                    for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    with_a = pairs.join(sets.toDF("a", "x"), "a")
    return with_a.join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y").mapInArrow(check, "a long, b long")


def _compare(batches: Iterator[pa.RecordBatch], percent: int, matches: int) -> Iterator[pa.RecordBatch]:
    """Links between texts with different labels in each posting list, whose rows come together.

    Signatures pick the pairs whose full sets are compared.  A pair that meets in several lists is
    left to the one whose token is the smallest that both texts posted.
    """
    def pairs(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ids, labels, side = (rows.column(i).to_numpy() for i in (3, 4, 5))
        signs = np.frombuffer(b"".join(rows.column(6).to_pylist()), np.uint8).reshape(-1, COORDINATES)
        posted, token = [set(x) for x in rows.column(7).to_pylist()], rows.column(0)[0].as_py()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column(8)]
        across = rows.column(1)[0] != rows.column(2)[0]
        found = []
        for i in range(len(ids) - 1):
            other = np.flatnonzero((labels[i + 1:] != labels[i]) & ((side[i + 1:] != side[i]) | (not across))) + i + 1
            if len(other):
                other = other[np.count_nonzero(signs[other] == signs[i], axis=1) >= matches]
                found += [(i, j) for j in other.tolist()
                          if min(posted[i] & posted[j]) == token and similar(sets[i], sets[j], percent)]
        where = np.array(found, np.int64).reshape(-1, 2)
        return ids[where[:, 0]], ids[where[:, 1]]

    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if rest is None else pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        keys = np.stack([rows.column(i).to_numpy() for i in range(3)])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist()]
        found = [pairs(rows.slice(a, b - a)) for a, b in zip(cuts[:-1], cuts[1:])]
        rest = rows.slice(cuts[-1])
        if found:
            a, b = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
    if rest is not None:
        a, b = pairs(rest)
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def near_duplicates(docs: DataFrame, percent: int = 85, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups documents whose shingle sets have ``percent`` / 100 or more of their union in common.

    Returns the id column, ``n_shingles``, ``component_id`` (the smallest id that links lead to)
    and ``kept`` (whether that is the row's own).  The match thresholds follow from ``percent``, which
    is 30 to 100: less similar texts may agree in none of the coordinates by which they meet.

    1. Documents with equal sets become one, whatever their number.
    2. Each posts its signature coordinates.  Two that agree in at least t of k share one of the
       k - t + 1 rarest of either, so only those are listed, and none that is unique.  Passages that
       many texts share are frequent and drop out here.
    3. In each list all members are checked against the first, which joins most copies.
    4. Only members of a list that are still apart are compared with each other, in blocks, by
       signature and then by their full sets.  Nothing but links leaves a task.

    Texts that are null or have no words have an empty set and link with nothing.  Rows with a null
    id stand alone with a null component, and are kept.  Rows that repeat an id share a component.
    Other columns are dropped.
    """
    if not 30 <= percent <= 100:
        raise ValueError(f"percent must be from 30 to 100, not {percent}")
    meeting, matches = least_matches(POSTED, percent), least_matches(COORDINATES, percent)
    text = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = settle(text.mapInArrow(_sign, "id long, n long, print_a long, print_b long, tokens array<long>, signature binary"))
    same = signed.where("n > 0 and id is not null").groupBy("n", "print_a", "print_b").agg(F.min("id").alias("first"))
    members = settle(signed.select("id", "n", "print_a", "print_b").join(same, ["n", "print_a", "print_b"], "left")
                     .select("id", "n", F.coalesce("first", "id").alias("first")))
    single = signed.where("n > 0").join(members.where("id = first").select("id").distinct(), "id", "left_semi") \
        .select("id", "tokens", "signature")

    # The rarest tokens come first; the unique ones among them meet nobody.
    tokens = single.select("id", F.explode("tokens").alias("token"))
    shared = tokens.groupBy("token").count().where("count > 1")
    ranked = tokens.join(shared, "token").groupBy("id").agg(F.sort_array(F.collect_set(F.struct("count", "token"))).alias("t"))
    posted = ranked.where(F.size("t") >= meeting) \
        .select("id", F.slice("t.token", F.lit(1), F.size("t") - (meeting - 1)).alias("posted"))
    posted = settle(posted.join(single.select("id", "signature"), "id"))
    postings = posted.select("id", F.explode("posted").alias("token"))
    lists = settle(postings.groupBy("token").agg(F.min("id").alias("first"), F.count("*").alias("size")).where("size > 1"))

    stars = settle(postings.join(lists, "token").where("id > first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct())
    listed = settle(stars.select("a").union(stars.select("b")).distinct().toDF("id"))
    sets = settle(keep_matching(text, listed, "id").dropDuplicates(["id"]).mapInArrow(_shingle, "id long, shingles binary"))
    links = settle(confirm(stars, sets, percent))
    joined = components(links).toDF("id", "label")

    labelled = posted.join(joined, "id", "left").select("id", F.coalesce("label", "id").alias("label"), "signature", "posted")
    apart = labelled.select("label", F.explode("posted").alias("token")).groupBy("token") \
        .agg(F.min("label").alias("x"), F.max("label").alias("y"), F.count("*").alias("size")).where("x <> y") \
        .select("token", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    rows = (labelled.withColumn("token", F.explode("posted")).join(apart, "token")
            .withColumn("side", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("token", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"),
                    "id", "label", "side", "signature", "posted").join(sets, "id")
            .select("token", "i", "j", "id", "label", "side", "signature", "posted", "shingles"))
    more = rows.repartition("token", "i", "j").sortWithinPartitions("token", "i", "j").mapInArrow(
        lambda batches: _compare(batches, percent, matches), "a long, b long")
    found = components(joined.toDF("a", "b").union(more)).toDF("first", "component")
    component = F.coalesce("component", "first")
    return members.join(found, "first", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the group of near copies that each belongs to."""
    return near_duplicates(documents(spark, folder))
