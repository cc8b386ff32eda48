"""Ranked lexical search of all documents for a set of items, by masks of matched terms."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ratingforge.llm.tables import documents, settle, slices, text_bytes
from ratingforge.sources.tables import read_table

# Pairs of an item and a term that are searched for in one pass over the documents, about 20 MB in a task.
PAIRS = 500_000
GROUP = 32_768  # documents whose masks are grouped at a time
CELLS = 1 << 26  # of documents by terms of one item, at most
FIRST = 64  # documents scored before the next look at the limit
NO_ID = np.iinfo(np.int64).min

# Lower case for A-Z; ASCII letters and digits and all other characters stay, the rest become spaces.
_FOLD = bytes(b | 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts in a row, and where each text's begin.  Empty strings stand between separators."""
    data, offsets = text_bytes(texts)
    folded = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data.tobytes().translate(_FOLD)))
    lists = pc.split_pattern(folded, " ")
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), out=starts[1:])
    return lists.flatten(), starts


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        terms, starts = split_terms(part.column(1))
        found = pa.RecordBatch.from_arrays([part.column(0).take(pa.array(np.repeat(np.arange(part.num_rows), np.diff(starts)))), terms.cast(pa.string())],
                                           ["item", "term"])
        yield found.filter(pc.not_equal(found.column(1), ""))


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Length of each text in terms, and how often it holds those of the ``vocabulary``: text, term, times."""
    terms, starts = split_terms(texts)
    filled = np.concatenate([[0], np.cumsum(pc.binary_length(terms).to_numpy(zero_copy_only=False) > 0)])
    known = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(starts))[known >= 0]
    pair, times = np.unique(text * len(vocabulary) + known[known >= 0], return_counts=True)
    return np.diff(filled[starts]), *np.divmod(pair, len(vocabulary)), times


@dataclass
class Query:
    """Items as numbers of the terms they hold, with what the scores need to know of the corpus."""

    items: list[np.ndarray]
    weights: np.ndarray
    documents: int
    length: int

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        # Python's integers, as the product may exceed 64 bits.
        return np.array([10 + 90 * n * self.documents // self.length for n in lengths.tolist()], np.int64)


class MaskGroups:
    """Postings of a group of documents that are scored by the masks of an item's terms they match."""

    def __init__(self, query: Query, ids: np.ndarray, lengths: np.ndarray, docs: np.ndarray, terms: np.ndarray, times: np.ndarray):
        self.ids = ids
        scores = query.weights[terms] * (10**9 * times // (1000 * times + 8 * query.damping(lengths)[docs]))
        order = np.argsort(terms, kind="stable")
        self.docs, self.scores = docs[order], scores[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(query.weights) + 1))

    def best(self, terms: np.ndarray, k: int, found: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """``found`` (scores and ids of the best so far) with the better ones of this group.

        The bitmaps of the terms, side by side, give each document's mask.  A mask's documents score no
        more than the sum of its terms' highest scores, so masks are taken by that sum, and the search
        ends once it is below the k-th best score.
        """
        lists = [(self.docs[a:b], self.scores[a:b]) for a, b in zip(self.starts[terms], self.starts[terms + 1]) if b > a]
        if not lists:
            return found
        present = np.zeros((len(lists), len(self.ids)), bool)
        for row, (docs, _) in zip(present, lists):
            row[docs] = True
        packed = np.ascontiguousarray(np.packbits(present, axis=0).T)
        masks, group = np.unique(packed.view(f"V{packed.shape[1]}").ravel(), return_inverse=True)
        bits = np.unpackbits(masks.view(np.uint8).reshape(len(masks), -1), axis=1, count=len(lists))
        highest = bits @ np.array([scores.max() for _, scores in lists])
        by_limit = np.argsort(-highest[group], kind="stable")
        limits = highest[group][by_limit]
        at, step = 0, FIRST
        while at < len(limits):
            # Equal scores go by id, so masks that could reach the k-th best are still to be seen.
            least = max(found[0][k - 1], 1) if len(found[0]) == k else 1
            end = min(at + step, int(np.searchsorted(-limits, -least, "right")))
            if end <= at:
                break
            chosen = np.sort(by_limit[at:end])
            total = np.zeros(len(chosen), np.int64)
            for docs, scores in lists:
                place = np.minimum(np.searchsorted(docs, chosen), len(docs) - 1)
                total += np.where(docs[place] == chosen, scores[place], 0)
            scores, ids = np.concatenate([found[0], total]), np.concatenate([found[1], self.ids[chosen]])
            order = np.lexsort((ids, -scores))[:k]
            found = scores[order], ids[order]
            at, step = end, 2 * step
        keep = found[0] > 0
        return found[0][keep], found[1][keep]


def _search(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """``item``, ``id`` and ``score`` of the best documents of each task for the items in ``asked`` (item, term)."""
    pairs = asked.toArrow().combine_chunks()
    terms, items = pairs["term"].combine_chunks().dictionary_encode(), pairs["item"].combine_chunks().dictionary_encode("encode")
    vocabulary, names = terms.dictionary.cast(pa.large_string()), items.dictionary
    if not len(names):
        return docs.sparkSession.createDataFrame([], "item long, id long, score long")
    term, item = terms.indices.to_numpy(), items.indices.to_numpy()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            lengths, text, terms, times = count_terms(part.column(1), vocabulary)
            ends = pa.array(np.searchsorted(text, np.arange(len(lengths) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lengths), *[pa.ListArray.from_arrays(ends, pa.array(x)) for x in (terms, times)]],
                                             ["id", "n", "terms", "times"])

    counts = settle(docs.mapInArrow(count, "id long, n long, terms array<long>, times array<long>").where("n > 0"))
    n, length = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each term asked for
        holding[row["term"]] = row["count"]
    weights = np.array([floor(1000 * log((2 * n + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    query = Query([term[item == i] for i in range(len(names))], weights, n, length)
    most = max(1, min(GROUP, CELLS // max(map(len, query.items), default=1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(query.items)
        waiting: list[pa.RecordBatch] = []

        def look(rows: pa.Table) -> None:
            ids, lengths, terms, times = (c.combine_chunks() for c in rows.columns)
            doc = np.repeat(np.arange(len(ids)), pc.list_value_length(terms).to_numpy())
            groups = MaskGroups(query, ids.fill_null(NO_ID).to_numpy(), lengths.to_numpy(), doc, terms.flatten().to_numpy(), times.flatten().to_numpy())
            for i, wanted in enumerate(query.items):
                best[i] = groups.best(wanted, k, best[i])

        for batch in batches:
            waiting.append(batch)
            while sum(b.num_rows for b in waiting) >= most:
                table = pa.Table.from_batches(waiting)
                look(table.slice(0, most))
                waiting = table.slice(most).to_batches()
        if waiting:
            look(pa.Table.from_batches(waiting))
        scores, ids = (np.concatenate(x) for x in zip(*best))
        items = np.repeat(np.arange(len(best)), [len(s) for s, _ in best])
        yield pa.RecordBatch.from_arrays([names.take(pa.array(items)), pa.array(ids, mask=ids == NO_ID), pa.array(scores)],
                                         ["item", "id", "score"])

    return counts.mapInArrow(search, "item long, id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each item by the terms they share.

    Terms are runs of letters, digits and non-ASCII characters; only A-Z are lower-cased.  A term is worth
    more the fewer documents hold it and, up to a limit, the oftener a document does, for its length.  All
    counts cover all documents.  These are read once for every ``PAIRS`` terms of items.

    Returns the item column, ``rank`` (from 1, ties to the smaller id), the id column and ``score``, all
    above 0.  Rows that repeat an item's id are one item.  Null texts have no terms, null ids come first
    among ties, repeated documents rank each, other columns are dropped.  Ids are whole numbers.
    """
    asked = settle(items.select(F.col(item_column).cast("long").alias("item"), F.col(item_text_column).alias("text"))
                   .mapInArrow(_item_terms, "item long, term string").distinct())
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    passes = -(-asked.count() // PAIRS) or 1
    found = reduce(DataFrame.union, [_search(texts, asked.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == i), k) for i in range(passes)])
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select(
        F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return rank_documents(documents(spark, folder), read_table(spark, folder, "benchmark"))
