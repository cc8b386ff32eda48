"""Best-fit packing of tokenised documents into sequences of a fixed length."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ratingforge.llm.tables import documents, free_unused, keep_in_worker, settle, slices, tokenizer_file
from ratingforge.llm.words import FEW_REMEMBERED, REMEMBERED, WordTokenizer

PLAN = "length int, first_rank long, last_rank long, first_bin long, per_bin long, place long"


# How byte-level BPE cuts a text before it merges bytes.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts with such a run of white space or of other characters are beyond tiktoken's pattern matching or slow.
LONG_RUN = re.compile(r"\s{1000}|\S{1000}")


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_tokenizer(path: str, remembered: int = REMEMBERED) -> WordTokenizer:
    """The byte-level BPE of a tokenizers file.

    The vocabulary is read by the tokenizers library and run by tiktoken, which gives the same ids
    (tokens are numbered in the order of their merges) in a quarter of the time and memory.  The library
    itself is loaded again for the few texts with a long run.
    """
    import tiktoken
    from tokenizers import Tokenizer

    library, alphabet = Tokenizer.from_file(path), byte_alphabet()
    special = {t.content: i for i, t in library.get_added_tokens_decoder().items()}
    ranks = {bytes(map(alphabet.__getitem__, token)): i for token, i in library.get_vocab(with_added_tokens=False).items()
             if token not in special}
    core = tiktoken.Encoding("byte-level", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=special)
    again = cache(lambda: Tokenizer.from_file(path))

    def encode(text: str) -> list[int]:
        if len(text) >= 1000 and LONG_RUN.search(text):
            return again().encode(text, add_special_tokens=False).ids
        # Few texts hold a special token, and looking for them with each word takes tiktoken long.
        return core.encode(text, allowed_special="all") if any(map(text.__contains__, special)) else core.encode_ordinary(text)

    # A space belongs to the word after it, unless white space follows.
    return WordTokenizer(lambda texts: [encode(t) for t in texts], " ", lambda w: not w or w[0].isspace(), remembered)


class OpenBins:
    """Open bins by remaining capacity, under a segment tree that finds the tightest fit.

    Bins with the same room left are alike, so a leaf holds runs of bin numbers and the tree
    needs one leaf per capacity however many bins there are.
    """

    def __init__(self, capacity: int):
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self.size = 1 << capacity.bit_length()
        self.tree = [False] * (2 * self.size)

    def _mark(self, room: int) -> None:
        i = self.size + room
        self.tree[i] = bool(self.runs[room])
        while i > 1:
            i //= 2
            self.tree[i] = self.tree[2 * i] or self.tree[2 * i + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.runs[room].append((first, count))
            self._mark(room)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Takes out a run of the bins with the least room for ``length``: room, first bin, count."""
        i = self.size + length
        if not self.tree[i]:
            while i > 1 and (i % 2 or not self.tree[i + 1]):
                i //= 2
            if i <= 1:
                return None
            i += 1
            while i < self.size:
                i = 2 * i if self.tree[2 * i] else 2 * i + 1
        room = i - self.size
        first, count = self.runs[room].pop()
        self._mark(room)
        return room, first, count


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Pieces of one length are alike, so the tree is asked once for each run of them: a bin that has
    just taken a piece stays the tightest for the next of that length until it is full.  Returns
    rows as in ``PLAN``: pieces ``first_rank`` to ``last_rank`` of a length fill bins from
    ``first_bin`` on, ``per_bin`` in each, from position ``place``.  Each run's room at least
    halves when it is used, which bounds the plan by the capacity, not by the number of pieces.
    """
    bins, plan, opened = OpenBins(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            found = bins.take(length)
            if found is None:
                need = -(-left // (capacity // length))
                found, opened = (capacity, opened, need), opened + need
            room, first, count = found
            per = min(room // length, left)
            full = min(count, left // per)
            plan.append((length, rank, rank + full * per - 1, first, per, capacity - room))
            bins.add(room - per * length, first, full)
            bins.add(room, first + full, count - full)
            rank, left = rank + full * per, left - full * per
    return plan


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Packs all texts into as few sequences of at most ``capacity`` tokens as best fit finds.

    A text becomes its token ids by the byte-level BPE file ``tokenizer``, then ``end_id``.  Only
    longer ones are cut, into pieces of ``capacity`` tokens after a first piece with the rest.

    The tokenised pieces are written once with their rank among pieces of the same length in
    their task.  The driver sees the histogram of lengths only, plans the bins on it, and sends
    back a plan of bounded size; a piece finds its bin by length and global rank.

    Returns the id column and, per piece, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``, and with ``with_ids`` the token ``ids`` themselves.  A null or empty text is a
    piece with ``end_id`` alone, repeated rows are packed each, other columns are dropped, no rows give no sequences.
    """
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered = FEW_REMEMBERED if with_ids else REMEMBERED
        words = keep_in_worker(("bytes", tokenizer, remembered), lambda: byte_tokenizer(tokenizer, remembered))
        task, ranks, end = TaskContext.get().partitionId(), [0] * (capacity + 1), end_id.to_bytes(4, "little")
        # Ids that go on to the output take memory of their own beside those of the slice, so slices are
        # smaller then and each one's memory is given back before the next.
        for part in slices(batches, most_bytes=(2 if with_ids else 8) << 20):
            ids, offsets = words.ids(part.column(1))
            rows: list[tuple[int, ...]] = []
            tokens = np.insert(ids, offsets[1:], end_id).astype(np.int32) if with_ids else np.zeros(0, np.int32)
            raw = memoryview(ids.astype("<u4", copy=False)).cast("B")
            for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                total, start, piece = b - a + 1, 0, 0
                while start < total:
                    length = (total - start) % capacity or capacity
                    stop = start + length
                    crc = zlib.crc32(raw[4 * (a + start):4 * min(a + stop, b)])
                    if stop == total:
                        crc = zlib.crc32(end, crc)
                    rows.append((row, piece, start, length, crc, ranks[length]))
                    ranks[length] += 1
                    start, piece = stop, piece + 1
            row, *columns = zip(*rows)
            # Pieces follow each other as their tokens do.
            ends = np.concatenate([[0], np.cumsum(columns[2])]) if with_ids else np.zeros(len(rows) + 1)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(row)), *[pa.array(c, pa.int64()) for c in columns], pa.array([task] * len(rows), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens))],
                ["id", "piece", "start", "length", "crc", "rank", "task", "ids"])
            if with_ids:
                del ids, tokens, raw, row, columns, rows, ends
                free_unused()
        free_unused()

    kind = docs.schema[id_column].dataType.simpleString()
    pieces = settle(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        tokenize, f"id {kind}, piece long, start long, length long, crc long, rank long, task long, ids array<int>"))
    runs = pieces.groupBy("length", "task").count()
    counts = {r["length"]: r["n"] for r in runs.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = docs.sparkSession.createDataFrame(plan_bins(counts, capacity), PLAN)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # Settled, so that the planner sends it to the pieces while it is small and moves none of them.
    before = settle(runs.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.expr("before + rank")).drop("before")
    placed = ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"])
                         & F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
    return placed.select(
        F.col("id").alias(id_column), F.col("piece").cast("int"), "start", ranked["length"], F.col("crc").alias("ids_crc32"),
        F.expr("first_bin + (rank - first_rank) div per_bin").alias("sequence_id"),
        (F.col("place") + F.expr("(rank - first_rank) % per_bin") * ranked["length"]).alias("offset"), *["ids"] * with_ids)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
