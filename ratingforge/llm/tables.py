"""What the corpus operators share: reading tables, cutting lineage, bounded Arrow slices."""

from __future__ import annotations

import ctypes
import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ratingforge.session import work_folder
from ratingforge.sources.tables import read_table

# A broadcast side holds at most this many keys (16 bytes each, about 32 MB in a task).
BROADCAST_KEYS = 2_000_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "embeddings")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, which is ``$TOKENIZER_DIR`` unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def settle(df: DataFrame) -> DataFrame:
    """Writes ``df`` once to a table in the shared work folder and goes on from there.

    A lost executor then costs a re-read, later passes see the same rows, and the planner knows
    their size.  The tables stay until the work folder is cleared, as results may still read them.
    """
    path = work_folder(df.sparkSession, "settled", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_matching(df: DataFrame, keys: DataFrame, column: str, others: bool = False, few: int = BROADCAST_KEYS) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among ``keys`` (unique and settled), or all ``others``.

    Up to ``few`` keys are sent to the rows; beyond that both sides are shuffled.
    """
    side = F.broadcast(keys) if keys.count() <= few else keys
    return df.join(side, column, "left_anti" if others else "left_semi")


_kept: tuple[object, object] = (None, None)


def keep_in_worker(key: object, make: Callable[[], object]) -> object:
    """What ``make`` builds, kept for the next tasks of this Python worker.

    A worker keeps one such thing: whoever asks for another first frees the memory of the last.
    """
    global _kept
    if _kept[0] != key:
        _kept = (None, None)
        free_unused()
        _kept = (key, make())
    return _kept[1]


def free_unused() -> None:
    """Gives back the memory that Arrow and the C library hold in reserve, as idle workers live on beside later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: int = 1,
           most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts record batches so that the texts of a slice hold at most ``most_bytes``.

    A single longer text makes a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(column).cast(pa.large_binary())
        offsets = np.frombuffer(sizes.buffers()[1], np.int64, len(sizes) + 1, sizes.offset * 8)
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the offset where each starts (nulls are empty)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]
