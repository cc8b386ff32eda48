"""Token counts of documents from the token counts of their distinct words."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from ratingforge.llm.tables import documents, slices, tokenizer_file
from ratingforge.llm.words import REMEMBERED, any_per_text, forget_others, split_words

SPACE = "▁"  # stands for a space in the pieces


@lru_cache(maxsize=1)
def _counter(model_file: str) -> PieceCounter:
    """One per worker, so that its tasks share what it knows."""
    return PieceCounter(model_file)


class PieceCounter:
    """Counts pieces once per distinct pre-token and sums them by the frequencies of a text.

    A pre-token is a word with the space before it.  No piece of such a model has a space after
    another character, so no merge crosses into the next word.  Texts with spaces in a row, at an
    end, or with the space mark itself are counted whole, as is every text if a piece breaks the rule.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.known: dict[str, int] = {}

    def pieces(self, texts: list[str]) -> list[int]:
        return [len(ids) for i in range(0, len(texts), 20_000)
                for ids in self.model.encode(texts[i:i + 20_000], num_threads=1)]

    def count(self, texts: pa.Array) -> np.ndarray:
        texts = texts.fill_null("")
        if not self.by_word:
            return np.asarray(self.pieces(texts.to_pylist()), np.int64)
        distinct, codes, starts = split_words(texts)
        words = distinct.to_pylist()
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            forget_others(self.known, words)
        self.known.update(zip(new, self.pieces(new)))
        per_word = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        counts = np.add.reduceat(per_word[codes], starts[:-1])
        odd = np.fromiter((not w or SPACE in w for w in words), bool, len(words))[codes]
        whole = any_per_text(odd, starts) & (pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0)
        if whole.any():
            counts[whole] = self.pieces(texts.filter(pa.array(whole)).to_pylist())
        return counts


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text by a SentencePiece BPE model, without special tokens.

    Returns the id column, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens).  Nothing is shuffled: a task counts each distinct word it meets once.  A null or
    empty text has no tokens, repeated rows each get a row, other columns are dropped.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_file)
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counter.count(part.column(1)))], ["id", "n"])

    text = F.coalesce(F.col(text_column), F.lit(""))
    kind = docs.schema[id_column].dataType.simpleString()
    counted = docs.select(F.struct(F.col(id_column).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"))
                          .alias("id"), text.alias("text")).mapInArrow(
        count, f"id struct<id: {kind}, n_bytes: bigint>, n bigint")
    return counted.select(F.col("id.id").alias(id_column), "id.n_bytes", F.col("n").alias("n_tokens"),
                          (F.col("n") > limit).alias("over_limit"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents by the 32,000-piece BPE model."""
    return count_tokens(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))
