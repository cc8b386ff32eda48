"""SentencePiece models run by the tokenizers library: encoding, decoding and a parity check."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from ratingforge.llm.tables import documents, slices, tokenizer_file
from ratingforge.llm.words import WordTokenizer

SPACE = "▁"  # stands for a space in the pieces
UNIGRAM, BPE = 1, 2
UNKNOWN, CONTROL, USER_DEFINED, BYTE = 2, 3, 4, 6  # kinds of pieces


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protobuf message; fixed-width values stay bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        width = {1: 8, 5: 4}.get(key & 7)
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = width or varint()
            yield key >> 3, data[at:at + size]
            at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file says.  Numbers in ``read`` are those of its fields."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    character_map: bytes = b""
    dummy_prefix: bool = True
    extra_spaces_go: bool = True

    @classmethod
    def read(cls, path: str) -> PieceModel:
        model = cls()
        with open(path, "rb") as file:
            data = file.read()
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                model.pieces.append((piece[1].decode(), struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0, piece.get(3, 1)))
            elif number == 2:
                trainer = dict(_fields(value))
                model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
            elif number == 3:
                rules = dict(_fields(value))
                model.character_map = rules.get(2, b"")
                model.dummy_prefix, model.extra_spaces_go = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        return model

    def surfaces(self) -> pa.Array:
        """The bytes that each piece stands for in a text; a byte piece is written <0xNN>."""
        return pa.array([bytes([int(p[3:-1], 16)]) if kind == BYTE else p.replace(SPACE, " ").encode()
                         for p, _, kind in self.pieces], pa.large_binary())

    @property
    def separable(self) -> bool:
        """Whether no piece has a space after another character, so that texts can be cut at spaces."""
        return not self.extra_spaces_go and self.dummy_prefix and not any(SPACE in p.lstrip(SPACE) for p, _, _ in self.pieces)

    def tokenizer(self):
        """The same model for the tokenizers library."""
        from tokenizers import Regex, Tokenizer, decoders, models, normalizers

        unknown = next((i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN), None)
        if self.kind == UNIGRAM:
            core = models.Unigram([(p, s) for p, s, _ in self.pieces], unknown, self.byte_fallback)
        elif self.kind == BPE:
            ids = {p: i for i, (p, _, _) in enumerate(self.pieces)}
            # Better pieces are merged first; a piece may come from several pairs.
            merges = [(a, b) for _, _, _, a, b in sorted(
                (-score, ids[p[:i]], ids[p[i:]], p[:i], p[i:]) for p, score, kind in self.pieces if kind == 1
                for i in range(1, len(p)) if p[:i] in ids and p[i:] in ids)]
            core = models.BPE(ids, merges, unk_token=None if unknown is None else self.pieces[unknown][0],
                              fuse_unk=True, byte_fallback=self.byte_fallback)
        else:
            raise ValueError(f"model kind {self.kind} has no counterpart")
        result = Tokenizer(core)
        steps = [normalizers.Precompiled(self.character_map)] if self.character_map else []
        if self.extra_spaces_go:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(SPACE))
        result.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
        result.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(),
                                            *[decoders.Strip(" ", 1, 0)] * self.dummy_prefix])
        return result


class PieceCodec:
    """A model under both libraries."""

    def __init__(self, model_file: str, threads: int):
        os.environ |= {"TOKENIZERS_PARALLELISM": "true", "RAYON_NUM_THREADS": str(threads)}
        from sentencepiece import SentencePieceProcessor

        model = PieceModel.read(model_file)
        self.ours, self.theirs, self.threads = model.tokenizer(), SentencePieceProcessor(model_file=model_file), threads
        self.surfaces, self.lead = model.surfaces(), " " if model.dummy_prefix else ""
        self.words = WordTokenizer(self.encode, "", (lambda w: not w or SPACE in w) if model.separable else lambda w: True)

    def encode(self, texts: list[str]) -> list[list[int]]:
        found = []
        for i in range(0, len(texts), 10_000):
            part = texts[i:i + 10_000]
            found += [e.ids if t else [] for t, e in zip(part, self.ours.encode_batch_fast(part, add_special_tokens=False))]
        return found

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
        """The texts whose ids follow each other in ``ids``, each from its place in ``starts``.

        The bytes of all pieces lie in a row, and texts are cut from them.  Ids that give broken characters, which no
        text encodes to, are left to the library's decoder.
        """
        parts = self.surfaces.take(pa.array(ids))
        _, offsets, data = parts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(ids) + 1) if len(ids) else np.zeros(1, np.int64)
        joined = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1,
                                       [None, pa.py_buffer(offsets[starts]), data or pa.py_buffer(b"")])
        try:
            texts = joined.cast(pa.large_string())
        except pa.ArrowInvalid:
            lists = [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])]
            return pa.array(self.ours.decode_batch(lists, skip_special_tokens=False), pa.string())
        if self.lead:
            texts = pc.if_else(pc.starts_with(texts, self.lead), pc.utf8_slice_codeunits(texts, 1), texts)
        return texts.cast(pa.string())

    def parity(self, texts: list[str | None], ids: np.ndarray, starts: np.ndarray) -> list[bool]:
        """Whether the SentencePiece library gives each whole text the ids from its place in ``starts``."""
        theirs = self.theirs.encode([t or "" for t in texts], num_threads=self.threads)
        return [x == ids[a:b].tolist() for x, a, b in zip(theirs, starts[:-1], starts[1:])]


@lru_cache(maxsize=1)
def _codec(model_file: str, threads: int) -> PieceCodec:
    """One per worker, so that its tasks share what it knows."""
    return PieceCodec(model_file, threads)


def encode_pieces(docs: DataFrame, model_file: str, threads: int = 2,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encodes whole texts, decodes them again, and compares with the SentencePiece library.

    Returns the id column, ``ids``, ``text`` (decoded from the ids) and ``parity`` (whether the
    SentencePiece library gives the whole text the same ids).  Batches are encoded by ``threads`` threads a task.
    A null text counts as empty and gives no ids, repeated rows each get a row, other columns are
    dropped.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_file, threads)
        for part in slices(batches, most_bytes=4 << 20):
            ids, starts = codec.words.ids(part.column(1))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(starts.astype(np.int32), ids.astype(np.int32)),
                 codec.decode(ids, starts), pa.array(codec.parity(part.column(1).to_pylist(), ids, starts))], ["id", "ids", "text", "parity"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        encode, f"id {kind}, ids array<int>, text string, parity boolean").withColumnRenamed("id", id_column)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as ids of the 32,000-piece BPE model and as the texts that these decode to."""
    return encode_pieces(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))
