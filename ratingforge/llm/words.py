"""Tokenising whole texts with one library call per distinct word.

Corpora repeat their words, and a BPE never merges across the start of a word.  Texts are cut at
spaces, each distinct word is tokenised once, and the texts are put together from the results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words that a worker remembers from one slice to the next, about 100 MB.
REMEMBERED = 500_000
# The same where memory is short: enough for the frequent words, about 20 MB.
FEW_REMEMBERED = 100_000


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, the number of the word at each place, and where each text begins.

    Texts are cut at single spaces, so an empty text has one empty word and n spaces make n + 1
    words.  Nulls count as empty texts.
    """
    lists = pc.split_pattern(texts.cast(pa.string()).fill_null(""), " ")
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), out=starts[1:])
    coded = lists.flatten().dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), starts


def any_per_text(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether a text (which has one word at least) has a flagged word."""
    if len(starts) == 1:
        return np.zeros(0, bool)
    return np.logical_or.reduceat(flags, starts[:-1])


def forget_others(known: dict, words: list[str]) -> None:
    """Keeps what is known of ``words``, which has the frequent ones, and drops the rest."""
    kept = {w: known[w] for w in words if w in known}
    known.clear()
    known.update(kept)


class WordTokenizer:
    """Token ids of whole texts.

    ``encode`` gives the ids of each of a list of texts, exactly as the library would.  ``lead``
    is what stands before a word that isn't a text's first.  ``inseparable`` tells whether a text
    must not be cut before a word; such texts go to ``encode`` whole.  Up to ``remembered`` words are
    kept with their ids.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], lead: str,
                 inseparable: Callable[[str], bool], remembered: int = REMEMBERED):
        self.encode, self.lead, self.inseparable, self.remembered = encode, lead, inseparable, remembered
        self.known: dict[str, bytes] = {}

    def _bytes(self, words: list[str]) -> list[bytes]:
        known = self.known
        new = [w for w in words if w not in known]
        if len(known) + len(new) > self.remembered:
            forget_others(known, words)
        for i in range(0, len(new), 50_000):
            part = new[i:i + 50_000]
            known.update(zip(part, (np.asarray(x, np.uint32).tobytes() for x in self.encode(part))))
        return [known[w] for w in words]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offset where each text's begin."""
        distinct, codes, starts = split_words(texts)
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        words = distinct.to_pylist()
        keys, codes = [self.lead + w for w in words], codes.astype(np.int64)
        odd = np.fromiter(map(self.inseparable, words), bool, len(words))[codes]
        odd[starts[:-1]] = False
        odd = any_per_text(odd, starts)
        if self.lead:
            first = pa.array(codes[starts[:-1]]).dictionary_encode()
            codes[starts[:-1]] = len(keys) + first.indices.to_numpy(zero_copy_only=False)
            keys += [words[i] for i in first.dictionary.to_pylist()]
        found = self._bytes(keys)
        ends = np.zeros(len(keys) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4, out=ends[1:])
        table = pa.LargeListArray.from_arrays(ends, np.frombuffer(b"".join(found), np.uint32))
        lengths = np.concatenate([[0], np.cumsum(np.diff(ends)[codes])])
        values = table.take(pa.array(codes)).flatten().to_numpy(zero_copy_only=False)
        offsets = lengths[starts]
        if not odd.any():
            return values, offsets
        parts = [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        where = np.flatnonzero(odd)
        for i, ids in zip(where, self.encode(texts.take(pa.array(where)).to_pylist())):
            parts[i] = np.asarray(ids, np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
