"""Languages of a text as a mixture whose parts are estimated from n-gram likelihoods."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ratingforge.llm.tables import documents, free_unused, keep_in_worker, slices, text_bytes

GRAM = 4  # bytes
BUCKETS = 1 << 15
UNKNOWN = "und"
# Lower case for A-Z, a space for all other ASCII characters; other bytes stay.
_FOLD = np.array([b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint32)


def gram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte n-grams of all texts in a row, and where each text's begin."""
    data, offsets = text_bytes(texts)
    folded = _FOLD[data]
    if len(folded) < GRAM:
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    gram = folded[:-3] | folded[1:-2] << 8 | folded[2:-1] << 16 | folded[3:] << 24
    bucket = (gram * np.uint32(2654435761)) >> np.uint32(17)
    keep = gram != 0x20202020
    ends = np.minimum(np.maximum(offsets[1:] - (GRAM - 1), offsets[:-1]), len(keep))
    for i in range(1, GRAM):  # n-grams across two texts
        across = offsets[1:-1] - i
        keep[across[(across >= 0) & (across < len(keep))]] = False
    kept = np.concatenate([[0], np.cumsum(keep)])
    return bucket[keep].astype(np.int64), np.append(kept[np.minimum(offsets[:-1], len(keep))], kept[ends[-1]])


def _padded(text: str | Column) -> Column:
    """With a space before and two after it, a text of one letter still has an n-gram."""
    return F.concat(F.lit(" "), F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), F.lit("  "))


@dataclass
class LanguageModel:
    """Smoothed n-gram probabilities: a row per bucket, a column per language."""

    languages: list[str]
    chance: np.ndarray

    def mixture(self, grams: np.ndarray, rounds: int = 25, penalty: float = 4.0) -> list[tuple[str, float]]:
        """The languages of a text with their shares, largest first.

        Expectation-maximisation finds the shares under all languages.  Sets of the one, two, ...
        most likely languages are then fitted anew for as long as the likelihood rises by more
        than a charge for each language.  Overlapping n-grams count as a GRAM-th of a draw each.
        """
        counts = np.bincount(grams, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        counts, chance = counts[used].astype(float), self.chance[used]
        order = np.argsort(-self._shares(counts, chance, rounds), kind="stable")
        charge = penalty * np.log(max(counts.sum() / GRAM, 2.0))
        best, best_value = None, -np.inf
        for k in range(1, len(order) + 1):
            part = chance[:, order[:k]]
            shares = self._shares(counts, part, rounds) if k > 1 else np.ones(1)
            value = counts @ np.log(part @ shares) / GRAM - charge * k
            if value <= best_value:
                break
            best, best_value = shares, value
        found = sorted(zip((self.languages[i] for i in order), best.tolist()), key=lambda x: (-x[1], x[0]))
        return found

    @staticmethod
    def _shares(counts: np.ndarray, chance: np.ndarray, rounds: int) -> np.ndarray:
        shares = np.full(chance.shape[1], 1.0 / chance.shape[1])
        for _ in range(rounds):
            new = shares * ((counts / (chance @ shares)) @ chance) / counts.sum()
            done = np.abs(new - shares).max() < 1e-4
            shares = new
            if done:
                break
        return shares / shares.sum()


def fit_languages(docs: DataFrame, per_language: int = 5000, smoothing: float = 0.5, id_column: str = "doc_id",
                  text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learns n-gram probabilities from labelled rows.

    Of each language, about ``per_language`` rows chosen by a hash of their id are read; all, if
    it has fewer.  Rows without a text or a label are passed over.  The driver receives one count
    per language and bucket.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang")) \
        .where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int(1e6 * min(1, per_language / n)))])
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_in_worker("languages", lambda: None)  # drops what tokenizers left behind
        sums: dict[str, np.ndarray] = {}
        for part in slices(batches, most_bytes=1 << 20):
            grams, starts = gram_buckets(part.column(1))
            for lang, a, b in zip(part.column(0).to_pylist(), starts[:-1], starts[1:]):
                if lang not in sums:
                    sums[lang] = np.zeros(BUCKETS, np.int64)
                sums[lang] += np.bincount(grams[a:b], minlength=BUCKETS)
        for lang, n in sums.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(n[used])],
                                             ["lang", "bucket", "n"])

    counts = sample.select("lang", _padded("text").alias("text")).mapInArrow(count, "lang string, bucket long, n long") \
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sizes)
    table = np.zeros((BUCKETS, len(languages)))
    table[counts["bucket"], np.searchsorted(languages, counts["lang"].to_numpy(str)) if len(counts) else []] = counts["n"]
    # What a language has not shown is shared out as in all languages together.
    overall = (table.sum(1) + 1) / (table.sum() + BUCKETS)
    weight = smoothing * BUCKETS
    return LanguageModel(languages, (table + weight * overall[:, None]) / (table.sum(0) + weight))


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text",
                       into: str = "languages") -> DataFrame:
    """Adds column ``into``, an array of (lang, share), to ``docs``, largest share first.

    Reads the whole text and nothing else.  The array is empty where the text is null or has no
    letter, or if the model knows no language.  A column of that name is replaced.
    """
    def predict(texts: pa.Array) -> pa.Array:
        keep_in_worker("languages", lambda: None)
        found = []
        for part in slices([pa.RecordBatch.from_arrays([texts], ["text"])], column=0, most_bytes=1 << 20):
            grams, starts = gram_buckets(part.column(0))
            for text, a, b in zip(part.column(0), starts[:-1], starts[1:]):
                known = model.languages and b > a and any(map(str.isalpha, text.as_py()))
                found.append([{"lang": lang, "share": x} for lang, x in model.mixture(grams[a:b])] if known else [])
        free_unused()
        return pa.array(found, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))

    # Only the texts go to Python and only the languages come back.  A filter on them isn't to run it again.
    mixture = F.arrow_udf(predict, "array<struct<lang: string, share: double>>").asNondeterministic()
    return docs.select(*[c for c in docs.columns if c != into], mixture(_padded(text_column)).alias(into))


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed quarter of the rows, by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document; the model learns from the rows that aren't held out."""
    docs = documents(spark, folder)
    model = fit_languages(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", "text", held_out().alias("held_out")), model)
    first = F.try_element_at("languages", F.lit(1))
    return found.select("doc_id", "held_out", F.coalesce(first["lang"], F.lit(UNKNOWN)).alias("lang_pred"),
                        F.least(F.coalesce(first["share"], F.lit(0.0)), F.lit(1.0)).alias("score"), "languages")
