"""Personal identifiers in texts, plain or disguised, with their places in the source."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from ratingforge.llm.tables import documents, slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is entered at its first digit only, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


def emails(text: str) -> list[Span]:
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            found.append((start, last))
        at = text.find("@", max(at + 1, last))
    return found


def addresses(text: str) -> list[Span]:
    return [m.span() for m in _IP.finditer(text) if all(len(p := x.lstrip("0")) < 4 and int(p or 0) < 256
                                                       for x in m[0].split("."))]


def _luhn(digits: list[int]) -> bool:
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0


def cards(text: str) -> list[Span]:
    found = []
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = [int(c) for c in m[0] if c not in " -"]
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(m.span())
    return found


def phones(text: str) -> list[Span]:
    return [m.span() for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]


def plain_identifiers(text: str) -> dict[str, list[Span]]:
    """Leftmost matches of each kind, without overlap, that pass the kind's test."""
    digits = _DIGIT.search(text)
    return {"email": emails(text) if "@" in text else [], "ip": addresses(text) if digits else [],
            "card": cards(text) if digits else [], "phone": phones(text) if digits and "+" in text else []}


# Cyrillic and Greek letters beside the Latin ones that they look like.
LOOKALIKES = dict(zip("аеорсухіјѕԁԛԝһАВЕКМНОРСТХІЈЅΑΒΕΖΗΙΚΜΝΟΡΤΥΧοναρι",
                      "aeopcyxijsdqwhABEKMHOPCTXIJSABEZHIKMNOPTYXovapi"))
# Digits in English, German, French and Spanish.
DIGIT_WORDS = (
    ("zero", "null", "zéro", "cero"), ("one", "eins", "un", "uno"), ("two", "zwei", "deux", "dos"),
    ("three", "drei", "trois", "tres"), ("four", "vier", "quatre", "cuatro"), ("five", "fünf", "cinq", "cinco"),
    ("six", "sechs", "seis"), ("seven", "sieben", "sept", "siete"), ("eight", "acht", "huit", "ocho"),
    ("nine", "neun", "neuf", "nueve"))
_VALUE = {w: str(d) for d, words in enumerate(DIGIT_WORDS) for w in words}
# Both cases are spelled out, as ignoring case would let a dotless i stand for an i.
_WORD = "(?:" + "|".join("".join(f"[{c}{c.upper()}]" for c in w) for w in sorted(_VALUE, key=len, reverse=True)) + ")"
_OPEN, _CLOSE = r"(?<!\s)\s*[\[({<]\s*", r"\s*[\])}>]\s*"
_DOT = rf"(?:\s+dot\s+|{_OPEN}(?:dot|\.){_CLOSE})"


@lru_cache(maxsize=1)
def character_map() -> dict[int, str]:
    """Every single character that stands for an ASCII one: compatibility forms, digits of any
    script, and lookalikes."""
    found = {ord(a): b for a, b in LOOKALIKES.items()}
    for code in range(0x80, 0x20000):
        char = chr(code)
        plain = unicodedata.normalize("NFKC", char)
        if len(plain) == 1 and "!" <= plain <= "~":
            found[code] = plain
        elif (digit := unicodedata.decimal(char, None)) is not None:
            found[code] = str(digit)
    return found


_INVISIBLE = "­​-‏⁠﻿"
# Each pattern with what a match becomes.  They run in this order.
TRANSDUCERS: tuple[tuple[re.Pattern[str], Callable[[re.Match[str]], str]], ...] = (
    (re.compile(f"[{_INVISIBLE}]+"), lambda m: ""),
    (re.compile(rf"\b{_WORD}(?:[ -]{_WORD})*\b"),
     lambda m: "".join(_VALUE[w.lower()] for w in re.split("[ -]", m[0]))),
    (re.compile(r"\bplus\s+(?=[0-9])", re.I), lambda m: "+"),
    # A bare "at" counts only before a domain whose dots are disguised too.
    (re.compile(rf"(?<=[A-Za-z0-9])\s+at\s+(?=[A-Za-z0-9-]+{_DOT}[A-Za-z0-9])", re.I), lambda m: "@"),
    (re.compile(rf"{_OPEN}(?:at|@){_CLOSE}", re.I), lambda m: "@"),
    (re.compile(r"(?<=[A-Za-z0-9]) +@ *(?=[A-Za-z0-9])|(?<=[A-Za-z0-9])@ +(?=[A-Za-z0-9])"), lambda m: "@"),
    (re.compile(rf"(?<=[A-Za-z0-9]){_DOT}(?=[A-Za-z0-9])", re.I), lambda m: "."),
)
_LONE = re.compile(rf"[ ().-]*{_WORD}[ ().-]*")
# What stands for a sign of an address but is common in other text, too: "at", "dot", an @ with space around.
_COMMON = re.compile(r"\s+(?:at|dot)\s+|\s+@\s*|@\s+", re.I)
# Last labels of a domain name that an address with such a sign may end in, beside two letters.
DOMAINS = frozenset(("com", "net", "org", "edu", "gov", "mil", "int", "info", "biz", "name", "example", "test"))


@lru_cache(maxsize=1)
def disguise_cue() -> str:
    """A linear-time pattern that matches every text which a transducer could turn into more
    identifiers.

    A digit word alone is too common to count.  It does beside a digit or another digit word, as in
    cards and IP addresses, after a plus sign and what a phone number may hold, and with an accent
    in an e-mail address, which it would cut.
    """
    strange = re.escape("".join(map(chr, character_map()))) + _INVISIBLE
    # The scan's own \s knows ASCII only, that of the transducers all white space.
    space = "[" + re.escape("".join(c for c in map(chr, range(0x10000)) if c.isspace())) + "]"
    accented = "(?:" + "|".join(w for w in _VALUE if not w.isascii()) + ")"
    return "|".join((
        rf"(?i:\bdot\b|[\[({{<]{space}*(?:at|@|\.){space}*[\])}}>]| @|@ |\bplus{space}+(?:[0-9]|{_WORD}))",
        rf"(?:[0-9]|\b{_WORD})[ .-]{_WORD}\b|\b{_WORD}[ .-][0-9]|\+[0-9 ().-]*{_WORD}\b",
        rf"(?i:{accented}[a-z0-9._%+-]*@|@[a-z0-9.-]*{accented})", f"[{strange}]"))


class Aligned:
    """A text under rewriting that knows which source characters each of its characters covers."""

    def __init__(self, text: str):
        self.text = text
        self.start = np.arange(len(text))
        self.end = self.start + 1

    def rewrite(self, pattern: re.Pattern[str], becomes: Callable[[re.Match[str]], str]) -> None:
        texts, starts, ends, last = [], [], [], 0
        for m in pattern.finditer(self.text):
            new, (a, b) = becomes(m), m.span()
            texts += [self.text[last:a], new]
            starts += [self.start[last:a], np.full(len(new), self.start[a])]
            ends += [self.end[last:a], np.full(len(new), self.end[b - 1])]
            last = b
        if texts:
            self.text = "".join(texts) + self.text[last:]
            self.start = np.concatenate([*starts, self.start[last:]])
            self.end = np.concatenate([*ends, self.end[last:]])


def disguised_identifiers(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Identifiers that show once the disguises are undone, at their places in ``text``.

    Left out are places that no transducer changed, that lie inside a plain identifier of the same
    kind, or that only add a lone digit word to one, as in a number before "one more" or "un".
    An e-mail address with a bare "at" or "dot" or a loose @ must end in a usual domain, as sentences
    and program code hold these too.  In brackets or lookalikes they are only disguises.
    """
    found: dict[str, list[Span]] = {k: [] for k in KINDS}
    view = Aligned(text)
    view.text = text.translate(character_map())
    for pattern, becomes in TRANSDUCERS:
        view.rewrite(pattern, becomes)
    for kind, spans in plain_identifiers(view.text).items():
        for a, b in spans:
            start, end = int(view.start[a]), int(view.end[b - 1])
            name = view.text[a:b]
            if (name != text[start:end] and not any(
                    s <= start and end <= e or start <= s and e <= end and _LONE.fullmatch(text[start:s] + text[e:end])
                    for s, e in plain[kind])
                    and (kind != "email" or _usual(name.rpartition(".")[2].lower())
                         or not any(_COMMON.fullmatch(text, view.start[i], view.end[i]) for i in range(a, b) if view.text[i] in "@."))):
                found[kind].append((start, end))
    return found


def _usual(domain: str) -> bool:
    return domain in DOMAINS or len(domain) == 2 and domain.isalpha()


def identifiers(text: str, disguised: bool = True) -> list[tuple[str, int, int, bool]]:
    """All identifiers of a text by kind, then place: kind, start, end, whether it stands undisguised."""
    plain = plain_identifiers(text)
    hidden = disguised_identifiers(text, plain) if disguised else {k: [] for k in KINDS}
    return [(k, a, b, p) for k in KINDS for a, b, p in sorted([(*s, True) for s in plain[k]] + [(*s, False) for s in hidden[k]])]


def promising(texts: pa.Array) -> Iterator[tuple[int, str, bool]]:
    """Number, text and whether it may hold disguised identifiers, of all texts that may hold any.

    A linear-time scan of whole texts; most have no digit, no @ and no disguise.
    """
    hidden = pc.match_substring_regex(texts, disguise_cue()).fill_null(False)
    rows = np.flatnonzero(pc.or_(hidden, pc.match_substring_regex(texts, "[0-9@]").fill_null(False)))
    yield from zip(rows.tolist(), texts.take(pa.array(rows)).to_pylist(), hidden.take(pa.array(rows)).to_pylist())


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]))


def find_identifiers(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """E-mail and IP addresses, payment cards and phone numbers in every whole text.

    Returns the id column and ``identifiers``, an array of (kind, start, end, plain) that counts
    characters of the source text, end exclusive.  A null text counts as empty and has none,
    repeated rows each get a row, other columns are dropped.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("kind", "start", "end", "plain")
        for part in slices(batches):
            spans: list[list[dict]] = [[] for _ in range(part.num_rows)]
            for i, text, disguised in promising(part.column(1)):
                spans[i] = [dict(zip(names, s)) for s in identifiers(text, disguised)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, SPANS)], ["id", "identifiers"])

    kind = docs.schema[id_column].dataType.simpleString()
    found = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")).mapInArrow(
        find, f"id {kind}, identifiers array<struct<kind: string, start: long, end: long, plain: boolean>>")
    return found.withColumnRenamed("id", id_column)


def mask(text: str, disguised: bool = True) -> str:
    """The text with each identifier replaced by the name of its kind; of overlapping ones, the first names it."""
    parts, last = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b, _ in identifiers(text, disguised)):
        if start >= last:
            parts += [text[last:start], f"<{kind.upper()}>"]
        last = max(last, end)
    return "".join(parts) + text[last:] if parts else text


def mask_identifiers(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with masked texts.  Null texts stay null and all other columns stay as they are."""
    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            new = {i: mask(text, disguised) for i, text, disguised in promising(part.column(1))}
            changed = pa.array([i in new for i in range(part.num_rows)])
            texts = pc.replace_with_mask(part.column(1), changed, pa.array(new.values(), part.column(1).type))
            yield pa.RecordBatch.from_arrays([part.column(0), texts], ["row", "text"])

    packed = docs.select(F.struct(*[c for c in docs.columns if c != text_column] or [F.lit(0)]).alias("row"),
                         F.col(text_column).alias("text"))
    result = packed.mapInArrow(masked, f"row {packed.schema['row'].dataType.simpleString()}, text string")
    return result.select(*[F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns])


def document_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers of every document: counts by kind, a digest of the plain ones, and all places."""
    found = find_identifiers(documents(spark, folder))
    spans = lambda xs: F.array_join(F.transform(xs, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id", *[F.size(F.filter("identifiers", lambda x: x["kind"] == k)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(spans(F.filter("identifiers", lambda x: x["plain"])), 256).alias("base_sha256"),
        spans(F.col("identifiers")).alias("spans"))
