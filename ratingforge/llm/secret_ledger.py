"""A ledger of scanned text versions, so that each is searched for secrets only once."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ratingforge.llm.tables import documents, keep_matching, settle
from ratingforge.session import work_folder

# Up to so many hashes of new texts are sent to all texts, about 50 MB in a task.
FEW_NEW = 500_000

LEDGER = "blob binary, rules array<string>, findings array<struct<rule: string, start: long, end: long>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the length that group ``group`` of a match must reach."""

    kind: str
    pattern: str
    group: int
    least: int

    @property
    def version(self) -> str:
        """Changes whenever the rule does, so that a changed rule is run again."""
        text = f"{self.pattern}\x1f{self.group}\x1f{self.least}"
        return f"{self.kind}@{hashlib.sha1(text.encode()).hexdigest()[:10]}"


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    # Runs of 16 and more are what is left of all runs once the short ones are dropped.
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)


def _matches(text: Column, rule: Rule) -> Column:
    """Every match with the text before it, in order; null where there is none."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    return F.when(text.rlike(rule.pattern), found)


def scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Searches ``blobs`` (blob, text, seen: versions of rules already run) by the other rules.

    Returns ledger rows.  Places count characters from 0, the end is exclusive.
    """
    versions = F.array(*[F.lit(r.version) for r in rules])
    due = blobs.withColumn("rules", F.array_except(versions, F.coalesce("seen", F.array().cast("array<string>"))))
    each = F.array(*[F.struct(F.lit(r.version).alias("rule"), F.lit(r.least).alias("least"),
                              F.when(F.array_contains("rules", r.version), _matches(F.col("text"), r)).alias("found"))
                     for r in rules])
    # Outer explodes keep a row for texts without a match: they are scanned too.
    rows = (due.select("blob", "rules", F.filter(each, lambda x: x["found"].isNotNull()).alias("hits"))
            .select("blob", "rules", F.explode_outer("hits").alias("hit"))
            .select("blob", "rules", "hit.rule", "hit.least", F.posexplode_outer("hit.found").alias("n", "m")))
    place = Window.partitionBy("blob", "rule").orderBy("n")
    end = F.sum(F.length("m.gap") + F.coalesce(F.length("m.whole"), F.lit(0))).over(place)
    spans = rows.select("blob", "rules", "rule", "least", "m", end.alias("end"))
    kept = F.when(F.length("m.value") >= F.col("least"), F.struct(
        "rule", (F.col("end") - F.length("m.whole")).cast("long").alias("start"), F.col("end").cast("long").alias("end")))
    return spans.groupBy("blob").agg(F.first("rules").alias("rules"), F.collect_list(kept).alias("findings"))


def due_texts(texts: DataFrame, known: DataFrame | None, versions: Sequence[str]) -> DataFrame:
    """The distinct ``texts`` (blob, text) that the ledger ``known`` lacks for one of the rule ``versions`` at least.

    Hashes alone are compared with the ledger.  While few are new, they are sent to the texts, so that only new
    texts are shuffled.  ``seen`` holds the versions already run; it is null for a new text.
    """
    if known is None:
        return texts.dropDuplicates(["blob"]).withColumn("seen", F.lit(None).cast("array<string>"))
    seen = known.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
    missing = F.size(F.array_except(F.array(*map(F.lit, versions)), F.coalesce("seen", F.array().cast("array<string>"))))
    due = settle(texts.select("blob").distinct().join(seen, "blob", "left").where(missing > 0))
    return keep_matching(texts, due.select("blob"), "blob", few=FEW_NEW).dropDuplicates(["blob"]).join(due, "blob")


def find_secrets(docs: DataFrame, ledger_path: str, rules: Sequence[Rule] = RULES,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets in every text, by way of the ledger stored at ``ledger_path``.

    A text is addressed by its SHA-256.  Texts and rule versions that the ledger does not know as
    a pair are scanned, each distinct text once, and added to it; then all rows get the findings
    of their text.  The ledger only grows, so a later run over more versions scans the new ones,
    and only they are shuffled.

    Returns the id column and ``findings``, an array of (rule, start, end) by start, then by the
    order of ``rules``.  A null text counts as empty and has none; repeated rows each get their
    result; other columns are dropped.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    paths = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("blob"))
    versions = [r.version for r in rules]
    blobs = due_texts(paths.select("blob", "text"), _read_ledger(spark, ledger_path), versions)
    scan_blobs(blobs, rules).write.parquet(f"{ledger_path}/scan={uuid.uuid4().hex}")

    current = F.filter("findings", lambda x: x["rule"].isin(versions))
    found = (_read_ledger(spark, ledger_path).select("blob", F.explode(current).alias("f"))
             .distinct().groupBy("blob").agg(F.collect_list("f").alias("findings")))
    order = F.create_map(*[x for i, v in enumerate(versions) for x in (F.lit(v), F.lit(i))])
    by_place = F.array_sort(F.transform("findings", lambda f: F.struct(
        f["start"].alias("start"), order[f["rule"]].alias("n"), f["end"].alias("end"), f["rule"].alias("rule"))))
    return paths.select("id", "blob").join(found, "blob", "left").select(
        F.col("id").alias(id_column),
        F.coalesce(F.transform(by_place, lambda f: F.struct(f["rule"].alias("rule"), f["start"].alias("start"),
                                                           f["end"].alias("end"))),
                   F.array().cast("array<struct<rule: string, start: long, end: long>>")).alias("findings"))


def _read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, all places, and a digest of the places."""
    found = find_secrets(documents(spark, folder), work_folder(spark, "secret-ledger", folder))
    kind = lambda f: F.substring_index(f["rule"], "@", 1)
    count = lambda name: F.size(F.filter("findings", lambda f: kind(f) == name)).cast("long")
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", kind(f), f["start"], f["end"])), ",")
    return found.select("doc_id", *[count(r.kind).alias(f"n_{r.kind}") for r in RULES],
                        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
