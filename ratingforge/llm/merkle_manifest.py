"""A dataset manifest as a Merkle tree, with a proof for every row that it belongs to it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ratingforge.llm.tables import documents, settle
from ratingforge.operators.numbering import number_in_order

FAN = 3  # children of a node
LEVELS = 7  # of a stored segment, which so has 2187 leaves at most
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

STEP = "struct<before: string, after: string>"
_PROOF = f"array<{STEP}>"
_RECORDS = "map<string, array<string>>"


def row_digest(fields: Sequence[str | Column]) -> Column:
    """SHA-256 of the fields, each as its length in UTF-8 bytes, a colon and its value, or ``-`` if null."""
    text = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def fold_proof(leaf: str | Column, proof: str | Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``proof``."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: str | Column) -> Column:
    """SHA-256 of all siblings in a proof, level by level to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _height(nodes: int, levels: int) -> int:
    """Levels of a segment of a tree with ``nodes`` leaves; all ``levels`` where it has others beside it."""
    height = 0
    while height < levels and FAN**height < nodes:
        height += 1
    return height


def fold_segment(digests: list[str], height: int) -> tuple[str, dict[str, list[str]]]:
    """The node on top of ``digests``, and the children of every node on the way there."""
    records: dict[str, list[str]] = {}
    for _ in range(height):
        runs = [digests[i:i + FAN] for i in range(0, len(digests), FAN)]
        digests = [sha256("".join(run).encode()).hexdigest() for run in runs]
        records.update(zip(digests, runs))
    return digests[0], records


def descend(records: dict[str, list[str]], node: str, height: int, place: int) -> list[tuple[str, str]]:
    """Siblings before and after the path from ``node`` to leaf number ``place`` below it, lowest level first.

    The digits of the place, to base ``FAN``, choose the child at each level.
    """
    path = []
    for level in reversed(range(height)):
        children, digit = records[node], place // FAN**level % FAN
        path.append(("".join(children[:digit]), "".join(children[digit + 1:])))
        node = children[digit]
    return path[::-1]


def _fold(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            part = batch.slice(i, 1)
            members = part.column("members")[0].values
            top, records = fold_segment(members.field("digest").to_pylist(), _height(part.column("nodes")[0].as_py(), levels))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array([top]), pa.array([list(records.items())], pa.map_(pa.string(), pa.list_(pa.string())))],
                [*part.schema.names, "top", "records"])


def _descend(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            tree, nodes, top, members, records, above = (c[i] for c in batch.columns)
            known, height, members = dict(records.as_py()), _height(nodes.as_py(), levels), members.values
            above = [(s["before"], s["after"]) for s in above.as_py()]
            ranks = members.field("rank").to_pylist()
            paths = [descend(known, top.as_py(), height, rank % FAN**levels) + above for rank in ranks]
            before, after = zip(*[s for p in paths for s in p]) if height or above else ((), ())
            steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
            ends = pa.array(range(0, len(steps) + 1, height + len(above)) if len(steps) else [0] * (len(ranks) + 1), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array([tree.as_py()] * len(ranks), pa.int64()), *members.flatten(),
                                              pa.ListArray.from_arrays(ends, steps)], ["tree", "rank", "digest", "row", "proof"])


class Forest:
    """Merkle trees stored as segments of ``levels`` levels: each holds its nodes' digests with those of
    their children.

    ``leaves`` has ``tree`` and ``rank`` (long, ranks without gaps from 0), ``nodes`` (leaves of the tree),
    ``digest`` and any ``row`` to carry along.  A segment's size is bounded, however large its tree.
    """

    def __init__(self, leaves: DataFrame, levels: int = LEVELS):
        self.levels, self.span = levels, FAN**levels
        self.floors: list[DataFrame] = []
        self.roots: DataFrame | None = None
        while self.roots is None or not leaves.isEmpty():
            kind = leaves.schema["row"].dataType.simpleString()
            member = F.struct("rank", "digest", "row")
            grouped = leaves.groupBy("tree", "nodes", F.expr(f"rank div {self.span}").alias("segment")) \
                .agg(F.array_sort(F.collect_list(member), lambda a, b: (a["rank"] - b["rank"]).cast("int")).alias("members"))
            floor = settle(grouped.mapInArrow(lambda batches: _fold(batches, levels), f"tree long, nodes long, segment long, members array<struct<rank: long, "
                                                     f"digest: string, row: {kind}>>, top string, records {_RECORDS}"))
            done = floor.where(F.col("nodes") <= self.span).select("tree", F.col("top").alias("root"))
            self.roots = done if self.roots is None else self.roots.union(done)
            self.floors.append(floor)
            leaves = floor.where(F.col("nodes") > self.span).select(
                "tree", F.col("segment").alias("rank"), F.ceil(F.col("nodes") / self.span).alias("nodes"), F.col("top").alias("digest"),
                F.lit(None).cast("int").alias("row"))

    def proofs(self, above: DataFrame) -> DataFrame:
        """``tree``, ``rank``, ``digest``, ``row`` and ``proof`` of every leaf; ``above`` has the ``proof`` of each tree's root."""
        levels, lower = self.levels, None
        above = above.select("tree", F.lit(0).cast("long").alias("segment"), "proof")
        for floor in reversed(self.floors):
            whole = F.col("nodes") <= self.span
            paths = floor.where(whole).join(above, ["tree", "segment"])
            if lower is not None:
                paths = paths.unionByName(floor.where(~whole).join(lower, ["tree", "segment"]))
            kind = floor.schema["members"].dataType.elementType["row"].dataType.simpleString()
            found = paths.select("tree", "nodes", "top", "members", "records", "proof").mapInArrow(
                lambda batches: _descend(batches, levels), f"tree long, rank long, digest string, row {kind}, proof {_PROOF}")
            lower = found.select("tree", F.col("rank").alias("segment"), "proof")
        return found


def merkle_manifest(rows: DataFrame, fields: Sequence[str] = FIELDS, group_column: str = "source", id_column: str = "doc_id",
                    carry: dict[str, Column] | None = None, levels: int = LEVELS) -> DataFrame:
    """Makes every row a leaf of one tree over ``rows`` and proves that it is.

    The leaves of a group ascend by id.  Every three neighbours become a node until one is left, and the
    groups' last nodes, by the group's name in UTF-8 bytes, are joined alike into the root.  Nodes are
    stored under their digest with those of their children.  To prove a leaf, its rank leads from the root
    down to it, and the children that it passes by are kept; from the leaf up, they are its ``proof``.

    Returns the id column, those of ``carry`` (name to expression over ``rows``), ``leaf``, ``proof``, ``subroot``
    (of the group) and ``root``.  Null ids and groups come first.  Rows that repeat an id are leaves of their own,
    ordered by their digests.  Other columns are dropped, and no rows give no tree.
    """
    extra = [c.alias(f"_{i}") for i, c in enumerate((carry or {}).values())]
    leaves = rows.select(F.col(group_column).alias("group"), F.col(id_column).alias("id"), row_digest(fields).alias("digest"), *extra)
    placed = number_in_order(leaves, [F.asc_nulls_first("group"), F.asc_nulls_first("id"), F.col("digest")], "place", 0)
    groups = settle(placed.groupBy("group").agg(F.min("place").alias("tree"), F.count("*").alias("nodes")))
    # The planner sends the groups to the leaves if their file is small, and else splits large groups.
    ranked = placed.join(groups.withColumnRenamed("group", "name"), F.col("group").eqNullSafe(F.col("name")))
    row = F.struct("id", *[f"_{i}" for i in range(len(extra))])
    forest = Forest(ranked.select("tree", (F.col("place") - F.col("tree")).alias("rank"), "nodes", "digest", row.alias("row")), levels)

    subroots = settle(number_in_order(forest.roots, ["tree"], "rank", 0))
    top = Forest(subroots.select(F.lit(0).cast("long").alias("tree"), "rank", F.lit(subroots.count()).cast("long").alias("nodes"),
                                 F.col("root").alias("digest"), F.col("tree").alias("row")), levels)
    start = top.roots.select("tree", F.array().cast(_PROOF).alias("proof"))
    above = settle(top.proofs(start).select(F.col("row").alias("tree"), F.col("digest").alias("subroot"), "proof"))
    roots = above.select("tree", "subroot").crossJoin(F.broadcast(top.roots.select("root")))  # one root
    found = forest.proofs(above).join(roots, "tree")
    return found.select(F.col("row.id").alias(id_column), *[F.col(f"row._{i}").alias(name) for i, name in enumerate(carry or {})],
                        F.col("digest").alias("leaf"), "proof", "subroot", "root")


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """A manifest of all documents, checked against a copy in which every other text lost its line breaks."""
    key = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    text = F.when(key % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    copied = row_digest([text if f == "text" else f for f in FIELDS])
    found = merkle_manifest(documents(spark, folder), carry={"copied": copied})
    folded = found.withColumn("folded_root", fold_proof("copied", "proof"))
    return folded.select("doc_id", "leaf", "subroot", "root", proof_digest("proof").alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
