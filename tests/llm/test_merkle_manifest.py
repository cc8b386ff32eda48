"""The manifest and its proofs against trees built in plain Python.  All texts are made up for the tests."""

import os
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from ratingforge.llm import merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _join(nodes, siblings):
    """``nodes``: digests with the numbers of the rows below them."""
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for run in runs:
            for place, (_, below) in enumerate(run):
                for row in below:
                    siblings[row].append(("".join(d for d, _ in run[:place]), "".join(d for d, _ in run[place + 1:])))
        nodes = [(_hash(*[d for d, _ in run]), [row for _, below in run for row in below]) for run in runs]
    return nodes[0]


def _manifest(rows):
    """Per row: leaf, subroot, root, siblings."""
    siblings, groups = [[] for _ in rows], {}
    for number, row in enumerate(rows):
        groups.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0, _leaf(row)), number))
    tops = [_join([(key[2], [number]) for key, number in sorted(groups[name])], siblings)
            for name in sorted(groups, key=lambda name: (name is not None, (name or "").encode()))]
    subroot = {row: digest for digest, below in tops for row in below}
    root = _join(tops, siblings)[0]
    return [(_leaf(row), subroot[i], root, siblings[i]) for i, row in enumerate(rows)]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_changed_documents_and_no_others_fail(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select(*merkle_manifest.FIELDS).collect()]
    found = {r.doc_id: r for r in merkle_manifest.document_proofs(spark, folder).collect()}
    assert len(found) == len(rows)
    for row, (leaf, subroot, root, siblings) in zip(rows, _manifest(rows)):
        changed = crc32(str(row[0]).encode()) % 2 == 0
        folded = _leaf((*row[:4], row[4].replace("\n", ""))) if changed and row[4] else leaf
        for before, after in siblings:
            folded = _hash(before, folded, after)
        assert tuple(found[row[0]]) == (row[0], leaf, subroot, root, _hash(*[a + b for a, b in siblings]), folded, folded == root)
    assert {r.verified for r in found.values()} == {True, False}


def test_odd_rows_and_trees_of_several_segments(spark):
    """Segments of one level make tall trees of a few rows; groups of one row, repeated rows and nulls count as leaves."""
    rows = [(i, "a", "en", i, f"é{i}\n") for i in range(31)] + [(i, "ä", None, None, None) for i in range(4)] + [(7, "b", "", 0, ""), (7, None, "x", 1, "x" * 100_000)]
    rows += [rows[5], (5, "a", "en", 5, "other"), (None, "a", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("digest", F.lit(1)).withColumn("id", F.lit("x"))
    found = merkle_manifest.merkle_manifest(docs, carry={"tree": F.col("id")}, levels=1).withColumn("folded", merkle_manifest.fold_proof("leaf", "proof")).collect()
    want = sorted((leaf, subroot, root, siblings) for leaf, subroot, root, siblings in _manifest(rows))
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found) == want
    assert all(r.folded == r.root and r.tree == "x" for r in found)
    one = merkle_manifest.merkle_manifest(docs.where("source = 'b'")).first()
    assert one.leaf == one.subroot == one.root and one.proof == []
    assert merkle_manifest.merkle_manifest(docs.limit(0)).count() == 0
