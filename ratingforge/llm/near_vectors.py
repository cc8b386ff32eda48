"""Near-duplicate vectors by binary codes from iterative quantisation."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ratingforge.llm.components import components
from ratingforge.llm.tables import embeddings, settle

BITS = 64
TABLES = 4  # each indexes a quarter of the code
RADIUS = 14  # bits; directions with a cosine of 0.95 differ in 6 or 7 of 64 on average
BLOCK = 512  # vectors compared at a time


def usable(vector: str | Column) -> Column:
    """Whether a vector has components, all finite."""
    column = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(column) > 0), F.lit(False))


def lengths(vectors: DataFrame, column: str) -> list[int]:
    """All numbers of components that occur; only vectors of one length can be compared."""
    return sorted(r["n"] for r in vectors.select(F.size(column).alias("n")).distinct().collect())


def learn_rotation(sample: np.ndarray, rounds: int = 50, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """A centre and a projection whose signs are balanced codes that keep angles.

    Principal directions are rotated so that the projected sample lies as close as possible to the
    corners of a cube: codes for a rotation and the best rotation for the codes take turns.
    """
    centre = sample.mean(0)
    data = sample - centre
    _, directions = np.linalg.eigh(data.T @ data)
    directions = directions[:, ::-1][:, :BITS]
    data = data @ directions
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(data.shape[1],) * 2))
    for _ in range(rounds):
        codes = np.where(data @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(codes.T @ data)
        rotation = (left @ right).T
    return centre, directions @ rotation


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    data = values.reshape(len(column), -1)
    return data / np.linalg.norm(data / np.abs(data).max(1, keepdims=True), axis=1, keepdims=True) / np.abs(data).max(1, keepdims=True)


def _smallest(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each member reaches by links within the block."""
    while True:
        new = np.minimum(ids, np.where(linked, ids, np.iinfo(np.int64).max).min(1))
        if np.array_equal(new, ids):
            return ids
        ids = new


def near_vectors(vectors: DataFrame, cosine: float = 0.95, sample: int = 20_000,
                 id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Links vectors whose cosine, in double precision, is ``cosine`` or more.

    A rotation learnt from ``sample`` vectors, chosen by a hash of their id, turns each vector into
    64 bits.  Codes that agree in a quarter but for one bit at most, and differ in 14 bits at most
    overall, are candidates; the vectors behind them are compared in blocks by their true cosine.
    Nothing below the threshold is linked.  Vectors of each length are compared among themselves.  Of the pairs right at it, about one in twenty has codes
    that never meet; closer ones are found almost surely.  Equal vectors are compared once.

    Returns the id column, ``n_links``, ``component_id`` (the smallest id that links lead to) and
    ``kept`` (whether it is the row's own).  Vectors that are null, zero or with null or non-finite
    components link with nothing.  Ids are unique and not null.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v"))
    good = rows.where(usable("v") & F.exists("v", lambda x: x != 0))
    linked = reduce(DataFrame.union, [_linked(good.where(F.size("v") == n), cosine, sample) for n in lengths(good, "v")],
                    vectors.sparkSession.createDataFrame([], "id long, n_links long, component_id long"))
    component = F.coalesce("component_id", "id")
    return rows.select("id").join(linked, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _linked(good: DataFrame, cosine: float, sample: int) -> DataFrame:
    """``id``, ``n_links`` and ``component_id`` of vectors (id, v) that are alike in length."""
    good = good.withColumns({"x": F.xxhash64("v"), "y": F.xxhash64(F.lit(1), "v")})
    first = good.groupBy("x", "y").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    members = settle(good.select("id", "x", "y").join(first, ["x", "y"]).select("id", "first", "copies"))
    single = settle(good.select("id", "v").join(members.where("id = first").select("id", "copies"), "id"))
    chosen = single.orderBy(F.xxhash64("id"), "id").limit(sample).select("v").toPandas()["v"]
    unit = _matrix(pa.array(chosen.tolist()))
    centre, projection = learn_rotation(unit)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bits = np.zeros((batch.num_rows, BITS), np.uint8)
                signs = (_matrix(batch.column(1)) - centre) @ projection >= 0
                bits[:, :signs.shape[1]] = signs
                codes = np.packbits(bits, axis=1).view(np.int64).ravel()
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes)], ["id", "v", "copies", "code"])

    kind = good.schema["v"].dataType.simpleString()
    coded = settle(single.select("id", "v", "copies").mapInArrow(encode, f"id long, v {kind}, copies long, code long"))
    # Vectors of one code are split into blocks, so that no task gathers a whole cluster.
    sizes = settle(coded.groupBy("code").agg(F.count("*").alias("n"))
                   .select("code", "n", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    blocks = settle(coded.join(sizes, "code").groupBy("code", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"))
                    .agg(F.collect_list(F.struct("id", "copies", "v")).alias("m")))

    width = BITS // TABLES
    part = lambda t: F.shiftrightunsigned("code", t * width).bitwiseAND(F.lit((1 << width) - 1))
    keys = F.explode(F.array(*[F.struct(F.lit(t).alias("t"), part(t).alias("k")) for t in range(TABLES)]))
    index = sizes.select(F.col("code").alias("a"), F.col("blocks").alias("a_blocks"), keys.alias("k")).select("a", "a_blocks", "k.*")
    flips = F.array(F.lit(0), *[F.lit(1 << i) for i in range(width)])
    probes = sizes.select(F.col("code").alias("b"), F.col("blocks").alias("b_blocks"), keys.alias("k")) \
        .select("b", "b_blocks", "k.t", F.explode(F.transform(flips, lambda f: F.col("k.k").bitwiseXOR(f))).alias("k"))
    # Probes are many times larger than the table they come from, by whose size the planner would broadcast them.
    near = (index.join(probes.hint("merge"), ["t", "k"]).where("a < b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= RADIUS)
            .select("a", "a_blocks", "b", "b_blocks").distinct())
    within = sizes.where("n > 1").select(F.col("code").alias("a"), F.col("blocks").alias("a_blocks"),
                                         F.col("code").alias("b"), F.col("blocks").alias("b_blocks"))
    pairs = (near.union(within).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("a_blocks") - 1)))
             .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("b_blocks") - 1))).where("a <> b or i <= j"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for same, a, b in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                sides = [a.values] if same else [a.values, b.values]
                ids, copies = (np.concatenate([s.field(k).to_numpy() for s in sides]) for k in (0, 1))
                data = np.concatenate([_matrix(s.field(2)) for s in sides])
                linked = data @ data.T >= cosine
                np.fill_diagonal(linked, False)
                if not same:
                    n = len(sides[0])
                    linked[:n, :n] = linked[n:, n:] = False
                some = linked.any(1)
                if some.any():
                    out.append(np.stack([ids, _smallest(linked, ids), linked @ copies])[:, some])
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out, axis=1)], ["a", "b", "links"])

    left = blocks.select(F.col("code").alias("a"), F.col("block").alias("i"), F.col("m").alias("x"))
    right = blocks.select(F.col("code").alias("b"), F.col("block").alias("j"), F.col("m").alias("y"))
    found = settle(pairs.join(left, ["a", "i"]).join(right, ["b", "j"]).select(F.expr("a = b and i = j").alias("same"), "x", "y")
                   .mapInArrow(compare, "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("others"))
    groups = components(found).toDF("first", "component")
    return members.join(links, "first", "left").join(groups, "first", "left").select(
        "id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings with their number of near duplicates and the group they belong to."""
    return near_vectors(embeddings(spark, folder))
