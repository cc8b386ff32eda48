"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ratingforge.llm.tables import settle


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns, ``a`` and ``b``, in any order and with repeats; nulls and loops
    are left out.  Returns one row per linked node: ``node``, ``component``.

    Every step points each node at the neighbour (or itself) of smallest random rank and merges
    the two, which removes a constant share of the remaining nodes, so that long chains end after
    a logarithmic number of steps.  Only the count of links left reaches the driver.
    """
    edges = settle(links.select("a", "b").where("a <> b").distinct())
    labels = None
    step = 0
    while not edges.isEmpty():
        step += 1
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(step)).alias("r"), F.col(c).alias("n"))
        target = settle(both.groupBy("node").agg(F.min(rank("other")).alias("t"))
                        .select("node", F.least("t", rank("node"))["n"].alias("to")))
        ends = (edges.join(target.toDF("a", "x"), "a").join(target.toDF("b", "y"), "b")
                .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))
        edges = settle(ends.distinct())
        if labels is None:
            labels = target.toDF("node", "label")
        else:
            moved = target.toDF("label", "to")
            labels = settle(labels.join(moved, "label", "left")
                            .select("node", F.coalesce("to", "label").alias("label")))
    if labels is None:
        return edges.toDF("node", "component")
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return settle(labels.join(smallest, "label").select("node", "component"))
