"""Comparing a Spark result with the same query run by DuckDB over the Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["catalogue", "response_log", "fetch_outcomes", "item_ratings", "user_factors",
          "item_factors", "score_requests"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", v.timestamp())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, float):
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    return v


def normalised(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(spark_df, folder: str, sql: str) -> None:
    names, want = duckdb_rows(folder, sql)
    got = spark_df.select(*names).collect() if set(names) <= set(spark_df.columns) else None
    assert got is not None, f"columns differ: {spark_df.columns} vs {names}"
    g, w = normalised(got), normalised(want)
    assert len(g) == len(w), f"{len(g)} rows against {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"{a} != {b}"
