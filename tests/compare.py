"""Row-set comparison between a Spark result and a DuckDB statement."""

from __future__ import annotations

import datetime
import math
import os

import duckdb


def duckdb_rows(folder: str, sql: str, tables: list[str] | None = None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            if tables is None or name in tables:
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{f}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def assert_same_rows(spark_df, folder: str, sql: str):
    cols, expected = duckdb_rows(folder, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(g) == len(e), (len(g), len(e))
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
