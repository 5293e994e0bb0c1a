"""Run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("confirmed_feed", "deaths_feed", "recovered_feed", "count_revisions", "area_aliases")


class Result:
    def __init__(self, columns, rows):
        self.columns = columns
        self.rows = rows


def duck(folder: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        f = float(v)
        return None if math.isnan(f) else f + 0.0
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if hasattr(v, "__float__") and not isinstance(v, (str, dt.date)):
        return float(v)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same(spark_df, expected: Result, ordered: bool = False, rel: float = 1e-9,
                abs_tol: float = 1e-9):
    """Same columns and the same multiset of rows, doubles within tolerance."""
    cols = spark_df.columns
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    left = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    right = [tuple(_norm(v) for v in r) for r in expected.rows]
    assert len(left) == len(right), (len(left), len(right))
    if not ordered:
        left, right = sorted(left, key=_key), sorted(right, key=_key)
    for a, b in zip(left, right):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (a, b)
            else:
                assert x == y, (a, b)
