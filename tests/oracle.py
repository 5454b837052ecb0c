"""Compare a Spark DataFrame with SQL run in DuckDB over the same landed tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 1)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, rel=1e-9, abs_tol=0.006):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(df, tables_dir: str, sql: str, columns_only: bool = False) -> None:
    """Same columns in order, and the same multiset of rows (doubles within 0.006 or 1e-9 relative)."""
    cols, expected = duck_rows(tables_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    if columns_only:
        return
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    got.sort(key=_sort_key)
    exp.sort(key=_sort_key)
    for g, e in zip(got, exp):
        assert all(_close(a, b) for a, b in zip(g, e)), (g, e)
