"""Row-set comparison of a Spark result with DuckDB rows, tolerant to float rounding."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from voltfleet.schemas import TABLES


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_cols, duck_data, columns=None):
    columns = columns or list(spark_df.columns)
    idx = [duck_cols.index(c) for c in columns]
    left = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_df.collect()), key=_key)
    right = sorted((tuple(_norm(r[i]) for i in idx) for r in duck_data), key=_key)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        assert all(_close(x, y) for x, y in zip(a, b)), f"{a} != {b}"
