"""Comparison of Spark results with SQL run in DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["payments", "user_profiles", "churn_examples", "risk_scores", "plan_changes"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    """Rows of a DataFrame with instants as UTC wall clock (session zone is UTC in tests)."""
    return df.columns, [tuple(r) for r in df.collect()]


def as_multiset(rows, digits: int = 6):
    out = {}
    for r in rows:
        key = tuple(_norm(v, digits) for v in r)
        out[key] = out.get(key, 0) + 1
    return out


def assert_same(df, base_dir: str, sql: str, digits: int = 6):
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(base_dir, sql)
    assert scols == dcols, (scols, dcols)
    a, b = as_multiset(srows, digits), as_multiset(drows, digits)
    if a != b:
        only_s = [k for k in a if a[k] != b.get(k, 0)][:5]
        only_d = [k for k in b if b[k] != a.get(k, 0)][:5]
        raise AssertionError(f"{len(srows)} vs {len(drows)} rows; spark-only {only_s}; duckdb-only {only_d}")
