"""Comparison helpers: run DuckDB SQL over the same Parquet tables and compare
results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLE_NAMES = [
    "users",
    "logins",
    "alerts",
    "ip_blacklist",
    "login_feed",
    "user_signups",
    "key_requests",
    "scan_runs",
]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__int__") and type(v).__name__ in ("Decimal",):
        return float(v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, sql: str, data_dir: str, ordered: bool = False) -> int:
    """Assert the DataFrame and the SQL give the same rows; return the count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, data_dir)
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    assert s_cols == d_cols, (s_cols, d_cols)
    if ordered:
        assert s_rows == d_rows
    else:
        s, d = Counter(s_rows), Counter(d_rows)
        if s != d:
            extra = list((s - d).elements())[:5]
            missing = list((d - s).elements())[:5]
            raise AssertionError(f"spark-only {extra}; sql-only {missing}; {len(s_rows)} vs {len(d_rows)}")
    return len(s_rows)
