"""Multiset comparison of result rows, tolerant to float rounding."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("odds_snapshots", "fct_odds_snapshots", "bronze_files", "captures", "processed_files")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_counter(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def diff(got: Counter, want: Counter, limit: int = 5) -> str:
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    return f"extra={extra}\nmissing={missing}"
