"""Row-multiset comparison of a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["businesses", "reviews", "reviewers", "location_requests", "guest_reviews"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, digits: int = 6) -> int:
    """Assert equal row multisets; returns the row count."""
    got = rows_of_spark(df, digits)
    want = rows_of_sql(con, sql, digits)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} got vs {sum(want.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )
    return sum(got.values())
