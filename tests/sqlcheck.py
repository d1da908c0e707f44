"""Comparing a DataFrame with SQL run in DuckDB over the same source tables."""

from __future__ import annotations

import datetime as dt
import decimal
from pathlib import Path

import duckdb

TABLES = (
    "payments",
    "customers",
    "customer_snapshots",
    "merchants",
    "payment_methods",
    "gateway_events",
    "gateway_routes",
    "payment_stream",
    "payment_changes",
)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with each source table as a view of its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(source_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat() if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (tuple, list)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(values) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


def assert_same_as_sql(df, sql: str, source_dir: str) -> None:
    """``df`` holds the same multiset of rows, with the same column names, as ``sql``."""
    con = duck(source_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = rows_of(res.fetchall())
    assert df.columns == names
    got = rows_of(tuple(r) for r in df.collect())
    assert len(got) == len(expected)
    assert got == expected
