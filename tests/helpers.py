"""Comparison helpers: run reference SQL in DuckDB and compare row multisets."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import duckdb

from shelfmark.schema import LIBRARY_TABLES


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def rows_of(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for table in LIBRARY_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    return [tuple(_norm(v) for v in row) for row in con.sql(sql).fetchall()]


def frames_to_duckdb(frames: dict, sql: str):
    """Run ``sql`` over small Spark frames registered in DuckDB by name."""
    con = duckdb.connect()
    for name, frame in frames.items():
        con.register(name, frame.toPandas())
    return [tuple(_norm(v) for v in row) for row in con.sql(sql).fetchall()]


def same_rows(actual, expected) -> bool:
    return collections.Counter(actual) == collections.Counter(expected)


def diff(actual, expected, n: int = 5) -> str:
    a, e = collections.Counter(actual), collections.Counter(expected)
    return f"only in result: {list((a - e).items())[:n]}; only expected: {list((e - a).items())[:n]}"
