"""Comparison helpers for test results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

from diecast.sources.tables import SalesTables, table_path


def normal(value):
    """A value in a form that compares equal across engines."""
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(normal(v) for v in row) for row in df.collect()]


def bag(rows) -> list[tuple]:
    """Rows sorted with NULLs placed first, for order-free comparison."""
    return sorted(
        (tuple(normal(v) for v in r) for r in rows),
        key=lambda r: tuple((v is not None, str(type(v)), v if v is not None else 0) for v in r),
    )


def duckdb_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per sales table."""
    con = duckdb.connect()
    for name in SalesTables.names():
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')"
        )
    return con


def duckdb_rows(con, sql: str) -> list[tuple]:
    return [tuple(normal(v) for v in row) for row in con.execute(sql).fetchall()]
