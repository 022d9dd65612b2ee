"""Helpers that run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

BOOK_TABLES = ("vouchers", "ledgers", "account_groups", "stock_items", "sync_records", "client_profiles",
               "sync_watermarks", "metric_snapshots", "alerts", "insights", "loan_recommendations", "api_requests")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with every book table of ``folder`` as a view, clock zone UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in BOOK_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.10g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df, columns: list[str] | None = None) -> list[tuple]:
    if columns is not None:
        df = df.select(*columns)
    return sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=repr)


def duck_result(con, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and normalised rows of a DuckDB statement."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, sorted((tuple(_norm(v) for v in row) for row in cur.fetchall()), key=repr)


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    """Empty when equal as multisets, else a short description of the first differences."""
    if left == right:
        return ""
    only_left = [r for r in left if r not in right][:limit]
    only_right = [r for r in right if r not in left][:limit]
    return f"{len(left)} vs {len(right)} rows; only spark: {only_left}; only reference: {only_right}"
