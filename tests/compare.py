"""Helpers for comparing a Spark DataFrame with expected-result SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("log_lines", "live_lines", "hosts", "app_runs")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of `tables_dir` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "__int__") and not isinstance(v, (bool, int, str)):
        return float(v)
    return v


def rows_of_spark(df, places: int = 6) -> list[tuple]:
    return [tuple(_norm(v, places) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str, places: int = 6) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v, places) for v in r) for r in cur.fetchall()]


def diff_bags(got: list[tuple], want: list[tuple], limit: int = 5) -> str:
    """'' when equal as bags, else a short description of the difference."""
    g, w = Counter(got), Counter(want)
    if g == w:
        return ""
    extra = list((g - w).elements())[:limit]
    missing = list((w - g).elements())[:limit]
    return f"rows {len(got)} vs {len(want)}; extra={extra}; missing={missing}"
