"""Shared helpers: comparing Spark rows with expected rows, and a DuckDB runner."""

from __future__ import annotations

import math

import duckdb

TABLES = ("positions", "position_messages", "raw_positions", "step_stats", "window_stats", "stats_batches")


def norm(value, digits: int = 9):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) + 0.0
    return value


def rows_of(df_or_rows, digits: int = 9) -> list[tuple]:
    rows = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    return [tuple(norm(v, digits) for v in r) for r in rows]


def sort_key(row: tuple):
    return tuple((v is None, type(v).__name__, str(v)) for v in row)


def same_rows(actual, expected) -> bool:
    return sorted(actual, key=sort_key) == sorted(expected, key=sort_key)


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return rows_of(con.execute(sql).fetchall())
