"""Comparison helpers for query results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["stores", "member_accounts", "member_snapshot", "renewals", "pos_transactions"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in records), key=repr)
