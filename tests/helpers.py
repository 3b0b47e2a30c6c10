"""Helpers shared by the tests: comparing DataFrames with DuckDB results."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("capture_sites", "capture_rows", "capture_files", "listing_pages", "events")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def bag(rows) -> list:
    """Rows as a sorted list of normalised tuples (order-free comparison)."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
