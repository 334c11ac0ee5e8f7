"""Helpers to compare Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("click_records", "product_records", "promo_records", "catalog_snapshots")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalized(rows) -> list:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def spark_rows(frame) -> list:
    return normalized([tuple(r) for r in frame.collect()])


def duck_rows(con, sql: str) -> list:
    return normalized(con.execute(sql).fetchall())


def first_difference(left: list, right: list) -> str:
    if len(left) != len(right):
        extra_l = [r for r in left if r not in set(right)][:3]
        extra_r = [r for r in right if r not in set(left)][:3]
        return f"row counts {len(left)} vs {len(right)}; only left {extra_l}; only right {extra_r}"
    for a, b in zip(left, right):
        if a != b:
            return f"{a} != {b}"
    return ""
