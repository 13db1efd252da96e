"""Comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("oil_raw", "gas_raw", "file_inventory", "file_manifest", "run_log", "field_catalog")


def data_dir(name: str) -> str:
    """A data folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_rows(sql: str, root: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("set TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize() if v != 0 else decimal.Decimal(0))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.6g}"), v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, int):
        return ("d", decimal.Decimal(v))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, root: str) -> None:
    got = normalized(spark_rows(df))
    want = normalized(duck_rows(sql, root))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)), f"{g} != {w}"


def _close(a, b) -> bool:
    """Equal values; doubles within a relative 1e-9 (or 1e-12 absolute)."""
    if isinstance(a, tuple) and isinstance(b, tuple) and a[:1] == ("f",) and b[:1] == ("f",):
        if len(a) == 2 or len(b) == 2:
            return a == b
        return math.isclose(a[2], b[2], rel_tol=1e-9, abs_tol=1e-12)
    return a == b
