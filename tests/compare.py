"""Comparing a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "listings",
    "calendar",
    "listing_neighbourhoods",
    "neighbourhood_shapes",
    "neighbourhood_truth",
    "alternative_requests",
)


def data_dir(scale: str) -> str:
    """The folder of one scale under ``TEST_DATA_DIR`` (``sf0.01``, ``odd``, ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", value)
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if isinstance(value, dict):
        return ("d", tuple(sorted((k, _norm(v)) for k, v in value.items())))
    return ("v", value)


def _key(row):
    def k(v):
        if v[0] == "f":
            return ("f", round(v[1], 6))
        if v[0] == "l":
            return ("l", tuple(k(x) for x in v[1]))
        return v

    return tuple(repr(k(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    """Rows equal as multisets (or in order), doubles to a relative 1e-9."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), f"row {i}: {x} != {y}"
