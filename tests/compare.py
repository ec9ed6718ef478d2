"""Result comparison between Spark and DuckDB, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from orderlens.sources.schemas import TABLE_NAMES


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in (*TABLE_NAMES, "order_entries"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, (dt.date, dt.datetime)):
        return ("d", v.isoformat())
    if v is None:
        return ("z", "")
    return ("s", v)


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        if math.isnan(a[1]) or math.isnan(b[1]):
            return math.isnan(a[1]) and math.isnan(b[1])
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a[1] == b[1]


def _exact_decimals_equal(x, y) -> bool:
    if isinstance(x, Decimal) and isinstance(y, Decimal):
        return x == y
    return True


def assert_same_rows(spark_rows, duck_rows, columns, context=""):
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=repr)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=repr)
    assert len(left) == len(right), f"{context}: {len(left)} spark rows vs {len(right)} reference rows"
    for a, b in zip(left, right):
        ok = len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
        assert ok, f"{context}: row differs\n spark: {a}\n   ref: {b}\n columns: {columns}"
    # Decimals must agree exactly, not just within the float tolerance.
    ls = sorted((tuple(r) for r in spark_rows), key=lambda r: repr(tuple(_norm(v) for v in r)))
    rs = sorted((tuple(r) for r in duck_rows), key=lambda r: repr(tuple(_norm(v) for v in r)))
    for a, b in zip(ls, rs):
        assert all(_exact_decimals_equal(x, y) for x, y in zip(a, b)), f"{context}: decimal differs {a} vs {b}"
