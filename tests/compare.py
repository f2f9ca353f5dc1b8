"""Bag comparison of Spark results with DuckDB results over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW = ("outlets", "menu", "receipts", "reviews")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, float):
        return ("num", None if math.isnan(v) else v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("seq", tuple(_norm(x) for x in v))
    return ("v", v)


def _key(row):
    return tuple((k, repr(x) if k != "num" else (x is None, round(x, 6) if x is not None else 0))
                 for k, x in row)


def _close(a, b, rel=1e-9):
    if a == b:
        return True
    if a[0] == b[0] == "num" and a[1] is not None and b[1] is not None:
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    if a[0] == b[0] == "seq" and len(a[1]) == len(b[1]):
        return all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return False


def rows_equal(spark_rows, duck_rows, ordered: bool = False, rel: float = 1e-9):
    """True when the two row lists are equal as bags (or lists), floats within ``rel``."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            return False, f"first difference: {x} vs {y}"
    return True, ""
