"""Run reference SQL on DuckDB over the same Parquet tables and compare results."""

from __future__ import annotations

import glob
import math
import os

import duckdb

TOL = 1e-9


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat() if not hasattr(v, "tzinfo") or v.tzinfo is None else v.replace(tzinfo=None).isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x) is float), str(_norm(x))) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= TOL * max(1.0, abs(a), abs(b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return _norm(a) == _norm(b)
    return a == b


def rows_equal(got: list[tuple], want: list[tuple], ordered: bool = False) -> str | None:
    """None when equal as bags (or sequences), else a short description of the difference."""
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    g = got if ordered else sorted(got, key=_key)
    w = want if ordered else sorted(want, key=_key)
    for i, (a, b) in enumerate(zip(g, w)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return f"row {i}: {a!r} != {b!r}"
    return None


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.execute(sql).fetchall()]
