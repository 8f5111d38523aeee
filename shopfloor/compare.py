"""Comparing a Spark result with a DuckDB statement over the same landing tables."""

from __future__ import annotations

import datetime as dt
import decimal

import pandas as pd

from shopfloor.sources.schemas import TABLE_SCHEMAS


def duckdb_views(folder: str):
    """A DuckDB connection with one view per landing table of ``folder``."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def normalise(rows: list[tuple]) -> list[tuple]:
    out = [tuple(_norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def diff(spark_rows: list[tuple], sql_rows: list[tuple], tol: float = 1e-9, show: int = 5) -> list[str]:
    """Human-readable differences between two row lists (order-insensitive)."""
    a, b = normalise(spark_rows), normalise(sql_rows)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q, tol) for p, q in zip(x, y)):
            problems.append(f"row {i}: spark={x} sql={y}")
            if len(problems) >= show:
                break
    return problems
