"""Text helpers for the DuckDB statements that restate queries in SQL.

Rounding goes through DECIMAL(28,10) in SQL too, so ties round half away
from zero exactly as in the Spark code.
"""

from __future__ import annotations


def r(expr: str, scale: int) -> str:
    """Round half away from zero and return DOUBLE."""
    return f"CAST(round(CAST({expr} AS DECIMAL(28,10)), {scale}) AS DOUBLE)"


def is_nan(expr: str) -> str:
    """NaN test that does not depend on file statistics.

    DuckDB folds ``isnan(col)`` to false when the Parquet column statistics
    hold no NaN, even if the column does; the text form is evaluated per row.
    """
    return f"coalesce(CAST({expr} AS VARCHAR) LIKE '%nan%', false)"


def rdec(expr: str, scale: int, precision: int) -> str:
    """Round half away from zero and return DECIMAL(precision, scale); NaN becomes NULL."""
    return (f"CAST(round(CAST(CASE WHEN {is_nan(expr)} THEN NULL ELSE {expr} END "
            f"AS DECIMAL(28,10)), {scale}) AS DECIMAL({precision},{scale}))")


def ratio(num: str, den: str) -> str:
    return f"(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0))"


def utc_key(ts: str) -> str:
    """yyyymmdd INT of the UTC date of a TIMESTAMPTZ."""
    return f"CAST(strftime(timezone('UTC', {ts}), '%Y%m%d') AS INTEGER)"


def number_ok(col: str, cond: str) -> str:
    """``cond`` on a DOUBLE column, false for NULL and NaN."""
    return f"coalesce(NOT {is_nan(col)} AND {cond}, false)"
