"""Column helpers for ratios and rounding.

Rates are computed as: sum in DECIMAL (exact and order-free), divide as
DOUBLE, then round half away from zero through a DECIMAL(28,10) cast, so that
ties on binary doubles round the same way in every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dbl(c: Column | str) -> Column:
    return col_(c).cast("double")


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as DOUBLE; NULL when den is 0 or NULL (never raises)."""
    return F.try_divide(dbl(num), F.nullif(dbl(den), F.lit(0.0)))


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round half away from zero to ``scale`` digits and return DOUBLE."""
    return F.round(col_(c).try_cast("decimal(28,10)"), scale).cast("double")


def round_dec(c: Column | str, scale: int, precision: int) -> Column:
    """Round half away from zero and return DECIMAL(precision, scale)."""
    return F.round(col_(c).try_cast("decimal(28,10)"), scale).try_cast(f"decimal({precision},{scale})")


def rate4(num: Column | str, den: Column | str) -> Column:
    return round_half_up(ratio(num, den), 4)


def pct2(num: Column | str, den: Column | str) -> Column:
    return round_half_up(ratio(num, den) * 100.0, 2)


def is_number(c: Column | str) -> Column:
    """True for a non-null, non-NaN double."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c)


def count_true(c: Column | str) -> Column:
    return F.count_if(F.coalesce(col_(c), F.lit(False)))
