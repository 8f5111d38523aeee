"""Time helpers: date keys, shifts, interval lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfloor.functions.numeric import col_

# Shift calendar: id, display name, first hour, planned minutes.
SHIFTS = [
    ("SHIFT-M", "Morning Shift", 6, 435),
    ("SHIFT-A", "Afternoon Shift", 14, 435),
    ("SHIFT-N", "Night Shift", 22, 435),
]
SHIFT_IDS = [s[0] for s in SHIFTS]
PLANNED_SHIFT_MINUTES = 435
PLANNED_DAY_MINUTES = PLANNED_SHIFT_MINUTES * len(SHIFTS)

RAW_TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"


def parse_raw_timestamp(c: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text as a UTC instant; NULL for anything else.

    The pattern parse is strict (fixed-width fields, real calendar dates and
    times); the length test rejects anything around an otherwise valid stamp,
    such as a fraction of a second. Cheaper per row than a regular expression.
    """
    c = col_(c)
    return F.when(F.length(c) == len("yyyy-MM-dd HH:mm:ss"),
                  F.try_to_timestamp(c, F.lit(RAW_TIMESTAMP_PATTERN)))


def date_key(ts: Column | str) -> Column:
    """yyyymmdd of the UTC date as INT."""
    return F.date_format(col_(ts), "yyyyMMdd").cast("int")


def date_of_key(key: Column | str) -> Column:
    return F.to_date(col_(key).cast("string"), "yyyyMMdd")


def shift_of(ts: Column | str) -> Column:
    """Shift id from the UTC hour: 06-14 morning, 14-22 afternoon, else night."""
    h = F.hour(col_(ts))
    return (F.when((h >= 6) & (h < 14), F.lit("SHIFT-M"))
            .when((h >= 14) & (h < 22), F.lit("SHIFT-A"))
            .otherwise(F.lit("SHIFT-N")))


def shift_name(shift_id: Column | str) -> Column:
    c = col_(shift_id)
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for sid, name, _, _ in SHIFTS:
        expr = expr.when(c == sid, F.lit(name))
    return expr


def shift_start(date_col: Column | str, shift_id: Column | str) -> Column:
    """Start instant of a shift on a date (UTC)."""
    c = col_(shift_id)
    hour = F.when(F.lit(False), F.lit(0))
    for sid, _, first_hour, _ in SHIFTS:
        hour = hour.when(c == sid, F.lit(first_hour))
    return F.make_timestamp(F.year(col_(date_col)), F.month(col_(date_col)),
                            F.dayofmonth(col_(date_col)), hour, F.lit(0), F.lit(0))


def micros(ts: Column | str) -> Column:
    return F.unix_micros(col_(ts))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    return (micros(later) - micros(earlier)).cast("double") / 3.6e9


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    return (micros(later) - micros(earlier)).cast("double") / 6.0e7


def month_of(ts: Column | str) -> Column:
    """'yyyy-MM' of a UTC instant; the partition value of the fact tables."""
    return F.date_format(col_(ts), "yyyy-MM")
