"""Builders of small made-up input frames with the landing schemas."""

from __future__ import annotations

import datetime as dt

from shopfloor.sources.schemas import TABLE_SCHEMAS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC instant from 'yyyy-mm-dd hh:mm[:ss]'."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)


def nv(text: str) -> dt.datetime:
    """The naive UTC datetime Spark hands back for ``ts(text)``."""
    return ts(text).replace(tzinfo=None)


def naive(value: dt.datetime | None) -> dt.datetime | None:
    return None if value is None else value.astimezone(UTC).replace(tzinfo=None)


def frame(spark, table: str, rows: list[dict]):
    """Rows given as dicts (missing columns are NULL) with the table's declared schema."""
    schema = TABLE_SCHEMAS[table]
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def machines(spark, ids=("M1", "M2", "M3"), line="L1", factory="F1", machine_type="CNC_5AXIS"):
    from decimal import Decimal
    return frame(spark, "machines", [
        {"machine_id": m, "machine_name": f"name {m}", "machine_type": machine_type, "line_id": line,
         "line_name": f"line {line}", "factory_id": factory, "factory_name": f"factory {factory}",
         "designed_capacity_uph": Decimal("60.00"), "ideal_cycle_time_sec": Decimal("30.00"),
         "is_bottleneck": True, "is_active": True} for m in ids])


def products(spark, ids=("P1",)):
    return frame(spark, "products", [{"product_id": p, "product_name": p, "is_active": True} for p in ids])


def reasons(spark):
    return frame(spark, "downtime_reasons", [
        {"reason_id": "R-PLAN", "category": "PLANNED", "reason_name": "planned", "is_planned": True},
        {"reason_id": "R-FAIL", "category": "MECH", "reason_name": "failure", "is_planned": False},
    ])


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
