"""OEE formulas on made-up shifts and days: the textbook case, caps and empty days."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from helpers import machines, reasons
from shopfloor.operators import oee as O


def _production(spark, n, good, machine="M1", day="2026-08-01", ideal="30.00", shift="SHIFT-M"):
    from pyspark.sql import functions as F
    base = spark.range(n).select(
        F.concat(F.lit("S"), F.col("id").cast("string")).alias("part_serial_number"),
        F.lit(dt.datetime.fromisoformat(day + "T08:00:00+00:00")).alias("event_timestamp"),
        F.lit(int(day.replace("-", ""))).alias("date_key"),
        F.lit("F1").alias("factory_id"), F.lit("L1").alias("line_id"), F.lit(machine).alias("machine_id"),
        F.lit("P1").alias("product_id"), F.lit(shift).alias("shift_id"), F.lit("B1").alias("batch_id"),
        F.lit(Decimal(ideal)).cast("decimal(8,2)").alias("ideal_cycle_time_sec"),
        F.lit(Decimal(ideal)).cast("decimal(8,2)").alias("actual_cycle_time_sec"),
        (F.col("id") < good).alias("is_good_part"), F.lit(False).alias("is_rework"),
        (F.col("id") >= good).alias("is_scrap"), F.lit(Decimal("0.0100")).cast("decimal(8,4)").alias("energy_kwh"))
    return base


def _downtime(spark, minutes, machine="M1", reason="R-FAIL", day="2026-08-01", shift="SHIFT-M"):
    from shopfloor.operators.curation import DOWNTIME_COLUMNS
    start = dt.datetime.fromisoformat(day + "T07:00:00+00:00")
    rows = [("D1", machine, shift, int(day.replace("-", "")), reason, start, start, Decimal(str(minutes)),
             minutes < 5, None)]
    schema = ("downtime_id string, machine_id string, shift_id string, date_key int, reason_id string, "
              "start_time timestamp, end_time timestamp, duration_minutes decimal(10,2), "
              "is_micro_stoppage boolean, operator_notes string")
    return spark.createDataFrame(rows, schema).select(*DOWNTIME_COLUMNS)


def test_textbook_shift(spark):
    # 435 planned, 30 down, 780 parts of 30 s ideal, 775 good.
    row = O.shift_oee(_production(spark, 780, 775), _downtime(spark, 30), machines(spark), reasons(spark)).first()
    assert row.operating_minutes == Decimal("405.00")
    assert (row.availability, row.performance, row.quality) == (0.931, 0.963, 0.9936)
    assert row.oee == round(405 / 435 * (780 * 30 / (405 * 60)) * (775 / 780), 4)
    assert row.shift_name == "Morning Shift" and row.full_date == dt.date(2026, 8, 1)
    assert row.rejection_rate_pct == 0.64 and row.target_achievement_pct == round(780 / (60 * 435 / 60) * 100, 2)


def test_performance_capped_and_zero_operating(spark):
    capped = O.shift_oee(_production(spark, 2000, 2000), _downtime(spark, 0.5), machines(spark), reasons(spark))
    assert capped.first().performance == 1.0
    idle = O.shift_oee(_production(spark, 10, 10), _downtime(spark, 500), machines(spark), reasons(spark)).first()
    assert (idle.operating_minutes, idle.availability, idle.performance, idle.oee) == (Decimal("0.00"), 0.0, 1.0, 0.0)


def test_unknown_reason_ignored(spark):
    row = O.shift_oee(_production(spark, 10, 10), _downtime(spark, 30, reason="RSN-99"), machines(spark),
                      reasons(spark)).first()
    assert row.total_downtime_min == Decimal("0.00")


def test_daily_spine_and_empty_days(spark):
    daily = O.daily_machine_oee(_production(spark, 100, 90), _downtime(spark, 60, reason="R-PLAN"),
                                machines(spark, ids=("M1", "M2")), reasons(spark),
                                as_of=dt.date(2026, 8, 3), start=dt.date(2026, 8, 1))
    rows = {(r.machine_id, r.full_date): r for r in daily.collect()}
    assert len(rows) == 6
    busy = rows[("M1", dt.date(2026, 8, 1))]
    assert busy.total_downtime_minutes == Decimal("60.00") and busy.unplanned_downtime_minutes == Decimal("0.00")
    assert busy.breakdown_count == 0 and busy.quality_rate == 0.9 and busy.total_energy_kwh == Decimal("1.00")
    empty = rows[("M2", dt.date(2026, 8, 2))]
    assert (empty.availability_rate, empty.performance_rate, empty.quality_rate, empty.oee) == (1.0, 0.0, None, None)


def test_band_and_rollup(spark):
    daily = O.daily_machine_oee(_production(spark, 100, 90), _downtime(spark, 60), machines(spark, ids=("M1",)),
                                reasons(spark), as_of=dt.date(2026, 8, 2), start=dt.date(2026, 8, 1))
    bands = {r.full_date: r.oee_band for r in O.oee_band(daily).collect()}
    assert bands[dt.date(2026, 8, 2)] is None and bands[dt.date(2026, 8, 1)] == "CRITICAL"
    levels = sorted((r.level, r.total_units) for r in O.oee_rollup(daily).collect())
    assert levels == [("factory", 100), ("line", 100), ("total", 100)]


def test_losses_add_up_to_oee(spark):
    daily = O.daily_machine_oee(_production(spark, 780, 775), _downtime(spark, 30), machines(spark, ids=("M1",)),
                                reasons(spark), as_of=dt.date(2026, 8, 2), start=dt.date(2026, 8, 1))
    rows = {r.full_date: r for r in O.oee_losses(daily).collect()}
    busy = rows[dt.date(2026, 8, 1)]
    parts = busy.availability_loss_minutes + busy.performance_loss_minutes + busy.quality_loss_minutes
    assert abs(parts + busy.valuable_minutes - busy.planned_minutes) < 0.02
    assert abs(busy.valuable_minutes / busy.planned_minutes - busy.oee) < 1e-4
    idle = rows[dt.date(2026, 8, 2)]
    assert (idle.availability_loss_minutes, idle.quality_loss_minutes, idle.valuable_minutes) == (0.0, 0.0, 0.0)
