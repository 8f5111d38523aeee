"""Validation rules, rule order and first-landing deduplication on made-up rows."""

from __future__ import annotations

from decimal import Decimal

from helpers import frame, machines, products, rows_of, ts
from shopfloor.operators import curation as C
from shopfloor.operators import validation as V


def _prod(seq, serial, stamp="2026-08-01 10:00:00", ideal=30.0, actual=31.234, machine="M1", product="P1",
          shift="SHIFT-M", landed="2026-08-01 11:00"):
    return {"production_id": f"p{seq}", "event_timestamp": stamp, "machine_id": machine, "product_id": product,
            "shift_id": shift, "part_serial_number": serial, "ideal_cycle_time_sec": ideal,
            "actual_cycle_time_sec": actual, "is_good_part": True, "is_rework": False, "is_scrap": False,
            "energy_kwh": 0.123456, "ingest_seq": seq, "landed_at": ts(landed), "factory_id": "F1",
            "line_id": "L1", "batch_id": "B1", "date_key": 99999999}


def test_production_rules_in_order(spark):
    rows = [
        _prod(1, "S1"),
        _prod(2, "S2", stamp="INVALID_TIMESTAMP_STRING"),
        _prod(3, "S3", stamp="2026-02-30 10:00:00"),
        _prod(4, "S4", ideal=-50.0),
        _prod(5, "S5", actual=float("nan")),
        _prod(6, "S6", actual=None),
        _prod(7, "S7", machine=None),
        _prod(8, "S8", machine="m1"),
        _prod(9, "S9", machine=" M1"),
        _prod(10, "S10", product="BAD"),
        _prod(11, "S11", shift="SHIFT_X"),
        _prod(12, "S12", stamp="N/A", ideal=-1.0, machine="nope"),
    ]
    got = rows_of(V.production_rejections(frame(spark, "raw_production", rows), machines(spark), products(spark)),
                  "source_row", "rejection_reason")
    assert got == [
        (2, "INVALID_TIMESTAMP_FORMAT"),
        (3, "INVALID_TIMESTAMP_FORMAT"),
        (4, "INVALID_IDEAL_CYCLE_TIME: Must be > 0"),
        (5, "INVALID_ACTUAL_CYCLE_TIME: Must be > 0"),
        (6, "INVALID_ACTUAL_CYCLE_TIME: Must be > 0"),
        (7, "UNKNOWN_MACHINE_ID: 'None' not in dimension"),
        (8, "UNKNOWN_MACHINE_ID: 'm1' not in dimension"),
        (9, "UNKNOWN_MACHINE_ID: ' M1' not in dimension"),
        (10, "UNKNOWN_PRODUCT_ID: 'BAD' not in dimension"),
        (11, "UNKNOWN_SHIFT_ID: 'SHIFT_X' not in dimension"),
        (12, "INVALID_TIMESTAMP_FORMAT"),
    ]


def test_first_landing_and_typing(spark):
    rows = [
        _prod(5, "S1", actual=-10.0, landed="2026-08-01 10:30"),   # first landing rejected
        _prod(7, "S1", actual=32.005, landed="2026-08-01 11:00"),  # first valid landing
        _prod(6, "S1", actual=40.0, landed="2026-08-02 11:00"),    # later re-send
        _prod(8, "S2", landed="2026-08-01 12:00"),
        _prod(8, "S2", landed="2026-08-01 12:00"),                 # exact copy
    ]
    cur = C.curated_production(frame(spark, "raw_production", rows), machines(spark), products(spark))
    got = rows_of(cur, "part_serial_number", "production_id", "actual_cycle_time_sec", "date_key", "energy_kwh")
    assert got == [("S1", "p7", Decimal("32.01"), 20260801, Decimal("0.1235")),
                   ("S2", "p8", Decimal("31.23"), 20260801, Decimal("0.1235"))]


def test_telemetry_rules(spark):
    base = {"recorded_at": ts("2026-08-01 10:00"), "temperature_c": 50.0, "is_anomaly": False,
            "landed_at": ts("2026-08-01 10:01"), "machine_id": "M1", "vibration_rms": 1.0}
    rows = [dict(base, telemetry_id="t1"),
            dict(base, telemetry_id="t2", vibration_rms=float("nan")),
            dict(base, telemetry_id="t3", vibration_rms=99.0, temperature_c=400.0),
            dict(base, telemetry_id="t4", temperature_c=-40.0),
            dict(base, telemetry_id="t5", machine_id=None),
            dict(base, telemetry_id="t6", vibration_rms=50.0, temperature_c=250.0)]
    got = rows_of(V.telemetry_rejections(frame(spark, "raw_telemetry", rows), machines(spark)),
                  "record_id", "rejection_reason")
    assert got == [("t2", "OUT_OF_BOUNDS_VIBRATION: Must be 0-50 mm/s"),
                   ("t3", "OUT_OF_BOUNDS_VIBRATION: Must be 0-50 mm/s"),
                   ("t4", "OUT_OF_BOUNDS_TEMPERATURE: Must be -20 to 250 C"),
                   ("t5", "UNKNOWN_MACHINE_ID: 'None'")]


def test_downtime_micro_flag_recomputed(spark):
    base = {"machine_id": "M1", "reason_id": "R-FAIL", "landed_at": ts("2026-08-01 12:00"),
            "is_micro_stoppage": True, "end_time": ts("2026-08-01 11:00")}
    rows = [dict(base, downtime_id="d1", start_time=ts("2026-08-01 10:00"), duration_minutes=5.0),
            dict(base, downtime_id="d2", start_time=ts("2026-08-01 10:30"), duration_minutes=4.994),
            dict(base, downtime_id="d3", start_time=ts("2026-08-01 10:40"), duration_minutes=4.996),
            dict(base, downtime_id="d4", start_time=ts("2026-08-01 10:50"), duration_minutes=0.0),
            dict(base, downtime_id="d5", start_time=ts("2026-08-01 10:55"), duration_minutes=3.0,
                 reason_id="RSN-99")]
    cur = C.curated_downtime(frame(spark, "raw_downtime", rows), machines(spark))
    assert rows_of(cur, "downtime_id", "duration_minutes", "is_micro_stoppage") == [
        ("d1", Decimal("5.00"), False), ("d2", Decimal("4.99"), True), ("d3", Decimal("5.00"), False),
        ("d5", Decimal("3.00"), True)]


def test_quality_rules_and_rate(spark):
    base = {"inspection_timestamp": ts("2026-08-01 10:00"), "machine_id": "M1", "product_id": "P1",
            "landed_at": ts("2026-08-01 10:05"), "scrap_count": 0, "rework_count": 0}
    rows = [dict(base, quality_id="q1", inspected_count=30, defect_count=1),
            dict(base, quality_id="q0", inspected_count=30, defect_count=2, landed_at=ts("2026-08-02 00:00")),
            dict(base, quality_id="q2", inspected_count=0, defect_count=0),
            dict(base, quality_id="q3", inspected_count=10, defect_count=99),
            dict(base, quality_id="q4", inspected_count=10, defect_count=None)]
    raw = frame(spark, "raw_quality", rows)
    assert rows_of(V.quality_rejections(raw), "record_id", "rejection_reason") == [
        ("q2", "INVALID_INSPECTED_COUNT: Must be > 0"), ("q3", "LOGIC_ERROR: defect_count > inspected_count"),
        ("q4", "LOGIC_ERROR: defect_count > inspected_count")]
    assert rows_of(C.curated_quality(raw), "quality_id", "defect_rate_pct") == [("q1", Decimal("3.333"))]
