"""Rule evaluation on made-up metric rows: operators, activity, machine types, seeding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from helpers import frame, machines
from shopfloor.operators import rules as R

T0 = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)


def _rule(rid, metric, op, value, active=True, machine_type=None, severity="WARNING"):
    return {"rule_id": rid, "rule_name": rid, "metric_name": metric, "comparison_operator": op,
            "threshold_value": Decimal(value), "severity": severity, "machine_type": machine_type,
            "is_active": active, "created_at": T0, "updated_at": T0}


def test_operators_activity_and_types(spark):
    rules = frame(spark, "alert_rules", [
        _rule("LT", "OEE", "<", "0.5"), _rule("LE", "OEE", "<=", "0.5"), _rule("GT", "OEE", ">", "0.5"),
        _rule("GE", "OEE", ">=", "0.5"), _rule("EQ", "OEE", "==", "0.5"),
        _rule("OFF", "OEE", "<", "1", active=False), _rule("TYPE", "OEE", "<", "1", machine_type="PAINT_BOOTH")])
    metrics = spark.createDataFrame(
        [("OEE", "M1", "SHIFT-M", 20260801, T0, 0.5), ("OEE", "M1", "SHIFT-M", 20260801, T0 + dt.timedelta(hours=8), 0.4),
         ("OEE", "M1", "SHIFT-M", 20260801, T0 + dt.timedelta(hours=9), None)],
        "metric_name string, machine_id string, shift_id string, date_key int, triggered_at timestamp, value double")
    got = sorted((r.rule_id, r.observed_value) for r in R.evaluate_rules(metrics, rules, machines(spark)).collect())
    assert got == [("EQ", Decimal("0.5000")), ("GE", Decimal("0.5000")), ("LE", Decimal("0.4000")),
                   ("LE", Decimal("0.5000")), ("LT", Decimal("0.4000"))]


def test_default_rules(spark):
    empty = frame(spark, "alert_rules", [])
    seeded = R.default_rules(empty).collect()
    assert len(seeded) == 6 and {r.metric_name for r in seeded} >= {"OEE", "VIBRATION_RMS"}
    stored = frame(spark, "alert_rules", [_rule("X", "OEE", "<", "0.1")])
    assert [r.rule_id for r in R.default_rules(stored).collect()] == ["X"]


def test_fixed_rule_alert_caps_and_order(spark):
    from shopfloor.operators.curation import TELEMETRY_COLUMNS
    rows = [(f"t{i}", "M1", T0 + dt.timedelta(minutes=i), 20260801, Decimal("9.000"), Decimal("50.00"), None, None,
             None, True) for i in range(60)]
    tel = spark.createDataFrame(rows, "telemetry_id string, machine_id string, recorded_at timestamp, date_key int, "
                                      "vibration_rms decimal(8,3), temperature_c decimal(8,2), pressure_bar decimal(8,2), "
                                      "power_kw decimal(8,2), motor_rpm decimal(8,1), is_anomaly boolean") \
        .select(*TELEMETRY_COLUMNS)
    rules = frame(spark, "alert_rules", [_rule("V1", "VIBRATION_RMS", ">", "4.5", active=False),
                                         _rule("V2", "VIBRATION_RMS", "<", "6")])
    got = R.alerts_vibration(tel, rules).collect()
    assert len(got) == 50 and got[0].rule_id == "V1" and got[1].rule_id == "V2"
    assert {r.shift_id for r in got} == {"SHIFT-M"}
