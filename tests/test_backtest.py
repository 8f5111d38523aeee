"""Backtest of sensor rules on a few made-up readings and stops."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from helpers import machines, reasons, ts
from shopfloor.operators.backtest import sensor_rule_backtest, tune_sensor_thresholds

DAY = dt.datetime(2026, 8, 3)


def at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


def test_alerts_count_once_and_reach_one_horizon_ahead(spark):
    telemetry = spark.createDataFrame(
        [(m, at(h), 20260803, v, 50.0, 5.0) for m, h, v in
         [("M1", 0, 9.0), ("M1", 1, 9.0), ("M1", 30, 9.0), ("M1", 40, 1.0), ("M2", 5, 9.0)]],
        "machine_id string, recorded_at timestamp, date_key int, vibration_rms double, temperature_c double, pressure_bar double")
    downtime = spark.createDataFrame(
        [("M1", at(1), "R1", False), ("M1", at(25), "R1", False), ("M1", at(30), "R1", False), ("M1", at(31), "R1", True),
         ("M1", at(32), "R2", False), ("M2", at(30), "R1", False)],
        "machine_id string, start_time timestamp, reason_id string, is_micro_stoppage boolean")
    machines = spark.createDataFrame([("M1", "PRESS"), ("M2", "OVEN")], "machine_id string, machine_type string")
    reasons = spark.createDataFrame([("R1", False), ("R2", True)], "reason_id string, is_planned boolean")
    rules = spark.createDataFrame(
        [("A", "any", "VIBRATION_RMS", ">", 4.0, "WARNING", None, False), ("B", "press", "VIBRATION_RMS", ">", 4.0, "WARNING", "PRESS", True),
         ("C", "never", "PRESSURE_BAR", ">", 99.0, "WARNING", "CRANE", True), ("D", "other", "OEE", "<", 1.0, "WARNING", None, True)],
        "rule_id string, rule_name string, metric_name string, comparison_operator string, threshold_value double, severity string, "
        "machine_type string, is_active boolean")
    found = {r.rule_id: tuple(r)[3:] for r in sensor_rule_backtest(telemetry, downtime, machines, reasons, rules).collect()}
    # on M1, 0 h warns of the stop at 1 h and 1 h of that at 25 h, a whole day later; the one at 30 h has no alert in the day before it
    assert found == {"A": (4, 2, 4, 2, 0.5, 0.5), "B": (3, 2, 3, 2, 2 / 3, 2 / 3), "C": (0, 0, 0, 0, None, None)}


def test_tuned_thresholds_are_the_best_of_all_values(spark):
    draw = random.Random(3)
    times = [ts(f"2026-08-0{day} {h:02}:{m:02}") for day in (1, 2, 3, 4) for h in range(0, 24, 2) for m in (0, 20)]
    readings = [(f"M{m}", at, *(draw.choice([None, *map(Decimal, range(1, 9))]) for _ in range(3))) for m in (1, 2) for at in times]
    telemetry = spark.createDataFrame([(*r, int(r[1].strftime("%Y%m%d"))) for r in readings],
                                      "machine_id string, recorded_at timestamp, vibration_rms decimal(8,3), temperature_c decimal(8,2), "
                                      "pressure_bar decimal(8,2), date_key int")
    stops = [("M1", ts("2026-08-02 02:00")), ("M1", ts("2026-08-03 05:07")), ("M2", ts("2026-08-04 00:20")), ("M2", ts("2026-08-09 00:00"))]
    downtime = spark.createDataFrame([(*s, "R-FAIL", False) for s in stops], "machine_id string, start_time timestamp, reason_id string, is_micro_stoppage boolean")
    day = dt.timedelta(hours=24)
    got = {r["metric_name"]: r for r in tune_sensor_thresholds(telemetry, downtime, machines(spark), reasons(spark)).collect()}
    assert len(got) == 3
    for k, (metric, sign) in enumerate({"VIBRATION_RMS": 1, "TEMPERATURE_C": 1, "PRESSURE_BAR": -1}.items()):
        figures = {}
        for limit in {r[2 + k] for r in readings} - {None}:
            alerts = [(m, at) for m, at, *values in readings if values[k] is not None and sign * values[k] > sign * limit]
            useful = sum(any(m == s and at < start <= at + day for s, start in stops) for m, at in alerts)
            warned = sum(any(m == s and at < start <= at + day for m, at in alerts) for s, start in stops)
            precision = useful / len(alerts) if alerts else 0
            figures[limit] = (2 * precision * warned / 4 / (precision + warned / 4) if useful else 0, len(alerts), useful, warned)
        row = got[metric]
        assert row["f1"] == pytest.approx(max(f[0] for f in figures.values()))
        assert (row["alerts"], row["useful_alerts"], row["warned_breakdowns"], row["breakdowns"]) == (*figures[row["best_threshold"]][1:], 4)
