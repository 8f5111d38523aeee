"""Alerts that follow late data, and the incidents opened from spells of them."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import frame, ts
from shopfloor.operators import curation as C
from shopfloor.operators import oee as O
from shopfloor.plans import alerts as A
from shopfloor.plans import queries as Q
from shopfloor.plans.warehouse import Warehouse
from shopfloor.session import run_dir
from shopfloor.sources import Landing

ALERT = ("rule_id string, machine_id string, shift_id string, date_key int, triggered_at timestamp, metric_name string, "
         "observed_value decimal(12,4), threshold_value decimal(12,4), severity string, status string")
START = ts("2026-08-01 00:00")


def alerts_at(spark, rows):
    """(rule, machine, minutes after the start, value) as alerts made up for a test."""
    return spark.createDataFrame([(r, m, None, 20260801, START + dt.timedelta(minutes=at), "OEE", Decimal(v), Decimal(1), "WARNING", "OPEN")
                                  for r, m, at, v in rows], ALERT)


def changes(df):
    return sorted((r.change, str(r.machine_id), int(r.observed_value)) for r in df.collect())


def test_alerts_in_force_follow_the_evaluation(spark):
    wh = Warehouse(spark, run_dir(spark, "test-revise"))
    first, second = [("R", "M1", 0, 5), ("R", "M2", 0, 5), ("R", None, 0, 5)], [("R", "M1", 0, 5), ("R", "M2", 0, 6), ("R", None, 0, 5)]
    assert len(changes(A.revise_alerts(wh, alerts_at(spark, first)))) == 3
    assert changes(A.revise_alerts(wh, alerts_at(spark, second))) == [("raised", "M2", 6), ("withdrawn", "M2", 5)]
    assert changes(A.revise_alerts(wh, alerts_at(spark, second))) == []
    assert changes(A.revise_alerts(wh, alerts_at(spark, first))) == [("raised", "M2", 5), ("withdrawn", "M2", 6)]
    assert A.alerts_in_force(wh).exceptAll(alerts_at(spark, first)).count() == 0 and wh.read_log(A.CHANGES).count() == 7


def test_revision_after_late_data_equals_a_fresh_evaluation(spark, small_dir):
    found = Q.revise_alerts(spark, small_dir)
    before, now = (Q._evaluated(spark, small_dir, landed_before=c).drop("status") for c in (Q.REVISION_CUTOFF, None))
    kept = before.exceptAll(found.where("change = 'withdrawn'").drop("change"))
    assert kept.union(found.where("change = 'raised'").drop("change")).exceptAll(now).count() == 0
    assert now.count() == kept.count() + found.where("change = 'raised'").count() and found.where("change = 'raised'").count() > 0
    single = F.col("metric_name").isin("VIBRATION_RMS", "TEMPERATURE_C", "PRESSURE_BAR", "DOWNTIME_MINUTES")
    assert found.where((F.col("change") == "withdrawn") & single).count() == 0


def test_rules_are_evaluated_on_facts_curated_once(spark, small_dir):
    files = Q._evaluated(spark, small_dir).inputFiles()
    assert files and not [f for f in files if "/raw_" in f]


def test_alerts_close_to_each_other_are_one_episode(spark):
    rng = random.Random(1)
    quiet = 120
    rows = [(r, m, rng.randint(0, 6000), rng.randint(1, 9)) for r in ("LOW", "HIGH") for m in ("M1", "M2") for _ in range(60)]
    rows += [("LOW", "M3", 0, 4), ("LOW", "M3", quiet, 3), ("LOW", "M3", 2 * quiet + 1, 2), ("LOW", "M3", 2 * quiet + 1, 2)]
    rules = frame(spark, "alert_rules", [{"rule_id": r, "rule_name": r, "metric_name": "OEE", "comparison_operator": op, "threshold_value": Decimal(1),
                                          "severity": "WARNING", "is_active": True} for r, op in (("LOW", "<"), ("HIGH", ">="))])
    expected = []
    for r, m in {row[:2] for row in rows}:
        runs = []
        for at, v in sorted(row[2:] for row in rows if row[:2] == (r, m)):
            if not runs or at - runs[-1][-1][0] > quiet:
                runs.append([])
            runs[-1].append((at, v))
        worst = min if r == "LOW" else max
        expected += [(r, m, run[0][0], run[-1][0], len(run), worst(v for _, v in run)) for run in runs]
    minutes = lambda at: (at - START.replace(tzinfo=None)) // dt.timedelta(minutes=1)
    wh = Warehouse(spark, run_dir(spark, "test-episodes"))
    found = A.open_episodes(wh, alerts_at(spark, rows), rules, dt.timedelta(minutes=quiet))
    assert sorted((e.rule_id, e.machine_id, minutes(e.first_alert_at), minutes(e.last_alert_at), e.alerts, int(e.worst_value))
                  for e in found.collect()) == sorted(expected)
    incidents, members = wh.read_fact("incidents", ["incident_id"]), wh.read_fact("alert_incidents", ["incident_id", "machine_id"])
    assert incidents.count() == len(expected) and members.count() == len({row[:3] for row in rows})
    # a late alert joins two spells of M3: no further incident, and its alert goes to the first of both
    A.open_episodes(wh, alerts_at(spark, [*rows, ("LOW", "M3", quiet + 5, 9)]), rules, dt.timedelta(minutes=quiet))
    assert wh.read_fact("incidents", ["incident_id"]).count() == len(expected)
    counts = {r["count"] for r in wh.read_fact("alert_incidents", ["incident_id", "machine_id"]).where("machine_id = 'M3'").groupBy("incident_id").count().collect()}
    assert counts == {3, 1}


def test_restated_days_differ_from_their_first_report(spark, small_dir):
    landing = Landing(spark, small_dir)
    found = {(r.machine_id, r.full_date): r for r in Q.oee_restatements(spark, small_dir).collect()}
    full = {(r.machine_id, r.full_date): r for r in Q.daily_machine_oee(spark, small_dir).collect()}
    for day in (dt.date(2026, 8, 5), dt.date(2026, 8, 20)):
        on_time = F.col("landed_at") < F.lit(dt.datetime(day.year, day.month, day.day, 6, tzinfo=dt.timezone.utc) + dt.timedelta(days=1))
        early = O.daily_machine_oee(
            C.curated_production(landing.raw_production.where(on_time), landing.machines, landing.products),
            C.curated_downtime(landing.raw_downtime.where(on_time), landing.machines), landing.machines, landing.downtime_reasons)
        for row in early.where(F.col("full_date") == day).collect():
            last, key = full[row.machine_id, day], (row.machine_id, day)
            moved = (row.total_units_produced, row.total_downtime_minutes) != (last.total_units_produced, last.total_downtime_minutes)
            assert moved == (key in found)
            if moved:
                assert (found[key].reported_units, found[key].reported_oee, found[key].final_oee) == (row.total_units_produced, row.oee, last.oee)
    assert found and all(r.final_units >= r.reported_units and r.final_downtime_minutes >= r.reported_downtime_minutes for r in found.values())
