"""Shift handover on a few made-up events, and the as-of join against a plain search."""

from __future__ import annotations

import random

from helpers import frame, machines, nv, ts
from shopfloor.functions.asof import nearest_event
from shopfloor.operators.lines import shift_handover


def test_handover_counts_what_runs_and_what_is_open_at_the_change(spark):
    production = spark.createDataFrame([("M1", ts("2026-08-01 06:00")), ("M2", ts("2026-08-01 13:59:59")), ("M1", ts("2026-08-01 14:00"))],
                                       "machine_id string, event_timestamp timestamp")
    downtime = spark.createDataFrame([
        ("M1", ts("2026-08-01 14:00"), ts("2026-08-01 14:10")),  # starts at the change: runs
        ("M2", ts("2026-08-01 13:00"), ts("2026-08-01 14:00")),  # ends at the change: does not
        ("M3", ts("2026-08-01 12:00"), ts("2026-08-01 22:00:01"))], "machine_id string, start_time timestamp, end_time timestamp")
    incidents = frame(spark, "incidents", [
        {"incident_id": "old", "machine_id": "M1", "status": "OPEN", "created_at": ts("2026-07-01 00:00")},
        {"incident_id": "short", "machine_id": "M1", "status": "RESOLVED", "created_at": ts("2026-08-01 07:00"), "resolved_at": ts("2026-08-01 14:00")},
        {"incident_id": "long", "machine_id": "M2", "status": "RESOLVED", "created_at": ts("2026-08-01 07:00"), "resolved_at": ts("2026-08-01 14:01")},
        {"incident_id": "unknown", "machine_id": "M2", "status": "RESOLVED", "created_at": ts("2026-08-01 07:00")}])
    got = shift_handover(production, downtime, machines(spark), incidents, ts("2026-08-01 06:00"), ts("2026-08-01 14:00")).orderBy("shift_start")
    assert [tuple(r) for r in got.drop("line_id", "line_name").collect()] == [
        (nv("2026-08-01 06:00"), nv("2026-08-01 14:00"), "SHIFT-M", 2, 435.0, 0.46, 2, ["M1", "M3"], 2),
        (nv("2026-08-01 14:00"), nv("2026-08-01 22:00"), "SHIFT-A", 1, 435.0, 0.23, 1, ["M3"], 1)]


def test_nearest_event_equals_a_plain_search(spark):
    draw = random.Random(5)
    day = [ts(f"2026-08-0{d} {h:02}:{m:02}") for d in (1, 2) for h in range(24) for m in range(0, 60, 10)]
    events = [(k, t) for k in ("A", "B") for t in sorted(draw.sample(day, 25))] + [(None, day[0]), ("A", None)]
    rows = [(n, draw.choice(["A", "B", "C", None]), draw.choice([*day, None])) for n in range(300)]
    left = spark.createDataFrame(rows, "n int, key string, at timestamp")
    right = spark.createDataFrame(events, "key string, seen timestamp")
    for after in (False, True):
        found = nearest_event(left, right, ["key"], "at", "seen", "event", after)
        got = {r["n"]: r["seen"] for r in found.select("n", "event.seen").collect()}
        for n, key, at in rows:
            near = [t for k, t in events if None not in (key, at, k, t) and k == key and (t >= at if after else t <= at)]
            want = (min(near) if after else max(near)).replace(tzinfo=None) if near else None
            assert got[n] == want, (n, key, at, after)
