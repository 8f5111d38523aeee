"""Folding the operator action log on made-up incidents, actions and staff."""

from __future__ import annotations

from helpers import frame, nv, ts
from shopfloor.operators import incidents as I


def _setup(spark):
    incidents = frame(spark, "incidents", [
        {"incident_id": "I1", "machine_id": "M1", "rule_name": "r", "metric_name": "OEE", "severity": "CRITICAL",
         "status": "OPEN", "created_at": ts("2026-08-01 00:00"), "updated_at": ts("2026-08-01 00:00"),
         "resolution_notes": "old"},
        {"incident_id": "I2", "machine_id": "M2", "rule_name": "r", "metric_name": "OEE", "severity": "WARNING",
         "status": "OPEN", "created_at": ts("2026-08-01 00:00"), "updated_at": ts("2026-08-01 00:00")},
        {"incident_id": "I3", "machine_id": "M3", "rule_name": "r", "metric_name": "OEE", "severity": "INFO",
         "status": "OPEN", "created_at": ts("2026-08-01 00:00"), "updated_at": ts("2026-08-01 00:00")},
    ])
    staff = frame(spark, "staff", [{"user_id": "U1", "full_name": "Made Up One"},
                                   {"user_id": "U2", "full_name": "Made Up Two"}])
    a = lambda i, inc, action, at, **kw: dict({"action_id": i, "incident_id": inc, "action": action, "actor_id": "U1",
                                               "acted_at": ts(at), "landed_at": ts("2026-08-05 00:00")}, **kw)
    actions = frame(spark, "incident_actions", [
        a(4, "I1", "RESOLVE", "2026-08-01 03:00", root_cause="bearing", corrective_action="swap", notes="done"),
        a(1, "I1", "ACKNOWLEDGE", "2026-08-01 01:00", notes="seen"),
        a(1, "I1", "ACKNOWLEDGE", "2026-08-01 01:00", notes="seen"),          # delivered twice
        a(2, "I1", "ASSIGN", "2026-08-01 01:30", assignee_id="U2"),
        a(3, "I1", "INVESTIGATE", "2026-08-01 02:00", root_cause="unknown", notes=""),
        a(5, "I1", "ACKNOWLEDGE", "2026-08-01 04:00", actor_id="U2"),        # ACK after RESOLVE, no guard
        a(6, "I2", "ASSIGN", "2026-08-01 01:00", assignee_id="NOBODY"),      # unknown user: ignored
        a(7, "I2", "investigate", "2026-08-01 02:00"),                       # wrong case: ignored
        a(8, "I9", "RESOLVE", "2026-08-01 02:00"),                           # unknown incident
        a(9, "I2", "INVESTIGATE", "2026-08-01 05:00", root_cause=None, notes="look"),
        a(10, "I2", "INVESTIGATE", "2026-08-01 05:00", root_cause="later id", notes=None),  # same instant
    ])
    return incidents, actions, staff


def test_fold(spark):
    incidents, actions, staff = _setup(spark)
    out = {r.incident_id: r for r in I.apply_incident_actions(incidents, actions, staff).collect()}
    i1 = out["I1"]
    assert i1.status == "ACKNOWLEDGED" and i1.acknowledged_by == "U2"
    assert i1.acknowledged_at == nv("2026-08-01 04:00") and i1.assigned_to == "U2"
    assert (i1.root_cause, i1.corrective_action, i1.resolved_by) == ("bearing", "swap", "U1")
    assert i1.resolution_notes == "[RESOLUTION NOTE] done\n[ACK NOTE] seen\nold"
    assert i1.updated_at == nv("2026-08-01 04:00")
    i2 = out["I2"]
    assert i2.status == "INVESTIGATING" and i2.assigned_to is None and i2.root_cause == "later id"
    assert i2.resolution_notes == "[INVESTIGATION NOTE] look\n" and i2.updated_at == nv("2026-08-01 05:00")
    i3 = out["I3"]
    assert i3.status == "OPEN" and i3.updated_at == nv("2026-08-01 00:00") and i3.resolution_notes is None


def test_listing_stats_search_aging(spark):
    incidents, actions, staff = _setup(spark)
    assert [r.incident_id for r in I.incident_listing(incidents, limit=2).collect()] == ["I1", "I2"]
    assert [r.incident_id for r in I.incident_listing(incidents, skip=2).collect()] == ["I3"]
    assert [r.incident_id for r in I.incident_listing(incidents, severity="warning").collect()] == ["I2"]
    stats = I.incident_stats(incidents).first()
    assert (stats.open, stats.critical_active, stats.warning_active, stats.total) == (3, 1, 1, 3)
    assert sorted(r.incident_id for r in I.incident_search(incidents, "m2").collect()) == ["I2"]
    assert I.incident_search(incidents, "").count() == 3
    aging = {(r.severity, r.age_bucket): r.incidents for r in I.incident_aging(incidents).collect()}
    assert aging == {("CRITICAL", ">=7d"): 1, ("WARNING", ">=7d"): 1, ("INFO", ">=7d"): 1}
    times = {r.severity: (r.acknowledged, r.mean_ack_minutes, r.mean_resolve_minutes)
             for r in I.incident_response_times(incidents, actions).collect()}
    assert times["CRITICAL"] == (1, 60.0, 180.0) and times["WARNING"] == (0, None, None)
