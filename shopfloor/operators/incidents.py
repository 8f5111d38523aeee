"""Incident workflow: folding the operator action log, listings and statistics.

The action fold is an aggregate per incident: each field's final value is
the value set by the last action that touches it, found with ``max_by`` over
(acted_at, action_id). This gives the same result as replaying the actions
one by one in that order, needs no per-incident loop, and is independent of
the order in which the actions landed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.numeric import round_half_up
from shopfloor.functions.sqltext import r as _r
from shopfloor.functions.timeparts import minutes_between

INCIDENT_COLUMNS = [
    "incident_id", "alert_id", "machine_id", "rule_name", "metric_name", "observed_value",
    "threshold_value", "severity", "status", "assigned_to", "acknowledged_at", "acknowledged_by",
    "root_cause", "corrective_action", "resolved_at", "resolved_by", "resolution_notes",
    "created_at", "updated_at",
]
ACTIONS = ["ACKNOWLEDGE", "ASSIGN", "INVESTIGATE", "RESOLVE"]

# Prefix written before an action's note in resolution_notes.
NOTE_PREFIX = {
    "ACKNOWLEDGE": "[ACK NOTE] ",
    "INVESTIGATE": "[INVESTIGATION NOTE] ",
    "RESOLVE": "[RESOLUTION NOTE] ",
}
STATUS_AFTER = {"ACKNOWLEDGE": "ACKNOWLEDGED", "INVESTIGATE": "INVESTIGATING", "RESOLVE": "RESOLVED"}


def valid_actions(actions: DataFrame, incidents: DataFrame) -> DataFrame:
    """Actions with a known name and incident, each delivered record once."""
    known = incidents.select("incident_id").distinct()
    return (actions.where(F.col("action").isin(*ACTIONS))
                   .dropDuplicates(["action_id"])
                   .join(known, "incident_id", "left_semi"))


def applicable_actions(actions: DataFrame, incidents: DataFrame, staff: DataFrame) -> DataFrame:
    """Valid actions that change something: ASSIGN only to a known staff member."""
    users = F.broadcast(staff.select(F.col("user_id").alias("_assignee_known")).distinct())
    df = valid_actions(actions, incidents).join(users, F.col("assignee_id") == F.col("_assignee_known"), "left")
    return (df.where((F.col("action") != "ASSIGN") | F.col("_assignee_known").isNotNull())
              .drop("_assignee_known"))


def _last(value: Column, when: Column) -> Column:
    """Value of the last action (by acted_at, action_id) for which ``when`` holds."""
    return F.max_by(value, F.when(when, F.struct("acted_at", "action_id")))


def fold_actions(applied: DataFrame) -> DataFrame:
    """Per incident: the final value of every field the actions set."""
    act = F.col("action")
    status = F.when(F.lit(False), F.lit(None).cast("string"))
    prefix = F.when(F.lit(False), F.lit(None).cast("string"))
    for name, new_status in STATUS_AFTER.items():
        status = status.when(act == name, F.lit(new_status))
        prefix = prefix.when(act == name, F.lit(NOTE_PREFIX[name]))
    note = F.when(prefix.isNotNull() & (F.length(F.coalesce(F.col("notes"), F.lit(""))) > 0),
                  F.struct("acted_at", "action_id",
                           F.concat(prefix, F.col("notes"), F.lit("\n")).alias("text")))
    return (applied.groupBy("incident_id").agg(
        _last(F.struct(status.alias("v")), status.isNotNull()).alias("_status"),
        _last(F.struct("acted_at", "actor_id"), act == "ACKNOWLEDGE").alias("_ack"),
        _last(F.struct("assignee_id"), act == "ASSIGN").alias("_assign"),
        _last(F.struct("root_cause"), act.isin("INVESTIGATE", "RESOLVE")).alias("_cause"),
        _last(F.struct("acted_at", "actor_id", "corrective_action"), act == "RESOLVE").alias("_resolve"),
        F.max("acted_at").alias("_updated"),
        F.sort_array(F.collect_list(note), asc=False).alias("_notes"),
    ))


def apply_incident_actions(incidents: DataFrame, actions: DataFrame, staff: DataFrame) -> DataFrame:
    folded = fold_actions(applicable_actions(actions, incidents, staff))
    return apply_folded(incidents, folded)


def apply_folded(incidents: DataFrame, folded: DataFrame) -> DataFrame:
    """Overlay folded action results on the incident rows (left join: untouched rows stay)."""
    df = incidents.join(folded, "incident_id", "left")

    def pick(struct_col: str, field: str, original: str) -> Column:
        return F.when(F.col(struct_col).isNotNull(), F.col(f"{struct_col}.{field}")).otherwise(F.col(original))

    notes_text = F.array_join(F.transform(F.col("_notes"), lambda n: n["text"]), "")
    notes = F.when(F.size(F.coalesce(F.col("_notes"), F.array())) > 0,
                   F.concat(notes_text, F.coalesce(F.col("resolution_notes"), F.lit(""))))\
        .otherwise(F.col("resolution_notes"))
    return df.select(
        "incident_id", "alert_id", "machine_id", "rule_name", "metric_name", "observed_value",
        "threshold_value", "severity",
        pick("_status", "v", "status").alias("status"),
        pick("_assign", "assignee_id", "assigned_to").alias("assigned_to"),
        pick("_ack", "acted_at", "acknowledged_at").alias("acknowledged_at"),
        pick("_ack", "actor_id", "acknowledged_by").alias("acknowledged_by"),
        pick("_cause", "root_cause", "root_cause").alias("root_cause"),
        pick("_resolve", "corrective_action", "corrective_action").alias("corrective_action"),
        pick("_resolve", "acted_at", "resolved_at").alias("resolved_at"),
        pick("_resolve", "actor_id", "resolved_by").alias("resolved_by"),
        notes.alias("resolution_notes"),
        "created_at",
        F.coalesce(F.col("_updated"), F.col("updated_at")).alias("updated_at"),
    )


def incident_listing(incidents: DataFrame, status: str | None = None, severity: str | None = None,
                     machine_id: str | None = None, skip: int = 0, limit: int = 50) -> DataFrame:
    limit = max(1, min(int(limit), 200))
    df = incidents
    if status is not None:
        df = df.where(F.col("status") == status.upper())
    if severity is not None:
        df = df.where(F.col("severity") == severity.upper())
    if machine_id is not None:
        df = df.where(F.col("machine_id") == machine_id)
    ordered = df.select(*INCIDENT_COLUMNS).orderBy(F.col("created_at").desc(), F.col("incident_id").asc())
    if skip:
        ordered = ordered.offset(int(skip))
    return ordered.limit(limit)


def incident_stats(incidents: DataFrame) -> DataFrame:
    st, sev = F.col("status"), F.col("severity")
    return incidents.agg(
        F.count_if(st == "OPEN").alias("open"),
        F.count_if(st == "ACKNOWLEDGED").alias("acknowledged"),
        F.count_if(st == "INVESTIGATING").alias("investigating"),
        F.count_if(st == "RESOLVED").alias("resolved"),
        F.count_if((sev == "CRITICAL") & (st != "RESOLVED")).alias("critical_active"),
        F.count_if((sev == "WARNING") & (st != "RESOLVED")).alias("warning_active"),
        F.count(F.lit(1)).alias("total"))


def incident_enriched(incidents: DataFrame, staff: DataFrame) -> DataFrame:
    names = staff.select("user_id", "full_name")
    df = incidents.select(*INCIDENT_COLUMNS)
    for col, alias in (("assigned_to", "assignee_name"), ("acknowledged_by", "acknowledged_by_name"),
                       ("resolved_by", "resolved_by_name")):
        lookup = F.broadcast(names.select(F.col("user_id").alias(f"_{alias}_id"),
                                          F.col("full_name").alias(alias)))
        df = df.join(lookup, F.col(col) == F.col(f"_{alias}_id"), "left").drop(f"_{alias}_id")
    return df


def incident_search(incidents: DataFrame, term: str) -> DataFrame:
    needle = F.lower(F.lit(term))
    hit = F.lit(False)
    for c in ("machine_id", "rule_name", "metric_name", "root_cause"):
        hit = hit | F.lower(F.coalesce(F.col(c), F.lit(""))).contains(needle)
    return incidents.where(hit).select(*INCIDENT_COLUMNS)


def incident_response_times(incidents: DataFrame, actions: DataFrame) -> DataFrame:
    firsts = (valid_actions(actions, incidents).groupBy("incident_id")
              .agg(F.min(F.when(F.col("action") == "ACKNOWLEDGE", F.col("acted_at"))).alias("_ack"),
                   F.min(F.when(F.col("action") == "RESOLVE", F.col("acted_at"))).alias("_res")))
    df = (incidents.select("incident_id", "severity", "created_at").join(firsts, "incident_id", "left")
          .withColumn("_ack_min", minutes_between("_ack", "created_at"))
          .withColumn("_res_min", minutes_between("_res", "created_at")))
    return (df.groupBy("severity")
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.count("_ack_min").alias("acknowledged"),
                 F.count("_res_min").alias("resolved"),
                 F.avg("_ack_min").alias("_mack"), F.avg("_res_min").alias("_mres"))
            .select("severity", "incidents", "acknowledged", "resolved",
                    round_half_up("_mack", 2).alias("mean_ack_minutes"),
                    round_half_up("_mres", 2).alias("mean_resolve_minutes")))


def incident_aging(incidents: DataFrame, as_of: dt.datetime = dt.datetime(2026, 9, 17, tzinfo=dt.timezone.utc)) -> DataFrame:
    age_h = (F.lit(int(as_of.timestamp() * 1_000_000))
             - F.unix_micros("created_at")).cast("double") / 3.6e9
    bucket = (F.when(age_h < 24, F.lit("<1d")).when(age_h < 72, F.lit("1-3d"))
              .when(age_h < 168, F.lit("3-7d")).otherwise(F.lit(">=7d")))
    return (incidents.where((F.col("status") != "RESOLVED") & (F.col("created_at") <= F.lit(as_of)))
            .groupBy("severity", "status", bucket.alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("incidents"), F.min("created_at").alias("oldest_created_at")))



# ---- the same reports restated in DuckDB SQL ---------------------------------------------

_COLS = ", ".join(INCIDENT_COLUMNS)

INCIDENT_LISTING_SQL = f"SELECT {_COLS} FROM incidents ORDER BY created_at DESC, incident_id LIMIT 50"

INCIDENT_STATS_SQL = """SELECT count(*) FILTER (WHERE status = 'OPEN') AS open,
       count(*) FILTER (WHERE status = 'ACKNOWLEDGED') AS acknowledged,
       count(*) FILTER (WHERE status = 'INVESTIGATING') AS investigating,
       count(*) FILTER (WHERE status = 'RESOLVED') AS resolved,
       count(*) FILTER (WHERE severity = 'CRITICAL' AND status <> 'RESOLVED') AS critical_active,
       count(*) FILTER (WHERE severity = 'WARNING' AND status <> 'RESOLVED') AS warning_active,
       count(*) AS total
FROM incidents"""

INCIDENT_ENRICHED_SQL = f"""SELECT {", ".join("i." + c for c in INCIDENT_COLUMNS)},
       a.full_name AS assignee_name, k.full_name AS acknowledged_by_name, r.full_name AS resolved_by_name
FROM incidents i
LEFT JOIN staff a ON a.user_id = i.assigned_to
LEFT JOIN staff k ON k.user_id = i.acknowledged_by
LEFT JOIN staff r ON r.user_id = i.resolved_by"""

INCIDENT_SEARCH_SQL = f"""SELECT {_COLS} FROM incidents
WHERE contains(lower(coalesce(machine_id, '')), lower('vibration'))
   OR contains(lower(coalesce(rule_name, '')), lower('vibration'))
   OR contains(lower(coalesce(metric_name, '')), lower('vibration'))
   OR contains(lower(coalesce(root_cause, '')), lower('vibration'))"""

VALID_ACTIONS_CTE = """valid_actions AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY action_id ORDER BY acted_at) AS copy_no
                   FROM incident_actions
                   WHERE action IN ('ACKNOWLEDGE', 'ASSIGN', 'INVESTIGATE', 'RESOLVE')
                     AND incident_id IN (SELECT incident_id FROM incidents))
    WHERE copy_no = 1)"""

INCIDENT_RESPONSE_TIMES_SQL = f"""WITH {VALID_ACTIONS_CTE},
firsts AS (SELECT incident_id, min(acted_at) FILTER (WHERE action = 'ACKNOWLEDGE') AS ack,
                  min(acted_at) FILTER (WHERE action = 'RESOLVE') AS res
           FROM valid_actions GROUP BY incident_id),
timed AS (SELECT i.severity, CAST(epoch_us(f.ack) - epoch_us(i.created_at) AS DOUBLE) / 6e7 AS ack_min,
                 CAST(epoch_us(f.res) - epoch_us(i.created_at) AS DOUBLE) / 6e7 AS res_min
          FROM incidents i LEFT JOIN firsts f ON f.incident_id = i.incident_id)
SELECT severity, count(*) AS incidents, count(ack_min) AS acknowledged, count(res_min) AS resolved,
       {_r('avg(ack_min)', 2)} AS mean_ack_minutes, {_r('avg(res_min)', 2)} AS mean_resolve_minutes
FROM timed GROUP BY severity"""

INCIDENT_AGING_SQL = """WITH aged AS (
    SELECT severity, status, created_at,
           CAST(epoch_us(TIMESTAMPTZ '2026-09-17 00:00:00+00') - epoch_us(created_at) AS DOUBLE) / 3.6e9 AS age_h
    FROM incidents WHERE status <> 'RESOLVED' AND created_at <= TIMESTAMPTZ '2026-09-17 00:00:00+00')
SELECT severity, status,
       CASE WHEN age_h < 24 THEN '<1d' WHEN age_h < 72 THEN '1-3d' WHEN age_h < 168 THEN '3-7d' ELSE '>=7d' END
           AS age_bucket,
       count(*) AS incidents, min(created_at) AS oldest_created_at
FROM aged GROUP BY ALL"""


def _last_of(name: str, where: str, cols: str) -> str:
    return f"""{name} AS (
    SELECT incident_id, {cols} FROM (
        SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY acted_at DESC, action_id DESC) AS k
        FROM applied WHERE {where}) WHERE k = 1)"""


APPLY_INCIDENT_ACTIONS_SQL = f"""WITH {VALID_ACTIONS_CTE},
applied AS (SELECT * FROM valid_actions WHERE action <> 'ASSIGN' OR assignee_id IN (SELECT user_id FROM staff)),
{_last_of('st', "action IN ('ACKNOWLEDGE', 'INVESTIGATE', 'RESOLVE')",
          "CASE action WHEN 'ACKNOWLEDGE' THEN 'ACKNOWLEDGED' WHEN 'INVESTIGATE' THEN 'INVESTIGATING' "
          "ELSE 'RESOLVED' END AS new_status")},
{_last_of('ack', "action = 'ACKNOWLEDGE'", "acted_at AS ack_at, actor_id AS ack_by")},
{_last_of('asg', "action = 'ASSIGN'", "assignee_id AS new_assignee")},
{_last_of('cause', "action IN ('INVESTIGATE', 'RESOLVE')", "root_cause AS new_cause")},
{_last_of('res', "action = 'RESOLVE'", "acted_at AS res_at, actor_id AS res_by, corrective_action AS new_action")},
upd AS (SELECT incident_id, max(acted_at) AS last_at FROM applied GROUP BY incident_id),
notes AS (
    SELECT incident_id,
           string_agg(CASE action WHEN 'ACKNOWLEDGE' THEN '[ACK NOTE] ' WHEN 'INVESTIGATE' THEN '[INVESTIGATION NOTE] '
                                  ELSE '[RESOLUTION NOTE] ' END || notes || chr(10), ''
                      ORDER BY acted_at DESC, action_id DESC) AS prefix
    FROM applied
    WHERE action IN ('ACKNOWLEDGE', 'INVESTIGATE', 'RESOLVE') AND length(coalesce(notes, '')) > 0
    GROUP BY incident_id)
SELECT i.incident_id, i.alert_id, i.machine_id, i.rule_name, i.metric_name, i.observed_value, i.threshold_value,
       i.severity,
       CASE WHEN st.incident_id IS NOT NULL THEN st.new_status ELSE i.status END AS status,
       CASE WHEN asg.incident_id IS NOT NULL THEN asg.new_assignee ELSE i.assigned_to END AS assigned_to,
       CASE WHEN ack.incident_id IS NOT NULL THEN ack.ack_at ELSE i.acknowledged_at END AS acknowledged_at,
       CASE WHEN ack.incident_id IS NOT NULL THEN ack.ack_by ELSE i.acknowledged_by END AS acknowledged_by,
       CASE WHEN cause.incident_id IS NOT NULL THEN cause.new_cause ELSE i.root_cause END AS root_cause,
       CASE WHEN res.incident_id IS NOT NULL THEN res.new_action ELSE i.corrective_action END AS corrective_action,
       CASE WHEN res.incident_id IS NOT NULL THEN res.res_at ELSE i.resolved_at END AS resolved_at,
       CASE WHEN res.incident_id IS NOT NULL THEN res.res_by ELSE i.resolved_by END AS resolved_by,
       CASE WHEN notes.incident_id IS NOT NULL THEN notes.prefix || coalesce(i.resolution_notes, '')
            ELSE i.resolution_notes END AS resolution_notes,
       i.created_at, coalesce(upd.last_at, i.updated_at) AS updated_at
FROM incidents i
LEFT JOIN st ON st.incident_id = i.incident_id
LEFT JOIN ack ON ack.incident_id = i.incident_id
LEFT JOIN asg ON asg.incident_id = i.incident_id
LEFT JOIN cause ON cause.incident_id = i.incident_id
LEFT JOIN res ON res.incident_id = i.incident_id
LEFT JOIN upd ON upd.incident_id = i.incident_id
LEFT JOIN notes ON notes.incident_id = i.incident_id"""
