"""Threshold rules, alerts and the incidents opened from them.

Rule lists are small and fixed in size, so they are broadcast and matched
against the metric rows map-side: an equi-join on metric name where the rule
names one, a broadcast nested-loop theta join where the threshold is the only
condition. Alert ids are hashes of (rule, machine, instant), so a re-run
raises the same ids and insert-if-absent stores each alert once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.numeric import count_true, dbl, pct2, round_dec
from shopfloor.functions.sqltext import is_nan as _is_nan
from shopfloor.functions.sqltext import r as _r
from shopfloor.functions.timeparts import shift_of, shift_start
from shopfloor.operators.curation import (CUR_DOWNTIME_CTE, CUR_PRODUCTION_CTE, CUR_TELEMETRY_CTE,
                                          KNOWN_DOWNTIME_CTE)
from shopfloor.operators.oee import DAILY_CTE, SHIFT_OEE_CTE

# Fixed rule name and root cause of the incident opened per alert metric.
INCIDENT_TEXT = {
    "VIBRATION_RMS": ("High Bearing Vibration Alert",
                      "Impending bearing fatigue or loose mounting detected via vibration telemetry"),
    "DOWNTIME_MINUTES": ("Excessive Downtime Stoppage",
                         "Unplanned breakdown exceeded 30 minute operational threshold"),
}

# The six standard rules: metric, operator, threshold, severity.
STANDARD_RULES = [
    ("OEE", "<", "0.65", "CRITICAL"),
    ("DOWNTIME_MINUTES", ">", "30", "CRITICAL"),
    ("REJECTION_RATE", ">", "4", "WARNING"),
    ("VIBRATION_RMS", ">", "4.5", "CRITICAL"),
    ("TEMPERATURE_C", ">", "85", "WARNING"),
    ("TARGET_ACHIEVEMENT", "<", "80", "WARNING"),
]

ALL_METRICS = ["OEE", "TARGET_ACHIEVEMENT", "DOWNTIME_MINUTES", "REJECTION_RATE", "VIBRATION_RMS",
               "TEMPERATURE_C", "PRESSURE_BAR", "QUALITY_RATE"]
SENSOR_METRICS = ["VIBRATION_RMS", "TEMPERATURE_C", "PRESSURE_BAR"]


def _alert_rows(df: DataFrame, rules: DataFrame, cond: Column, machine: str, shift: Column,
                dkey: Column, ts: str, metric: str, value: str) -> DataFrame:
    return (df.join(F.broadcast(rules), cond)
              .select("rule_id", F.col(machine).alias("machine_id"), shift.alias("shift_id"),
                      dkey.alias("date_key"), F.col(ts).alias("triggered_at"),
                      F.lit(metric).alias("metric_name"),
                      round_dec(value, 4, 12).alias("observed_value"),
                      F.col("threshold_value").cast("decimal(12,4)").alias("threshold_value"),
                      "severity", F.lit("OPEN").alias("status")))


def alerts_vibration(telemetry: DataFrame, rules: DataFrame, limit: int = 50) -> DataFrame:
    """Flagged readings above any vibration rule's threshold, first ``limit`` pairs.

    Operator, machine type and activity of the rule are not consulted, and
    every alert is put on the morning shift: the fixed rule run behaves so.
    """
    vib_rules = rules.where(F.col("metric_name") == "VIBRATION_RMS") \
        .select("rule_id", "threshold_value", "severity")
    flagged = telemetry.where(F.col("is_anomaly"))
    rows = _alert_rows(flagged, vib_rules, F.col("vibration_rms") > F.col("threshold_value"),
                       "machine_id", F.lit("SHIFT-M"), F.col("date_key"), "recorded_at",
                       "VIBRATION_RMS", "vibration_rms")
    return rows.orderBy("triggered_at", "machine_id", "rule_id").limit(limit)


def alerts_downtime(downtime: DataFrame, rules: DataFrame, limit: int = 50) -> DataFrame:
    """Stops (any reason) longer than any downtime rule's threshold, first ``limit`` pairs."""
    dt_rules = rules.where(F.col("metric_name") == "DOWNTIME_MINUTES") \
        .select("rule_id", "threshold_value", "severity")
    rows = _alert_rows(downtime, dt_rules, F.col("duration_minutes") > F.col("threshold_value"),
                       "machine_id", F.col("shift_id"), F.col("date_key"), "start_time",
                       "DOWNTIME_MINUTES", "duration_minutes")
    return rows.orderBy("triggered_at", "machine_id", "rule_id").limit(limit)


def alert_id(rule_id: Column, machine_id: Column, triggered_at: Column) -> Column:
    """Deterministic alert id from its natural key."""
    key = F.concat_ws("|", rule_id, machine_id,
                      F.date_format(triggered_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    return F.concat(F.lit("ALT-"), F.substring(F.sha2(key, 256), 1, 32))


def incidents_from_alerts(alerts: DataFrame) -> DataFrame:
    names = F.when(F.lit(False), F.lit(None).cast("string"))
    causes = F.when(F.lit(False), F.lit(None).cast("string"))
    for metric, (rule_name, cause) in INCIDENT_TEXT.items():
        names = names.when(F.col("metric_name") == metric, F.lit(rule_name))
        causes = causes.when(F.col("metric_name") == metric, F.lit(cause))
    aid = alert_id(F.col("rule_id"), F.col("machine_id"), F.col("triggered_at"))
    return alerts.select(
        F.concat(F.lit("INC-"), F.substring(F.sha2(aid, 256), 1, 32)).alias("incident_id"),
        aid.alias("alert_id"), "rule_id", "machine_id", "triggered_at",
        names.alias("rule_name"), "metric_name", "observed_value", "threshold_value", "severity",
        F.lit("OPEN").alias("status"), causes.alias("root_cause"))


def batch_rejection_rates(production: DataFrame) -> DataFrame:
    """Scrap share per (batch, machine) with the date and shift of the batch's last part."""
    last = F.min_by(F.struct("event_timestamp", "date_key", "shift_id"),
                    F.struct((-F.unix_micros("event_timestamp")).alias("t"), F.col("part_serial_number")))
    agg = (production.groupBy("batch_id", "machine_id")
           .agg(F.count(F.lit(1)).alias("parts"), count_true("is_scrap").alias("scrap_parts"),
                last.alias("_last")))
    return agg.select("batch_id", "machine_id", "parts", "scrap_parts",
                      pct2("scrap_parts", "parts").alias("rejection_rate_pct"),
                      F.col("_last.event_timestamp").alias("last_event_at"),
                      F.col("_last.date_key").alias("date_key"),
                      F.col("_last.shift_id").alias("shift_id"))


METRIC_COLUMNS = ["metric_name", "machine_id", "shift_id", "date_key", "triggered_at", "value"]


def _metric(df: DataFrame, name: str, machine: str, shift: Column, dkey: Column, ts: Column,
            value: Column) -> DataFrame:
    return df.select(F.lit(name).alias("metric_name"), F.col(machine).alias("machine_id"),
                     shift.alias("shift_id"), dkey.alias("date_key"), ts.alias("triggered_at"),
                     dbl(value).alias("value"))


def sensor_metrics(telemetry: DataFrame, metrics: Sequence[str] = SENSOR_METRICS) -> DataFrame:
    """Long-form vibration / temperature / pressure rows, one per reading and metric.

    A single pass: each reading is expanded by ``stack`` instead of one scan
    per metric.
    """
    wanted = [(m, c) for m, c in (("VIBRATION_RMS", "vibration_rms"), ("TEMPERATURE_C", "temperature_c"),
                                  ("PRESSURE_BAR", "pressure_bar")) if m in metrics]
    if not wanted:
        return None
    pairs = ", ".join(f"'{m}', cast({c} as double)" for m, c in wanted)
    return telemetry.select(
        F.expr(f"stack({len(wanted)}, {pairs}) as (metric_name, value)"),
        "machine_id", shift_of("recorded_at").alias("shift_id"), "date_key",
        F.col("recorded_at").alias("triggered_at")).select(*METRIC_COLUMNS)


def metric_rows(metrics: Sequence[str], *, shift=None, failures=None, batches=None,
                telemetry=None, daily=None) -> DataFrame:
    """Union of the metric rows each rule metric is evaluated on."""
    parts = []
    if shift is not None and "OEE" in metrics:
        parts.append(_metric(shift, "OEE", "machine_id", F.col("shift_id"), F.col("date_key"),
                             shift_start("full_date", "shift_id"), F.col("oee")))
    if shift is not None and "TARGET_ACHIEVEMENT" in metrics:
        parts.append(_metric(shift, "TARGET_ACHIEVEMENT", "machine_id", F.col("shift_id"),
                             F.col("date_key"), shift_start("full_date", "shift_id"),
                             F.col("target_achievement_pct")))
    if failures is not None and "DOWNTIME_MINUTES" in metrics:
        parts.append(_metric(failures, "DOWNTIME_MINUTES", "machine_id", F.col("shift_id"),
                             F.col("date_key"), F.col("start_time"), F.col("duration_minutes")))
    if batches is not None and "REJECTION_RATE" in metrics:
        parts.append(_metric(batches, "REJECTION_RATE", "machine_id", F.col("shift_id"),
                             F.col("date_key"), F.col("last_event_at"), F.col("rejection_rate_pct")))
    if telemetry is not None:
        sensors = sensor_metrics(telemetry, metrics)
        if sensors is not None:
            parts.append(sensors)
    if daily is not None and "QUALITY_RATE" in metrics:
        parts.append(_metric(daily.where(F.col("quality_rate").isNotNull()), "QUALITY_RATE",
                             "machine_id", F.lit(None).cast("string"), F.col("date_key"),
                             F.col("full_date").cast("timestamp"), F.col("quality_rate")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _breach(value: Column, op: Column, threshold: Column) -> Column:
    t = dbl(threshold)
    return (F.when(op == "<", value < t).when(op == ">", value > t).when(op == "<=", value <= t)
            .when(op == ">=", value >= t).when(op == "==", value == t).otherwise(F.lit(False)))


def evaluate_rules(metrics: DataFrame, rules: DataFrame, machines: DataFrame) -> DataFrame:
    """One alert per active applicable rule and metric row that breaches it.

    A rule applies to its metric on machines of its machine type (or all
    types when none is set). Metric rows meet the broadcast rule list on the
    metric name and are tested against the threshold first; only the
    breaching rows of machine-type rules then need the machine's type, so
    the join with the machine registry sees a small fraction of the rows.
    """
    active = (rules.where(F.col("is_active"))
                   .select("rule_id", F.col("metric_name").alias("_rule_metric"),
                           "comparison_operator", "threshold_value", "severity",
                           F.col("machine_type").alias("_rule_type")))
    valued = metrics.where(F.col("value").isNotNull() & ~F.isnan("value"))
    breaches = (valued.join(F.broadcast(active), F.col("metric_name") == F.col("_rule_metric"))
                .where(_breach(F.col("value"), F.col("comparison_operator"), F.col("threshold_value"))))
    types = machines.select("machine_id", F.col("machine_type").alias("_machine_type"))
    typed = (breaches.where(F.col("_rule_type").isNotNull())
             .join(types, "machine_id")
             .where(F.col("_machine_type") == F.col("_rule_type"))
             .drop("_machine_type"))
    applied = breaches.where(F.col("_rule_type").isNull()).unionByName(typed)
    return applied.select("rule_id", "machine_id", "shift_id", "date_key", "triggered_at", "metric_name",
                          round_dec("value", 4, 12).alias("observed_value"),
                          F.col("threshold_value").cast("decimal(12,4)").alias("threshold_value"),
                          "severity", F.lit("OPEN").alias("status"))


def alert_listing(alerts: DataFrame, severity: str | None = None, limit: int = 50) -> DataFrame:
    limit = max(1, min(int(limit), 200))
    df = alerts
    if severity is not None and severity.upper() != "ALL":
        df = df.where(F.col("severity") == severity.upper())
    # The last three keys only break ties between alerts that share (rule,
    # machine, instant), which happens when one machine-shift was sent under
    # two line or factory ids.
    return df.orderBy(F.col("triggered_at").desc(), F.col("machine_id").asc(), F.col("rule_id").asc(),
                      F.col("metric_name").asc(), F.col("observed_value").asc(),
                      F.col("shift_id").asc_nulls_first()).limit(limit)


RULE_COLUMNS = ["rule_id", "metric_name", "comparison_operator", "threshold_value", "severity",
                "machine_type", "is_active"]


def default_rules(rules: DataFrame) -> DataFrame:
    """The stored rules, or the six standard rules when the table is empty.

    Decided inside the plan (the seeds survive only a join with a zero row
    count), so nothing is collected to the driver.
    """
    spark = rules.sparkSession
    seeds = spark.createDataFrame(
        [(f"RULE-STD-{i + 1:02d}", m, op, t, sev, None, True)
         for i, (m, op, t, sev) in enumerate(STANDARD_RULES)],
        "rule_id string, metric_name string, comparison_operator string, threshold_value string, "
        "severity string, machine_type string, is_active boolean",
    ).withColumn("threshold_value", F.col("threshold_value").cast("decimal(12,4)"))
    empty = rules.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 0)
    seeded = seeds.crossJoin(empty).drop("_n")
    stored = rules.select(*RULE_COLUMNS).withColumn("threshold_value",
                                                    F.col("threshold_value").cast("decimal(12,4)"))
    return stored.unionByName(seeded)



# ---- the same alerts restated in DuckDB SQL ----------------------------------------------

def _alert_id_sql(rule: str, machine: str, ts: str) -> str:
    key = f"concat_ws('|', {rule}, {machine}, strftime(timezone('UTC', {ts}), '%Y-%m-%dT%H:%M:%S.%f'))"
    return f"('ALT-' || substr(sha256({key}), 1, 32))"


_FIXED_RULE_ALERTS = """fixed_rule_alerts AS (
    (SELECT r.rule_id, t.machine_id, 'SHIFT-M' AS shift_id, t.date_key, t.recorded_at AS triggered_at,
            'VIBRATION_RMS' AS metric_name, CAST(t.vibration_rms AS DECIMAL(12,4)) AS observed_value,
            CAST(r.threshold_value AS DECIMAL(12,4)) AS threshold_value, r.severity, 'OPEN' AS status
     FROM cur_telemetry t JOIN alert_rules r ON r.metric_name = 'VIBRATION_RMS' AND t.vibration_rms > r.threshold_value
     WHERE t.is_anomaly ORDER BY t.recorded_at, t.machine_id, r.rule_id LIMIT 50)
    UNION ALL
    (SELECT r.rule_id, d.machine_id, d.shift_id, d.date_key, d.start_time AS triggered_at,
            'DOWNTIME_MINUTES' AS metric_name, CAST(d.duration_minutes AS DECIMAL(12,4)) AS observed_value,
            CAST(r.threshold_value AS DECIMAL(12,4)) AS threshold_value, r.severity, 'OPEN' AS status
     FROM cur_downtime d JOIN alert_rules r ON r.metric_name = 'DOWNTIME_MINUTES' AND d.duration_minutes > r.threshold_value
     ORDER BY d.start_time, d.machine_id, r.rule_id LIMIT 50))"""

ALERTS_VIBRATION_SQL = f"""WITH {CUR_TELEMETRY_CTE},
{CUR_DOWNTIME_CTE},
{_FIXED_RULE_ALERTS}
SELECT * FROM fixed_rule_alerts WHERE metric_name = 'VIBRATION_RMS'"""

ALERTS_DOWNTIME_SQL = f"""WITH {CUR_TELEMETRY_CTE},
{CUR_DOWNTIME_CTE},
{_FIXED_RULE_ALERTS}
SELECT * FROM fixed_rule_alerts WHERE metric_name = 'DOWNTIME_MINUTES'"""

_INCIDENT_CASES = " ".join(
    f"WHEN '{metric}' THEN '{name}'" for metric, (name, _) in INCIDENT_TEXT.items())
_CAUSE_CASES = " ".join(
    f"WHEN '{metric}' THEN '{cause}'" for metric, (_, cause) in INCIDENT_TEXT.items())

_INCIDENTS_CTE = f"""opened AS (
    SELECT *, {_alert_id_sql('rule_id', 'machine_id', 'triggered_at')} AS alert_id FROM fixed_rule_alerts),
incidents_opened AS (
    SELECT 'INC-' || substr(sha256(alert_id), 1, 32) AS incident_id, alert_id, rule_id, machine_id, triggered_at,
           CASE metric_name {_INCIDENT_CASES} END AS rule_name, metric_name, observed_value, threshold_value,
           severity, 'OPEN' AS status, CASE metric_name {_CAUSE_CASES} END AS root_cause
    FROM opened)"""

INCIDENTS_FROM_ALERTS_SQL = f"""WITH {CUR_TELEMETRY_CTE},
{CUR_DOWNTIME_CTE},
{_FIXED_RULE_ALERTS},
{_INCIDENTS_CTE}
SELECT * FROM incidents_opened"""

OPEN_INCIDENTS_FROM_ALERTS_SQL = f"""WITH {CUR_TELEMETRY_CTE},
{CUR_DOWNTIME_CTE},
{_FIXED_RULE_ALERTS},
{_INCIDENTS_CTE}
SELECT alert_id, rule_id, machine_id, triggered_at, rule_name, metric_name, observed_value, threshold_value,
       severity, status, root_cause FROM incidents_opened"""

BATCH_RATES_CTE = f"""batch_rates AS (
    SELECT batch_id, machine_id, parts, scrap_parts,
           {_r('CAST(scrap_parts AS DOUBLE) / parts * 100', 2)} AS rejection_rate_pct,
           last_event_at, date_key, shift_id
    FROM (SELECT batch_id, machine_id, count(*) OVER w AS parts,
                 sum(CASE WHEN is_scrap THEN 1 ELSE 0 END) OVER w AS scrap_parts,
                 event_timestamp AS last_event_at, date_key, shift_id,
                 row_number() OVER (PARTITION BY batch_id, machine_id
                                    ORDER BY event_timestamp DESC, part_serial_number) AS rn
          FROM cur_production WINDOW w AS (PARTITION BY batch_id, machine_id))
    WHERE rn = 1)"""

BATCH_REJECTION_RATES_SQL = f"""WITH {CUR_PRODUCTION_CTE},
{BATCH_RATES_CTE}
SELECT batch_id, machine_id, CAST(parts AS BIGINT) AS parts, CAST(scrap_parts AS BIGINT) AS scrap_parts,
       rejection_rate_pct, last_event_at, date_key, shift_id FROM batch_rates"""

_SHIFT_OF_HOUR = ("CASE WHEN hour(timezone('UTC', recorded_at)) >= 6 AND hour(timezone('UTC', recorded_at)) < 14 "
                  "THEN 'SHIFT-M' WHEN hour(timezone('UTC', recorded_at)) >= 14 AND "
                  "hour(timezone('UTC', recorded_at)) < 22 THEN 'SHIFT-A' ELSE 'SHIFT-N' END")
_SHIFT_START = ("timezone('UTC', CAST(full_date AS TIMESTAMP) + to_hours(CASE shift_id WHEN 'SHIFT-M' THEN 6 "
                "WHEN 'SHIFT-A' THEN 14 WHEN 'SHIFT-N' THEN 22 END))")

_METRICS_CTE = f"""metric_rows AS (
    SELECT 'OEE' AS metric_name, machine_id, shift_id, date_key, {_SHIFT_START} AS triggered_at,
           CAST(oee AS DOUBLE) AS value FROM shift_oee
    UNION ALL
    SELECT 'TARGET_ACHIEVEMENT', machine_id, shift_id, date_key, {_SHIFT_START}, target_achievement_pct FROM shift_oee
    UNION ALL
    SELECT 'DOWNTIME_MINUTES', machine_id, shift_id, date_key, start_time, CAST(duration_minutes AS DOUBLE)
    FROM known_downtime WHERE NOT is_planned
    UNION ALL
    SELECT 'REJECTION_RATE', machine_id, shift_id, date_key, last_event_at, rejection_rate_pct FROM batch_rates
    UNION ALL
    SELECT 'VIBRATION_RMS', machine_id, {_SHIFT_OF_HOUR}, date_key, recorded_at, CAST(vibration_rms AS DOUBLE)
    FROM cur_telemetry
    UNION ALL
    SELECT 'TEMPERATURE_C', machine_id, {_SHIFT_OF_HOUR}, date_key, recorded_at, CAST(temperature_c AS DOUBLE)
    FROM cur_telemetry
    UNION ALL
    SELECT 'PRESSURE_BAR', machine_id, {_SHIFT_OF_HOUR}, date_key, recorded_at, CAST(pressure_bar AS DOUBLE)
    FROM cur_telemetry
    UNION ALL
    SELECT 'QUALITY_RATE', machine_id, NULL, date_key, timezone('UTC', CAST(full_date AS TIMESTAMP)), quality_rate
    FROM daily WHERE quality_rate IS NOT NULL)"""

BREACH_SQL = f"""x.value IS NOT NULL AND NOT {_is_nan('x.value')}
      AND CASE r.comparison_operator
            WHEN '<' THEN x.value < CAST(r.threshold_value AS DOUBLE)
            WHEN '>' THEN x.value > CAST(r.threshold_value AS DOUBLE)
            WHEN '<=' THEN x.value <= CAST(r.threshold_value AS DOUBLE)
            WHEN '>=' THEN x.value >= CAST(r.threshold_value AS DOUBLE)
            WHEN '==' THEN x.value = CAST(r.threshold_value AS DOUBLE)
            ELSE false END"""

EVALUATED_CTE = f"""evaluated AS (
    SELECT DISTINCT r.rule_id, x.machine_id, x.shift_id, x.date_key, x.triggered_at, x.metric_name,
           CAST(round(CAST(x.value AS DECIMAL(28,10)), 4) AS DECIMAL(12,4)) AS observed_value,
           CAST(r.threshold_value AS DECIMAL(12,4)) AS threshold_value, r.severity, 'OPEN' AS status
    FROM metric_rows x
    LEFT JOIN machines m ON m.machine_id = x.machine_id
    JOIN alert_rules r ON r.is_active AND r.metric_name = x.metric_name
                      AND (r.machine_type IS NULL OR r.machine_type = m.machine_type)
    WHERE {BREACH_SQL})"""

EVALUATE_WITH = (f"WITH {CUR_PRODUCTION_CTE},\n{CUR_DOWNTIME_CTE},\n{KNOWN_DOWNTIME_CTE},\n{CUR_TELEMETRY_CTE},\n"
                 f"{DAILY_CTE},\n{SHIFT_OEE_CTE},\n{BATCH_RATES_CTE},\n{_METRICS_CTE},\n{EVALUATED_CTE}\n")

EVALUATE_RULES_SQL = EVALUATE_WITH + "SELECT * FROM evaluated"
PRESSURE_AND_QUALITY_ALERTS_SQL = EVALUATE_WITH + \
    "SELECT * FROM evaluated WHERE metric_name IN ('PRESSURE_BAR', 'QUALITY_RATE')"
STREAM_ALERTS_SQL = EVALUATE_WITH + \
    "SELECT * FROM evaluated WHERE metric_name IN ('VIBRATION_RMS', 'TEMPERATURE_C', 'PRESSURE_BAR')"
ALERT_LISTING_SQL = EVALUATE_WITH + \
    ("SELECT * FROM evaluated ORDER BY triggered_at DESC, machine_id, rule_id, metric_name, observed_value, "
     "shift_id NULLS FIRST LIMIT 50")

_SEEDS = ",\n        ".join(
    f"('RULE-STD-{i + 1:02d}', '{m}', '{op}', CAST({t} AS DECIMAL(12,4)), '{sev}', CAST(NULL AS VARCHAR), true)"
    for i, (m, op, t, sev) in enumerate(STANDARD_RULES))

DEFAULT_RULES_SQL = f"""SELECT rule_id, metric_name, comparison_operator, CAST(threshold_value AS DECIMAL(12,4)) AS threshold_value,
       severity, machine_type, is_active FROM alert_rules
UNION ALL
SELECT * FROM (VALUES
        {_SEEDS}) AS seeds(rule_id, metric_name, comparison_operator, threshold_value, severity, machine_type,
                           is_active)
WHERE NOT EXISTS (SELECT 1 FROM alert_rules)"""
