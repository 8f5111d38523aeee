"""Integrity checks: orphan references, duplicate natural keys, domain violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.numeric import is_number
from shopfloor.functions.sqltext import is_nan as _is_nan
from shopfloor.functions.timeparts import SHIFT_IDS
from shopfloor.operators.curation import (CUR_DOWNTIME_CTE, CUR_PRODUCTION_CTE, CUR_QUALITY_CTE,
                                          CUR_TELEMETRY_CTE)


def orphans(fact: DataFrame, fact_name: str, column: str, id_column: str, dim_keys: DataFrame) -> DataFrame:
    """Rows of ``fact`` whose non-null ``column`` is absent from ``dim_keys`` (one column)."""
    keys = dim_keys.select(F.col(dim_keys.columns[0]).alias("_dim_key")).distinct()
    return (fact.where(F.col(column).isNotNull())
                .join(keys, F.col(column) == F.col("_dim_key"), "left_anti")
                .select(F.lit(fact_name).alias("fact_name"), F.lit(column).alias("column_name"),
                        F.col(id_column).alias("record_id"), F.col(column).cast("string").alias("value")))


def orphan_references(production: DataFrame, downtime: DataFrame, quality: DataFrame,
                      telemetry: DataFrame, incidents: DataFrame, machines: DataFrame,
                      products: DataFrame, reasons: DataFrame, defects: DataFrame,
                      staff: DataFrame) -> DataFrame:
    spark = machines.sparkSession
    m = machines.select("machine_id")
    p = products.select("product_id")
    shifts = spark.createDataFrame([(s,) for s in SHIFT_IDS], "shift_id string")
    users = staff.select("user_id")
    checks = [
        orphans(production, "production", "machine_id", "production_id", m),
        orphans(production, "production", "product_id", "production_id", p),
        orphans(production, "production", "shift_id", "production_id", shifts),
        orphans(downtime, "downtime", "machine_id", "downtime_id", m),
        orphans(downtime, "downtime", "reason_id", "downtime_id", reasons.select("reason_id")),
        orphans(quality, "quality", "machine_id", "quality_id", m),
        orphans(quality, "quality", "product_id", "quality_id", p),
        orphans(quality, "quality", "defect_id", "quality_id", defects.select("defect_id")),
        orphans(telemetry, "telemetry", "machine_id", "telemetry_id", m),
        orphans(incidents, "incidents", "machine_id", "incident_id", m),
        orphans(incidents, "incidents", "assigned_to", "incident_id", users),
        orphans(incidents, "incidents", "acknowledged_by", "incident_id", users),
        orphans(incidents, "incidents", "resolved_by", "incident_id", users),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def _key_text(cols: Sequence[tuple[str, bool]]) -> Column:
    parts = [F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss") if is_ts else F.col(c).cast("string")
             for c, is_ts in cols]
    return F.concat_ws("|", *parts)


def duplicate_keys_of(df: DataFrame, table_name: str, key: Sequence[tuple[str, bool]]) -> DataFrame:
    """Natural keys on two or more rows, with the number of distinct full rows among them."""
    names = [c for c, _ in key]
    present = df
    for c in names:
        present = present.where(F.col(c).isNotNull())
    grouped = (present.groupBy(*names)
               .agg(F.count(F.lit(1)).alias("row_count"),
                    F.count_distinct(F.struct(*[F.col(c) for c in df.columns])).alias("distinct_rows")))
    return (grouped.where(F.col("row_count") >= 2)
            .select(F.lit(table_name).alias("table_name"), _key_text(key).alias("key_text"),
                    "row_count", "distinct_rows"))


def duplicate_keys(raw_production: DataFrame, raw_telemetry: DataFrame, raw_downtime: DataFrame,
                   raw_quality: DataFrame, incident_actions: DataFrame) -> DataFrame:
    parts = [
        duplicate_keys_of(raw_production, "raw_production", [("part_serial_number", False)]),
        duplicate_keys_of(raw_telemetry, "raw_telemetry", [("machine_id", False), ("recorded_at", True)]),
        duplicate_keys_of(raw_downtime, "raw_downtime", [("machine_id", False), ("start_time", True)]),
        duplicate_keys_of(raw_quality, "raw_quality", [("machine_id", False), ("product_id", False),
                                                       ("inspection_timestamp", True)]),
        duplicate_keys_of(incident_actions, "incident_actions", [("action_id", False)]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _violations(df: DataFrame, table: str, checks: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Count rows failing each (column, rule, ok-condition) in one scan; NULL counts as failing."""
    agg = df.agg(*[F.count_if(~F.coalesce(ok, F.lit(False))).alias(f"_v{i}")
                   for i, (_, _, ok) in enumerate(checks)])
    stack = ", ".join(f"'{col}', '{rule}', _v{i}" for i, (col, rule, _) in enumerate(checks))
    return agg.select(F.lit(table).alias("table_name"),
                      F.expr(f"stack({len(checks)}, {stack}) as (column_name, rule_name, violations)"))


def domain_violations(raw_production: DataFrame, raw_telemetry: DataFrame, raw_downtime: DataFrame,
                      raw_quality: DataFrame, incidents: DataFrame, incident_actions: DataFrame,
                      alert_rules: DataFrame) -> DataFrame:
    c = F.col
    parts = [
        _violations(raw_production, "raw_production", [
            ("event_timestamp", "not_null", c("event_timestamp").isNotNull()),
            ("machine_id", "not_null", c("machine_id").isNotNull())]),
        _violations(raw_telemetry, "raw_telemetry", [
            ("machine_id", "not_null", c("machine_id").isNotNull())]),
        _violations(raw_downtime, "raw_downtime", [
            ("machine_id", "not_null", c("machine_id").isNotNull()),
            ("duration_minutes", "positive", is_number("duration_minutes") & (c("duration_minutes") > 0))]),
        _violations(raw_quality, "raw_quality", [
            ("inspected_count", "positive", c("inspected_count") > 0),
            ("defect_count", "at_most_inspected", c("defect_count") <= c("inspected_count")),
            ("defect_count", "equals_scrap_plus_rework",
             c("defect_count") == c("scrap_count") + c("rework_count"))]),
        _violations(incidents, "incidents", [
            ("status", "enum", c("status").isin("OPEN", "ACKNOWLEDGED", "INVESTIGATING", "RESOLVED")),
            ("severity", "enum", c("severity").isin("INFO", "WARNING", "CRITICAL"))]),
        _violations(incident_actions, "incident_actions", [
            ("action", "enum", c("action").isin("ACKNOWLEDGE", "ASSIGN", "INVESTIGATE", "RESOLVE"))]),
        _violations(alert_rules, "alert_rules", [
            ("comparison_operator", "enum", c("comparison_operator").isin("<", ">", "<=", ">=", "=="))]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "rule_name", F.col("violations").cast("bigint"))


# ---- the same checks restated in DuckDB SQL ------------------------------------------------

def _orphan_sql(fact: str, source: str, column: str, id_col: str, keys: str) -> str:
    return (f"SELECT '{fact}' AS fact_name, '{column}' AS column_name, {id_col} AS record_id, "
            f"CAST({column} AS VARCHAR) AS value FROM {source} "
            f"WHERE {column} IS NOT NULL AND {column} NOT IN ({keys})")


_M, _P = "SELECT machine_id FROM machines", "SELECT product_id FROM products"
_U = "SELECT user_id FROM staff"
ORPHAN_REFERENCES_SQL = f"""WITH {CUR_PRODUCTION_CTE},
{CUR_DOWNTIME_CTE},
{CUR_QUALITY_CTE},
{CUR_TELEMETRY_CTE}
""" + "\nUNION ALL\n".join([
    _orphan_sql("production", "cur_production", "machine_id", "production_id", _M),
    _orphan_sql("production", "cur_production", "product_id", "production_id", _P),
    _orphan_sql("production", "cur_production", "shift_id", "production_id", "'SHIFT-M', 'SHIFT-A', 'SHIFT-N'"),
    _orphan_sql("downtime", "cur_downtime", "machine_id", "downtime_id", _M),
    _orphan_sql("downtime", "cur_downtime", "reason_id", "downtime_id", "SELECT reason_id FROM downtime_reasons"),
    _orphan_sql("quality", "cur_quality", "machine_id", "quality_id", _M),
    _orphan_sql("quality", "cur_quality", "product_id", "quality_id", _P),
    _orphan_sql("quality", "cur_quality", "defect_id", "quality_id", "SELECT defect_id FROM defect_reasons"),
    _orphan_sql("telemetry", "cur_telemetry", "machine_id", "telemetry_id", _M),
    _orphan_sql("incidents", "incidents", "machine_id", "incident_id", _M),
    _orphan_sql("incidents", "incidents", "assigned_to", "incident_id", _U),
    _orphan_sql("incidents", "incidents", "acknowledged_by", "incident_id", _U),
    _orphan_sql("incidents", "incidents", "resolved_by", "incident_id", _U),
])

_RAW_COLUMNS = {
    "raw_production": ["production_id", "event_timestamp", "date_key", "factory_id", "line_id", "machine_id",
                       "product_id", "shift_id", "batch_id", "part_serial_number", "ideal_cycle_time_sec",
                       "actual_cycle_time_sec", "is_good_part", "is_rework", "is_scrap", "energy_kwh",
                       "ingest_seq", "landed_at"],
    "raw_telemetry": ["telemetry_id", "machine_id", "recorded_at", "date_key", "vibration_rms", "temperature_c",
                      "pressure_bar", "power_kw", "motor_rpm", "is_anomaly", "landed_at"],
    "raw_downtime": ["downtime_id", "machine_id", "shift_id", "date_key", "reason_id", "start_time", "end_time",
                     "duration_minutes", "is_micro_stoppage", "operator_notes", "landed_at"],
    "raw_quality": ["quality_id", "inspection_timestamp", "date_key", "machine_id", "product_id", "shift_id",
                    "defect_id", "inspected_count", "defect_count", "scrap_count", "rework_count",
                    "defect_rate_pct", "scrap_cost_usd", "landed_at"],
    "incident_actions": ["action_id", "incident_id", "action", "actor_id", "assignee_id", "root_cause",
                         "corrective_action", "notes", "acted_at", "landed_at"],
}


def _dup_sql(table: str, key: list[tuple[str, bool]]) -> str:
    names = [c for c, _ in key]
    text = " || '|' || ".join(
        f"strftime(timezone('UTC', {c}), '%Y-%m-%d %H:%M:%S')" if ts else f"CAST({c} AS VARCHAR)" for c, ts in key)
    row = ", ".join(f"CAST({c} AS VARCHAR)" for c in _RAW_COLUMNS[table])
    return (f"SELECT '{table}' AS table_name, {text} AS key_text, count(*) AS row_count, "
            f"count(DISTINCT [{row}]) AS distinct_rows FROM {table} "
            f"WHERE {' AND '.join(c + ' IS NOT NULL' for c in names)} GROUP BY {', '.join(names)} HAVING count(*) >= 2")


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join([
    _dup_sql("raw_production", [("part_serial_number", False)]),
    _dup_sql("raw_telemetry", [("machine_id", False), ("recorded_at", True)]),
    _dup_sql("raw_downtime", [("machine_id", False), ("start_time", True)]),
    _dup_sql("raw_quality", [("machine_id", False), ("product_id", False), ("inspection_timestamp", True)]),
    _dup_sql("incident_actions", [("action_id", False)]),
])


def _violation_sql(table: str, column: str, rule: str, ok: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule_name, "
            f"CAST(count(*) FILTER (WHERE NOT coalesce({ok}, false)) AS BIGINT) AS violations FROM {table}")


DOMAIN_VIOLATIONS_SQL = "\nUNION ALL\n".join([
    _violation_sql("raw_production", "event_timestamp", "not_null", "event_timestamp IS NOT NULL"),
    _violation_sql("raw_production", "machine_id", "not_null", "machine_id IS NOT NULL"),
    _violation_sql("raw_telemetry", "machine_id", "not_null", "machine_id IS NOT NULL"),
    _violation_sql("raw_downtime", "machine_id", "not_null", "machine_id IS NOT NULL"),
    _violation_sql("raw_downtime", "duration_minutes", "positive",
                   f"NOT {_is_nan('duration_minutes')} AND duration_minutes > 0"),
    _violation_sql("raw_quality", "inspected_count", "positive", "inspected_count > 0"),
    _violation_sql("raw_quality", "defect_count", "at_most_inspected", "defect_count <= inspected_count"),
    _violation_sql("raw_quality", "defect_count", "equals_scrap_plus_rework",
                   "defect_count = scrap_count + rework_count"),
    _violation_sql("incidents", "status", "enum", "status IN ('OPEN', 'ACKNOWLEDGED', 'INVESTIGATING', 'RESOLVED')"),
    _violation_sql("incidents", "severity", "enum", "severity IN ('INFO', 'WARNING', 'CRITICAL')"),
    _violation_sql("incident_actions", "action", "enum",
                   "action IN ('ACKNOWLEDGE', 'ASSIGN', 'INVESTIGATE', 'RESOLVE')"),
    _violation_sql("alert_rules", "comparison_operator", "enum",
                   "comparison_operator IN ('<', '>', '<=', '>=', '==')"),
])
