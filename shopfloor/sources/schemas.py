"""Declared schemas of the landing tables.

Raw streams are read with these schemas so that a file with a drifted
column type fails loudly instead of changing the meaning of a rule.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DecimalType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, TS, D, B, I, L, F = StringType(), TimestampType(), DateType(), BooleanType(), IntegerType(), LongType(), DoubleType()

MACHINES = _schema(
    ("machine_id", S), ("machine_name", S), ("machine_type", S), ("model_number", S),
    ("manufacturer", S), ("installation_date", D), ("ideal_cycle_time_sec", DecimalType(8, 2)),
    ("max_rated_power_kw", DecimalType(8, 2)), ("is_bottleneck", B), ("is_active", B),
    ("line_id", S), ("line_name", S), ("line_type", S), ("designed_capacity_uph", DecimalType(8, 2)),
    ("factory_id", S), ("factory_name", S), ("country", S), ("city", S), ("time_zone", S),
)

PRODUCTS = _schema(
    ("product_id", S), ("product_code", S), ("product_name", S), ("category", S),
    ("target_cycle_time_sec", DecimalType(8, 2)), ("unit_cost_usd", DecimalType(10, 2)),
    ("scrap_cost_usd", DecimalType(10, 2)), ("is_active", B),
)

DOWNTIME_REASONS = _schema(
    ("reason_id", S), ("category", S), ("reason_code", S), ("reason_name", S),
    ("is_planned", B), ("default_severity", S),
)

DEFECT_REASONS = _schema(
    ("defect_id", S), ("defect_code", S), ("defect_category", S), ("defect_name", S), ("is_critical", B),
)

ALERT_RULES = _schema(
    ("rule_id", S), ("rule_name", S), ("metric_name", S), ("comparison_operator", S),
    ("threshold_value", DecimalType(12, 4)), ("severity", S), ("machine_type", S), ("is_active", B),
    ("description", S), ("created_at", TS), ("updated_at", TS),
)

STAFF = _schema(
    ("user_id", S), ("username", S), ("email", S), ("full_name", S), ("role", S),
    ("is_active", B), ("created_at", TS),
)

INCIDENTS = _schema(
    ("incident_id", S), ("alert_id", S), ("machine_id", S), ("rule_name", S), ("metric_name", S),
    ("observed_value", DecimalType(12, 4)), ("threshold_value", DecimalType(12, 4)), ("severity", S),
    ("status", S), ("assigned_to", S), ("acknowledged_at", TS), ("acknowledged_by", S),
    ("root_cause", S), ("corrective_action", S), ("resolved_at", TS), ("resolved_by", S),
    ("resolution_notes", S), ("created_at", TS), ("updated_at", TS),
)

INCIDENT_ACTIONS = _schema(
    ("action_id", L), ("incident_id", S), ("action", S), ("actor_id", S), ("assignee_id", S),
    ("root_cause", S), ("corrective_action", S), ("notes", S), ("acted_at", TS), ("landed_at", TS),
)

RAW_PRODUCTION = _schema(
    ("production_id", S), ("event_timestamp", S), ("date_key", I), ("factory_id", S), ("line_id", S),
    ("machine_id", S), ("product_id", S), ("shift_id", S), ("batch_id", S), ("part_serial_number", S),
    ("ideal_cycle_time_sec", F), ("actual_cycle_time_sec", F), ("is_good_part", B), ("is_rework", B),
    ("is_scrap", B), ("energy_kwh", F), ("ingest_seq", L), ("landed_at", TS),
)

RAW_TELEMETRY = _schema(
    ("telemetry_id", S), ("machine_id", S), ("recorded_at", TS), ("date_key", I),
    ("vibration_rms", F), ("temperature_c", F), ("pressure_bar", F), ("power_kw", F),
    ("motor_rpm", F), ("is_anomaly", B), ("landed_at", TS),
)

RAW_DOWNTIME = _schema(
    ("downtime_id", S), ("machine_id", S), ("shift_id", S), ("date_key", I), ("reason_id", S),
    ("start_time", TS), ("end_time", TS), ("duration_minutes", F), ("is_micro_stoppage", B),
    ("operator_notes", S), ("landed_at", TS),
)

RAW_QUALITY = _schema(
    ("quality_id", S), ("inspection_timestamp", TS), ("date_key", I), ("machine_id", S),
    ("product_id", S), ("shift_id", S), ("defect_id", S), ("inspected_count", I),
    ("defect_count", I), ("scrap_count", I), ("rework_count", I), ("defect_rate_pct", F),
    ("scrap_cost_usd", F), ("landed_at", TS),
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "machines": MACHINES,
    "products": PRODUCTS,
    "downtime_reasons": DOWNTIME_REASONS,
    "defect_reasons": DEFECT_REASONS,
    "alert_rules": ALERT_RULES,
    "staff": STAFF,
    "incidents": INCIDENTS,
    "incident_actions": INCIDENT_ACTIONS,
    "raw_production": RAW_PRODUCTION,
    "raw_telemetry": RAW_TELEMETRY,
    "raw_downtime": RAW_DOWNTIME,
    "raw_quality": RAW_QUALITY,
}

# Reference lists of fixed size: safe to broadcast whatever the data volume.
FIXED_SIZE_TABLES = frozenset({"products", "downtime_reasons", "defect_reasons", "alert_rules", "staff"})
