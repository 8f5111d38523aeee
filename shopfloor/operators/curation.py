"""Curated facts: valid raw rows, first landing per natural key, typed.

Deduplication keeps, per natural key, the row with the least (landed_at,
tie-breaker): ``row_number()`` over the key ordered by those two columns.
Re-sends are rare (about 1 % of rows), so a map-side combine would save
little, while the window form keeps every column an ordinary column: Catalyst
prunes the ones a query does not use all the way into the Parquet scan,
which an aggregate over a whole-row struct would prevent. Natural keys are
near-unique, so the shuffle on them is evenly spread even when one machine
sends a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.numeric import ratio, round_dec
from shopfloor.functions.sqltext import rdec, utc_key
from shopfloor.functions.timeparts import date_key
from shopfloor.operators import validation as V

PRODUCTION_COLUMNS = [
    "production_id", "event_timestamp", "date_key", "factory_id", "line_id", "machine_id",
    "product_id", "shift_id", "batch_id", "part_serial_number", "ideal_cycle_time_sec",
    "actual_cycle_time_sec", "is_good_part", "is_rework", "is_scrap", "energy_kwh",
]
TELEMETRY_COLUMNS = [
    "telemetry_id", "machine_id", "recorded_at", "date_key", "vibration_rms", "temperature_c",
    "pressure_bar", "power_kw", "motor_rpm", "is_anomaly",
]
DOWNTIME_COLUMNS = [
    "downtime_id", "machine_id", "shift_id", "date_key", "reason_id", "start_time", "end_time",
    "duration_minutes", "is_micro_stoppage", "operator_notes",
]
QUALITY_COLUMNS = [
    "quality_id", "inspection_timestamp", "date_key", "machine_id", "product_id", "shift_id",
    "defect_id", "inspected_count", "defect_count", "scrap_count", "rework_count",
    "defect_rate_pct", "scrap_cost_usd",
]

# Natural key of each curated fact.
PRODUCTION_KEY = ["part_serial_number"]
TELEMETRY_KEY = ["machine_id", "recorded_at"]
DOWNTIME_KEY = ["machine_id", "start_time"]
QUALITY_KEY = ["machine_id", "product_id", "inspection_timestamp"]


def first_landing(valid: DataFrame, key: Sequence[str], tie_breaker: str) -> DataFrame:
    """One row per key: the one with least (landed_at, tie_breaker); NULL key parts group together.

    Rows are dealt by the whole key first: a join on machine_id before this
    would otherwise leave all rows of a busy machine in one task.
    """
    w = Window.partitionBy(*key).orderBy(F.col("landed_at").asc(), F.col(tie_breaker).asc())
    return valid.repartition(*key).withColumn("_landing_rank", F.row_number().over(w)) \
        .where(F.col("_landing_rank") == 1).drop("_landing_rank")


def curate_production(checked: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Typed first landings of valid parts; ``extra`` columns, like landed_at, are kept beside them."""
    valid = (checked.where(F.col("rejection_reason").isNull())
                    .select("production_id", "event_ts", "factory_id", "line_id", "machine_id",
                            "product_id", "shift_id", "batch_id", "part_serial_number",
                            "ideal_cycle_time_sec", "actual_cycle_time_sec", "is_good_part",
                            "is_rework", "is_scrap", "energy_kwh", "ingest_seq", "landed_at"))
    kept = first_landing(valid, PRODUCTION_KEY, "ingest_seq")
    return kept.select(
        "production_id",
        F.col("event_ts").alias("event_timestamp"),
        date_key("event_ts").alias("date_key"),
        "factory_id", "line_id", "machine_id", "product_id", "shift_id", "batch_id",
        "part_serial_number",
        round_dec("ideal_cycle_time_sec", 2, 8).alias("ideal_cycle_time_sec"),
        round_dec("actual_cycle_time_sec", 2, 8).alias("actual_cycle_time_sec"),
        "is_good_part", "is_rework", "is_scrap",
        round_dec(F.nanvl("energy_kwh", F.lit(None)), 4, 8).alias("energy_kwh"), *extra,
    )


def curate_telemetry(checked: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Typed first landings of valid readings; ``extra`` columns, like landed_at, are kept beside them."""
    valid = checked.where(F.col("rejection_reason").isNull()).drop("rejection_reason", "date_key")
    kept = first_landing(valid, TELEMETRY_KEY, "telemetry_id")
    return kept.select(
        "telemetry_id", "machine_id", "recorded_at",
        date_key("recorded_at").alias("date_key"),
        round_dec("vibration_rms", 3, 8).alias("vibration_rms"),
        round_dec("temperature_c", 2, 8).alias("temperature_c"),
        round_dec(F.nanvl("pressure_bar", F.lit(None)), 2, 8).alias("pressure_bar"),
        round_dec(F.nanvl("power_kw", F.lit(None)), 2, 8).alias("power_kw"),
        round_dec(F.nanvl("motor_rpm", F.lit(None)), 1, 8).alias("motor_rpm"),
        "is_anomaly", *extra,
    )


def curate_downtime(checked: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Typed first landings of valid stops; ``extra`` columns, like landed_at, are kept beside them."""
    valid = checked.where(F.col("rejection_reason").isNull()).drop("rejection_reason", "date_key",
                                                                  "is_micro_stoppage")
    kept = first_landing(valid, DOWNTIME_KEY, "downtime_id")
    duration = round_dec("duration_minutes", 2, 10)
    return kept.select(
        "downtime_id", "machine_id", "shift_id",
        date_key("start_time").alias("date_key"),
        "reason_id", "start_time", "end_time",
        duration.alias("duration_minutes"),
        (duration < F.lit(5).cast("decimal(10,2)")).alias("is_micro_stoppage"),
        "operator_notes", *extra,
    )


def curate_quality(checked: DataFrame) -> DataFrame:
    valid = checked.where(F.col("rejection_reason").isNull()).drop("rejection_reason", "date_key",
                                                                  "defect_rate_pct")
    kept = first_landing(valid, QUALITY_KEY, "quality_id")
    return kept.select(
        "quality_id", "inspection_timestamp",
        date_key("inspection_timestamp").alias("date_key"),
        "machine_id", "product_id", "shift_id", "defect_id",
        "inspected_count", "defect_count", "scrap_count", "rework_count",
        round_dec(ratio("defect_count", "inspected_count") * 100.0, 3, 6).alias("defect_rate_pct"),
        round_dec(F.nanvl("scrap_cost_usd", F.lit(None)), 2, 12).alias("scrap_cost_usd"),
    )


def curated_production(raw: DataFrame, machines: DataFrame, products: DataFrame) -> DataFrame:
    return curate_production(V.production_checked(raw, machines, products))


def curated_telemetry(raw: DataFrame, machines: DataFrame) -> DataFrame:
    return curate_telemetry(V.telemetry_checked(raw, machines))


def curated_downtime(raw: DataFrame, machines: DataFrame) -> DataFrame:
    return curate_downtime(V.downtime_checked(raw, machines))


def curated_quality(raw: DataFrame) -> DataFrame:
    return curate_quality(V.quality_checked(raw))


# ---- curated facts restated in DuckDB SQL, as CTEs other statements start from -----------

CUR_PRODUCTION_CTE = f"""cur_production AS (
    SELECT production_id, timezone('UTC', ets) AS event_timestamp,
           CAST(strftime(ets, '%Y%m%d') AS INTEGER) AS date_key,
           factory_id, line_id, machine_id, product_id, shift_id, batch_id, part_serial_number,
           {rdec('ideal_cycle_time_sec', 2, 8)} AS ideal_cycle_time_sec,
           {rdec('actual_cycle_time_sec', 2, 8)} AS actual_cycle_time_sec,
           is_good_part, is_rework, is_scrap,
           {rdec('energy_kwh', 4, 8)} AS energy_kwh
    FROM (SELECT *, row_number() OVER (PARTITION BY part_serial_number ORDER BY landed_at, ingest_seq) AS rn
          FROM (SELECT *, try_strptime(event_timestamp, '%Y-%m-%d %H:%M:%S') AS ets,
                       {V.PRODUCTION_REASON_SQL} AS rejection_reason
                FROM raw_production)
          WHERE rejection_reason IS NULL)
    WHERE rn = 1)"""

CUR_TELEMETRY_CTE = f"""cur_telemetry AS (
    SELECT telemetry_id, machine_id, recorded_at, {utc_key('recorded_at')} AS date_key,
           {rdec('vibration_rms', 3, 8)} AS vibration_rms, {rdec('temperature_c', 2, 8)} AS temperature_c,
           {rdec('pressure_bar', 2, 8)} AS pressure_bar, {rdec('power_kw', 2, 8)} AS power_kw,
           {rdec('motor_rpm', 1, 8)} AS motor_rpm, is_anomaly
    FROM (SELECT *, row_number() OVER (PARTITION BY machine_id, recorded_at ORDER BY landed_at, telemetry_id) AS rn
          FROM (SELECT *, {V.TELEMETRY_REASON_SQL} AS rejection_reason FROM raw_telemetry)
          WHERE rejection_reason IS NULL)
    WHERE rn = 1)"""

CUR_DOWNTIME_CTE = f"""cur_downtime AS (
    SELECT downtime_id, machine_id, shift_id, {utc_key('start_time')} AS date_key, reason_id,
           start_time, end_time, {rdec('duration_minutes', 2, 10)} AS duration_minutes,
           {rdec('duration_minutes', 2, 10)} < 5 AS is_micro_stoppage, operator_notes
    FROM (SELECT *, row_number() OVER (PARTITION BY machine_id, start_time ORDER BY landed_at, downtime_id) AS rn
          FROM (SELECT *, {V.DOWNTIME_REASON_SQL} AS rejection_reason FROM raw_downtime)
          WHERE rejection_reason IS NULL)
    WHERE rn = 1)"""

CUR_QUALITY_CTE = f"""cur_quality AS (
    SELECT quality_id, inspection_timestamp, {utc_key('inspection_timestamp')} AS date_key,
           machine_id, product_id, shift_id, defect_id, inspected_count, defect_count, scrap_count,
           rework_count,
           {rdec('CAST(defect_count AS DOUBLE) / inspected_count * 100', 3, 6)} AS defect_rate_pct,
           {rdec('scrap_cost_usd', 2, 12)} AS scrap_cost_usd
    FROM (SELECT *, row_number() OVER (PARTITION BY machine_id, product_id, inspection_timestamp
                                       ORDER BY landed_at, quality_id) AS rn
          FROM (SELECT *, {V.QUALITY_REASON_SQL} AS rejection_reason FROM raw_quality)
          WHERE rejection_reason IS NULL)
    WHERE rn = 1)"""

# Known-reason downtime with the planned flag; unplanned failures on known machines.
KNOWN_DOWNTIME_CTE = """known_downtime AS (
    SELECT d.*, r.is_planned FROM cur_downtime d JOIN downtime_reasons r ON d.reason_id = r.reason_id)"""
FAILURES_CTE = """failures AS (
    SELECT downtime_id, machine_id, shift_id, date_key, start_time, end_time, duration_minutes
    FROM known_downtime WHERE NOT is_planned AND machine_id IN (SELECT machine_id FROM machines))"""

INGEST_PRODUCTION_SQL = f"WITH {CUR_PRODUCTION_CTE}\nSELECT * FROM cur_production"
INGEST_TELEMETRY_SQL = f"WITH {CUR_TELEMETRY_CTE}\nSELECT * FROM cur_telemetry"
INGEST_DOWNTIME_SQL = f"WITH {CUR_DOWNTIME_CTE}\nSELECT * FROM cur_downtime"
INGEST_QUALITY_SQL = f"WITH {CUR_QUALITY_CTE}\nSELECT * FROM cur_quality"
