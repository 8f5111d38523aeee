"""Sensor telemetry: fleet status, scans, threshold flags, heatmap, drift and outliers."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.numeric import count_true, dbl, pct2
from shopfloor.functions.sqltext import r as _r
from shopfloor.operators.curation import CUR_TELEMETRY_CTE
from shopfloor.functions.segmented import time_buckets
from shopfloor.session import shared_dir

VIBRATION_LIMIT = 4.5
TEMPERATURE_LIMIT = 85.0
DEFAULT_MACHINE = "MCH-00-00001"

# Readings shown for a machine that has never reported.
FLEET_DEFAULTS = {"vibration": 1.5, "temperature": 55.0, "pressure": 120.0}


def latest_reading(telemetry: DataFrame) -> DataFrame:
    """The reading with the greatest recorded_at per machine (a map-side combinable max_by)."""
    return (telemetry.groupBy("machine_id")
            .agg(F.max_by(F.struct("vibration_rms", "temperature_c", "pressure_bar", "is_anomaly"),
                          F.col("recorded_at")).alias("_last")))


def fleet_status(machines: DataFrame, telemetry: DataFrame, incidents: DataFrame,
                 factory_id: str | None = None, line_id: str | None = None) -> DataFrame:
    scoped = machines
    if factory_id is not None:
        scoped = scoped.where(F.col("factory_id") == factory_id)
    if line_id is not None:
        scoped = scoped.where(F.col("line_id") == line_id)
    open_now = (incidents.where(F.col("status").isin("OPEN", "ACKNOWLEDGED", "INVESTIGATING"))
                .select("machine_id").distinct().withColumn("_open", F.lit(True)))
    d = FLEET_DEFAULTS
    anomaly = F.coalesce(F.col("_last.is_anomaly"), F.lit(False))
    status = (F.when(F.col("_open"), F.lit("DOWNTIME"))
              .when(anomaly, F.lit("WARNING"))
              .otherwise(F.lit("RUNNING")))
    return (scoped.select("machine_id", "machine_name", "machine_type", "ideal_cycle_time_sec",
                          "is_bottleneck", "line_id", "line_name", "factory_id", "factory_name")
            .join(latest_reading(telemetry), "machine_id", "left")
            .join(open_now, "machine_id", "left")
            .select("machine_id", "machine_name", "machine_type", "ideal_cycle_time_sec",
                    "is_bottleneck", "line_id", "line_name", "factory_id", "factory_name",
                    F.coalesce(dbl("_last.vibration_rms"), F.lit(d["vibration"])).alias("current_vibration_rms"),
                    F.coalesce(dbl("_last.temperature_c"), F.lit(d["temperature"])).alias("current_temperature_c"),
                    F.coalesce(dbl("_last.pressure_bar"), F.lit(d["pressure"])).alias("current_pressure_bar"),
                    anomaly.alias("has_anomaly"),
                    status.alias("machine_status"))
            .orderBy("machine_id"))


TREND_COLUMNS = ["recorded_at", "vibration_rms", "temperature_c", "pressure_bar", "power_kw",
                 "motor_rpm", "is_anomaly"]


def machine_telemetry(telemetry: DataFrame, machine_id: str = DEFAULT_MACHINE, limit: int = 60) -> DataFrame:
    """The ``limit`` newest readings of one machine, oldest first (a top-k, not a sort)."""
    limit = max(1, min(int(limit), 500))
    newest = (telemetry.where(F.col("machine_id") == machine_id)
              .orderBy(F.col("recorded_at").desc()).limit(limit))
    return newest.select(*TREND_COLUMNS).orderBy("recorded_at")


SCAN_COLUMNS = ["telemetry_id", "machine_id", "recorded_at", "vibration_rms", "temperature_c", "is_anomaly"]


#: The month that the anomaly scans cover unless told otherwise, as [start, end).
SCAN_START, SCAN_END = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)


def _month_scan(telemetry: DataFrame, machine_id: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    return telemetry.where((F.col("machine_id") == machine_id) &
                           (F.col("recorded_at") >= F.lit(start)) & (F.col("recorded_at") < F.lit(end)))


def telemetry_anomaly_scan(telemetry: DataFrame, machine_id: str = DEFAULT_MACHINE,
                           start: dt.datetime = SCAN_START, end: dt.datetime = SCAN_END) -> DataFrame:
    """Readings of one machine in [start, end) above the vibration or temperature limit."""
    df = _month_scan(telemetry, machine_id, start, end)
    return (df.where((F.col("vibration_rms") > VIBRATION_LIMIT) | (F.col("temperature_c") > TEMPERATURE_LIMIT))
              .select(*SCAN_COLUMNS).orderBy("recorded_at"))


def telemetry_anomaly_flag_scan(telemetry: DataFrame, machine_id: str = DEFAULT_MACHINE,
                                start: dt.datetime = SCAN_START, end: dt.datetime = SCAN_END) -> DataFrame:
    df = _month_scan(telemetry, machine_id, start, end)
    return df.where(F.col("is_anomaly")).select(*SCAN_COLUMNS).orderBy("recorded_at")


def threshold_flags(telemetry: DataFrame) -> DataFrame:
    return telemetry.select("machine_id", "recorded_at",
                            (F.col("vibration_rms") > VIBRATION_LIMIT).alias("vibration_high"),
                            (F.col("temperature_c") > TEMPERATURE_LIMIT).alias("temperature_high"))


def anomaly_heatmap(telemetry: DataFrame) -> DataFrame:
    return (telemetry.groupBy("machine_id", F.hour("recorded_at").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("readings"), count_true("is_anomaly").alias("anomalies"))
            .select("machine_id", "hour_of_day", "readings", "anomalies",
                    pct2("anomalies", "readings").alias("anomaly_pct")))


def telemetry_zscore_outliers(telemetry: DataFrame, limit: float = 3.0) -> DataFrame:
    """Readings more than ``limit`` population standard deviations from the machine mean."""
    stats = (telemetry.groupBy("machine_id")
             .agg(F.avg(dbl("vibration_rms")).alias("_mean"),
                  F.stddev_pop(dbl("vibration_rms")).alias("_std")))
    z = (dbl("vibration_rms") - F.col("_mean")) / F.col("_std")
    return (telemetry.join(stats, "machine_id")
            .where((F.col("_std") > 0) & (F.abs(z) > limit))
            .select("machine_id", "recorded_at", "vibration_rms", z.alias("z"), "is_anomaly"))


EWMA_ALPHA = 0.1
EWMA_DRIFT_LEVEL = 3.0


def _local_ewma(pdf: pd.DataFrame) -> pd.DataFrame:
    """EWMA inside one (machine, bucket), seeded with the bucket's first reading."""
    pdf = pdf.sort_values("recorded_at", kind="mergesort").reset_index(drop=True)
    v = pdf["vibration_rms"].astype("float64")
    pdf["_y"] = v.ewm(alpha=EWMA_ALPHA, adjust=False).mean()
    pdf["_k"] = range(len(pdf))
    return pdf


def _bucket_carries(pdf: pd.DataFrame) -> pd.DataFrame:
    """True EWMA entering each bucket of one machine, from the bucket summaries.

    With incoming level C, a bucket of n readings, first reading x0 and seeded
    end value y, the level leaving it is y + (1-alpha)^n * (C - x0). The very
    first bucket enters with C = its own first reading.
    """
    pdf = pdf.sort_values("_day", kind="mergesort").reset_index(drop=True)
    carries = []
    level = None
    for x0, n, y in zip(pdf["_x0"], pdf["_n"], pdf["_ylast"]):
        c = x0 if level is None else level
        carries.append(c)
        level = y + (1.0 - EWMA_ALPHA) ** n * (c - x0)
    pdf["_carry"] = carries
    return pdf[["machine_id", "_day", "_carry"]]


def ewma_vibration(telemetry: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """EWMA of vibration per machine: ewma_0 = v_0, ewma_i = 0.1 v_i + 0.9 ewma_(i-1).

    The recurrence is linear, so it splits exactly: each (machine, bucket)
    runs the recurrence locally from its own first reading (Arrow batches
    through ``applyInPandas``), a per-machine pass over the small bucket
    summaries yields the true level entering each bucket, and a column
    expression corrects every row by (1-alpha)^(k+1) * (carry - first reading).
    A machine with at most ``max_rows`` readings is one bucket; busier
    machines are split by day, hour or minute, so no pandas frame holds more
    than about ``max_rows`` readings.
    """
    shared_dir(telemetry.sparkSession)
    base = time_buckets(telemetry.select("machine_id", "recorded_at", "vibration_rms"), ["machine_id"],
                        "recorded_at", "_day", max_rows=max_rows)
    local_schema = ("machine_id string, recorded_at timestamp, vibration_rms decimal(8,3), "
                    "_day timestamp, _y double, _k long")
    local = (base.groupBy("machine_id", "_day").applyInPandas(_local_ewma, local_schema)
                 .checkpoint())
    summary = (local.groupBy("machine_id", "_day")
               .agg(F.min_by(dbl("vibration_rms"), F.col("_k")).alias("_x0"),
                    F.count(F.lit(1)).alias("_n"),
                    F.max_by("_y", F.col("_k")).alias("_ylast")))
    carries = summary.groupBy("machine_id").applyInPandas(
        _bucket_carries, "machine_id string, _day timestamp, _carry double")
    first = local.groupBy("machine_id", "_day").agg(F.min_by(dbl("vibration_rms"), F.col("_k")).alias("_x0"))
    ewma = F.col("_y") + F.pow(F.lit(1.0 - EWMA_ALPHA), F.col("_k") + 1) * (F.col("_carry") - F.col("_x0"))
    return (local.join(carries, ["machine_id", "_day"]).join(first, ["machine_id", "_day"])
            .select("machine_id", "recorded_at", "vibration_rms", ewma.alias("ewma"),
                    (ewma > EWMA_DRIFT_LEVEL).alias("drifting")))


# ---- the same reports restated in DuckDB SQL ---------------------------------------------

_TEL_WITH = f"WITH {CUR_TELEMETRY_CTE}\n"

FLEET_STATUS_SQL = f"""WITH {CUR_TELEMETRY_CTE},
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY recorded_at DESC) AS rn
                   FROM cur_telemetry) WHERE rn = 1)
SELECT m.machine_id, m.machine_name, m.machine_type, m.ideal_cycle_time_sec, m.is_bottleneck, m.line_id,
       m.line_name, m.factory_id, m.factory_name,
       coalesce(CAST(l.vibration_rms AS DOUBLE), 1.5) AS current_vibration_rms,
       coalesce(CAST(l.temperature_c AS DOUBLE), 55.0) AS current_temperature_c,
       coalesce(CAST(l.pressure_bar AS DOUBLE), 120.0) AS current_pressure_bar,
       coalesce(l.is_anomaly, false) AS has_anomaly,
       CASE WHEN m.machine_id IN (SELECT machine_id FROM incidents
                                  WHERE status IN ('OPEN', 'ACKNOWLEDGED', 'INVESTIGATING')) THEN 'DOWNTIME'
            WHEN coalesce(l.is_anomaly, false) THEN 'WARNING' ELSE 'RUNNING' END AS machine_status
FROM machines m LEFT JOIN latest l ON l.machine_id = m.machine_id
ORDER BY m.machine_id"""

MACHINE_TELEMETRY_SQL = _TEL_WITH + f"""SELECT * FROM (
    SELECT {", ".join(TREND_COLUMNS)} FROM cur_telemetry WHERE machine_id = '{DEFAULT_MACHINE}'
    ORDER BY recorded_at DESC LIMIT 60)
ORDER BY recorded_at"""

_MONTH = (f"machine_id = '{DEFAULT_MACHINE}' AND recorded_at >= TIMESTAMPTZ '2026-08-01 00:00:00+00' "
          "AND recorded_at < TIMESTAMPTZ '2026-09-01 00:00:00+00'")

TELEMETRY_ANOMALY_SCAN_SQL = _TEL_WITH + f"""SELECT {", ".join(SCAN_COLUMNS)} FROM cur_telemetry
WHERE {_MONTH} AND (vibration_rms > 4.5 OR temperature_c > 85) ORDER BY recorded_at"""

TELEMETRY_ANOMALY_FLAG_SCAN_SQL = _TEL_WITH + f"""SELECT {", ".join(SCAN_COLUMNS)} FROM cur_telemetry
WHERE {_MONTH} AND is_anomaly ORDER BY recorded_at"""

THRESHOLD_FLAGS_SQL = _TEL_WITH + """SELECT machine_id, recorded_at, vibration_rms > 4.5 AS vibration_high,
       temperature_c > 85 AS temperature_high FROM cur_telemetry"""

ANOMALY_HEATMAP_SQL = _TEL_WITH + f"""SELECT machine_id, CAST(hour(timezone('UTC', recorded_at)) AS INTEGER) AS hour_of_day,
       count(*) AS readings, count(*) FILTER (WHERE is_anomaly) AS anomalies,
       {_r('CAST(count(*) FILTER (WHERE is_anomaly) AS DOUBLE) / count(*) * 100', 2)} AS anomaly_pct
FROM cur_telemetry GROUP BY ALL"""

TELEMETRY_ZSCORE_OUTLIERS_SQL = f"""WITH {CUR_TELEMETRY_CTE},
stats AS (SELECT machine_id, avg(CAST(vibration_rms AS DOUBLE)) AS mu,
                 stddev_pop(CAST(vibration_rms AS DOUBLE)) AS sd FROM cur_telemetry GROUP BY 1)
SELECT t.machine_id, t.recorded_at, t.vibration_rms, (CAST(t.vibration_rms AS DOUBLE) - s.mu) / s.sd AS z, t.is_anomaly
FROM cur_telemetry t JOIN stats s ON s.machine_id = t.machine_id
WHERE s.sd > 0 AND abs((CAST(t.vibration_rms AS DOUBLE) - s.mu) / s.sd) > 3"""

EWMA_VIBRATION_SQL = f"""WITH RECURSIVE {CUR_TELEMETRY_CTE},
seq AS (SELECT machine_id, recorded_at, vibration_rms,
               row_number() OVER (PARTITION BY machine_id ORDER BY recorded_at) AS i FROM cur_telemetry),
e AS (
    SELECT machine_id, recorded_at, vibration_rms, i, CAST(vibration_rms AS DOUBLE) AS ewma FROM seq WHERE i = 1
    UNION ALL
    SELECT s.machine_id, s.recorded_at, s.vibration_rms, s.i, 0.1 * CAST(s.vibration_rms AS DOUBLE) + 0.9 * e.ewma
    FROM e JOIN seq s ON s.machine_id = e.machine_id AND s.i = e.i + 1)
SELECT machine_id, recorded_at, vibration_rms, ewma, ewma > 3.0 AS drifting FROM e"""
