"""Tracing: parts to hold after a critical defect, and what went on before an incident."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.asof import nearest_event
from shopfloor.functions.numeric import count_true
from shopfloor.operators.curation import (CUR_DOWNTIME_CTE, CUR_PRODUCTION_CTE, CUR_QUALITY_CTE,
                                          CUR_TELEMETRY_CTE)


def suspect_parts(production: DataFrame, quality: DataFrame, defect_reasons: DataFrame) -> DataFrame:
    """Parts whose next inspection, of the same machine and product, found a critical defect.

    A clean or harmless inspection in between clears the parts before it;
    parts without a later inspection are not listed.
    """
    critical = F.broadcast(defect_reasons.where("is_critical").select("defect_id", F.lit(True).alias("critical")).distinct())
    inspections = (quality.select("machine_id", "product_id", "quality_id", "inspection_timestamp", "defect_id", "defect_count")
                   .join(critical, "defect_id", "left"))
    parts = production.select("part_serial_number", "machine_id", "product_id", "batch_id", "event_timestamp", "is_scrap")
    covered = nearest_event(parts, inspections, ["machine_id", "product_id"], "event_timestamp", "inspection_timestamp",
                            "inspection", after=True)
    return (covered.where("inspection.critical AND inspection.defect_count > 0")
            .select(*parts.columns, "inspection.quality_id", "inspection.inspection_timestamp", "inspection.defect_id"))


def incident_context(incidents: DataFrame, telemetry: DataFrame, downtime: DataFrame, production: DataFrame) -> DataFrame:
    """Each incident with its machine's last reading, last stop and output of the hour before it was opened."""
    rows = incidents.select("incident_id", "machine_id", "created_at")
    readings = telemetry.select("machine_id", "recorded_at", "vibration_rms", "temperature_c", "pressure_bar", "is_anomaly")
    stops = downtime.select("machine_id", "start_time", "end_time", "reason_id")
    traced = nearest_event(rows, readings, ["machine_id"], "created_at", "recorded_at", "reading")
    traced = nearest_event(traced, stops, ["machine_id"], "created_at", "start_time", "stop")

    hour = F.expr("INTERVAL 1 HOUR")
    moments = (rows.select("machine_id", "created_at").distinct()
               .withColumn("hour", F.explode(F.array(F.date_trunc("hour", "created_at"), F.date_trunc("hour", F.col("created_at") - hour)))))
    output = (production.select("machine_id", "event_timestamp", "is_scrap", F.date_trunc("hour", "event_timestamp").alias("hour"))
              .join(moments, ["machine_id", "hour"])
              .where((F.col("event_timestamp") > F.col("created_at") - hour) & (F.col("event_timestamp") <= F.col("created_at")))
              .groupBy("machine_id", "created_at").agg(F.count("*").alias("parts"), count_true("is_scrap").alias("scrap")))
    return (traced.join(output, ["machine_id", "created_at"], "left")
            .select("incident_id", "machine_id", "created_at", F.col("reading.recorded_at").alias("reading_at"),
                    "reading.vibration_rms", "reading.temperature_c", "reading.pressure_bar", "reading.is_anomaly",
                    F.col("stop.start_time").alias("stop_started_at"), F.col("stop.reason_id").alias("stop_reason_id"),
                    (F.col("stop.end_time") > F.col("created_at")).alias("stop_running"),
                    F.coalesce("parts", F.lit(0)).alias("parts_last_hour"), F.coalesce("scrap", F.lit(0)).alias("scrap_last_hour")))


# ---- the same reports restated in DuckDB SQL ---------------------------------------------

SUSPECT_PARTS_SQL = f"""WITH {CUR_PRODUCTION_CTE}, {CUR_QUALITY_CTE}
SELECT p.part_serial_number, p.machine_id, p.product_id, p.batch_id, p.event_timestamp, p.is_scrap,
       q.quality_id, q.inspection_timestamp, q.defect_id
FROM cur_production p ASOF JOIN cur_quality q
  ON p.machine_id = q.machine_id AND p.product_id = q.product_id AND p.event_timestamp <= q.inspection_timestamp
WHERE q.defect_count > 0 AND q.defect_id IN (SELECT defect_id FROM defect_reasons WHERE is_critical)"""

INCIDENT_CONTEXT_SQL = f"""WITH {CUR_PRODUCTION_CTE}, {CUR_TELEMETRY_CTE}, {CUR_DOWNTIME_CTE},
output AS (
    SELECT i.machine_id, i.created_at, count(*) AS parts, count(*) FILTER (WHERE p.is_scrap) AS scrap
    FROM (SELECT DISTINCT machine_id, created_at FROM incidents) i JOIN cur_production p
      ON p.machine_id = i.machine_id AND p.event_timestamp > i.created_at - INTERVAL 1 HOUR AND p.event_timestamp <= i.created_at
    GROUP BY ALL)
SELECT i.incident_id, i.machine_id, i.created_at, t.recorded_at AS reading_at, t.vibration_rms, t.temperature_c,
       t.pressure_bar, t.is_anomaly, d.start_time AS stop_started_at, d.reason_id AS stop_reason_id,
       d.end_time > i.created_at AS stop_running, coalesce(o.parts, 0) AS parts_last_hour, coalesce(o.scrap, 0) AS scrap_last_hour
FROM incidents i
ASOF LEFT JOIN cur_telemetry t ON i.machine_id = t.machine_id AND i.created_at >= t.recorded_at
ASOF LEFT JOIN cur_downtime d ON i.machine_id = d.machine_id AND i.created_at >= d.start_time
LEFT JOIN output o ON o.machine_id = i.machine_id AND o.created_at = i.created_at"""
