"""Scrap by the sensor condition a part was made under."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.asof import nearest_event
from shopfloor.functions.numeric import count_true, ratio
from shopfloor.operators.curation import CUR_PRODUCTION_CTE, CUR_TELEMETRY_CTE
from shopfloor.operators.telemetry import TEMPERATURE_LIMIT, VIBRATION_LIMIT

PRESSURE_LIMIT = 5.2


def scrap_by_condition(production: DataFrame, telemetry: DataFrame, machines: DataFrame, products: DataFrame,
                       max_age: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Parts, scrap and its cost per machine type and condition, and the scrap rate against normal running.

    A part is judged by its machine's latest reading, at most ``max_age`` old,
    and counts under each condition that reading shows.
    """
    readings = telemetry.select("machine_id", "recorded_at", "vibration_rms", "temperature_c", "pressure_bar")
    judged = nearest_event(production.select("machine_id", "product_id", "event_timestamp", "is_scrap"), readings, ["machine_id"],
                           "event_timestamp", "recorded_at", "reading")
    known = F.coalesce(F.col("reading.recorded_at") >= F.col("event_timestamp") - F.lit(max_age), F.lit(False))
    raised = F.array_compact(F.array(F.when(F.col("reading.vibration_rms") > VIBRATION_LIMIT, "VIBRATION_HIGH"),
                                     F.when(F.col("reading.temperature_c") > TEMPERATURE_LIMIT, "TEMPERATURE_HIGH"),
                                     F.when(F.col("reading.pressure_bar") < PRESSURE_LIMIT, "PRESSURE_LOW")))
    conditions = (F.when(~known, F.array(F.lit("UNKNOWN"))).when(F.size(raised) == 0, F.array(F.lit("NORMAL"))).otherwise(raised))
    # Counted per machine and product first: prices and types then join a small table.
    counts = (judged.select("machine_id", "product_id", "is_scrap", F.explode(conditions).alias("condition"))
              .groupBy("machine_id", "product_id", "condition").agg(F.count("*").alias("parts"), count_true("is_scrap").alias("scrap")))
    cost = F.col("scrap") * F.coalesce("scrap_cost_usd", F.lit(0))
    rated = (counts.join(machines.select("machine_id", "machine_type"), "machine_id").join(products.select("product_id", "scrap_cost_usd"), "product_id")
             .groupBy("machine_type", "condition")
             .agg(F.sum("parts").alias("parts"), F.sum("scrap").alias("scrap_parts"), F.sum(cost).cast("decimal(20,2)").alias("scrap_cost_usd"))
             .withColumn("scrap_rate_pct", ratio("scrap_parts", "parts") * 100.0))
    normal = F.max(F.when(F.col("condition") == "NORMAL", F.col("scrap_rate_pct"))).over(Window.partitionBy("machine_type"))
    return rated.select("machine_type", "condition", "parts", "scrap_parts", "scrap_rate_pct", "scrap_cost_usd",
                        ratio("scrap_rate_pct", normal).alias("rate_vs_normal"))


# ---- the same report restated in DuckDB SQL ------------------------------------------------

SCRAP_BY_CONDITION_SQL = f"""WITH {CUR_PRODUCTION_CTE}, {CUR_TELEMETRY_CTE},
judged AS (
    SELECT m.machine_type, p.is_scrap, x.scrap_cost_usd AS cost, coalesce(t.recorded_at >= p.event_timestamp - INTERVAL 1 HOUR, false) AS known,
           coalesce(t.vibration_rms > 4.5, false) AS vibration, coalesce(t.temperature_c > 85, false) AS temperature,
           coalesce(t.pressure_bar < 5.2, false) AS pressure
    FROM cur_production p JOIN machines m ON m.machine_id = p.machine_id JOIN products x ON x.product_id = p.product_id
    ASOF LEFT JOIN cur_telemetry t ON t.machine_id = p.machine_id AND p.event_timestamp >= t.recorded_at),
listed AS (
    SELECT *, 'UNKNOWN' AS condition FROM judged WHERE NOT known
    UNION ALL SELECT *, 'VIBRATION_HIGH' FROM judged WHERE known AND vibration
    UNION ALL SELECT *, 'TEMPERATURE_HIGH' FROM judged WHERE known AND temperature
    UNION ALL SELECT *, 'PRESSURE_LOW' FROM judged WHERE known AND pressure
    UNION ALL SELECT *, 'NORMAL' FROM judged WHERE known AND NOT (vibration OR temperature OR pressure)),
rated AS (
    SELECT machine_type, condition, count(*) AS parts, count(*) FILTER (WHERE is_scrap) AS scrap_parts,
           CAST(count(*) FILTER (WHERE is_scrap) AS DOUBLE) / count(*) * 100 AS scrap_rate_pct,
           CAST(coalesce(sum(cost) FILTER (WHERE is_scrap), 0) AS DECIMAL(20,2)) AS scrap_cost_usd
    FROM listed GROUP BY ALL)
SELECT r.*, r.scrap_rate_pct / nullif(n.scrap_rate_pct, 0) AS rate_vs_normal
FROM rated r LEFT JOIN rated n ON n.machine_type = r.machine_type AND n.condition = 'NORMAL'"""
