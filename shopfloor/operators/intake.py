"""Intake statistics: landing delays and approximate sizing sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.numeric import round_half_up
from shopfloor.functions.sqltext import r as _r
from shopfloor.functions.timeparts import micros, parse_raw_timestamp
from shopfloor.operators.validation import TIMESTAMP_OK_SQL


def late_arrivals(raw_production: DataFrame, raw_telemetry: DataFrame, raw_downtime: DataFrame,
                  raw_quality: DataFrame, late_after_minutes: float = 60.0) -> DataFrame:
    """Per stream and UTC event day: rows, rows landing over an hour late, and the worst delay."""
    events = (
        raw_production.select(F.lit("production").alias("stream"),
                              parse_raw_timestamp("event_timestamp").alias("event_time"), "landed_at")
        .where(F.col("event_time").isNotNull())
        .unionByName(raw_telemetry.select(F.lit("sensor").alias("stream"),
                                          F.col("recorded_at").alias("event_time"), "landed_at"))
        .unionByName(raw_downtime.select(F.lit("downtime").alias("stream"),
                                         F.col("start_time").alias("event_time"), "landed_at"))
        .unionByName(raw_quality.select(F.lit("quality").alias("stream"),
                                        F.col("inspection_timestamp").alias("event_time"), "landed_at")))
    delay_min = (micros("landed_at") - micros("event_time")).cast("double") / 6.0e7
    return (events.groupBy("stream", F.to_date("event_time").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(delay_min > late_after_minutes).alias("late_rows"),
                 F.max(delay_min).alias("_max"))
            .select("stream", "event_date", "rows", "late_rows",
                    round_half_up("_max", 2).alias("max_delay_minutes")))


def approx_cycle_time_quantiles(production: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50 / p90 / p99 of actual cycle time per machine from mergeable quantile sketches."""
    q = F.percentile_approx(F.col("actual_cycle_time_sec").cast("double"),
                            F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    return (production.groupBy("machine_id")
            .agg(F.count(F.lit(1)).alias("parts"), q.alias("_q"))
            .select("machine_id", "parts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_distinct_serials(raw_production: DataFrame, log_size: int = 14) -> DataFrame:
    """Rows and distinct serials per (machine as sent, landing day), NULL machine kept as a group.

    One HyperLogLog sketch per group, merged map-side. With 2**14 registers its
    relative standard error is below 1 %, and small groups are near exact.
    """
    return (raw_production.groupBy("machine_id", F.to_date("landed_at").alias("landed_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("part_serial_number", log_size)).cast("bigint").alias("approx_serials")))


# ---- the same statistic restated in DuckDB SQL -----------------------------------------------

LATE_ARRIVALS_SQL = f"""WITH events AS (
    SELECT 'production' AS stream, timezone('UTC', try_strptime(event_timestamp, '%Y-%m-%d %H:%M:%S')) AS event_time,
           landed_at FROM raw_production WHERE {TIMESTAMP_OK_SQL}
    UNION ALL SELECT 'sensor', recorded_at, landed_at FROM raw_telemetry
    UNION ALL SELECT 'downtime', start_time, landed_at FROM raw_downtime
    UNION ALL SELECT 'quality', inspection_timestamp, landed_at FROM raw_quality),
delays AS (SELECT stream, CAST(timezone('UTC', event_time) AS DATE) AS event_date,
                  CAST(epoch_us(landed_at) - epoch_us(event_time) AS DOUBLE) / 6e7 AS delay_min FROM events)
SELECT stream, event_date, count(*) AS rows, count(*) FILTER (WHERE delay_min > 60) AS late_rows,
       {_r('max(delay_min)', 2)} AS max_delay_minutes
FROM delays GROUP BY ALL"""
