"""The downtime log held against production: idle time without a stop, and parts made during one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.asof import nearest_event
from shopfloor.functions.numeric import dbl
from shopfloor.functions.segmented import previous_value, time_buckets
from shopfloor.operators.curation import CUR_DOWNTIME_CTE, CUR_PRODUCTION_CTE
from shopfloor.operators.downtime import merge_intervals

FIRST_DAY, LAST_DAY = dt.date(2026, 8, 1), dt.date(2026, 9, 16)


def _daily_pieces(spans: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Spans (machine_id, start, end) cut at midnight, within the given dates; times in microseconds."""
    end = F.least("end", F.lit(last + dt.timedelta(days=1)).cast("timestamp"))
    within = spans.select("machine_id", F.greatest("start", F.lit(first).cast("timestamp")).alias("start"), end.alias("end")).where("start < end")
    days = F.sequence(F.to_date("start"), F.to_date(F.col("end") - F.lit(dt.timedelta(microseconds=1))))
    midnight = F.col("full_date").cast("timestamp")
    return (within.withColumn("full_date", F.explode(days))
            .select("machine_id", "full_date", F.unix_micros(F.greatest("start", midnight)).alias("start"),
                    F.unix_micros(F.least("end", midnight + F.lit(dt.timedelta(days=1)))).alias("end")))


def downtime_log_audit(production: DataFrame, downtime: DataFrame, machines: DataFrame, first: dt.date = FIRST_DAY,
                       last: dt.date = LAST_DAY, idle_minutes: float = 5) -> DataFrame:
    """One line per machine and date: logged stops, idle time outside them, and parts made within them.

    Overlapping stops count once, and a stop that doesn't end after its start
    covers nothing. A machine is idle between two successive parts more than
    ``idle_minutes`` apart, also if one of them lies outside the dates.
    """
    stops = merge_intervals(downtime.where("end_time > start_time").select("downtime_id", "machine_id", "start_time", "end_time"), "machine_id", "downtime_id")
    stops = stops.groupBy("machine_id", F.col("episode_start").alias("start")).agg(F.max("end_time").alias("end"))

    parts = time_buckets(production.select("machine_id", "event_timestamp", "part_serial_number"), ["machine_id"], "event_timestamp", "bucket")
    gaps = (previous_value(parts, ["machine_id"], ["event_timestamp", "part_serial_number"], "bucket", "event_timestamp", "previous")
            .where(F.unix_micros("event_timestamp") - F.unix_micros("previous") > idle_minutes * 60_000_000)
            .select("machine_id", F.col("previous").alias("start"), F.col("event_timestamp").alias("end")))

    key = ["machine_id", "full_date"]
    stopped, idle = _daily_pieces(stops, first, last), _daily_pieces(gaps, first, last)
    # A day has room for few gaps of this length, so a machine-day stays small in this join.
    explained = (idle.alias("g").join(stopped.alias("s"), key).where("g.start < s.end AND s.start < g.end")
                 .groupBy(*key).agg(F.sum(F.least("g.end", "s.end") - F.greatest("g.start", "s.start")).alias("explained")))
    day = F.to_date("event_timestamp").alias("full_date")
    contradicted = (nearest_event(production.where(day.between(F.lit(first), F.lit(last))).select("machine_id", "event_timestamp"), stops,
                                  ["machine_id"], "event_timestamp", "start", "stop")
                    .where("event_timestamp < stop.end").groupBy("machine_id", day).agg(F.count("*").alias("parts")))

    def total(pieces: DataFrame, name: str) -> DataFrame:
        return pieces.groupBy(*key).agg(F.sum(F.col("end") - F.col("start")).alias(name))

    def minutes(micros):
        return dbl(micros) / 60_000_000.0

    zero = F.lit(0)
    return (machines.select("machine_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("full_date"))
            .join(total(stopped, "stopped"), key, "left").join(total(idle, "idle"), key, "left")
            .join(explained, key, "left").join(contradicted, key, "left")
            .select(*key, minutes(F.coalesce("stopped", zero)).alias("stopped_minutes"),
                    minutes(F.coalesce("idle", zero) - F.coalesce("explained", zero)).alias("unexplained_minutes"),
                    F.coalesce("parts", zero).cast("bigint").alias("contradicted_parts")))


# ---- the same report restated in DuckDB SQL ------------------------------------------------

DOWNTIME_LOG_AUDIT_SQL = f"""WITH {CUR_PRODUCTION_CTE}, {CUR_DOWNTIME_CTE},
stops AS (SELECT machine_id, epoch_us(start_time) AS a, epoch_us(end_time) AS b FROM cur_downtime WHERE end_time > start_time),
opened AS (
    SELECT *, coalesce(a > max(b) OVER (PARTITION BY machine_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM stops),
numbered AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY machine_id ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS n FROM opened),
merged AS (SELECT machine_id, min(a) AS a, max(b) AS b FROM numbered GROUP BY machine_id, n),
parts AS (SELECT machine_id, epoch_us(event_timestamp) AS t FROM cur_production),
gaps AS (
    SELECT machine_id, before AS a, t AS b FROM (SELECT *, lag(t) OVER (PARTITION BY machine_id ORDER BY t) AS before FROM parts)
    WHERE t - before > 300000000),
grid AS (
    SELECT machine_id, CAST(d AS DATE) AS full_date, epoch_us(CAST(d AS TIMESTAMP)) AS day_start, epoch_us(CAST(d AS TIMESTAMP)) + 86400000000 AS day_end
    FROM machines, generate_series(DATE '2026-08-01', DATE '2026-09-16', INTERVAL 1 DAY) s(d)),
stopped AS (
    SELECT g.machine_id, full_date, sum(least(b, day_end) - greatest(a, day_start)) AS us
    FROM grid g JOIN merged m ON m.machine_id = g.machine_id AND a < day_end AND b > day_start GROUP BY ALL),
idle AS (
    SELECT g.machine_id, full_date, sum(least(b, day_end) - greatest(a, day_start)) AS us
    FROM grid g JOIN gaps m ON m.machine_id = g.machine_id AND a < day_end AND b > day_start GROUP BY ALL),
explained AS (
    SELECT g.machine_id, full_date, sum(least(i.b, m.b, day_end) - greatest(i.a, m.a, day_start)) AS us
    FROM grid g JOIN gaps i ON i.machine_id = g.machine_id AND i.a < day_end AND i.b > day_start
    JOIN merged m ON m.machine_id = g.machine_id AND least(i.b, m.b, day_end) > greatest(i.a, m.a, day_start) GROUP BY ALL),
covered AS (
    SELECT g.machine_id, full_date, count(*) AS parts
    FROM grid g JOIN parts p ON p.machine_id = g.machine_id AND t >= day_start AND t < day_end
    JOIN merged m ON m.machine_id = p.machine_id AND a <= t AND t < b GROUP BY ALL)
SELECT g.machine_id, g.full_date, coalesce(s.us, 0) / 60000000.0::DOUBLE AS stopped_minutes,
       (coalesce(i.us, 0) - coalesce(e.us, 0)) / 60000000.0::DOUBLE AS unexplained_minutes, coalesce(c.parts, 0) AS contradicted_parts
FROM grid g LEFT JOIN stopped s USING (machine_id, full_date) LEFT JOIN idle i USING (machine_id, full_date)
LEFT JOIN explained e USING (machine_id, full_date) LEFT JOIN covered c USING (machine_id, full_date)"""
