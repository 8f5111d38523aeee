"""Line reports: the handover between shifts, and the machine that limits a line."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.numeric import dbl, pct2, ratio
from shopfloor.functions.sqltext import r as _r
from shopfloor.functions.timeparts import PLANNED_DAY_MINUTES, PLANNED_SHIFT_MINUTES, shift_of
from shopfloor.operators.curation import CUR_DOWNTIME_CTE, CUR_PRODUCTION_CTE

#: Shifts last eight hours, and one of them starts at 06:00 UTC.
SHIFT_SECONDS, FIRST_SECOND = 8 * 3600, 6 * 3600
HANDOVER_FROM = dt.datetime(2026, 7, 31, 22, tzinfo=dt.timezone.utc)
HANDOVER_TO = dt.datetime(2026, 9, 16, 22, tzinfo=dt.timezone.utc)


def line_capacity(machines: DataFrame) -> DataFrame:
    """line_id, line_name, designed_capacity_uph: those of the line's least machine."""
    first = F.min_by(F.struct("line_name", "designed_capacity_uph"), "machine_id").alias("line")
    return machines.where("line_id IS NOT NULL").groupBy("line_id").agg(first).select("line_id", "line.*")


def _changes_until(ts: str) -> Column:
    """Number of the first change of shift at or after an instant."""
    return F.ceil((F.unix_micros(ts) - FIRST_SECOND * 1_000_000) / F.lit(SHIFT_SECONDS * 1_000_000)).cast("long")


def shift_handover(production: DataFrame, downtime: DataFrame, machines: DataFrame, incidents: DataFrame,
                   first: dt.datetime = HANDOVER_FROM, last: dt.datetime = HANDOVER_TO) -> DataFrame:
    """Per line and shift: output against target, stops running at its end, and incidents open then.

    ``first`` and ``last`` are starts of shifts. Lines without events are
    listed too. Events count to the line their machine belongs to. They are
    summed per machine and shift before any join.
    """
    # a shift is numbered by the change that ends it
    low, high = ((int(t.timestamp()) - FIRST_SECOND) // SHIFT_SECONDS + 1 for t in (first, last))
    line_of = machines.where("line_id IS NOT NULL").select("machine_id", "line_id")
    within = F.col("shift").between(low, high)

    made = (production.select("machine_id", (F.floor((F.unix_seconds("event_timestamp") - FIRST_SECOND) / F.lit(SHIFT_SECONDS)) + 1).alias("shift"))
            .where(within).groupBy("machine_id", "shift").agg(F.count("*").alias("parts"))
            .join(line_of, "machine_id").groupBy("line_id", "shift").agg(F.sum("parts").alias("output_units")))

    begin, end = F.greatest(_changes_until("start_time"), F.lit(low)), F.least(_changes_until("end_time") - 1, F.lit(high))
    stops = (downtime.select("machine_id", begin.alias("begin"), end.alias("end")).where("begin <= end")
             .select("machine_id", F.explode(F.sequence("begin", "end")).alias("shift"))
             .groupBy("machine_id", "shift").agg(F.count("*").alias("stops")).join(line_of, "machine_id")
             .groupBy("line_id", "shift").agg(F.sum("stops").alias("running_stops"),
                                              F.sort_array(F.collect_set("machine_id")).alias("stopped_machines")))

    resolved = F.col("status").eqNullSafe("RESOLVED")
    opened = F.greatest(_changes_until("created_at"), F.lit(low))
    closed = F.when(resolved, F.greatest(_changes_until("resolved_at"), F.lit(low))).otherwise(high + 1)
    changes = (incidents.where("created_at IS NOT NULL").select("machine_id", opened.alias("opened"), closed.alias("closed"))
               .where("opened < closed")  # null: resolved at an unknown time
               .select("machine_id", F.expr("stack(2, opened, 1L, closed, -1L) AS (shift, change)")).where(within)
               .groupBy("machine_id", "shift").agg(F.sum("change").alias("change")).join(line_of, "machine_id")
               .groupBy("line_id", "shift").agg(F.sum("change").alias("change")))

    shifts = line_capacity(machines).withColumn("shift", F.explode(F.sequence(F.lit(low).cast("long"), F.lit(high).cast("long"))))
    so_far = Window.partitionBy("line_id").orderBy("shift").rowsBetween(Window.unboundedPreceding, 0)
    report = (shifts.join(made, ["line_id", "shift"], "left").join(stops, ["line_id", "shift"], "left")
              .join(changes, ["line_id", "shift"], "left")
              .withColumn("open_incidents", F.coalesce(F.sum("change").over(so_far), F.lit(0)))
              .withColumn("shift_end", F.timestamp_seconds(F.col("shift") * SHIFT_SECONDS + FIRST_SECOND))
              .withColumn("shift_start", F.col("shift_end") - F.expr("INTERVAL 8 HOURS"))
              .withColumn("output_units", F.coalesce("output_units", F.lit(0)))
              .withColumn("target_units", dbl("designed_capacity_uph") * PLANNED_SHIFT_MINUTES / 60))
    return report.select("line_id", "shift_start", "shift_end", shift_of("shift_start").alias("shift_id"), "line_name", "output_units",
                         "target_units", pct2("output_units", "target_units").alias("target_achievement_pct"),
                         F.coalesce("running_stops", F.lit(0)).alias("running_stops"),
                         F.coalesce("stopped_machines", F.array().cast("array<string>")).alias("stopped_machines"), "open_incidents")


def line_bottlenecks(production: DataFrame, machines: DataFrame) -> DataFrame:
    """Per line and day: the machine that worked longest, and the share of the line's capacity used."""
    busy = (production.groupBy("machine_id", F.to_date("event_timestamp").alias("full_date"))
            .agg(F.coalesce(F.sum("actual_cycle_time_sec"), F.lit(0)).alias("busy"), F.count("*").alias("parts"))
            .join(machines.where("line_id IS NOT NULL").select("machine_id", "line_id", "is_bottleneck"), "machine_id"))
    longest = F.min_by(F.struct("machine_id", "busy", "is_bottleneck"), F.struct(-F.col("busy"), "machine_id"))
    return (busy.groupBy("line_id", "full_date").agg(longest.alias("top"), F.sum("parts").alias("line_parts"))
            .join(line_capacity(machines), "line_id")
            .select("line_id", "full_date", F.col("top.machine_id").alias("bottleneck_machine_id"),
                    (dbl("top.busy") / 60).alias("busy_minutes"), F.col("top.is_bottleneck").alias("is_flagged"), "line_parts",
                    (ratio("line_parts", dbl("designed_capacity_uph") * PLANNED_DAY_MINUTES / 60) * 100).alias("capacity_utilization_pct")))


# ---- the same reports restated in DuckDB SQL ---------------------------------------------

LINE_CTE = """line AS (
    SELECT line_id, arg_min(line_name, machine_id) AS line_name, arg_min(designed_capacity_uph, machine_id) AS uph
    FROM machines WHERE line_id IS NOT NULL GROUP BY line_id)"""

SHIFT_HANDOVER_SQL = f"""WITH {CUR_PRODUCTION_CTE}, {CUR_DOWNTIME_CTE}, {LINE_CTE},
shifts AS (
    SELECT line.*, s AS shift_start, s + INTERVAL 8 HOUR AS shift_end
    FROM line, (SELECT unnest(generate_series(TIMESTAMPTZ '2026-07-31 22:00:00+00', TIMESTAMPTZ '2026-09-16 22:00:00+00', INTERVAL 8 HOUR)) AS s)),
made AS (
    SELECT s.line_id, s.shift_start, count(*) AS n FROM shifts s JOIN machines m USING (line_id)
    JOIN cur_production p ON p.machine_id = m.machine_id AND p.event_timestamp >= s.shift_start AND p.event_timestamp < s.shift_end
    GROUP BY ALL),
stops AS (
    SELECT s.line_id, s.shift_start, count(*) AS n, list_sort(list(DISTINCT m.machine_id)) AS ids FROM shifts s JOIN machines m USING (line_id)
    JOIN cur_downtime d ON d.machine_id = m.machine_id AND d.start_time <= s.shift_end AND d.end_time > s.shift_end
    GROUP BY ALL),
open AS (
    SELECT s.line_id, s.shift_start, count(*) AS n FROM shifts s JOIN machines m USING (line_id)
    JOIN incidents i ON i.machine_id = m.machine_id AND i.created_at <= s.shift_end
    WHERE NOT (coalesce(i.status, '') = 'RESOLVED' AND (i.resolved_at IS NULL OR i.resolved_at <= s.shift_end))
    GROUP BY ALL)
SELECT s.line_id, s.shift_start, s.shift_end,
       CASE hour(timezone('UTC', s.shift_start)) WHEN 6 THEN 'SHIFT-M' WHEN 14 THEN 'SHIFT-A' ELSE 'SHIFT-N' END AS shift_id,
       s.line_name, coalesce(made.n, 0) AS output_units, CAST(uph AS DOUBLE) * 435 / 60 AS target_units,
       {_r('coalesce(made.n, 0) / nullif(CAST(uph AS DOUBLE) * 435 / 60, 0) * 100', 2)} AS target_achievement_pct,
       coalesce(stops.n, 0) AS running_stops, coalesce(stops.ids, []) AS stopped_machines, coalesce(open.n, 0) AS open_incidents
FROM shifts s LEFT JOIN made USING (line_id, shift_start) LEFT JOIN stops USING (line_id, shift_start) LEFT JOIN open USING (line_id, shift_start)"""

LINE_BOTTLENECKS_SQL = f"""WITH {CUR_PRODUCTION_CTE}, {LINE_CTE},
busy AS (
    SELECT m.line_id, CAST(timezone('UTC', p.event_timestamp) AS DATE) AS full_date, m.machine_id, m.is_bottleneck,
           coalesce(sum(p.actual_cycle_time_sec), 0) AS busy, count(*) AS parts
    FROM cur_production p JOIN machines m ON m.machine_id = p.machine_id WHERE m.line_id IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT *, sum(parts) OVER (PARTITION BY line_id, full_date) AS line_parts,
           row_number() OVER (PARTITION BY line_id, full_date ORDER BY busy DESC, machine_id) AS place FROM busy)
SELECT line_id, full_date, machine_id AS bottleneck_machine_id, CAST(busy AS DOUBLE) / 60 AS busy_minutes,
       is_bottleneck AS is_flagged, CAST(line_parts AS BIGINT) AS line_parts,
       line_parts / nullif(CAST(uph AS DOUBLE) * 1305 / 60, 0) * 100 AS capacity_utilization_pct
FROM ranked JOIN line USING (line_id) WHERE place = 1"""
