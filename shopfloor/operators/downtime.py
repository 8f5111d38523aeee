"""Downtime analysis: Pareto, micro-stoppage bursts, episodes, cascades, co-failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.numeric import dbl, round_half_up
from shopfloor.functions.segmented import running_max, time_buckets, with_neighbour_buckets
from shopfloor.functions.sqltext import r as _r
from shopfloor.functions.timeparts import micros, minutes_between
from shopfloor.operators.curation import CUR_DOWNTIME_CTE, FAILURES_CTE, KNOWN_DOWNTIME_CTE
from shopfloor.operators.oee import known_reason_downtime
from shopfloor.plans.graph import connected_components

MICRO_LABEL = "Micro-Stoppage (<5m)"
MAJOR_LABEL = "Major Breakdown (>=5m)"

def downtime_pareto(downtime: DataFrame, reasons: DataFrame) -> DataFrame:
    """Lost time by reason and stoppage size with share and cumulative share.

    The facts are reduced to (reason, size) first: at most twice the number
    of listed reasons, a fixed-size set, so the global ordering windows that
    follow run over a few dozen rows.
    """
    stoppage = F.when(F.col("is_micro_stoppage"), F.lit(MICRO_LABEL)).otherwise(F.lit(MAJOR_LABEL))
    agg = (known_reason_downtime(downtime, reasons)
           .groupBy("reason_id", stoppage.alias("stoppage_type"))
           .agg(F.count(F.lit(1)).alias("event_count"),
                F.sum("duration_minutes").alias("_lost")))
    order = Window.orderBy(F.col("_lost").desc(), F.col("reason_id").asc(), F.col("stoppage_type").asc())
    total = F.sum("_lost").over(Window.partitionBy())
    running = F.sum("_lost").over(order.rowsBetween(Window.unboundedPreceding, 0))
    names = F.broadcast(reasons.select("reason_id", "reason_name", "category"))
    return (agg.join(names, "reason_id")
            .select("reason_id", "reason_name", "category", "stoppage_type", "event_count",
                    round_half_up("_lost", 1).alias("total_lost_minutes"),
                    round_half_up(dbl("_lost") / dbl(total) * 100.0, 2).alias("pct_of_total_downtime"),
                    round_half_up(dbl(running) / dbl(total) * 100.0, 2).alias("pareto_cumulative_pct"),
                    F.row_number().over(order).alias("pareto_rank"))
            .orderBy("pareto_rank"))


def downtime_pareto_top(downtime: DataFrame, reasons: DataFrame, n: int = 15) -> DataFrame:
    return downtime_pareto(downtime, reasons).where(F.col("pareto_rank") <= n).orderBy("pareto_rank")


HOUR_US = 3600 * 1_000_000


def micro_stoppage_surge(downtime: DataFrame, threshold: int = 4) -> DataFrame:
    """Micro-stops with more than ``threshold`` micro-stops of the machine in the past hour.

    The one-hour look-back runs per (machine, hour): each hour also receives
    the hour before as context rows, so a machine's history is spread over its
    hours and the count is still exact across their bounds.
    """
    micro = downtime.where(F.col("is_micro_stoppage")).select("downtime_id", "machine_id", "start_time")
    df = with_neighbour_buckets(micro, "start_time", 3600, 3600)
    w = (Window.partitionBy("machine_id", "_bucket").orderBy(micros("start_time"))
               .rangeBetween(-HOUR_US, 0))
    return (df.withColumn("micro_stops_last_hour", F.count(F.lit(1)).over(w))
              .where(~F.col("_is_context") & (F.col("micro_stops_last_hour") > threshold))
              .select("downtime_id", "machine_id", "start_time",
                      F.col("micro_stops_last_hour").cast("bigint").alias("micro_stops_last_hour")))


def merge_intervals(df: DataFrame, key: str, order_tiebreak: str) -> DataFrame:
    """Label each interval with the start of its episode of overlapping or touching intervals.

    Per key in start order, a row opens a new episode when it starts after
    the latest end seen so far; its episode is the latest opening at or
    before it. Both running values use the bucket-segmented windows.
    """
    order = ["start_time", order_tiebreak]
    df = time_buckets(df, [key], "start_time", "_day")
    df = running_max(df, [key], order, "_day", "end_time", "_prev_end", include_current=False)
    df = df.withColumn("_opens", F.when(F.col("_prev_end").isNull() |
                                        (F.col("start_time") > F.col("_prev_end")),
                                        F.col("start_time")))
    df = running_max(df, [key], order, "_day", "_opens", "episode_start", include_current=True)
    return df.drop("_day", "_prev_end", "_opens")


def downtime_episodes(downtime: DataFrame) -> DataFrame:
    labelled = merge_intervals(downtime.select("downtime_id", "machine_id", "start_time", "end_time",
                                               "duration_minutes"), "machine_id", "downtime_id")
    agg = (labelled.groupBy("machine_id", "episode_start")
           .agg(F.max("end_time").alias("episode_end"),
                F.count(F.lit(1)).alias("stops"),
                F.sum("duration_minutes").alias("_summed")))
    return agg.select("machine_id", "episode_start", "episode_end", "stops",
                      round_half_up(minutes_between("episode_end", "episode_start"), 2).alias("lost_minutes"),
                      F.col("_summed").cast("decimal(16,2)").alias("summed_minutes"))


def stoppage_cascades(fails: DataFrame, machines: DataFrame) -> DataFrame:
    """Chains of overlapping failures on one line that involve two or more machines."""
    lined = fails.join(machines.select("machine_id", "line_id"), "machine_id")
    labelled = merge_intervals(lined, "line_id", "downtime_id")
    agg = (labelled.groupBy("line_id", "episode_start")
           .agg(F.max("end_time").alias("cascade_end"),
                F.countDistinct("machine_id").alias("machines"),
                F.count(F.lit(1)).alias("stops")))
    return (agg.where(F.col("machines") >= 2)
            .select("line_id", F.col("episode_start").alias("cascade_start"), "cascade_end",
                    "machines", "stops"))


def overlapping_failure_pairs(fails: DataFrame, machines: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Pairs of failures of different machines of one factory whose intervals intersect.

    A range join: each failure is listed under every time bucket it spans,
    candidates meet only within (factory, bucket), and each pair is kept in
    the one bucket holding the later of the two starts, so it counts once.
    """
    f = (fails.join(machines.select("machine_id", "factory_id"), "machine_id")
              .withColumn("_b", F.explode(F.sequence(
                  F.floor(F.unix_seconds("start_time") / bucket_seconds),
                  F.floor(F.unix_seconds("end_time") / bucket_seconds)))))
    a = f.select(*[F.col(c).alias(f"a_{c}") for c in ("factory_id", "_b", "machine_id", "downtime_id",
                                                       "start_time", "end_time")])
    b = f.select(*[F.col(c).alias(f"b_{c}") for c in ("factory_id", "_b", "machine_id", "downtime_id",
                                                       "start_time", "end_time")])
    later_start = F.greatest("a_start_time", "b_start_time")
    return (a.join(b, (F.col("a_factory_id") == F.col("b_factory_id")) & (F.col("a__b") == F.col("b__b"))
                   & (F.col("a_machine_id") < F.col("b_machine_id")))
             .where((F.col("a_start_time") <= F.col("b_end_time")) &
                    (F.col("b_start_time") <= F.col("a_end_time")) &
                    (F.col("a__b") == F.floor(F.unix_seconds(later_start) / bucket_seconds)))
             .select("a_machine_id", "b_machine_id", "a_downtime_id", "b_downtime_id"))


def machine_failure_groups(fails: DataFrame, machines: DataFrame, min_pairs: int = 3) -> DataFrame:
    pairs = overlapping_failure_pairs(fails, machines)
    edges = (pairs.groupBy("a_machine_id", "b_machine_id").count()
                  .where(F.col("count") >= min_pairs)
                  .select(F.col("a_machine_id").alias("src"), F.col("b_machine_id").alias("dst")))
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "component")
            .where(F.col("group_size") >= 2)
            .select(F.col("vertex").alias("machine_id"), F.col("component").alias("group_id"),
                    F.col("group_size").cast("bigint").alias("group_size")))


# ---- the same reports restated in DuckDB SQL ---------------------------------------------

_DOWNTIME_WITH = f"WITH {CUR_DOWNTIME_CTE},\n{KNOWN_DOWNTIME_CTE},\n"

_PARETO_BODY = f"""pareto_agg AS (
    SELECT reason_id, CASE WHEN is_micro_stoppage THEN '{MICRO_LABEL}' ELSE '{MAJOR_LABEL}' END AS stoppage_type,
           count(*) AS event_count, sum(duration_minutes) AS lost
    FROM known_downtime GROUP BY ALL),
pareto AS (
    SELECT *, sum(lost) OVER () AS total,
           sum(lost) OVER (ORDER BY lost DESC, reason_id, stoppage_type ROWS UNBOUNDED PRECEDING) AS running,
           row_number() OVER (ORDER BY lost DESC, reason_id, stoppage_type) AS rk
    FROM pareto_agg)
SELECT p.reason_id, r.reason_name, r.category, p.stoppage_type, p.event_count,
       {_r('lost', 1)} AS total_lost_minutes,
       {_r('CAST(lost AS DOUBLE) / CAST(total AS DOUBLE) * 100', 2)} AS pct_of_total_downtime,
       {_r('CAST(running AS DOUBLE) / CAST(total AS DOUBLE) * 100', 2)} AS pareto_cumulative_pct,
       CAST(rk AS INTEGER) AS pareto_rank
FROM pareto p JOIN downtime_reasons r ON r.reason_id = p.reason_id"""

DOWNTIME_PARETO_SQL = _DOWNTIME_WITH + _PARETO_BODY + "\nORDER BY pareto_rank"
DOWNTIME_PARETO_TOP15_SQL = _DOWNTIME_WITH + _PARETO_BODY + "\nWHERE rk <= 15 ORDER BY pareto_rank"

MICRO_STOPPAGE_SURGE_SQL = f"""WITH {CUR_DOWNTIME_CTE},
micro AS (SELECT downtime_id, machine_id, start_time FROM cur_downtime WHERE is_micro_stoppage)
SELECT a.downtime_id, a.machine_id, a.start_time, count(*) AS micro_stops_last_hour
FROM micro a JOIN micro b
  ON a.machine_id = b.machine_id AND b.start_time BETWEEN a.start_time - INTERVAL 1 HOUR AND a.start_time
GROUP BY a.downtime_id, a.machine_id, a.start_time HAVING count(*) > 4"""

STREAM_MICRO_STOPPAGE_SURGE_SQL = f"""WITH {CUR_DOWNTIME_CTE},
micro AS (SELECT machine_id, start_time FROM cur_downtime WHERE is_micro_stoppage),
windows AS (
    SELECT machine_id, to_timestamp((floor(epoch(start_time) / 300) - k) * 300) AS window_start
    FROM micro, range(0, 12) AS ks(k))
SELECT machine_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS micro_stops
FROM windows GROUP BY ALL HAVING count(*) > 4"""


def _episodes(source: str, key: str) -> str:
    return f"""ordered AS (
    SELECT *, max(end_time) OVER (PARTITION BY {key} ORDER BY start_time, downtime_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
    FROM {source}),
numbered AS (
    SELECT *, sum(CASE WHEN prev_end IS NULL OR start_time > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY {key} ORDER BY start_time, downtime_id ROWS UNBOUNDED PRECEDING) AS episode
    FROM ordered)"""


DOWNTIME_EPISODES_SQL = f"""WITH {CUR_DOWNTIME_CTE},
{_episodes('cur_downtime', 'machine_id')}
SELECT machine_id, min(start_time) AS episode_start, max(end_time) AS episode_end, count(*) AS stops,
       {_r('CAST(epoch_us(max(end_time)) - epoch_us(min(start_time)) AS DOUBLE) / 6e7', 2)} AS lost_minutes,
       CAST(sum(duration_minutes) AS DECIMAL(16,2)) AS summed_minutes
FROM numbered GROUP BY machine_id, episode"""

STOPPAGE_CASCADES_SQL = f"""WITH {CUR_DOWNTIME_CTE},
{KNOWN_DOWNTIME_CTE},
{FAILURES_CTE},
lined AS (SELECT f.*, m.line_id FROM failures f JOIN machines m ON m.machine_id = f.machine_id),
{_episodes('lined', 'line_id')}
SELECT line_id, min(start_time) AS cascade_start, max(end_time) AS cascade_end,
       count(DISTINCT machine_id) AS machines, count(*) AS stops
FROM numbered GROUP BY line_id, episode HAVING count(DISTINCT machine_id) >= 2"""

MACHINE_FAILURE_GROUPS_SQL = f"""WITH RECURSIVE {CUR_DOWNTIME_CTE},
{KNOWN_DOWNTIME_CTE},
{FAILURES_CTE},
located AS (SELECT f.*, m.factory_id FROM failures f JOIN machines m ON m.machine_id = f.machine_id),
edges AS (
    SELECT a.machine_id AS a, b.machine_id AS b
    FROM located a JOIN located b
      ON a.factory_id = b.factory_id AND a.machine_id < b.machine_id
     AND a.start_time <= b.end_time AND b.start_time <= a.end_time
    GROUP BY 1, 2 HAVING count(*) >= 3),
links AS (SELECT a AS src, b AS dst FROM edges UNION SELECT b, a FROM edges),
reach(src, dst) AS (
    SELECT src, src FROM links
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst),
groups AS (SELECT src AS machine_id, min(dst) AS group_id FROM reach GROUP BY src)
SELECT machine_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups"""
