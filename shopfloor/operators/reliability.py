"""Reliability: failures, time between failures, MTBF / MTTR and trends.

A failure is a curated stop with a known, unplanned reason on a known
machine. Time between failures needs the previous failure of the same
machine; that ordered look-back runs through the segmented window helpers,
which split each machine's history into day (or, for a hot machine, hour or
minute) buckets so a hot machine is spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.numeric import dbl, ratio, round_half_up
from shopfloor.functions.segmented import previous_value, running_max, time_buckets
from shopfloor.functions.sqltext import r as _r
from shopfloor.functions.timeparts import hours_between
from shopfloor.operators.curation import CUR_DOWNTIME_CTE, FAILURES_CTE, KNOWN_DOWNTIME_CTE
from shopfloor.operators.oee import DAILY_WITH, known_reason_downtime


def failures(downtime: DataFrame, reasons: DataFrame, machines: DataFrame) -> DataFrame:
    """Unplanned stops with a known reason on a known machine."""
    known = machines.select("machine_id").distinct()
    return (known_reason_downtime(downtime, reasons)
            .where(~F.col("is_planned"))
            .join(known, "machine_id")
            .select("downtime_id", "machine_id", "start_time", "end_time", "duration_minutes"))


def with_previous_end(fails: DataFrame) -> DataFrame:
    """Add ``prev_failure_end`` (end of the immediately preceding failure) and ``tbf_hours``."""
    df = time_buckets(fails, ["machine_id"], "start_time", "_day")
    df = previous_value(df, ["machine_id"], ["start_time", "downtime_id"], "_day",
                        "end_time", "prev_failure_end")
    return (df.drop("_day")
              .withColumn("tbf_hours",
                          round_half_up(hours_between("start_time", "prev_failure_end"), 2)))


def previous_failure_lag(fails: DataFrame) -> DataFrame:
    return with_previous_end(fails).select("downtime_id", "machine_id", "start_time", "end_time",
                                           "prev_failure_end")


def previous_failure_max_end(fails: DataFrame) -> DataFrame:
    """Greatest end among failures of the machine that started strictly earlier."""
    df = time_buckets(fails, ["machine_id"], "start_time", "_day")
    df = running_max(df, ["machine_id"], ["start_time", "downtime_id"], "_day", "end_time",
                     "prev_failure_end", include_current=False)
    return df.select("downtime_id", "machine_id", "start_time", "end_time", "prev_failure_end")


def dense_rank_desc(df: DataFrame, value: str, out: str) -> DataFrame:
    """DENSE_RANK by ``value`` descending, NULLs last, without a one-task global window.

    Ranks are computed over the distinct values only (a much smaller set than
    the rows) and joined back; NULL values rank after every number.
    """
    values = df.select(value).where(F.col(value).isNotNull()).distinct()
    ranked = values.withColumn(out, F.dense_rank().over(Window.orderBy(F.col(value).desc())))
    top = ranked.agg(F.max(out).alias("_max_rank"))
    return (df.join(ranked, value, "left").crossJoin(top)
              .withColumn(out, F.coalesce(F.col(out), F.coalesce(F.col("_max_rank"), F.lit(0)) + 1)
                          .cast("int"))
              .drop("_max_rank"))


def _names(machines: DataFrame) -> DataFrame:
    return machines.select("machine_id", "machine_name", "line_name")


RELIABILITY_COLUMNS = ["machine_id", "machine_name", "line_name", "total_breakdowns",
                       "total_repair_hours", "mttr_hours", "mtbf_hours",
                       "inherent_availability_pct", "reliability_rank"]


def _availability_pct(mtbf: str, mttr: str):
    return round_half_up(ratio(mtbf, dbl(mtbf) + dbl(mttr)) * 100.0, 2)


def reliability_mtbf(fails: DataFrame, machines: DataFrame) -> DataFrame:
    """MTBF from gaps between failures; each machine's first failure has no gap and is dropped."""
    agg = (with_previous_end(fails).where(F.col("tbf_hours").isNotNull())
           .groupBy("machine_id")
           .agg(F.count(F.lit(1)).alias("total_breakdowns"),
                F.sum("duration_minutes").alias("_repair_min"),
                F.avg("tbf_hours").alias("_mtbf")))
    df = agg.select(
        "machine_id", "total_breakdowns",
        round_half_up(dbl("_repair_min") / 60.0, 2).alias("total_repair_hours"),
        round_half_up(dbl("_repair_min") / 60.0 / dbl("total_breakdowns"), 2).alias("mttr_hours"),
        round_half_up("_mtbf", 2).alias("mtbf_hours"))
    df = df.withColumn("inherent_availability_pct", _availability_pct("mtbf_hours", "mttr_hours"))
    return dense_rank_desc(df, "mtbf_hours", "reliability_rank") \
        .join(_names(machines), "machine_id").select(*RELIABILITY_COLUMNS)


DEFAULT_MTBF_HOURS = 72.5


def machine_reliability(fails: DataFrame, machines: DataFrame) -> DataFrame:
    """Dashboard variant: every failure counts; MTBF defaults to 72.5 h without any gap."""
    agg = (with_previous_end(fails)
           .groupBy("machine_id")
           .agg(F.count(F.lit(1)).alias("total_breakdowns"),
                F.sum("duration_minutes").alias("_repair_min"),
                F.avg("tbf_hours").alias("_mtbf")))
    df = agg.select(
        "machine_id", "total_breakdowns",
        round_half_up(dbl("_repair_min") / 60.0, 2).alias("total_repair_hours"),
        round_half_up(dbl("_repair_min") / 60.0 / dbl("total_breakdowns"), 2).alias("mttr_hours"),
        round_half_up(F.coalesce(F.col("_mtbf"), F.lit(DEFAULT_MTBF_HOURS)), 2).alias("mtbf_hours"))
    df = df.withColumn("inherent_availability_pct", _availability_pct("mtbf_hours", "mttr_hours"))
    return dense_rank_desc(df, "mtbf_hours", "reliability_rank") \
        .join(_names(machines), "machine_id").select(*RELIABILITY_COLUMNS)


def mtbf_mttr_classic(daily: DataFrame) -> DataFrame:
    """Operating hours / breakdowns and repair hours / breakdowns per machine."""
    agg = (daily.groupBy("machine_id")
           .agg(F.sum("operating_minutes").alias("_op"),
                F.sum("unplanned_downtime_minutes").alias("_rep"),
                F.sum("breakdown_count").cast("bigint").alias("breakdowns")))
    op_h, rep_h = dbl("_op") / 60.0, dbl("_rep") / 60.0
    mtbf = ratio(op_h, "breakdowns")
    mttr = F.when(F.col("breakdowns") == 0, F.lit(0.0)).otherwise(ratio(rep_h, "breakdowns"))
    availability = F.when(F.col("breakdowns") == 0, F.lit(1.0)).otherwise(ratio(mtbf, mtbf + mttr))
    return agg.select("machine_id",
                      round_half_up(op_h, 2).alias("operating_hours"),
                      round_half_up(rep_h, 2).alias("repair_hours"),
                      "breakdowns",
                      round_half_up(mtbf, 2).alias("mtbf_hours"),
                      round_half_up(mttr, 2).alias("mttr_hours"),
                      round_half_up(availability, 4).alias("availability"))


def mtbf_trend(fails: DataFrame) -> DataFrame:
    """Weekly MTBF / MTTR per machine, gaps measured over the whole history."""
    df = with_previous_end(fails).where(F.col("tbf_hours").isNotNull())
    week = F.date_trunc("week", F.col("start_time")).cast("date")
    agg = (df.groupBy("machine_id", week.alias("week_start"))
           .agg(F.count(F.lit(1)).alias("breakdowns"),
                F.avg("tbf_hours").alias("_mtbf"),
                F.sum("duration_minutes").alias("_rep")))
    return agg.select("machine_id", "week_start", "breakdowns",
                      round_half_up("_mtbf", 2).alias("mtbf_hours"),
                      round_half_up(dbl("_rep") / 60.0 / dbl("breakdowns"), 2).alias("mttr_hours"))


# ---- the same reports restated in DuckDB SQL ---------------------------------------------

FAILURE_WITH = f"WITH {CUR_DOWNTIME_CTE},\n{KNOWN_DOWNTIME_CTE},\n{FAILURES_CTE},\n"
_TBF_CTE = f"""gaps AS (
    SELECT *, lag(end_time) OVER (PARTITION BY machine_id ORDER BY start_time, downtime_id) AS prev_failure_end
    FROM failures),
tbf AS (
    SELECT *, {_r('CAST(epoch_us(start_time) - epoch_us(prev_failure_end) AS DOUBLE) / 3.6e9', 2)} AS tbf_hours
    FROM gaps)"""


def _reliability_sql(where: str, mtbf: str) -> str:
    return FAILURE_WITH + _TBF_CTE + f""",
agg AS (
    SELECT machine_id, count(*) AS total_breakdowns, sum(duration_minutes) AS rep, avg(tbf_hours) AS mtbf
    FROM tbf {where} GROUP BY machine_id),
hours AS (
    SELECT machine_id, total_breakdowns, {_r('CAST(rep AS DOUBLE) / 60', 2)} AS total_repair_hours,
           {_r('CAST(rep AS DOUBLE) / 60 / total_breakdowns', 2)} AS mttr_hours, {_r(mtbf, 2)} AS mtbf_hours
    FROM agg)
SELECT h.machine_id, m.machine_name, m.line_name, h.total_breakdowns, h.total_repair_hours, h.mttr_hours,
       h.mtbf_hours,
       {_r('mtbf_hours / NULLIF(mtbf_hours + mttr_hours, 0) * 100', 2)} AS inherent_availability_pct,
       CAST(dense_rank() OVER (ORDER BY mtbf_hours DESC NULLS LAST) AS INTEGER) AS reliability_rank
FROM hours h JOIN machines m ON m.machine_id = h.machine_id"""


RELIABILITY_MTBF_SQL = _reliability_sql("WHERE tbf_hours IS NOT NULL", "mtbf")
MACHINE_RELIABILITY_SQL = _reliability_sql("", "coalesce(mtbf, 72.5)")

PREVIOUS_FAILURE_LAG_SQL = FAILURE_WITH + _TBF_CTE + """
SELECT downtime_id, machine_id, start_time, end_time, prev_failure_end FROM tbf"""

PREVIOUS_FAILURE_MAX_END_SQL = FAILURE_WITH.rstrip(",\n") + """
SELECT downtime_id, machine_id, start_time, end_time,
       max(end_time) OVER (PARTITION BY machine_id ORDER BY start_time, downtime_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_failure_end
FROM failures"""

MTBF_TREND_SQL = FAILURE_WITH + _TBF_CTE + f"""
SELECT machine_id, CAST(date_trunc('week', timezone('UTC', start_time)) AS DATE) AS week_start,
       count(*) AS breakdowns, {_r('avg(tbf_hours)', 2)} AS mtbf_hours,
       {_r('CAST(sum(duration_minutes) AS DOUBLE) / 60 / count(*)', 2)} AS mttr_hours
FROM tbf WHERE tbf_hours IS NOT NULL GROUP BY ALL"""

MTBF_MTTR_CLASSIC_SQL = DAILY_WITH + f""", per_machine AS (
    SELECT machine_id, CAST(sum(operating_minutes) AS DOUBLE) / 60 AS op_h,
           CAST(sum(unplanned_downtime_minutes) AS DOUBLE) / 60 AS rep_h,
           CAST(sum(breakdown_count) AS BIGINT) AS breakdowns
    FROM daily GROUP BY machine_id),
ratios AS (
    SELECT *, op_h / NULLIF(breakdowns, 0) AS mtbf,
           CASE WHEN breakdowns = 0 THEN 0.0 ELSE rep_h / breakdowns END AS mttr
    FROM per_machine)
SELECT machine_id, {_r('op_h', 2)} AS operating_hours, {_r('rep_h', 2)} AS repair_hours, breakdowns,
       {_r('mtbf', 2)} AS mtbf_hours, {_r('mttr', 2)} AS mttr_hours,
       {_r('CASE WHEN breakdowns = 0 THEN 1.0 ELSE mtbf / NULLIF(mtbf + mttr, 0) END', 4)} AS availability
FROM ratios"""
