"""Overall Equipment Effectiveness: shift, daily and hourly tables and reports.

OEE = availability x performance x quality, with
availability = operating / planned minutes, performance = ideal cycle time /
operating time (capped at 1, and 1 when nothing was operating) and quality =
good / produced parts. Facts are always aggregated to the report grain before
they are joined to anything, so the hot machine's rows are combined map-side
and every join sees at most one row per machine and day (or shift).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.numeric import count_true, dbl, pct2, rate4, ratio, round_half_up
from shopfloor.functions.sqltext import r as _r
from shopfloor.functions.sqltext import ratio as _ratio
from shopfloor.functions.timeparts import (PLANNED_DAY_MINUTES, PLANNED_SHIFT_MINUTES, date_key,
                                           date_of_key, shift_name)
from shopfloor.operators.curation import CUR_DOWNTIME_CTE, CUR_PRODUCTION_CTE, KNOWN_DOWNTIME_CTE

DAILY_START = dt.date(2026, 7, 1)
DEFAULT_AS_OF = dt.date(2026, 9, 16)

DAILY_COLUMNS = [
    "date_key", "full_date", "factory_id", "line_id", "machine_id", "machine_name",
    "planned_production_minutes", "total_downtime_minutes", "unplanned_downtime_minutes",
    "breakdown_count", "operating_minutes", "total_units_produced", "good_units", "scrap_units",
    "rework_units", "total_ideal_time_sec", "total_energy_kwh", "availability_rate",
    "performance_rate", "quality_rate", "oee",
]


def known_reason_downtime(downtime: DataFrame, reasons: DataFrame) -> DataFrame:
    """Curated downtime whose reason is listed, with its ``is_planned`` flag."""
    return downtime.join(F.broadcast(reasons.select("reason_id", "is_planned")), "reason_id")


def _rates(operating: Column, planned: Column, ideal_sec: Column, good: Column, units: Column):
    """Unrounded availability, performance and quality columns."""
    availability = ratio(operating, planned)
    performance = F.when(dbl(operating) == 0.0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), ratio(ideal_sec, dbl(operating) * 60.0)))
    quality = ratio(good, units)
    return availability, performance, quality


def _date_spine(spark, start: dt.date, end: dt.date) -> DataFrame:
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("full_date"))


def daily_machine_oee(production: DataFrame, downtime: DataFrame, machines: DataFrame,
                      reasons: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                      start: dt.date = DAILY_START) -> DataFrame:
    """One row per machine and calendar day from ``start`` to ``as_of``.

    The spine is machines x dates; the date list is bounded by the two
    parameters, so it is broadcast and the spine is built map-side on the
    machine rows without a shuffle.
    """
    spark = machines.sparkSession
    spine = (machines.select("machine_id", "machine_name", "line_id", "factory_id")
                     .crossJoin(F.broadcast(_date_spine(spark, start, as_of)))
                     .withColumn("date_key", date_key("full_date")))
    stops = (known_reason_downtime(downtime, reasons)
             .groupBy("machine_id", "date_key")
             .agg(F.sum("duration_minutes").alias("_down"),
                  F.sum(F.when(~F.col("is_planned"), F.col("duration_minutes"))).alias("_unplanned"),
                  F.count_if(~F.col("is_planned")).alias("_breakdowns")))
    output = (production.groupBy("machine_id", "date_key")
              .agg(F.count(F.lit(1)).alias("_units"),
                   count_true("is_good_part").alias("_good"),
                   count_true("is_scrap").alias("_scrap"),
                   count_true("is_rework").alias("_rework"),
                   F.sum("ideal_cycle_time_sec").alias("_ideal"),
                   F.sum("energy_kwh").alias("_energy")))
    df = (spine.join(stops, ["machine_id", "date_key"], "left")
               .join(output, ["machine_id", "date_key"], "left"))
    planned = F.lit(PLANNED_DAY_MINUTES).cast("decimal(10,2)")
    down = F.coalesce(F.col("_down"), F.lit(0)).cast("decimal(14,2)")
    operating = F.greatest(F.lit(0).cast("decimal(14,2)"), planned - down).cast("decimal(14,2)")
    units = F.coalesce(F.col("_units"), F.lit(0)).cast("bigint")
    good = F.coalesce(F.col("_good"), F.lit(0)).cast("bigint")
    ideal = F.coalesce(F.col("_ideal"), F.lit(0)).cast("decimal(16,2)")
    availability, performance, quality = _rates(operating, planned, ideal, good, units)
    return df.select(
        "date_key", "full_date", "factory_id", "line_id", "machine_id", "machine_name",
        planned.alias("planned_production_minutes"),
        down.alias("total_downtime_minutes"),
        F.coalesce(F.col("_unplanned"), F.lit(0)).cast("decimal(14,2)").alias("unplanned_downtime_minutes"),
        F.coalesce(F.col("_breakdowns"), F.lit(0)).cast("bigint").alias("breakdown_count"),
        operating.alias("operating_minutes"),
        units.alias("total_units_produced"),
        good.alias("good_units"),
        F.coalesce(F.col("_scrap"), F.lit(0)).cast("bigint").alias("scrap_units"),
        F.coalesce(F.col("_rework"), F.lit(0)).cast("bigint").alias("rework_units"),
        ideal.alias("total_ideal_time_sec"),
        F.round(F.coalesce(F.col("_energy"), F.lit(0)), 2).cast("decimal(16,2)").alias("total_energy_kwh"),
        round_half_up(availability, 4).alias("availability_rate"),
        round_half_up(performance, 4).alias("performance_rate"),
        round_half_up(quality, 4).alias("quality_rate"),
        round_half_up(availability * performance * quality, 4).alias("oee"),
    )


def _factory_names(machines: DataFrame) -> DataFrame:
    return machines.groupBy("factory_id").agg(F.min("factory_name").alias("factory_name"))


def _line_attrs(machines: DataFrame) -> DataFrame:
    return machines.groupBy("line_id").agg(F.min("line_name").alias("line_name"),
                                           F.min("designed_capacity_uph").alias("_uph"))


def shift_oee(production: DataFrame, downtime: DataFrame, machines: DataFrame,
              reasons: DataFrame) -> DataFrame:
    """OEE per (date, factory, line, machine, shift) that produced anything."""
    keys = ["date_key", "factory_id", "line_id", "machine_id", "shift_id"]
    output = (production.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("total_production"),
                   count_true("is_good_part").alias("good_count"),
                   count_true("is_scrap").alias("scrap_count"),
                   F.sum("ideal_cycle_time_sec").alias("_ideal")))
    stops = (known_reason_downtime(downtime, reasons)
             .groupBy("date_key", "machine_id", "shift_id")
             .agg(F.sum("duration_minutes").alias("_down")))
    names = machines.select("machine_id", "machine_name")
    df = (output.join(stops, ["date_key", "machine_id", "shift_id"], "left")
                .join(_factory_names(machines), "factory_id", "left")
                .join(_line_attrs(machines), "line_id", "left")
                .join(names, "machine_id", "left"))
    planned = F.lit(PLANNED_SHIFT_MINUTES)
    down = F.coalesce(F.col("_down"), F.lit(0)).cast("decimal(14,2)")
    operating = F.greatest(F.lit(0).cast("decimal(14,2)"), planned - down).cast("decimal(14,2)")
    availability, performance, quality = _rates(operating, planned, F.col("_ideal"),
                                                F.col("good_count"), F.col("total_production"))
    capacity = dbl("_uph") * PLANNED_SHIFT_MINUTES / 60.0
    return df.select(
        "date_key",
        date_of_key("date_key").alias("full_date"),
        "factory_id", "line_id", "machine_id", "shift_id", "factory_name", "line_name",
        "machine_name",
        shift_name("shift_id").alias("shift_name"),
        planned.cast("int").alias("planned_production_minutes"),
        operating.alias("operating_minutes"),
        down.alias("total_downtime_min"),
        F.col("total_production").cast("bigint").alias("total_production"),
        F.col("good_count").cast("bigint").alias("good_count"),
        F.col("scrap_count").cast("bigint").alias("scrap_count"),
        round_half_up(availability, 4).alias("availability"),
        round_half_up(performance, 4).alias("performance"),
        round_half_up(quality, 4).alias("quality"),
        round_half_up(availability * performance * quality, 4).alias("oee"),
        pct2("scrap_count", "total_production").alias("rejection_rate_pct"),
        pct2("total_production", capacity).alias("target_achievement_pct"),
    )


def oee_restatements(production: DataFrame, downtime: DataFrame, machines: DataFrame, reasons: DataFrame,
                     closing: dt.timedelta = dt.timedelta(hours=6), as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Machine-days whose output or downtime moved after their first report.

    A day's first report holds what had landed when ``closing`` had passed
    since its end; both facts come with their landed_at. As the first landing
    of a record counts, a later report only adds rows. ``settled_at`` is when
    the last of the day's rows landed.
    """
    key = ["machine_id", "date_key"]

    def on_time(rows: DataFrame, event: str) -> DataFrame:
        end = F.date_add(F.to_date(event), 1).cast("timestamp")
        return rows.where(F.unix_micros("landed_at") < F.unix_micros(end) + F.lit(closing // dt.timedelta(microseconds=1)))

    figures = {"units": "total_units_produced", "downtime_minutes": "total_downtime_minutes", "oee": "oee"}
    reported = daily_machine_oee(on_time(production, "event_timestamp"), on_time(downtime, "start_time"), machines, reasons, as_of)
    final = daily_machine_oee(production, downtime, machines, reasons, as_of)
    settled = (production.select(*key, "landed_at").union(known_reason_downtime(downtime, reasons).select(*key, "landed_at"))
                         .groupBy(*key).agg(F.max("landed_at").alias("settled_at")))
    moved = ((F.col("reported_units") != F.col("final_units")) | (F.col("reported_downtime_minutes") != F.col("final_downtime_minutes")))
    return (reported.select(*key, *[F.col(c).alias(f"reported_{name}") for name, c in figures.items()])
            .join(final.select("full_date", *key, *[F.col(c).alias(f"final_{name}") for name, c in figures.items()]), key)
            .where(moved).join(settled, key)
            .select("machine_id", "full_date", *[f"{when}_{name}" for name in figures for when in ("reported", "final")], "settled_at"))


def hourly_line_performance(production: DataFrame) -> DataFrame:
    return (production
            .groupBy(F.date_trunc("hour", "event_timestamp").alias("production_hour"),
                     "factory_id", "line_id", "product_id")
            .agg(F.count(F.lit(1)).alias("total_parts"),
                 count_true("is_good_part").alias("good_parts"),
                 count_true("is_scrap").alias("scrap_parts"),
                 F.sum("actual_cycle_time_sec").alias("_actual"),
                 F.sum("ideal_cycle_time_sec").alias("_ideal"))
            .select("production_hour", "factory_id", "line_id", "product_id",
                    "total_parts", "good_parts", "scrap_parts",
                    round_half_up(ratio("_actual", "total_parts"), 2).alias("avg_cycle_time_sec"),
                    round_half_up(ratio("_ideal", "total_parts"), 2).alias("target_cycle_time_sec"),
                    pct2("scrap_parts", "total_parts").alias("scrap_rate_pct")))


def rolling_7d_oee(daily: DataFrame) -> DataFrame:
    """7-row rolling mean/min/max of daily OEE per machine, previous day and change.

    The daily table has one row per machine and calendar day, so every
    machine partition has the same bounded size whatever the fact volume.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("machine_id").orderBy("full_date")
    frame = w.rowsBetween(-6, 0)
    prev = F.lag("oee").over(w)
    return daily.select(
        "full_date", "machine_id", "machine_name",
        F.col("oee").alias("daily_oee"),
        round_half_up(F.avg("oee").over(frame), 4).alias("rolling_7d_oee"),
        prev.alias("prev_day_oee"),
        round_half_up(F.col("oee") - prev, 4).alias("oee_dod_delta"),
        round_half_up(F.min("oee").over(frame), 4).alias("rolling_7d_min_oee"),
        round_half_up(F.max("oee").over(frame), 4).alias("rolling_7d_max_oee"),
    )


def oee_trends(daily: DataFrame, days: int = 14) -> DataFrame:
    days = max(1, min(int(days), 60))
    per_day = (daily.groupBy("full_date")
               .agg(round_half_up(F.avg("oee"), 4).alias("avg_oee"),
                    round_half_up(F.avg("availability_rate"), 4).alias("avg_availability"),
                    round_half_up(F.avg("performance_rate"), 4).alias("avg_performance"),
                    round_half_up(F.avg("quality_rate"), 4).alias("avg_quality"),
                    F.sum("total_units_produced").cast("bigint").alias("total_units")))
    latest = per_day.orderBy(F.col("full_date").desc()).limit(days)
    return latest.orderBy("full_date")


#: The range that the 30-day rollup of production covers unless told otherwise, both ends included.
ROLLUP_START, ROLLUP_END = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 8, 31, tzinfo=dt.timezone.utc)


def oee_30d_raw(production: DataFrame, machines: DataFrame, start: dt.datetime = ROLLUP_START,
                end: dt.datetime = ROLLUP_END) -> DataFrame:
    """Quality and performance per factory and machine from the fact, ``start``..``end`` inclusive."""
    in_range = production.where(F.col("event_timestamp").between(F.lit(start), F.lit(end)))
    per_machine = (in_range.groupBy("machine_id")
                   .agg(F.count(F.lit(1)).alias("total_parts"),
                        count_true("is_good_part").alias("_good"),
                        F.sum("ideal_cycle_time_sec").alias("_ideal"),
                        F.sum("actual_cycle_time_sec").alias("_actual")))
    return (per_machine.join(machines.select("machine_id", "factory_id"), "machine_id")
            .select("factory_id", "machine_id", "total_parts",
                    rate4("_good", "total_parts").alias("quality"),
                    rate4("_ideal", "_actual").alias("performance")))


def oee_30d_from_view(daily: DataFrame, start: dt.date = dt.date(2026, 8, 1),
                      end: dt.date = dt.date(2026, 8, 31)) -> DataFrame:
    return (daily.where(F.col("full_date").between(F.lit(start), F.lit(end)))
            .groupBy("factory_id", "machine_id")
            .agg(F.sum("total_units_produced").cast("bigint").alias("total_parts"),
                 F.sum("good_units").alias("_good"),
                 F.avg("performance_rate").alias("_perf"),
                 F.avg("oee").alias("_oee"))
            .select("factory_id", "machine_id", "total_parts",
                    rate4("_good", "total_parts").alias("quality"),
                    round_half_up("_perf", 4).alias("avg_performance"),
                    round_half_up("_oee", 4).alias("avg_oee")))


def oee_band(daily: DataFrame) -> DataFrame:
    oee = F.col("oee")
    band = (F.when(oee >= 0.85, F.lit("WORLD_CLASS"))
            .when(oee >= 0.65, F.lit("WARNING"))
            .when(oee.isNotNull(), F.lit("CRITICAL")))
    return daily.select("machine_id", "full_date", "oee", band.alias("oee_band"))


def oee_rollup(daily: DataFrame) -> DataFrame:
    """Line, factory and enterprise rows from one ROLLUP aggregate (one shuffle)."""
    agg = (daily.rollup("factory_id", "line_id")
           .agg(F.grouping_id().alias("_gid"),
                F.avg("availability_rate").alias("_a"),
                F.avg("performance_rate").alias("_p"),
                F.avg("oee").alias("_o"),
                F.sum("good_units").alias("_good"),
                F.sum("total_units_produced").alias("_units"),
                F.sum("total_downtime_minutes").alias("_down")))
    level = (F.when(F.col("_gid") == 0, F.lit("line"))
             .when(F.col("_gid") == 1, F.lit("factory"))
             .otherwise(F.lit("total")))
    return (agg.where(F.col("_gid").isin(0, 1, 3))
            .select(level.alias("level"), "factory_id", "line_id",
                    round_half_up("_a", 4).alias("avg_availability"),
                    round_half_up("_p", 4).alias("avg_performance"),
                    rate4("_good", "_units").alias("quality"),
                    round_half_up("_o", 4).alias("avg_oee"),
                    F.col("_units").cast("bigint").alias("total_units"),
                    F.col("_down").cast("decimal(18,2)").alias("total_downtime_minutes")))


def shift_line_summary(production: DataFrame, machines: DataFrame) -> DataFrame:
    """Output per hour, bottleneck cycle delay and energy per good part, per line and shift.

    Production is first reduced to (line, shift, machine, day) sums, so the
    join that brings in the machine's bottleneck flag sees one row per
    machine and day instead of one per part.
    """
    partial = (production.groupBy("line_id", "shift_id", "machine_id", "date_key")
               .agg(F.count(F.lit(1)).alias("_parts"), count_true("is_good_part").alias("_good"),
                    F.sum(F.col("actual_cycle_time_sec") - F.col("ideal_cycle_time_sec")).alias("_delay_sum"),
                    F.count(F.col("actual_cycle_time_sec") - F.col("ideal_cycle_time_sec")).alias("_delay_n"),
                    F.sum("energy_kwh").alias("_energy")))
    bottleneck = machines.select("machine_id", F.col("is_bottleneck").alias("_bottleneck"))
    agg = (partial.join(bottleneck, "machine_id", "left")
           .groupBy("line_id", "shift_id")
           .agg(F.sum("_parts").cast("bigint").alias("parts"),
                F.sum("_good").cast("bigint").alias("good_parts"),
                F.countDistinct("date_key").alias("production_days"),
                F.sum(F.when(F.col("_bottleneck"), F.col("_delay_sum"))).alias("_delay_sum"),
                F.sum(F.when(F.col("_bottleneck"), F.col("_delay_n"))).alias("_delay_n"),
                F.sum("_energy").alias("_energy")))
    return agg.select(
        "line_id", "shift_id", "parts", "good_parts", "production_days",
        round_half_up(ratio("parts", dbl("production_days") * PLANNED_SHIFT_MINUTES / 60.0), 2)
        .alias("units_per_hour"),
        round_half_up(ratio("_delay_sum", "_delay_n"), 2).alias("bottleneck_cycle_delay_sec"),
        round_half_up("_energy", 2).alias("energy_kwh"),
        round_half_up(ratio("_energy", "good_parts"), 4).alias("energy_per_good_part"),
    )


# Fallback values the KPI header shows when there is nothing to average.
KPI_DEFAULTS = {"availability": 0.88, "performance": 0.92, "quality": 0.985, "oee": 0.795}
OPEN_STATES = ["OPEN", "ACKNOWLEDGED", "INVESTIGATING"]


def kpi_summary(daily: DataFrame, machines: DataFrame, incidents: DataFrame,
                factory_id: str | None = None) -> DataFrame:
    scoped = daily if factory_id is None else daily.where(F.col("factory_id") == factory_id)
    rates = scoped.agg(
        F.avg("availability_rate").alias("_a"), F.avg("performance_rate").alias("_p"),
        F.avg("quality_rate").alias("_q"), F.avg("oee").alias("_o"),
        F.sum("total_units_produced").alias("_units"), F.sum("good_units").alias("_good"),
        F.sum("scrap_units").alias("_scrap"), F.sum("total_downtime_minutes").alias("_down"))
    active = machines.agg(F.count_if(F.col("is_active")).alias("_active"))
    open_inc = incidents.agg(F.count_if(F.col("status").isin(*OPEN_STATES)).alias("_open"))
    d = KPI_DEFAULTS
    units = F.coalesce(F.col("_units"), F.lit(0)).cast("bigint")
    return rates.crossJoin(active).crossJoin(open_inc).select(
        round_half_up(F.coalesce(F.col("_o"), F.lit(d["oee"])), 4).alias("oee"),
        round_half_up(F.coalesce(F.col("_a"), F.lit(d["availability"])), 4).alias("availability"),
        round_half_up(F.coalesce(F.col("_p"), F.lit(d["performance"])), 4).alias("performance"),
        round_half_up(F.coalesce(F.col("_q"), F.lit(d["quality"])), 4).alias("quality"),
        units.alias("total_production"),
        F.coalesce(F.col("_good"), F.lit(0)).cast("bigint").alias("good_units"),
        F.coalesce(F.col("_scrap"), F.lit(0)).cast("bigint").alias("scrap_units"),
        F.when(units == 0, F.lit(1.5)).otherwise(pct2("_scrap", units)).alias("rejection_rate_pct"),
        round_half_up(F.coalesce(F.col("_down"), F.lit(0)), 1).alias("total_downtime_minutes"),
        F.when(F.col("_active") == 0, F.lit(12)).otherwise(F.col("_active")).cast("bigint")
        .alias("active_machines_count"),
        F.col("_open").cast("bigint").alias("open_incidents_count"),
    )


def machine_oee(daily: DataFrame, machines: DataFrame, incidents: DataFrame,
                factory_id: str | None = None) -> DataFrame:
    scoped = machines if factory_id is None else machines.where(F.col("factory_id") == factory_id)
    per_machine = (daily.groupBy("machine_id")
                   .agg(F.avg("availability_rate").alias("_a"), F.avg("performance_rate").alias("_p"),
                        F.avg("quality_rate").alias("_q"), F.avg("oee").alias("_o"),
                        F.sum("total_units_produced").alias("_units"),
                        F.sum("operating_minutes").alias("_op"),
                        F.sum("total_downtime_minutes").alias("_down")))
    down_now = (incidents.where(F.col("status").isin("OPEN", "INVESTIGATING"))
                .select("machine_id").distinct().withColumn("_down_now", F.lit(True)))
    d = KPI_DEFAULTS
    return (scoped.select("machine_id", "machine_name", "factory_id", "line_id")
            .join(per_machine, "machine_id", "left")
            .join(down_now, "machine_id", "left")
            .select("machine_id", "machine_name", "factory_id", "line_id",
                    round_half_up(F.coalesce(F.col("_a"), F.lit(d["availability"])), 4).alias("availability_rate"),
                    round_half_up(F.coalesce(F.col("_p"), F.lit(d["performance"])), 4).alias("performance_rate"),
                    round_half_up(F.coalesce(F.col("_q"), F.lit(d["quality"])), 4).alias("quality_rate"),
                    round_half_up(F.coalesce(F.col("_o"), F.lit(d["oee"])), 4).alias("oee"),
                    F.coalesce(F.col("_units"), F.lit(0)).cast("bigint").alias("total_units"),
                    round_half_up(F.coalesce(F.col("_op"), F.lit(0)), 1).alias("operating_minutes"),
                    round_half_up(F.coalesce(F.col("_down"), F.lit(0)), 1).alias("downtime_minutes"),
                    F.when(F.col("_down_now"), F.lit("DOWNTIME")).otherwise(F.lit("RUNNING"))
                    .alias("current_status"))
            .orderBy(F.col("oee").desc(), F.col("machine_id").asc()))


def energy_intensity_trend(production: DataFrame) -> DataFrame:
    """Energy per good part per line and ISO week (Monday start), to follow efficiency next to OEE.

    Sums are reduced per (line, week) map-side; weeks without good parts
    report a NULL intensity rather than dividing by zero.
    """
    week = F.date_trunc("week", F.col("event_timestamp")).cast("date")
    agg = (production.groupBy("line_id", week.alias("week_start"))
           .agg(F.count(F.lit(1)).alias("parts"), count_true("is_good_part").alias("good_parts"),
                F.sum("energy_kwh").alias("_energy")))
    return agg.select("line_id", "week_start", "parts", "good_parts",
                      round_half_up("_energy", 2).alias("energy_kwh"),
                      round_half_up(ratio("_energy", "good_parts"), 4).alias("kwh_per_good_part"))


def oee_losses(daily: DataFrame) -> DataFrame:
    """The three OEE losses of each machine-day expressed in minutes.

    Of the planned minutes, availability loses the downtime (planned minus
    operating), performance loses the operating minutes not covered by ideal
    cycle time, and quality loses the ideal minutes spent on parts that were
    not good. What remains is the valuable time, so valuable / planned equals
    availability x performance x quality. Days without parts lose nothing to
    quality.
    """
    planned = dbl("planned_production_minutes")
    operating = dbl("operating_minutes")
    effective = F.least(operating, dbl("total_ideal_time_sec") / 60.0)
    good_share = F.coalesce(ratio("good_units", "total_units_produced"), F.lit(1.0))
    availability_loss = planned - operating
    performance_loss = operating - effective
    quality_loss = effective * (F.lit(1.0) - good_share)
    valuable = effective * good_share
    return daily.select(
        "machine_id", "full_date", planned.alias("planned_minutes"),
        round_half_up(availability_loss, 2).alias("availability_loss_minutes"),
        round_half_up(performance_loss, 2).alias("performance_loss_minutes"),
        round_half_up(quality_loss, 2).alias("quality_loss_minutes"),
        round_half_up(valuable, 2).alias("valuable_minutes"), "oee")


DASHBOARD_COLUMNS = [
    "production_id", "event_timestamp", "date_key", "factory_id", "line_id", "machine_id",
    "product_id", "shift_id", "part_serial_number", "is_good_part", "is_scrap",
    "actual_cycle_time_sec",
]


def dashboard_slice(production: DataFrame, date_from: dt.date | None = None,
                    date_to: dt.date | None = None, factory_id: str | None = None,
                    line_id: str | None = None, machine_id: str | None = None,
                    product_id: str | None = None, shift_id: str | None = None,
                    columns: Sequence[str] = DASHBOARD_COLUMNS) -> DataFrame:
    """Curated production under any subset of the dashboard filters.

    Absent filters add no predicate at all (rather than ``param IS NULL OR``),
    so every given filter is pushed into the scan.
    """
    df = production
    if date_from is not None:
        df = df.where(F.col("date_key") >= int(date_from.strftime("%Y%m%d")))
    if date_to is not None:
        df = df.where(F.col("date_key") <= int(date_to.strftime("%Y%m%d")))
    for name, value in (("factory_id", factory_id), ("line_id", line_id), ("machine_id", machine_id),
                        ("product_id", product_id), ("shift_id", shift_id)):
        if value is not None:
            df = df.where(F.col(name) == value)
    return df.select(*columns)


# ---- the reports restated in DuckDB SQL -------------------------------------------------

_FULL_DATE = "CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE)"
_PERF = ("CASE WHEN operating = 0 THEN 1.0 ELSE least(1.0, CAST(ideal AS DOUBLE) / "
         "(CAST(operating AS DOUBLE) * 60)) END")

DAILY_CTE = f"""stops AS (
    SELECT machine_id, date_key, sum(duration_minutes) AS down,
           sum(CASE WHEN NOT is_planned THEN duration_minutes END) AS unplanned,
           count(*) FILTER (WHERE NOT is_planned) AS breakdowns
    FROM known_downtime GROUP BY ALL),
output AS (
    SELECT machine_id, date_key, count(*) AS units, count(*) FILTER (WHERE is_good_part) AS good,
           count(*) FILTER (WHERE is_scrap) AS scrap, count(*) FILTER (WHERE is_rework) AS rework,
           sum(ideal_cycle_time_sec) AS ideal_sum, sum(energy_kwh) AS energy
    FROM cur_production GROUP BY ALL),
spine AS (
    SELECT m.machine_id, m.machine_name, m.line_id, m.factory_id, CAST(g.d AS DATE) AS full_date,
           CAST(strftime(CAST(g.d AS DATE), '%Y%m%d') AS INTEGER) AS date_key
    FROM machines m CROSS JOIN generate_series(TIMESTAMP '2026-07-01', TIMESTAMP '2026-09-16', INTERVAL 1 DAY) g(d)),
daily_base AS (
    SELECT sp.date_key, sp.full_date, sp.factory_id, sp.line_id, sp.machine_id, sp.machine_name,
           CAST(1305 AS DECIMAL(10,2)) AS planned,
           CAST(coalesce(s.down, 0) AS DECIMAL(14,2)) AS down,
           CAST(coalesce(s.unplanned, 0) AS DECIMAL(14,2)) AS unplanned,
           CAST(coalesce(s.breakdowns, 0) AS BIGINT) AS breakdowns,
           CAST(greatest(0, 1305 - coalesce(s.down, 0)) AS DECIMAL(14,2)) AS operating,
           CAST(coalesce(o.units, 0) AS BIGINT) AS units, CAST(coalesce(o.good, 0) AS BIGINT) AS good,
           CAST(coalesce(o.scrap, 0) AS BIGINT) AS scrap, CAST(coalesce(o.rework, 0) AS BIGINT) AS rework,
           CAST(coalesce(o.ideal_sum, 0) AS DECIMAL(16,2)) AS ideal,
           CAST(round(coalesce(o.energy, 0), 2) AS DECIMAL(16,2)) AS energy
    FROM spine sp
    LEFT JOIN stops s ON s.machine_id = sp.machine_id AND s.date_key = sp.date_key
    LEFT JOIN output o ON o.machine_id = sp.machine_id AND o.date_key = sp.date_key),
daily_rates AS (
    SELECT *, CAST(operating AS DOUBLE) / 1305 AS a, {_PERF} AS p,
           CAST(good AS DOUBLE) / NULLIF(units, 0) AS q
    FROM daily_base),
daily AS (
    SELECT date_key, full_date, factory_id, line_id, machine_id, machine_name,
           planned AS planned_production_minutes, down AS total_downtime_minutes,
           unplanned AS unplanned_downtime_minutes, breakdowns AS breakdown_count,
           operating AS operating_minutes, units AS total_units_produced, good AS good_units,
           scrap AS scrap_units, rework AS rework_units, ideal AS total_ideal_time_sec,
           energy AS total_energy_kwh, {_r('a', 4)} AS availability_rate, {_r('p', 4)} AS performance_rate,
           {_r('q', 4)} AS quality_rate, {_r('a * p * q', 4)} AS oee
    FROM daily_rates)"""

DAILY_WITH = f"WITH {CUR_PRODUCTION_CTE},\n{CUR_DOWNTIME_CTE},\n{KNOWN_DOWNTIME_CTE},\n{DAILY_CTE}\n"

DAILY_MACHINE_OEE_SQL = DAILY_WITH + "SELECT * FROM daily"

SHIFT_OEE_CTE = f"""shift_output AS (
    SELECT date_key, factory_id, line_id, machine_id, shift_id, count(*) AS total_production,
           count(*) FILTER (WHERE is_good_part) AS good_count, count(*) FILTER (WHERE is_scrap) AS scrap_count,
           sum(ideal_cycle_time_sec) AS ideal
    FROM cur_production GROUP BY ALL),
shift_stops AS (SELECT date_key, machine_id, shift_id, sum(duration_minutes) AS down FROM known_downtime GROUP BY ALL),
fac AS (SELECT factory_id, min(factory_name) AS factory_name FROM machines GROUP BY 1),
lin AS (SELECT line_id, min(line_name) AS line_name, min(designed_capacity_uph) AS uph FROM machines GROUP BY 1),
shift_base AS (
    SELECT o.*, CAST(coalesce(s.down, 0) AS DECIMAL(14,2)) AS down,
           CAST(greatest(0, 435 - coalesce(s.down, 0)) AS DECIMAL(14,2)) AS operating,
           f.factory_name, l.line_name, l.uph, m.machine_name
    FROM shift_output o
    LEFT JOIN shift_stops s ON s.date_key = o.date_key AND s.machine_id = o.machine_id AND s.shift_id = o.shift_id
    LEFT JOIN fac f ON f.factory_id = o.factory_id
    LEFT JOIN lin l ON l.line_id = o.line_id
    LEFT JOIN machines m ON m.machine_id = o.machine_id),
shift_rates AS (SELECT *, CAST(operating AS DOUBLE) / 435 AS a, {_PERF} AS p,
             CAST(good_count AS DOUBLE) / NULLIF(total_production, 0) AS q FROM shift_base),
shift_oee AS (
SELECT date_key, {_FULL_DATE} AS full_date, factory_id, line_id, machine_id, shift_id,
       factory_name, line_name, machine_name,
       CASE shift_id WHEN 'SHIFT-M' THEN 'Morning Shift' WHEN 'SHIFT-A' THEN 'Afternoon Shift'
                     WHEN 'SHIFT-N' THEN 'Night Shift' END AS shift_name,
       435 AS planned_production_minutes, operating AS operating_minutes, down AS total_downtime_min,
       CAST(total_production AS BIGINT) AS total_production, CAST(good_count AS BIGINT) AS good_count,
       CAST(scrap_count AS BIGINT) AS scrap_count,
       {_r('a', 4)} AS availability, {_r('p', 4)} AS performance, {_r('q', 4)} AS quality,
       {_r('a * p * q', 4)} AS oee,
       {_r(_ratio('scrap_count', 'total_production') + ' * 100', 2)} AS rejection_rate_pct,
       {_r(_ratio('total_production', 'CAST(uph AS DOUBLE) * 435 / 60') + ' * 100', 2)} AS target_achievement_pct
FROM shift_rates)"""

SHIFT_OEE_SQL = f"WITH {CUR_PRODUCTION_CTE},\n{CUR_DOWNTIME_CTE},\n{KNOWN_DOWNTIME_CTE},\n{SHIFT_OEE_CTE}\nSELECT * FROM shift_oee"

HOURLY_SELECT_SQL = f"""SELECT date_trunc('hour', event_timestamp) AS production_hour, factory_id, line_id, product_id,
       count(*) AS total_parts, count(*) FILTER (WHERE is_good_part) AS good_parts,
       count(*) FILTER (WHERE is_scrap) AS scrap_parts,
       {_r('avg(actual_cycle_time_sec)', 2)} AS avg_cycle_time_sec,
       {_r('avg(ideal_cycle_time_sec)', 2)} AS target_cycle_time_sec,
       {_r(_ratio('count(*) FILTER (WHERE is_scrap)', 'count(*)') + ' * 100', 2)} AS scrap_rate_pct
FROM cur_production GROUP BY ALL"""

HOURLY_LINE_PERFORMANCE_SQL = f"WITH {CUR_PRODUCTION_CTE}\n{HOURLY_SELECT_SQL}"

ROLLING_7D_OEE_SQL = DAILY_WITH + f"""SELECT full_date, machine_id, machine_name, oee AS daily_oee,
       {_r('avg(oee) OVER w7', 4)} AS rolling_7d_oee,
       lag(oee) OVER w AS prev_day_oee,
       {_r('oee - lag(oee) OVER w', 4)} AS oee_dod_delta,
       {_r('min(oee) OVER w7', 4)} AS rolling_7d_min_oee,
       {_r('max(oee) OVER w7', 4)} AS rolling_7d_max_oee
FROM daily
WINDOW w AS (PARTITION BY machine_id ORDER BY full_date),
       w7 AS (PARTITION BY machine_id ORDER BY full_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

OEE_TRENDS_SQL = DAILY_WITH + f"""SELECT * FROM (
    SELECT full_date, {_r('avg(oee)', 4)} AS avg_oee, {_r('avg(availability_rate)', 4)} AS avg_availability,
           {_r('avg(performance_rate)', 4)} AS avg_performance, {_r('avg(quality_rate)', 4)} AS avg_quality,
           CAST(sum(total_units_produced) AS BIGINT) AS total_units
    FROM daily GROUP BY full_date ORDER BY full_date DESC LIMIT 14)
ORDER BY full_date"""

OEE_30D_RAW_SQL = f"""WITH {CUR_PRODUCTION_CTE}
SELECT m.factory_id, p.machine_id, count(*) AS total_parts,
       {_r(_ratio('count(*) FILTER (WHERE is_good_part)', 'count(*)'), 4)} AS quality,
       {_r(_ratio('sum(p.ideal_cycle_time_sec)', 'sum(p.actual_cycle_time_sec)'), 4)} AS performance
FROM cur_production p JOIN machines m ON m.machine_id = p.machine_id
WHERE p.event_timestamp BETWEEN TIMESTAMPTZ '2026-08-01 00:00:00+00' AND TIMESTAMPTZ '2026-08-31 00:00:00+00'
GROUP BY m.factory_id, p.machine_id"""

OEE_30D_FROM_VIEW_SQL = DAILY_WITH + f"""SELECT factory_id, machine_id,
       CAST(sum(total_units_produced) AS BIGINT) AS total_parts,
       {_r(_ratio('sum(good_units)', 'sum(total_units_produced)'), 4)} AS quality,
       {_r('avg(performance_rate)', 4)} AS avg_performance, {_r('avg(oee)', 4)} AS avg_oee
FROM daily WHERE full_date BETWEEN DATE '2026-08-01' AND DATE '2026-08-31'
GROUP BY factory_id, machine_id"""

OEE_BAND_SQL = DAILY_WITH + """SELECT machine_id, full_date, oee,
       CASE WHEN oee >= 0.85 THEN 'WORLD_CLASS' WHEN oee >= 0.65 THEN 'WARNING'
            WHEN oee IS NOT NULL THEN 'CRITICAL' END AS oee_band
FROM daily"""

_ROLLUP_MEASURES = f"""{_r('avg(availability_rate)', 4)} AS avg_availability,
       {_r('avg(performance_rate)', 4)} AS avg_performance,
       {_r(_ratio('sum(good_units)', 'sum(total_units_produced)'), 4)} AS quality,
       {_r('avg(oee)', 4)} AS avg_oee, CAST(sum(total_units_produced) AS BIGINT) AS total_units,
       CAST(sum(total_downtime_minutes) AS DECIMAL(18,2)) AS total_downtime_minutes"""

OEE_ROLLUP_SQL = DAILY_WITH + f"""SELECT 'line' AS level, factory_id, line_id, {_ROLLUP_MEASURES}
FROM daily GROUP BY factory_id, line_id
UNION ALL
SELECT 'factory', factory_id, NULL, {_ROLLUP_MEASURES} FROM daily GROUP BY factory_id
UNION ALL
SELECT 'total', NULL, NULL, {_ROLLUP_MEASURES} FROM daily"""

SHIFT_LINE_SUMMARY_SQL = f"""WITH {CUR_PRODUCTION_CTE}
SELECT p.line_id, p.shift_id, count(*) AS parts, count(*) FILTER (WHERE is_good_part) AS good_parts,
       count(DISTINCT date_key) AS production_days,
       {_r(_ratio('count(*)', 'count(DISTINCT date_key) * 435 / 60.0'), 2)} AS units_per_hour,
       {_r('avg(CASE WHEN m.is_bottleneck THEN p.actual_cycle_time_sec - p.ideal_cycle_time_sec END)', 2)}
           AS bottleneck_cycle_delay_sec,
       {_r('sum(energy_kwh)', 2)} AS energy_kwh,
       {_r(_ratio('sum(energy_kwh)', 'count(*) FILTER (WHERE is_good_part)'), 4)} AS energy_per_good_part
FROM cur_production p LEFT JOIN machines m ON m.machine_id = p.machine_id
GROUP BY p.line_id, p.shift_id"""

KPI_SUMMARY_SQL = DAILY_WITH + f"""SELECT {_r('coalesce(avg(oee), 0.795)', 4)} AS oee,
       {_r('coalesce(avg(availability_rate), 0.88)', 4)} AS availability,
       {_r('coalesce(avg(performance_rate), 0.92)', 4)} AS performance,
       {_r('coalesce(avg(quality_rate), 0.985)', 4)} AS quality,
       CAST(coalesce(sum(total_units_produced), 0) AS BIGINT) AS total_production,
       CAST(coalesce(sum(good_units), 0) AS BIGINT) AS good_units,
       CAST(coalesce(sum(scrap_units), 0) AS BIGINT) AS scrap_units,
       CASE WHEN coalesce(sum(total_units_produced), 0) = 0 THEN 1.5
            ELSE {_r(_ratio('sum(scrap_units)', 'sum(total_units_produced)') + ' * 100', 2)} END AS rejection_rate_pct,
       {_r('coalesce(sum(total_downtime_minutes), 0)', 1)} AS total_downtime_minutes,
       (SELECT CAST(CASE WHEN count(*) FILTER (WHERE is_active) = 0 THEN 12
                         ELSE count(*) FILTER (WHERE is_active) END AS BIGINT) FROM machines) AS active_machines_count,
       (SELECT CAST(count(*) AS BIGINT) FROM incidents
         WHERE status IN ('OPEN', 'ACKNOWLEDGED', 'INVESTIGATING')) AS open_incidents_count
FROM daily"""

MACHINE_OEE_SQL = DAILY_WITH + f"""SELECT m.machine_id, m.machine_name, m.factory_id, m.line_id,
       {_r('coalesce(avg(d.availability_rate), 0.88)', 4)} AS availability_rate,
       {_r('coalesce(avg(d.performance_rate), 0.92)', 4)} AS performance_rate,
       {_r('coalesce(avg(d.quality_rate), 0.985)', 4)} AS quality_rate,
       {_r('coalesce(avg(d.oee), 0.795)', 4)} AS oee,
       CAST(coalesce(sum(d.total_units_produced), 0) AS BIGINT) AS total_units,
       {_r('coalesce(sum(d.operating_minutes), 0)', 1)} AS operating_minutes,
       {_r('coalesce(sum(d.total_downtime_minutes), 0)', 1)} AS downtime_minutes,
       CASE WHEN m.machine_id IN (SELECT machine_id FROM incidents WHERE status IN ('OPEN', 'INVESTIGATING'))
            THEN 'DOWNTIME' ELSE 'RUNNING' END AS current_status
FROM machines m LEFT JOIN daily d ON d.machine_id = m.machine_id
GROUP BY m.machine_id, m.machine_name, m.factory_id, m.line_id
ORDER BY oee DESC, m.machine_id"""

DASHBOARD_SLICE_SQL = f"""WITH {CUR_PRODUCTION_CTE}
SELECT {", ".join(DASHBOARD_COLUMNS)} FROM cur_production"""

OEE_LOSSES_SQL = DAILY_WITH + f""", losses AS (
    SELECT machine_id, full_date, CAST(planned_production_minutes AS DOUBLE) AS planned,
           CAST(operating_minutes AS DOUBLE) AS operating,
           least(CAST(operating_minutes AS DOUBLE), CAST(total_ideal_time_sec AS DOUBLE) / 60) AS effective,
           coalesce({_ratio('good_units', 'total_units_produced')}, 1.0) AS good_share, oee
    FROM daily)
SELECT machine_id, full_date, planned AS planned_minutes,
       {_r('planned - operating', 2)} AS availability_loss_minutes,
       {_r('operating - effective', 2)} AS performance_loss_minutes,
       {_r('effective * (1.0 - good_share)', 2)} AS quality_loss_minutes,
       {_r('effective * good_share', 2)} AS valuable_minutes, oee
FROM losses"""

ENERGY_INTENSITY_TREND_SQL = f"""WITH {CUR_PRODUCTION_CTE}
SELECT line_id, CAST(date_trunc('week', timezone('UTC', event_timestamp)) AS DATE) AS week_start,
       count(*) AS parts, count(*) FILTER (WHERE is_good_part) AS good_parts,
       {_r('sum(energy_kwh)', 2)} AS energy_kwh,
       {_r(_ratio('sum(energy_kwh)', 'count(*) FILTER (WHERE is_good_part)'), 4)} AS kwh_per_good_part
FROM cur_production GROUP BY ALL"""
