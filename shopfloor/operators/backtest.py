"""Backtest of sensor alert rules: how many breakdowns they announced, how many alerts were false, and which limits do best."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.asof import nearest_event
from shopfloor.functions.numeric import count_true, ratio
from shopfloor.operators.curation import CUR_DOWNTIME_CTE, CUR_TELEMETRY_CTE, KNOWN_DOWNTIME_CTE
from shopfloor.operators.oee import known_reason_downtime
from shopfloor.operators.rules import BREACH_SQL, SENSOR_METRICS, evaluate_rules, sensor_metrics
from shopfloor.session import shared_dir


SENSOR_COLUMNS = {"VIBRATION_RMS": "vibration_rms", "TEMPERATURE_C": "temperature_c", "PRESSURE_BAR": "pressure_bar"}
LOW_IS_BAD = ["PRESSURE_BAR"]


def sensor_rule_backtest(telemetry: DataFrame, downtime: DataFrame, machines: DataFrame, reasons: DataFrame,
                         rules: DataFrame, horizon: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """One row per sensor rule, inactive ones included, as if it had watched the whole history.

    An alert warns of a breakdown, an unplanned stop that is no micro-stop,
    if the same machine breaks down after it and within ``horizon``.
    """
    shared_dir(telemetry.sparkSession)
    rules = rules.where(F.col("metric_name").isin(SENSOR_METRICS))
    ahead, instant = F.lit(horizon), F.lit(dt.timedelta(microseconds=1))
    stops = (known_reason_downtime(downtime, reasons).where("NOT is_planned AND NOT is_micro_stoppage")
             .select("machine_id", "start_time"))

    alerts = (evaluate_rules(sensor_metrics(telemetry), rules.withColumn("is_active", F.lit(True)), machines)
              .select("rule_id", "machine_id", "triggered_at", (F.col("triggered_at") + instant).alias("from_then")))
    # Of the alerts between two breakdowns, the last one reaches furthest: it stands for all in the look-back below.
    runs = (nearest_event(alerts, stops, ["machine_id"], "from_then", "start_time", "stop", after=True)
            .groupBy("rule_id", "machine_id", F.col("stop.start_time").alias("next_stop"))
            .agg(F.count("*").alias("alerts"), F.max("triggered_at").alias("last_alert"),
                 count_true(F.col("stop.start_time") <= F.col("triggered_at") + ahead).alias("useful_alerts"))
            .checkpoint())
    raised = runs.groupBy("rule_id").agg(F.sum("alerts").alias("alerts"), F.sum("useful_alerts").alias("useful_alerts"))

    scope = F.broadcast(rules.select("rule_id", F.col("machine_type").alias("rule_type")))
    covered = (stops.join(machines.select("machine_id", "machine_type"), "machine_id")
               .join(scope, F.col("rule_type").isNull() | (F.col("rule_type") == F.col("machine_type")))
               .select("rule_id", "machine_id", "start_time", (F.col("start_time") - instant).alias("until_then")))
    warned = (nearest_event(covered, runs.select("rule_id", "machine_id", "last_alert"), ["rule_id", "machine_id"],
                            "until_then", "last_alert", "alert")
              .groupBy("rule_id")
              .agg(F.count("*").alias("breakdowns"),
                   count_true(F.col("start_time") <= F.col("alert.last_alert") + ahead).alias("warned_breakdowns")))

    counts = ["alerts", "useful_alerts", "breakdowns", "warned_breakdowns"]
    return (rules.select("rule_id", "rule_name", "is_active").join(raised, "rule_id", "left").join(warned, "rule_id", "left")
            .select("rule_id", "rule_name", "is_active", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts),
                    ratio("useful_alerts", "alerts").alias("alert_precision"),
                    ratio("warned_breakdowns", "breakdowns").alias("breakdown_recall")))


def tune_sensor_thresholds(telemetry: DataFrame, downtime: DataFrame, machines: DataFrame, reasons: DataFrame,
                           horizon: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Per machine type and sensor, the threshold whose alerts would have announced breakdowns best, by F1.

    All measured values are tried, with alerts and breakdowns as in
    ``sensor_rule_backtest``. A threshold warns of a breakdown if the worst
    reading within ``horizon`` before it is worse than the threshold. One
    count per value and running totals from the worst value down thus give the
    figures of every threshold at once. Of equally good thresholds the one
    that raises fewest alerts is taken.
    """
    shared_dir(telemetry.sparkSession)
    ahead, instant, hour = F.lit(horizon), F.lit(dt.timedelta(microseconds=1)), F.lit(dt.timedelta(hours=1))
    types = machines.select("machine_id", "machine_type")
    stops = (known_reason_downtime(downtime, reasons).where("NOT is_planned AND NOT is_micro_stoppage")
             .select("machine_id", "start_time").join(types, "machine_id").checkpoint())
    # Low pressure is bad and so are high values of the others: with its sign turned, the larger value is always the worse.
    levels = [F.col(column).cast("decimal(12,4)") * (-1 if metric in LOW_IS_BAD else 1) for metric, column in SENSOR_COLUMNS.items()]
    readings = telemetry.select("machine_id", "recorded_at", (F.col("recorded_at") + instant).alias("from_then"),
                                *(level.cast("decimal(12,4)").alias(metric) for metric, level in zip(SENSOR_COLUMNS, levels)))

    def by_metric(rows: DataFrame, *kept: str) -> DataFrame:
        pairs = ", ".join(f"'{metric}', {metric}" for metric in SENSOR_COLUMNS)
        return rows.select("machine_type", *kept, F.expr(f"stack({len(SENSOR_COLUMNS)}, {pairs}) AS (metric_name, level)")).where("level IS NOT NULL")

    useful = F.coalesce(F.col("stop.start_time") <= F.col("recorded_at") + ahead, F.lit(False)).alias("useful")
    followed = (nearest_event(readings, stops.select("machine_id", "start_time"), ["machine_id"], "from_then", "start_time", "stop", after=True)
                .join(types, "machine_id").select("machine_type", useful, *SENSOR_COLUMNS))
    raised = (by_metric(followed, "useful").groupBy("machine_type", "metric_name", "level")
              .agg(F.count("*").alias("alerts"), count_true("useful").alias("useful_alerts")))

    # The worst reading before a stop: whole hours come from a summary, the two hours at the ends from the readings.
    since, hour_of = F.col("start_time") - ahead, F.date_trunc("hour", "recorded_at").alias("hour")
    worst = [F.max(metric).alias(metric) for metric in SENSOR_COLUMNS]
    ends = F.array_distinct(F.array(F.date_trunc("hour", since), F.date_trunc("hour", "start_time")))
    at_ends = (stops.withColumn("hour", F.explode(ends)).join(readings.withColumn("hour", hour_of), ["machine_id", "hour"])
               .where((F.col("recorded_at") >= since) & (F.col("recorded_at") < F.col("start_time"))))
    whole = F.filter(F.sequence(F.date_trunc("hour", since), F.date_trunc("hour", "start_time"), hour),
                     lambda h: (h >= since) & (h + hour <= F.col("start_time")))
    between = stops.withColumn("hour", F.explode(whole)).join(readings.groupBy("machine_id", hour_of).agg(*worst), ["machine_id", "hour"])
    columns = ["machine_id", "machine_type", "start_time", *SENSOR_COLUMNS]
    before = at_ends.select(*columns).unionByName(between.select(*columns)).groupBy("machine_id", "machine_type", "start_time").agg(*worst)
    warned = by_metric(before).groupBy("machine_type", "metric_name", "level").agg(F.count("*").alias("warned_breakdowns"))

    # One row per value that a sensor can show: its range and digits bound them, not the number of readings.
    worse = Window.partitionBy("machine_type", "metric_name").orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    counts = ["alerts", "useful_alerts", "warned_breakdowns"]
    tried = (raised.join(warned, ["machine_type", "metric_name", "level"], "left")
             .select("machine_type", "metric_name", "level", *(F.coalesce(F.sum(c).over(worse), F.lit(0)).alias(c) for c in counts))
             .join(stops.groupBy("machine_type").agg(F.count("*").alias("breakdowns")), "machine_type", "left")
             .withColumn("breakdowns", F.coalesce("breakdowns", F.lit(0)))
             .withColumn("alert_precision", ratio("useful_alerts", "alerts"))
             .withColumn("breakdown_recall", ratio("warned_breakdowns", "breakdowns"))
             .withColumn("f1", F.coalesce(ratio(2.0 * F.col("alert_precision") * F.col("breakdown_recall"),
                                                F.col("alert_precision") + F.col("breakdown_recall")), F.lit(0.0))))
    best = tried.groupBy("machine_type", "metric_name").agg(F.max_by(F.struct(*tried.columns[2:]), F.struct("f1", "level")).alias("best"))
    low = F.col("metric_name").isin(LOW_IS_BAD)
    return best.select("machine_type", "metric_name", F.when(low, "<").otherwise(">").alias("comparison_operator"),
                       F.when(low, -F.col("best.level")).otherwise(F.col("best.level")).cast("decimal(12,4)").alias("best_threshold"),
                       "best.alerts", "best.useful_alerts", "best.breakdowns", "best.warned_breakdowns",
                       "best.alert_precision", "best.breakdown_recall", "best.f1")


# ---- the same report restated in DuckDB SQL ------------------------------------------------

SENSOR_RULE_BACKTEST_SQL = f"""WITH {CUR_TELEMETRY_CTE}, {CUR_DOWNTIME_CTE}, {KNOWN_DOWNTIME_CTE},
readings AS (
    SELECT machine_id, recorded_at, 'VIBRATION_RMS' AS metric_name, CAST(vibration_rms AS DOUBLE) AS value FROM cur_telemetry
    UNION ALL SELECT machine_id, recorded_at, 'TEMPERATURE_C', CAST(temperature_c AS DOUBLE) FROM cur_telemetry
    UNION ALL SELECT machine_id, recorded_at, 'PRESSURE_BAR', CAST(pressure_bar AS DOUBLE) FROM cur_telemetry),
stops AS (
    SELECT machine_id, start_time FROM known_downtime WHERE NOT is_planned AND NOT is_micro_stoppage),
alerts AS (
    SELECT r.rule_id, x.machine_id, x.recorded_at
    FROM readings x JOIN alert_rules r ON r.metric_name = x.metric_name LEFT JOIN machines m ON m.machine_id = x.machine_id
    WHERE (r.machine_type IS NULL OR r.machine_type = m.machine_type) AND {BREACH_SQL}),
covered AS (
    SELECT r.rule_id, s.machine_id, s.start_time
    FROM stops s JOIN machines m ON m.machine_id = s.machine_id
    JOIN alert_rules r ON r.machine_type IS NULL OR r.machine_type = m.machine_type),
pairs AS (
    SELECT a.rule_id, a.machine_id, a.recorded_at, s.start_time
    FROM alerts a JOIN stops s ON s.machine_id = a.machine_id AND a.recorded_at < s.start_time
                              AND s.start_time <= a.recorded_at + INTERVAL 24 HOUR),
counted AS (
    SELECT rule_id, rule_name, is_active,
           (SELECT count(*) FROM alerts a WHERE a.rule_id = r.rule_id) AS alerts,
           (SELECT count(DISTINCT (machine_id, recorded_at)) FROM pairs p WHERE p.rule_id = r.rule_id) AS useful_alerts,
           (SELECT count(*) FROM covered c WHERE c.rule_id = r.rule_id) AS breakdowns,
           (SELECT count(DISTINCT (machine_id, start_time)) FROM pairs p WHERE p.rule_id = r.rule_id) AS warned_breakdowns
    FROM alert_rules r WHERE metric_name IN ('VIBRATION_RMS', 'TEMPERATURE_C', 'PRESSURE_BAR'))
SELECT *, CAST(useful_alerts AS DOUBLE) / NULLIF(alerts, 0) AS alert_precision,
       CAST(warned_breakdowns AS DOUBLE) / NULLIF(breakdowns, 0) AS breakdown_recall
FROM counted"""
