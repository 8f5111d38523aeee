"""Spells of trouble: alerts of one rule and machine that follow each other closely."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.operators.rules import alert_id

EPISODE = ["rule_id", "machine_id", "first_alert_at"]


def _slot(quiet: dt.timedelta) -> Column:
    """Number of the stretch of ``quiet`` time that an alert falls in; alerts of one stretch always belong together."""
    return F.floor(F.unix_micros("triggered_at") / max(quiet // dt.timedelta(microseconds=1), 1))


def _slots(alerts: DataFrame, quiet: dt.timedelta) -> DataFrame:
    """Alerts summed up by stretch of time, each with the start of its episode.

    However many alerts a machine raises, it has no more stretches than its
    history is long, so the window below stays small.
    """
    slots = (alerts.groupBy("rule_id", "machine_id", _slot(quiet).alias("slot"))
                   .agg(F.min("triggered_at").alias("first"), F.max("triggered_at").alias("last"), F.count("*").alias("alerts"),
                        F.min("observed_value").alias("least"), F.max("observed_value").alias("greatest")))
    order = Window.partitionBy("rule_id", "machine_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    start = F.when(F.coalesce(pause > quiet // dt.timedelta(microseconds=1), F.lit(True)), F.col("first"))
    return slots.withColumn("start", start).withColumn("first_alert_at", F.last("start", ignorenulls=True).over(order))


def alert_episodes(alerts: DataFrame, rules: DataFrame, quiet: dt.timedelta = dt.timedelta(hours=8)) -> DataFrame:
    """One row for each run of alerts of a rule and machine without a pause longer than ``quiet``."""
    names = F.broadcast(rules.select("rule_id", "comparison_operator", "rule_name", "metric_name", "threshold_value", "severity"))
    found = _slots(alerts, quiet).groupBy(*EPISODE).agg(
        F.max("last").alias("last_alert_at"), F.sum("alerts").alias("alerts"), F.min("least").alias("least"), F.max("greatest").alias("greatest"))
    worst = F.when(F.col("comparison_operator").isin("<", "<="), F.col("least")).otherwise(F.col("greatest"))
    return found.join(names, "rule_id").select(
        *EPISODE, "last_alert_at", "alerts", worst.alias("worst_value"), "rule_name", "metric_name",
        F.col("threshold_value").cast("decimal(12,4)").alias("threshold_value"), "severity")


def episode_members(alerts: DataFrame, quiet: dt.timedelta = dt.timedelta(hours=8)) -> DataFrame:
    """(rule_id, machine_id, triggered_at, first_alert_at): the episode of each instant with alerts."""
    key = ["rule_id", "machine_id", "slot"]
    instants = alerts.select("rule_id", "machine_id", "triggered_at", _slot(quiet).alias("slot")).distinct()
    return instants.join(_slots(alerts, quiet).select(*key, "first_alert_at"), key).drop("slot")


def episode_incidents(episodes: DataFrame) -> DataFrame:
    """An open incident for each episode, under the id that an incident of its first alert has."""
    first = alert_id(F.col("rule_id"), F.col("machine_id"), F.col("first_alert_at"))
    return episodes.select(
        F.concat(F.lit("INC-"), F.substring(F.sha2(first, 256), 1, 32)).alias("incident_id"), first.alias("alert_id"), "rule_id", "machine_id",
        F.col("first_alert_at").alias("triggered_at"), "rule_name", "metric_name", F.col("worst_value").alias("observed_value"),
        "threshold_value", "severity", F.lit("OPEN").alias("status"), F.lit(None).cast("string").alias("root_cause"))
