"""Alerts that are kept in line with data landing late, and incidents opened from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.operators import episodes as E
from shopfloor.plans.warehouse import Warehouse
from shopfloor.session import shared_dir

CHANGES = "alert_changes"


def alerts_in_force(wh: Warehouse) -> DataFrame | None:
    """The stored alerts that were not withdrawn since; none if no alert was ever stored."""
    log = wh.read_log(CHANGES)
    if log is None:
        return None
    columns = [c for c in log.columns if c not in ("change", "changed_at")]
    return log.groupBy(*columns).agg(_in_force().alias("in_force")).where("in_force").select(*columns)


def _in_force() -> Column:
    """Whether the last change of an alert raised it."""
    raised, withdrawn = (F.max(F.when(F.col("change") == c, F.col("changed_at"))) for c in ("raised", "withdrawn"))
    return raised.isNotNull() & F.coalesce(raised > withdrawn, F.lit(True))


def revise_alerts(wh: Warehouse, alerts: DataFrame) -> DataFrame:
    """Make ``alerts``, a fresh evaluation of all rules, the alerts in force; returns the changes.

    Changes are appended to a log: ``raised`` for alerts not in force before,
    ``withdrawn`` for those that no longer hold. An alert whose figures moved
    gives one of each. Alerts are the same if all their columns are equal.
    Both kinds are written at once, so a run that stops leaves the alerts as
    they were, and a second run on the same data changes nothing.
    """
    shared_dir(wh.spark)
    log, columns = wh.read_log(CHANGES), alerts.columns
    seen = alerts.select(*columns, F.lit(True).alias("holds"), F.lit(None).cast("string").alias("change"),
                         F.lit(None).cast("timestamp").alias("changed_at"))
    if log is not None:
        seen = seen.union(log.select(*columns, F.lit(False), "change", "changed_at"))
    # one pass over old and new alerts: null columns equal each other in a group
    compared = seen.groupBy(*columns).agg(F.max("holds").alias("holds"), _in_force().alias("in_force")).where("holds <> in_force")
    changes = compared.select(F.when(F.col("holds"), "raised").otherwise("withdrawn").alias("change"), *columns).checkpoint()
    if not changes.isEmpty():
        wh.append_log(CHANGES, changes.withColumn("changed_at", F.lit(dt.datetime.now(dt.timezone.utc))))
    return changes


def open_episodes(wh: Warehouse, alerts: DataFrame, rules: DataFrame, quiet: dt.timedelta = dt.timedelta(hours=8)) -> DataFrame:
    """Open one incident for each spell of trouble and note which incident each alert belongs to; returns the episodes.

    An episode that a late alert extends, or joins with another, keeps the
    incident of its earliest alert that has one.
    """
    shared_dir(wh.spark)
    alerts = alerts.checkpoint()
    episodes, members = E.alert_episodes(alerts, rules, quiet).checkpoint(), E.episode_members(alerts, quiet)
    alert_key = ["rule_id", "machine_id", "triggered_at"]
    incidents = E.episode_incidents(episodes).withColumn("first_alert_at", F.col("triggered_at"))
    stored = wh.read_fact("alert_incidents", [*alert_key, "incident_id"])
    names = incidents.select(*E.EPISODE, "incident_id")
    if stored is not None:
        known = members.join(stored, alert_key).groupBy(*E.EPISODE).agg(F.min_by("incident_id", "triggered_at").alias("known"))
        names = names.join(known, E.EPISODE, "left").select(*E.EPISODE, F.coalesce("known", "incident_id").alias("incident_id"))
    names = names.checkpoint()
    new = incidents.join(names.select("incident_id"), "incident_id", "left_semi").drop("first_alert_at")
    wh.append_new("incidents", new.withColumn("created_at", F.col("triggered_at")), ["incident_id"], "created_at")
    wh.append_new("alert_incidents", members.join(names, E.EPISODE).select(*alert_key, "incident_id"), alert_key, "triggered_at")
    return episodes
