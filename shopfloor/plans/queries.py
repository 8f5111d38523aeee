"""Job entry points: each takes (spark, folder of landing tables) and returns a DataFrame.

These functions wire the landing tables through curation into the
operators with each report's default parameters. Given a loaded warehouse
(``wh``), a report reads its stored facts and not the raw streams. Jobs that write (loads,
refreshes, rule runs) write under a fresh folder inside the session's shared
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import backtest as BT
from shopfloor.operators import conditions as SC
from shopfloor.operators import curation as C
from shopfloor.operators import downtime as D
from shopfloor.operators import incidents as I
from shopfloor.operators import intake as K
from shopfloor.operators import integrity as G
from shopfloor.operators import lines as L
from shopfloor.operators import logcheck as LC
from shopfloor.operators import oee as O
from shopfloor.operators import quality as Q
from shopfloor.operators import reliability as RL
from shopfloor.operators import rules as R
from shopfloor.operators import telemetry as T
from shopfloor.operators import tracing as TR
from shopfloor.operators import validation as V
from shopfloor.plans import alerts as A
from shopfloor.plans import batch as B
from shopfloor.plans import replay as RP
from shopfloor.plans.ingest import STREAMS, ingest_stream, read_fact
from shopfloor.plans.warehouse import Warehouse
from shopfloor.session import run_dir
from shopfloor.sources import Landing


class Facts:
    """Curated facts and derived tables, built lazily.

    They come from the raw streams of a landing folder or, if a loaded
    warehouse is given, from its stored facts and its published daily table.
    A report on a limited time gives ``since`` and ``until``, and only the
    months of the warehouse that they touch are read.
    """

    def __init__(self, spark: SparkSession, folder: str, wh: Warehouse | None = None,
                 since: dt.datetime | None = None, until: dt.datetime | None = None):
        self.spark = spark
        self.range = since, until
        self.landing = Landing(spark, folder)
        self.wh = wh

    @cached_property
    def production(self) -> DataFrame:
        if self.wh:
            return read_fact(self.wh, "production", *self.range)
        l = self.landing
        return C.curated_production(l.raw_production, l.machines, l.products)

    @cached_property
    def telemetry(self) -> DataFrame:
        if self.wh:
            return read_fact(self.wh, "telemetry", *self.range)
        return C.curated_telemetry(self.landing.raw_telemetry, self.landing.machines)

    @cached_property
    def downtime(self) -> DataFrame:
        if self.wh:
            return read_fact(self.wh, "downtime", *self.range)
        return C.curated_downtime(self.landing.raw_downtime, self.landing.machines)

    @cached_property
    def quality(self) -> DataFrame:
        if self.wh:
            return read_fact(self.wh, "quality", *self.range)
        return C.curated_quality(self.landing.raw_quality)

    @cached_property
    def daily(self) -> DataFrame:
        if self.wh:
            return self.wh.current("daily_machine_oee")
        l = self.landing
        return O.daily_machine_oee(self.production, self.downtime, l.machines, l.downtime_reasons)

    @cached_property
    def failures(self) -> DataFrame:
        l = self.landing
        return RL.failures(self.downtime, l.downtime_reasons, l.machines)


# ---- ingestion and validation ---------------------------------------------------

def _ingest_one(spark: SparkSession, sf_dir: str, stream: str) -> DataFrame:
    wh = Warehouse(spark, run_dir(spark, f"ingest-{stream}"))
    ingest_stream(wh, Landing(spark, sf_dir), stream, "batch-ingest")
    return read_fact(wh, stream)


def ingest_production(spark, sf_dir):
    return _ingest_one(spark, sf_dir, "production")


def ingest_telemetry(spark, sf_dir):
    return _ingest_one(spark, sf_dir, "telemetry")


def ingest_downtime(spark, sf_dir):
    return _ingest_one(spark, sf_dir, "downtime")


def ingest_quality(spark, sf_dir):
    return _ingest_one(spark, sf_dir, "quality")


def production_rejections(spark, sf_dir):
    l = Landing(spark, sf_dir)
    return V.production_rejections(l.raw_production, l.machines, l.products)


def telemetry_rejections(spark, sf_dir):
    l = Landing(spark, sf_dir)
    return V.telemetry_rejections(l.raw_telemetry, l.machines)


def downtime_rejections(spark, sf_dir):
    l = Landing(spark, sf_dir)
    return V.downtime_rejections(l.raw_downtime, l.machines)


def quality_rejections(spark, sf_dir):
    return V.quality_rejections(Landing(spark, sf_dir).raw_quality)


def _load_all(spark: SparkSession, sf_dir: str, label: str, batch_id: str) -> Warehouse:
    wh = Warehouse(spark, run_dir(spark, label))
    landing = Landing(spark, sf_dir)
    for stream in STREAMS:
        ingest_stream(wh, landing, stream, batch_id)
    return wh


def quarantine_records(spark, sf_dir):
    wh = _load_all(spark, sf_dir, "quarantine", "batch-quarantine")
    return wh.read_log("quarantine")


def etl_audit_log(spark, sf_dir):
    wh = _load_all(spark, sf_dir, "audit", "batch-audit")
    return wh.read_log("etl_audit")


def quarantine_listing(spark, sf_dir, stream: str | None = None, limit: int = 50):
    limit = max(1, min(int(limit), 200))
    wh = _load_all(spark, sf_dir, "quarantine-listing", "batch-listing")
    df = wh.read_log("quarantine")
    if stream is not None:
        df = df.where(F.col("source_stream") == stream)
    return df.orderBy(F.col("rejected_at").desc(), "source_stream", "record_id", "rejection_reason").limit(limit)


def audit_listing(spark, sf_dir, limit: int = 50):
    limit = max(1, min(int(limit), 200))
    wh = _load_all(spark, sf_dir, "audit-listing", "batch-listing")
    return (wh.read_log("etl_audit")
            .select("pipeline_name", "batch_identifier", "rows_extracted", "rows_rejected",
                    "rows_deduplicated", "rows_loaded", "status", "start_time")
            .orderBy(F.col("start_time").desc(), F.col("pipeline_name").asc()).limit(limit))


def data_quality_report(spark, sf_dir):
    wh = _load_all(spark, sf_dir, "quality-report", "batch-report")
    return B.data_quality_report(wh, Landing(spark, sf_dir).incidents)


def ingest_batch(spark, sf_dir):
    wh = Warehouse(spark, run_dir(spark, "batch"))
    counts, _ = B.ingest_batch(spark, wh, Landing(spark, sf_dir), "batch-full-load")
    return counts


def seed_reference_dims(spark, sf_dir):
    wh = Warehouse(spark, run_dir(spark, "dims"))
    return B.seed_reference_dims(wh, Landing(spark, sf_dir))


def refresh_views(spark, sf_dir):
    f = Facts(spark, sf_dir)
    wh = Warehouse(spark, run_dir(spark, "views"))
    return B.refresh_views(wh, f.production, f.downtime, f.landing.machines, f.landing.downtime_reasons)


def publish_kpi_reports(spark, sf_dir, wh=None):
    """Build the reports of the KPI pages from a warehouse, loaded first if none is given, and publish them together.

    Returns their numbers in long form: report, row_key, measure, value.
    """
    if wh is None:
        wh = Warehouse(spark, run_dir(spark, "kpi-reports"))
        landing = Landing(spark, sf_dir)
        for stream in ("production", "telemetry", "downtime"):
            ingest_stream(wh, landing, stream, "batch-reports")
        B.refresh_views(wh, read_fact(wh, "production"), read_fact(wh, "downtime"), landing.machines, landing.downtime_reasons)
    reports = {"kpi_summary": (kpi_summary, []), "machine_oee": (machine_oee, ["machine_id"]), "oee_trends": (oee_trends, ["full_date"]),
               "fleet_status": (fleet_status, ["machine_id"]), "machine_reliability": (machine_reliability, ["machine_id"]),
               "downtime_pareto_top15": (downtime_pareto_top15, ["reason_id", "stoppage_type"])}
    wh.publish_together("kpi_reports", {name: report(spark, sf_dir, wh=wh) for name, (report, _) in reports.items()})
    return B.numbers_of({name: (wh.current("kpi_reports", name), key) for name, (_, key) in reports.items()})


def replay_quarantine(spark, sf_dir, wh=None):
    """Load quarantined records whose ids were only misspelt, from a warehouse that is loaded first if none is given."""
    landing = Landing(spark, sf_dir)
    if wh is None:
        wh = Warehouse(spark, run_dir(spark, "replay"))
        for stream in RP.REPLAYED:
            ingest_stream(wh, landing, stream, "batch-replay-load")
        B.update_views(wh, landing.machines, landing.downtime_reasons)
    recovered = RP.replay_quarantine(wh, landing.machines, landing.products, "batch-replay")
    B.update_views(wh, landing.machines, landing.downtime_reasons)
    return recovered


UPSERT_CUTOFF = dt.datetime(2026, 9, 10, tzinfo=dt.timezone.utc)


def upsert_daily_oee(spark, sf_dir, cutoff: dt.datetime = UPSERT_CUTOFF):
    wh = Warehouse(spark, run_dir(spark, "upsert"))
    return B.upsert_daily_oee(wh, Landing(spark, sf_dir), cutoff)


def orphan_references(spark, sf_dir, wh=None):
    f = Facts(spark, sf_dir, wh)
    l = f.landing
    return G.orphan_references(f.production, f.downtime, f.quality, f.telemetry, l.incidents, l.machines,
                               l.products, l.downtime_reasons, l.defect_reasons, l.staff)


def duplicate_keys(spark, sf_dir):
    l = Landing(spark, sf_dir)
    return G.duplicate_keys(l.raw_production, l.raw_telemetry, l.raw_downtime, l.raw_quality,
                            l.incident_actions)


def domain_violations(spark, sf_dir):
    l = Landing(spark, sf_dir)
    return G.domain_violations(l.raw_production, l.raw_telemetry, l.raw_downtime, l.raw_quality,
                               l.incidents, l.incident_actions, l.alert_rules)


def late_arrivals(spark, sf_dir):
    l = Landing(spark, sf_dir)
    return K.late_arrivals(l.raw_production, l.raw_telemetry, l.raw_downtime, l.raw_quality)


def approx_cycle_time_quantiles(spark, sf_dir, wh=None):
    return K.approx_cycle_time_quantiles(Facts(spark, sf_dir, wh).production)


def approx_distinct_serials(spark, sf_dir):
    return K.approx_distinct_serials(Landing(spark, sf_dir).raw_production)


# ---- OEE -------------------------------------------------------------------------

def shift_oee(spark, sf_dir, wh=None):
    f = Facts(spark, sf_dir, wh)
    return O.shift_oee(f.production, f.downtime, f.landing.machines, f.landing.downtime_reasons)


def daily_machine_oee(spark, sf_dir, wh=None):
    return Facts(spark, sf_dir, wh).daily


def hourly_line_performance(spark, sf_dir, wh=None):
    return O.hourly_line_performance(Facts(spark, sf_dir, wh).production)


def rolling_7d_oee(spark, sf_dir, wh=None):
    return O.rolling_7d_oee(Facts(spark, sf_dir, wh).daily)


def oee_trends(spark, sf_dir, days: int = 14, wh=None):
    return O.oee_trends(Facts(spark, sf_dir, wh).daily, days)


def oee_30d_raw(spark, sf_dir, wh=None, start: dt.datetime = O.ROLLUP_START, end: dt.datetime = O.ROLLUP_END):
    f = Facts(spark, sf_dir, wh, start, end)
    return O.oee_30d_raw(f.production, f.landing.machines, start, end)


def oee_30d_from_view(spark, sf_dir, wh=None):
    return O.oee_30d_from_view(Facts(spark, sf_dir, wh).daily)


def oee_band(spark, sf_dir, wh=None):
    return O.oee_band(Facts(spark, sf_dir, wh).daily)


def energy_intensity_trend(spark, sf_dir, wh=None):
    return O.energy_intensity_trend(Facts(spark, sf_dir, wh).production)


def oee_losses(spark, sf_dir, wh=None):
    return O.oee_losses(Facts(spark, sf_dir, wh).daily)


def oee_rollup(spark, sf_dir, wh=None):
    return O.oee_rollup(Facts(spark, sf_dir, wh).daily)


def shift_line_summary(spark, sf_dir, wh=None):
    f = Facts(spark, sf_dir, wh)
    return O.shift_line_summary(f.production, f.landing.machines)


def kpi_summary(spark, sf_dir, factory_id: str | None = None, wh=None):
    f = Facts(spark, sf_dir, wh)
    return O.kpi_summary(f.daily, f.landing.machines, f.landing.incidents, factory_id)


def machine_oee(spark, sf_dir, factory_id: str | None = None, wh=None):
    f = Facts(spark, sf_dir, wh)
    return O.machine_oee(f.daily, f.landing.machines, f.landing.incidents, factory_id)


def dashboard_slice(spark, sf_dir, wh=None, **filters):
    return O.dashboard_slice(Facts(spark, sf_dir, wh).production, **filters)


def shift_handover(spark, sf_dir, wh=None, **period):
    f = Facts(spark, sf_dir, wh)
    return L.shift_handover(f.production, f.downtime, f.landing.machines, f.landing.incidents, **period)


def line_bottlenecks(spark, sf_dir, wh=None):
    f = Facts(spark, sf_dir, wh)
    return L.line_bottlenecks(f.production, f.landing.machines)


# ---- reliability and downtime -------------------------------------------------------

def reliability_mtbf(spark, sf_dir, wh=None):
    f = Facts(spark, sf_dir, wh)
    return RL.reliability_mtbf(f.failures, f.landing.machines)


def machine_reliability(spark, sf_dir, wh=None):
    f = Facts(spark, sf_dir, wh)
    return RL.machine_reliability(f.failures, f.landing.machines)


def mtbf_mttr_classic(spark, sf_dir, wh=None):
    return RL.mtbf_mttr_classic(Facts(spark, sf_dir, wh).daily)


def previous_failure_max_end(spark, sf_dir, wh=None):
    return RL.previous_failure_max_end(Facts(spark, sf_dir, wh).failures)


def previous_failure_lag(spark, sf_dir, wh=None):
    return RL.previous_failure_lag(Facts(spark, sf_dir, wh).failures)


def mtbf_trend(spark, sf_dir, wh=None):
    return RL.mtbf_trend(Facts(spark, sf_dir, wh).failures)


def downtime_pareto(spark, sf_dir, wh=None):
    f = Facts(spark, sf_dir, wh)
    return D.downtime_pareto(f.downtime, f.landing.downtime_reasons)


def downtime_pareto_top15(spark, sf_dir, wh=None):
    f = Facts(spark, sf_dir, wh)
    return D.downtime_pareto_top(f.downtime, f.landing.downtime_reasons, 15)


def micro_stoppage_surge(spark, sf_dir, wh=None):
    return D.micro_stoppage_surge(Facts(spark, sf_dir, wh).downtime)


def downtime_episodes(spark, sf_dir, wh=None):
    return D.downtime_episodes(Facts(spark, sf_dir, wh).downtime)


def stoppage_cascades(spark, sf_dir, wh=None):
    f = Facts(spark, sf_dir, wh)
    return D.stoppage_cascades(f.failures, f.landing.machines)


def machine_failure_groups(spark, sf_dir, wh=None):
    f = Facts(spark, sf_dir, wh)
    return D.machine_failure_groups(f.failures, f.landing.machines)


# ---- telemetry -------------------------------------------------------------------------

def fleet_status(spark, sf_dir, factory_id: str | None = None, line_id: str | None = None, wh=None):
    f = Facts(spark, sf_dir, wh)
    return T.fleet_status(f.landing.machines, f.telemetry, f.landing.incidents, factory_id, line_id)


def machine_telemetry(spark, sf_dir, machine_id: str = T.DEFAULT_MACHINE, limit: int = 60, wh=None):
    return T.machine_telemetry(Facts(spark, sf_dir, wh).telemetry, machine_id, limit)


def telemetry_anomaly_scan(spark, sf_dir, wh=None, machine_id: str = T.DEFAULT_MACHINE,
                           start: dt.datetime = T.SCAN_START, end: dt.datetime = T.SCAN_END):
    last = end - dt.timedelta(microseconds=1)  # the end itself is not part of the range
    return T.telemetry_anomaly_scan(Facts(spark, sf_dir, wh, start, last).telemetry, machine_id, start, end)


def telemetry_anomaly_flag_scan(spark, sf_dir, wh=None, machine_id: str = T.DEFAULT_MACHINE,
                                start: dt.datetime = T.SCAN_START, end: dt.datetime = T.SCAN_END):
    last = end - dt.timedelta(microseconds=1)  # the end itself is not part of the range
    return T.telemetry_anomaly_flag_scan(Facts(spark, sf_dir, wh, start, last).telemetry, machine_id, start, end)


def threshold_flags(spark, sf_dir, wh=None):
    return T.threshold_flags(Facts(spark, sf_dir, wh).telemetry)


def anomaly_heatmap(spark, sf_dir, wh=None):
    return T.anomaly_heatmap(Facts(spark, sf_dir, wh).telemetry)


def ewma_vibration(spark, sf_dir, wh=None):
    return T.ewma_vibration(Facts(spark, sf_dir, wh).telemetry)


def telemetry_zscore_outliers(spark, sf_dir, wh=None):
    return T.telemetry_zscore_outliers(Facts(spark, sf_dir, wh).telemetry)


# ---- rules and alerts ------------------------------------------------------------------

def alerts_vibration(spark, sf_dir, wh=None):
    f = Facts(spark, sf_dir, wh)
    return R.alerts_vibration(f.telemetry, f.landing.alert_rules)


def alerts_downtime(spark, sf_dir, wh=None):
    f = Facts(spark, sf_dir, wh)
    return R.alerts_downtime(f.downtime, f.landing.alert_rules)


def incidents_from_alerts(spark, sf_dir, wh=None):
    f = Facts(spark, sf_dir, wh)
    return R.incidents_from_alerts(B.fixed_rule_alerts(f.telemetry, f.downtime, f.landing.alert_rules))


def open_incidents_from_alerts(spark, sf_dir):
    f = Facts(spark, sf_dir)
    wh = Warehouse(spark, run_dir(spark, "rule-run"))
    return B.open_incidents_from_alerts(wh, B.fixed_rule_alerts(f.telemetry, f.downtime, f.landing.alert_rules))


def oee_restatements(spark, sf_dir, closing: dt.timedelta = dt.timedelta(hours=6)):
    """How far the figures of each machine-day moved after they were first reported."""
    l = Landing(spark, sf_dir)
    production = C.curate_production(V.production_checked(l.raw_production, l.machines, l.products), ["landed_at"])
    downtime = C.curate_downtime(V.downtime_checked(l.raw_downtime, l.machines), ["landed_at"])
    return O.oee_restatements(production, downtime, l.machines, l.downtime_reasons, closing)


def _stored(f: Facts) -> Facts:
    """The same facts with their ``landed_at``, curated once and stored: rule evaluation reads them several times."""
    l, root = f.landing, run_dir(f.spark, "curated")
    curated = {"production": C.curate_production(V.production_checked(l.raw_production, l.machines, l.products), ["landed_at"]),
               "telemetry": C.curate_telemetry(V.telemetry_checked(l.raw_telemetry, l.machines), ["landed_at"]),
               "downtime": C.curate_downtime(V.downtime_checked(l.raw_downtime, l.machines), ["landed_at"])}
    for name, rows in curated.items():
        rows.write.parquet(f"{root}/{name}")
        setattr(f, name, f.spark.read.schema(rows.schema).parquet(f"{root}/{name}"))
    return f


def _alerts_of(f: Facts, metrics=R.ALL_METRICS, landed_before: dt.datetime | None = None):
    """All alerts of the facts, or of those stored that had landed before a time.

    Of a key the first landing counts, so a later one never changes which row that was.
    """
    facts = [f.production, f.telemetry, f.downtime]
    if landed_before is not None:
        facts = [rows.where(F.col("landed_at") < F.lit(landed_before)) for rows in facts]
    l = f.landing
    return B.evaluated_alerts(*(rows.drop("landed_at") for rows in facts), l.machines, l.downtime_reasons, l.alert_rules, metrics)


def _evaluated(spark, sf_dir, metrics=R.ALL_METRICS, landed_before: dt.datetime | None = None):
    f = Facts(spark, sf_dir)
    l = f.landing
    if landed_before is not None:
        on_time = F.col("landed_at") < F.lit(landed_before)
        l._frames |= {raw: getattr(l, raw).where(on_time) for raw in ("raw_production", "raw_telemetry", "raw_downtime")}
    return _alerts_of(_stored(f) if set(R.ALL_METRICS) <= set(metrics) else f, metrics)


def evaluate_rules(spark, sf_dir):
    """Evaluate all rules and store the alerts; those stored before are not stored again."""
    return B.store_alerts(Warehouse(spark, run_dir(spark, "alerts")), _evaluated(spark, sf_dir))


REVISION_CUTOFF = dt.datetime(2026, 9, 10, 12, tzinfo=dt.timezone.utc)


def revise_alerts(spark, sf_dir, cutoff: dt.datetime = REVISION_CUTOFF):
    """Store the alerts of what landed before ``cutoff``, then bring them in line with what landed since; returns the changes."""
    wh = Warehouse(spark, run_dir(spark, "alert-revision"))
    facts = _stored(Facts(spark, sf_dir))
    A.revise_alerts(wh, _alerts_of(facts, landed_before=cutoff))
    return A.revise_alerts(wh, _alerts_of(facts)).drop("status")


def alert_episodes(spark, sf_dir, quiet: dt.timedelta = dt.timedelta(hours=8)):
    """Open one incident for each spell of alerts of a rule on a machine; returns the spells."""
    wh = Warehouse(spark, run_dir(spark, "alert-episodes"))
    return A.open_episodes(wh, _evaluated(spark, sf_dir), Landing(spark, sf_dir).alert_rules, quiet)


def pressure_and_quality_alerts(spark, sf_dir):
    return _evaluated(spark, sf_dir, ["PRESSURE_BAR", "QUALITY_RATE"])


def alert_listing(spark, sf_dir, severity: str | None = None, limit: int = 50):
    return R.alert_listing(_evaluated(spark, sf_dir), severity, limit)


def batch_rejection_rates(spark, sf_dir, wh=None):
    return R.batch_rejection_rates(Facts(spark, sf_dir, wh).production)


def sensor_rule_backtest(spark, sf_dir, wh=None, horizon: dt.timedelta = dt.timedelta(hours=24)):
    f = Facts(spark, sf_dir, wh)
    l = f.landing
    return BT.sensor_rule_backtest(f.telemetry, f.downtime, l.machines, l.downtime_reasons, l.alert_rules, horizon)


def tune_sensor_thresholds(spark, sf_dir, wh=None, horizon: dt.timedelta = dt.timedelta(hours=24)):
    f = Facts(spark, sf_dir, wh)
    return BT.tune_sensor_thresholds(f.telemetry, f.downtime, f.landing.machines, f.landing.downtime_reasons, horizon)


def default_rules(spark, sf_dir):
    return R.default_rules(Landing(spark, sf_dir).alert_rules)


# ---- quality ----------------------------------------------------------------------------

def defect_pareto(spark, sf_dir, wh=None):
    f = Facts(spark, sf_dir, wh)
    return Q.defect_pareto(f.quality, f.landing.defect_reasons)


def scrap_rework_fpy(spark, sf_dir, wh=None):
    return Q.scrap_rework_fpy(Facts(spark, sf_dir, wh).quality)


def suspect_parts(spark, sf_dir, wh=None):
    f = Facts(spark, sf_dir, wh)
    return TR.suspect_parts(f.production, f.quality, f.landing.defect_reasons)


def scrap_by_condition(spark, sf_dir, wh=None, max_age: dt.timedelta = dt.timedelta(hours=1)):
    f = Facts(spark, sf_dir, wh)
    return SC.scrap_by_condition(f.production, f.telemetry, f.landing.machines, f.landing.products, max_age)


def downtime_log_audit(spark, sf_dir, wh=None, first: dt.date = LC.FIRST_DAY, last: dt.date = LC.LAST_DAY, idle_minutes: float = 5):
    f = Facts(spark, sf_dir, wh)
    return LC.downtime_log_audit(f.production, f.downtime, f.landing.machines, first, last, idle_minutes)


# ---- incidents -------------------------------------------------------------------------

def apply_incident_actions(spark, sf_dir):
    l = Landing(spark, sf_dir)
    state = I.apply_incident_actions(l.incidents, l.incident_actions, l.staff)
    wh = Warehouse(spark, run_dir(spark, "incident-state"))
    wh.publish("incidents", state)
    return wh.current("incidents")


def incident_listing(spark, sf_dir, **params):
    return I.incident_listing(Landing(spark, sf_dir).incidents, **params)


def incident_stats(spark, sf_dir):
    return I.incident_stats(Landing(spark, sf_dir).incidents)


def incident_enriched(spark, sf_dir):
    l = Landing(spark, sf_dir)
    return I.incident_enriched(l.incidents, l.staff)


SEARCH_TERM = "vibration"


def incident_search(spark, sf_dir, term: str = SEARCH_TERM):
    return I.incident_search(Landing(spark, sf_dir).incidents, term)


def incident_response_times(spark, sf_dir):
    l = Landing(spark, sf_dir)
    return I.incident_response_times(l.incidents, l.incident_actions)


def incident_aging(spark, sf_dir):
    return I.incident_aging(Landing(spark, sf_dir).incidents)


def incident_context(spark, sf_dir, wh=None):
    f = Facts(spark, sf_dir, wh)
    return TR.incident_context(f.landing.incidents, f.telemetry, f.downtime, f.production)
