"""Loads are re-runnable, converge after an interrupted run, and publish whole tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopfloor.operators import curation as C
from shopfloor.operators import oee as O
from shopfloor.plans import batch as B
from shopfloor.plans import queries as Q
from shopfloor.plans.ingest import FACT_COLUMNS, STREAMS, ingest_stream, read_fact
from shopfloor.plans.warehouse import Warehouse
from shopfloor.session import run_dir
from shopfloor.sources import Landing


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rerun_adds_nothing(spark, small_dir):
    wh = Warehouse(spark, run_dir(spark, "test-rerun"))
    landing = Landing(spark, small_dir)
    first = ingest_stream(wh, landing, "production", "b1")
    second = ingest_stream(wh, landing, "production", "b2")
    curated = C.curated_production(landing.raw_production, landing.machines, landing.products)
    assert first["rows_loaded"] == curated.count() and second["rows_loaded"] == 0
    assert first["rows_extracted"] == first["rows_rejected"] + first["rows_deduplicated"] + first["rows_loaded"]
    assert _same(read_fact(wh, "production"), curated.select(*FACT_COLUMNS["production"]))
    audit = wh.read_log("etl_audit")
    assert audit.count() == 2 and audit.where(F.col("status") == "COMPLETED").count() == 2
    assert wh.read_log("quarantine").count() == 2 * first["rows_rejected"]


def test_interrupted_load_converges(spark, small_dir):
    wh = Warehouse(spark, run_dir(spark, "test-resume"))
    landing = Landing(spark, small_dir)
    curated = C.curated_telemetry(landing.raw_telemetry, landing.machines)
    partial = curated.where(F.col("vibration_rms") < 2)  # as if a run had stopped midway
    wh.append_new(STREAMS["telemetry"].name, partial, STREAMS["telemetry"].key, "recorded_at")
    ingest_stream(wh, landing, "telemetry", "b-resume")
    assert _same(read_fact(wh, "telemetry"), curated.select(*FACT_COLUMNS["telemetry"]))


def test_publish_switches_whole_versions(spark):
    wh = Warehouse(spark, run_dir(spark, "test-publish"))
    assert wh.current("t") is None
    wh.publish("t", spark.range(3))
    wh.publish("t", spark.range(5))
    assert wh.current("t").count() == 5


def test_upsert_equals_full_rebuild(spark, small_dir):
    wh = Warehouse(spark, run_dir(spark, "test-upsert"))
    landing = Landing(spark, small_dir)
    cutoff = dt.datetime(2026, 9, 5, tzinfo=dt.timezone.utc)
    changes = B.upsert_daily_oee(wh, landing, cutoff)
    stored = spark.read.parquet(wh.table_path("daily_machine_oee_stored"))
    full = O.daily_machine_oee(C.curated_production(landing.raw_production, landing.machines, landing.products),
                               C.curated_downtime(landing.raw_downtime, landing.machines), landing.machines,
                               landing.downtime_reasons)
    assert _same(stored.select(*O.DAILY_COLUMNS), full.select(*O.DAILY_COLUMNS))
    assert changes.count() > 0 and changes.where(F.col("action") != "update").count() == 0


def test_seeding_is_idempotent(spark, small_dir):
    wh = Warehouse(spark, run_dir(spark, "test-dims"))
    landing = Landing(spark, small_dir)
    first = B.seed_reference_dims(wh, landing)
    assert first.where(F.col("action") != "inserted").count() == 0
    again = B.seed_reference_dims(wh, landing)
    assert again.where(F.col("action") != "kept").count() == 0
    assert wh.read_dim("machine").count() == landing.machines.count()


def test_reports_from_a_warehouse_equal_those_from_raw(spark, small_dir):
    wh = Warehouse(spark, run_dir(spark, "test-reports"))
    landing = Landing(spark, small_dir)
    for stream in STREAMS:
        ingest_stream(wh, landing, stream, "b1")
    B.refresh_views(wh, read_fact(wh, "production"), read_fact(wh, "downtime"), landing.machines, landing.downtime_reasons)
    numbers = Q.publish_kpi_reports(spark, small_dir, wh)
    assert numbers.groupBy("report", "row_key", "measure").count().where("count > 1").count() == 0
    for name in ("kpi_summary", "machine_oee", "oee_trends", "fleet_status", "machine_reliability", "downtime_pareto_top15"):
        raw = getattr(Q, name)(spark, small_dir)
        assert _same(wh.current("kpi_reports", name), raw), name
        assert numbers.where(F.col("report") == name).select("row_key").distinct().count() == raw.count()
    for name in ("shift_oee", "telemetry_anomaly_scan", "defect_pareto"):
        stored = getattr(Q, name)(spark, small_dir, wh=wh)
        assert _same(stored, getattr(Q, name)(spark, small_dir)), name
        assert "_landing_rank" not in stored._jdf.queryExecution().toString()
    assert _same(Q.publish_kpi_reports(spark, small_dir, wh), numbers)
