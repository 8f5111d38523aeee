"""Streaming loads stop and resume from their checkpoint and end equal to the batch load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopfloor.operators import curation as C
from shopfloor.operators import incidents as I
from shopfloor.plans.ingest import FACT_COLUMNS
from shopfloor.plans.warehouse import Warehouse
from shopfloor.session import run_dir
from shopfloor.sources import Landing, read_table
from shopfloor.streaming import incident_state as S
from shopfloor.streaming import ingest as SI


def _land(spark, small_dir, table, target, parts, which):
    """Write the rows of ``table`` in landed_at slices ``which`` (of ``parts``) as separate files."""
    raw = read_table(spark, small_dir, table)
    lo, hi = raw.agg(F.min(F.unix_micros("landed_at")), F.max(F.unix_micros("landed_at"))).first()
    width = (hi - lo) // parts + 1
    sliced = raw.withColumn("_s", F.floor((F.unix_micros("landed_at") - lo) / width))
    for i in which:
        sliced.where(F.col("_s") == i).drop("_s").coalesce(1).write.mode("append").parquet(target)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_production_stream_resumes(spark, small_dir):
    root = run_dir(spark, "test-stream")
    wh, landing = Warehouse(spark, f"{root}/wh"), Landing(spark, small_dir)
    source, ckpt = f"{root}/landing", f"{root}/ckpt"
    _land(spark, small_dir, "raw_production", source, 4, [0, 1])
    SI.start_stream_ingest(spark, wh, "production", source, ckpt, landing.machines, landing.products).awaitTermination()
    _land(spark, small_dir, "raw_production", source, 4, [2, 3])
    SI.start_stream_ingest(spark, wh, "production", source, ckpt, landing.machines, landing.products).awaitTermination()
    curated = C.curated_production(landing.raw_production, landing.machines, landing.products)
    assert _same(SI.stream_fact(spark, wh, "production"), curated.select(*FACT_COLUMNS["production"]))
    from shopfloor.operators.oee import hourly_line_performance
    assert _same(SI.stream_hourly_line(spark, wh), hourly_line_performance(curated))


def test_an_epoch_that_runs_again_stores_nothing_twice(spark, small_dir, monkeypatch):
    root = run_dir(spark, "test-again")
    wh, landing = Warehouse(spark, f"{root}/wh"), Landing(spark, small_dir)
    source, ckpt = f"{root}/landing", f"{root}/ckpt"
    _land(spark, small_dir, "raw_production", source, 3, [0, 1, 2])
    whole = SI.hourly_partials

    def fail(rows):  # as if the job were stopped after the parts were stored
        raise RuntimeError("stopped")

    def start():
        SI.start_stream_ingest(spark, wh, "production", source, ckpt, landing.machines, landing.products).awaitTermination()

    monkeypatch.setattr(SI, "hourly_partials", fail)
    with pytest.raises(Exception, match="stopped"):
        start()
    monkeypatch.setattr(SI, "hourly_partials", whole)
    start()
    curated = C.curated_production(landing.raw_production, landing.machines, landing.products)
    assert _same(SI.stream_fact(spark, wh, "production"), curated.select(*FACT_COLUMNS["production"]))
    assert SI.stream_hourly_line(spark, wh).agg(F.sum("total_parts")).first()[0] == curated.count()
    loaded = spark.read.parquet(f"{wh.root}/stream_audit/production").agg(F.sum("rows_loaded")).first()[0]
    assert loaded == curated.count()


def test_incident_state_stream(spark, small_dir):
    root = run_dir(spark, "test-incident-stream")
    wh, landing = Warehouse(spark, f"{root}/wh"), Landing(spark, small_dir)
    source, ckpt = f"{root}/landing", f"{root}/ckpt"
    _land(spark, small_dir, "incident_actions", source, 3, [0, 1, 2])
    S.start_incident_state(spark, wh, source, ckpt, landing.incidents, landing.staff).awaitTermination()
    expected = I.apply_incident_actions(landing.incidents, landing.incident_actions, landing.staff)
    assert _same(S.current_incidents(spark, wh, landing.incidents), expected)


def test_incident_state_with_late_and_repeated_actions_and_a_stopped_batch(spark, small_dir, monkeypatch):
    root = run_dir(spark, "test-incident-late")
    wh, landing = Warehouse(spark, f"{root}/wh"), Landing(spark, small_dir)
    source, ckpt = f"{root}/landing", f"{root}/ckpt"

    def start():
        S.start_incident_state(spark, wh, source, ckpt, landing.incidents, landing.staff, None).awaitTermination()

    _land(spark, small_dir, "incident_actions", source, 3, [2])  # the newest actions come first
    start()
    _land(spark, small_dir, "incident_actions", source, 3, [0, 2])
    whole = I.apply_folded

    def fail(*_):  # as if the job were stopped before the batch was stored
        raise RuntimeError("stopped")

    monkeypatch.setattr(I, "apply_folded", fail)
    with pytest.raises(Exception, match="stopped"):
        start()
    monkeypatch.setattr(I, "apply_folded", whole)
    start()
    _land(spark, small_dir, "incident_actions", source, 3, [1])
    start()
    expected = I.apply_incident_actions(landing.incidents, landing.incident_actions, landing.staff)
    assert _same(S.current_incidents(spark, wh, landing.incidents), expected)
    touched = spark.read.parquet(f"{wh.root}/incident_versions").groupBy("epoch").count().count()
    assert touched == 3
