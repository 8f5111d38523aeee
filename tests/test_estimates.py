"""Queries without a SQL statement: sketches against exact values, the classifier on held-out
readings, and the load logs against the rejection and curation queries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shopfloor.plans import queries as Q


@pytest.fixture(scope="module")
def mid_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_quantiles_within_one_percent_rank(spark, mid_dir):
    approx = {r.machine_id: r for r in Q.approx_cycle_time_quantiles(spark, mid_dir).collect()}
    values = {}
    for r in Q.ingest_production(spark, mid_dir).select("machine_id", "actual_cycle_time_sec").collect():
        values.setdefault(r.machine_id, []).append(float(r.actual_cycle_time_sec))
    for machine, vals in values.items():
        vals.sort()
        n = len(vals)
        row = approx[machine]
        assert row.parts == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            below = sum(1 for v in vals if v < got)
            upto = sum(1 for v in vals if v <= got)
            # some rank r with value `got` lies within q*n +- 1 % of n
            assert below - 1 <= q * n + 0.01 * n and upto + 1 >= q * n - 0.01 * n, (machine, q)


def test_distinct_serials_within_five_percent(spark, mid_dir):
    from shopfloor.sources import read_table
    raw = read_table(spark, mid_dir, "raw_production")
    exact = {(r.machine_id, r.landed_date): (r.rows, r.n) for r in
             raw.groupBy("machine_id", F.to_date("landed_at").alias("landed_date"))
                .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("part_serial_number").alias("n")).collect()}
    got = Q.approx_distinct_serials(spark, mid_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, n = exact[(r.machine_id, r.landed_date)]
        assert r.rows == rows and abs(r.approx_serials - n) <= 0.05 * n


def test_quarantine_and_audit_agree_with_rejections(spark, small_dir):
    quarantine = Q.quarantine_records(spark, small_dir)
    counts = {r.source_stream: r["count"] for r in quarantine.groupBy("source_stream").count().collect()}
    expected = {"production": Q.production_rejections(spark, small_dir).count(),
                "sensor": Q.telemetry_rejections(spark, small_dir).count(),
                "downtime": Q.downtime_rejections(spark, small_dir).count(),
                "quality": Q.quality_rejections(spark, small_dir).count()}
    assert {k: v for k, v in expected.items() if v} == counts
    assert quarantine.where(F.col("raw_record").isNull()).count() == 0
    audit = {r.pipeline_name: r for r in Q.etl_audit_log(spark, small_dir).collect()}
    kept = {"production_stream": Q.ingest_production(spark, small_dir).count(),
            "sensor_telemetry_stream": Q.ingest_telemetry(spark, small_dir).count(),
            "downtime_stream": Q.ingest_downtime(spark, small_dir).count(),
            "quality_stream": Q.ingest_quality(spark, small_dir).count()}
    for name, row in audit.items():
        assert row.rows_loaded == kept[name] and row.status == "COMPLETED"
        assert row.rows_extracted == row.rows_rejected + row.rows_deduplicated + row.rows_loaded
