"""A loaded warehouse stays right, and cheap to keep so, as records are mended and land late."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import frame, machines, nv, products, reasons, ts
from shopfloor.operators import oee as O
from shopfloor.plans import batch as B
from shopfloor.plans import queries as Q
from shopfloor.plans import warehouse as W
from shopfloor.plans.ingest import STREAMS, ingest_stream, read_fact
from shopfloor.plans.replay import replay_quarantine, respelled
from shopfloor.plans.warehouse import Warehouse, not_stored
from shopfloor.session import run_dir
from shopfloor.sources import Landing


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


class Landed:
    """Landing tables made up for a test."""

    def __init__(self, spark, **tables):
        self.machines, self.products, self.downtime_reasons = machines(spark, ("M-1", "M-2", "m-2")), products(spark), reasons(spark)
        self.raw_production, self.raw_telemetry, self.raw_downtime = (frame(spark, t, tables.get(t, [])) for t in
                                                                      ("raw_production", "raw_telemetry", "raw_downtime"))


def part(serial, seq, **other):
    return {"production_id": f"p{seq}", "event_timestamp": "2026-08-03 10:00:00", "machine_id": "M-1", "product_id": "P1", "shift_id": "SHIFT-M",
            "part_serial_number": serial, "ideal_cycle_time_sec": 30.0, "actual_cycle_time_sec": 31.0, "is_good_part": True, "is_rework": False,
            "is_scrap": False, "ingest_seq": seq, "landed_at": ts("2026-08-03 11:00"), **other}


def test_misspelt_records_join_their_facts_once(spark):
    reading = {"recorded_at": ts("2026-08-04 09:00"), "vibration_rms": 1.0, "temperature_c": 40.0, "is_anomaly": False, "landed_at": ts("2026-08-04 10:00")}
    stop = {"start_time": ts("2026-09-01 09:00"), "end_time": ts("2026-09-01 09:30"), "duration_minutes": 30.0, "reason_id": "R-FAIL",
            "shift_id": "SHIFT-M", "landed_at": ts("2026-09-01 10:00")}
    landing = Landed(spark, raw_production=[
        part("S1", 1), part("S1", 2, machine_id=" m-1"), part("S2", 3, machine_id="m-1\t"), part("S2", 4, machine_id="m-1"),
        part("S3", 5, machine_id=" M-2"), part("S4", 6, machine_id=None), part("S5", 7, machine_id="M-9"), part("S6", 8, product_id="p1\n", shift_id="shift-m"),
        part("S7", 9, machine_id="m-1", actual_cycle_time_sec=0.0), part("S8", 10, shift_id="SHIFT_X"), part("S9", 11, machine_id="m-2")],
        raw_telemetry=[{"telemetry_id": "t1", "machine_id": "M-1 ", **reading}, {"telemetry_id": "t2", "machine_id": "m-1", **reading},
                       {"telemetry_id": "t3", "machine_id": None, **reading}],
        raw_downtime=[{"downtime_id": "d1", "machine_id": "\r\nM-1", **stop}])
    wh = Warehouse(spark, run_dir(spark, "test-replay"))
    for stream in ("production", "telemetry", "downtime"):
        ingest_stream(wh, landing, stream, "b1")
    B.update_views(wh, landing.machines, landing.downtime_reasons)
    quarantined = wh.read_log("quarantine").count()

    found = replay_quarantine(wh, landing.machines, landing.products, "b2").collect()
    at = {"production": nv("2026-08-03 10:00"), "sensor": nv("2026-08-04 09:00"), "downtime": nv("2026-09-01 09:00")}
    assert sorted(map(tuple, found), key=str) == sorted([
        ("production", "p3", "M-1", at["production"], "S2", "UNKNOWN_MACHINE_ID: 'm-1\t' not in dimension"),
        ("production", "p8", "M-1", at["production"], "S6", "UNKNOWN_PRODUCT_ID: 'p1\n' not in dimension"),
        ("sensor", "t1", "M-1", at["sensor"], None, "UNKNOWN_MACHINE_ID: 'M-1 '"),
        ("downtime", "d1", "M-1", at["downtime"], None, "UNKNOWN_MACHINE_ID: '\r\nM-1'")], key=str)
    assert {r.part_serial_number for r in read_fact(wh, "production").collect()} == {"S1", "S2", "S6", "S9"}
    assert wh.read_log("quarantine").count() == quarantined
    audit = {r.pipeline_name: (r.rows_extracted, r.rows_rejected, r.rows_deduplicated, r.rows_loaded)
             for r in wh.read_log("etl_audit").where("batch_identifier = 'b2'").collect()}
    assert audit["production_stream_replay"] == (9, 5, 1, 2) and len(audit) == 3

    B.update_views(wh, landing.machines, landing.downtime_reasons)
    day = {(r.machine_id, r.date_key): r for r in wh.current("daily_machine_oee").collect()}
    assert day["M-1", 20260803].total_units_produced == 3 and day["M-1", 20260901].total_downtime_minutes == 30
    assert replay_quarantine(wh, landing.machines, landing.products, "b3").count() == 0
    assert read_fact(wh, "production").count() == 4


def test_ids_are_respelled_only_without_doubt(spark):
    ids = spark.createDataFrame([("Ab",), ("aB",), ("c d",)], "machine_id string")
    sent = ["Ab", "ab", " C D\n", "cd", "", None, "aB"]
    rows = spark.createDataFrame([(k, s) for k, s in enumerate(sent)], "n int, machine_id string")
    assert [r.machine_id for r in respelled(rows, "machine_id", ids).orderBy("n").collect()] == ["Ab", "ab", "c d", "cd", "", None, "aB"]


def test_views_after_late_rows_equal_a_full_rebuild(spark, small_dir):
    wh = Warehouse(spark, run_dir(spark, "test-views"))
    landing = Landing(spark, small_dir)
    late = F.col("landed_at") >= F.lit(dt.datetime(2026, 9, 14, tzinfo=dt.timezone.utc))
    first, second = Landing(spark, small_dir), Landing(spark, small_dir)
    for stream in ("production", "downtime"):
        raw = getattr(landing, STREAMS[stream].raw)
        first._frames[STREAMS[stream].raw], second._frames[STREAMS[stream].raw] = raw.where(~late), raw.where(late)
        ingest_stream(wh, first, stream, "b1")
    m, r = landing.machines, landing.downtime_reasons
    B.update_views(wh, m, r, as_of=dt.date(2026, 9, 10))
    for stream in ("production", "downtime"):
        ingest_stream(wh, second, stream, "b2")
    B.update_views(wh, m, r)
    assert same(wh.current("daily_machine_oee"), O.daily_machine_oee(read_fact(wh, "production"), read_fact(wh, "downtime"), m, r))
    assert same(wh.current("hourly_line_performance"), O.hourly_line_performance(read_fact(wh, "production")))
    versions = spark.read.json(f"{wh.table_path('daily_machine_oee')}/_versions").count()
    B.update_views(wh, m, r)  # nothing new: nothing is written
    assert spark.read.json(f"{wh.table_path('daily_machine_oee')}/_versions").count() == versions == 2


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_second_load_scans_stored_serials_without_a_shuffle(spark, tmp_path):
    spark.range(1000).selectExpr("CAST(id AS string) AS part_serial_number").write.parquet(f"{tmp_path}/stored")
    stored = spark.read.parquet(f"{tmp_path}/stored")
    rows = spark.createDataFrame([("5",), ("x",), (None,)], "part_serial_number string")
    new = not_stored(rows, stored, ["part_serial_number"])
    assert {r[0] for r in new.collect()} == {"x", None}
    scan = plan_of(not_stored(rows, stored, ["part_serial_number"])).split("\n")
    at = next(k for k, line in enumerate(scan) if "FileScan" in line)
    above = scan[max(k for k in range(at) if "BroadcastHashJoin" in scan[k] and "LeftSemi" in scan[k]):at]
    assert not any("Exchange hashpartitioning" in line for line in above)


def test_rows_of_a_large_load_stay_in_place_if_few_are_stored(spark, tmp_path, monkeypatch):
    spark.range(1000).selectExpr("CAST(id AS string) AS part_serial_number").write.parquet(f"{tmp_path}/stored")
    rows = spark.createDataFrame([("5",), ("x",), ("y",), (None,)], "part_serial_number string")
    monkeypatch.setattr(W, "FEW_KEYS", 3)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = not_stored(rows, spark.read.parquet(f"{tmp_path}/stored"), ["part_serial_number"])
        assert {r[0] for r in new.collect()} == {"x", "y", None}
        assert "Exchange hashpartitioning" not in plan_of(new)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_first_load_holds_its_rows_once(spark, monkeypatch):
    wh, held = Warehouse(spark, run_dir(spark, "test-held")), []
    append = Warehouse.append_log

    def count_held(self, name, rows):
        if name == "touched_days":
            held.append(spark.sparkContext._jsc.getPersistentRDDs().size())
        append(self, name, rows)

    monkeypatch.setattr(Warehouse, "append_log", count_held)
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert ingest_stream(wh, Landed(spark, raw_production=[part("S1", 1), part("S2", 2)]), "production", "b1")["rows_loaded"] == 2
    assert held == [before + 1]


@pytest.mark.parametrize("report", ["telemetry_anomaly_scan", "telemetry_anomaly_flag_scan", "oee_30d_raw"])
def test_reports_on_a_month_read_that_month(spark, small_dir, report):
    wh = Warehouse(spark, run_dir(spark, "test-months"))
    for stream in ("production", "telemetry"):
        ingest_stream(wh, Landing(spark, small_dir), stream, "b1")
    stored = getattr(Q, report)(spark, small_dir, wh=wh)
    filters = [line for line in plan_of(stored).split("\n") if "event_month" in line and "PartitionFilters" in line]
    assert filters and all("2026-08" in line.split("PartitionFilters")[1] for line in filters)
    assert same(stored, getattr(Q, report)(spark, small_dir))
