"""Merging the files of a table: no row changes, whatever stops or follows."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from helpers import frame, machines, products, ts
from shopfloor.plans.layers import LayeredTable
from shopfloor.plans.warehouse import Warehouse
from shopfloor.streaming.ingest import HOURLY_KEY, partial_sums, process_epoch, stream_hourly_line
from shopfloor.streaming.upkeep import compact_warehouse


def _append(wh, first, last, month="08"):
    rows = wh.spark.createDataFrame([(f"M{n % 3}", ts(f"2026-{month}-01 00:{n:02}")) for n in range(first, last)], "machine_id string, seen timestamp")
    return wh.append_new("readings", rows.repartition(3), ["machine_id", "seen"], "seen")


def _rows(wh):
    return sorted(map(tuple, wh.read_fact("readings", ["machine_id", "seen", "event_month"]).collect()))


def _files(wh):
    return {r["event_month"]: r["n"] for r in wh.fact("readings").files().groupBy("event_month").agg(F.sum("files").alias("n")).collect()}


def test_merge_keeps_every_row_and_is_done_once(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    assert wh.fact("readings").compact(["seen"]) == 0
    for k in range(5):
        assert _append(wh, 5 * k, 5 * k + 6) == (6 if k == 0 else 5)
    _append(wh, 0, 4, month="09")
    before, reader = _rows(wh), wh.read_fact("readings", ["seen"])
    assert _files(wh)["2026-08"] >= 5
    wh.fact("readings").compact(["machine_id", "seen"])
    assert _rows(wh) == before and _files(wh) == {"2026-08": 1, "2026-09": 1}
    assert reader.count() == len(before)
    assert wh.fact("readings").compact(["machine_id", "seen"]) == 0


def test_loads_go_on_after_a_merge_and_other_months_are_left_alone(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    for month in ("07", "08"):
        _append(wh, 0, 9, month)
        _append(wh, 9, 20, month)
    wh.fact("readings").compact(["seen"])
    assert _append(wh, 10, 50) == 30  # ten of them are stored already
    assert len(_rows(wh)) == 70
    assert wh.fact("readings").compact(["seen"]) <= 1
    assert len(_rows(wh)) == 70 and _files(wh)["2026-07"] == 1


def test_a_merge_that_stops_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path))
    for k in range(3):
        _append(wh, 10 * k, 10 * k + 10)
    before = _rows(wh)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(LayeredTable, "_record", stop)
        with pytest.raises(RuntimeError):
            wh.fact("readings").compact(["seen"])
    assert _rows(wh) == before
    assert _append(wh, 0, 31) == 1
    wh.fact("readings").compact(["seen"])
    assert len(_rows(wh)) == 31 and _files(wh) == {"2026-08": 1}


def test_large_months_get_several_files_and_small_merges_leave_them(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    for k in range(4):
        _append(wh, 15 * k, 15 * k + 15)
    size = wh.fact("readings").files().agg(F.sum("bytes")).first()[0]
    wh.fact("readings").compact(["seen"], file_bytes=size // 2 + 1)
    assert _files(wh) == {"2026-08": 2} and len(_rows(wh)) == 60


def test_months_are_merged_at_the_same_time(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path))
    for month in ("07", "08"):
        _append(wh, 0, 9, month)
        _append(wh, 9, 20, month)
    both, write = threading.Barrier(2), DataFrameWriter.parquet

    def write_beside_another(writer, path, *args, **options):
        both.wait(timeout=60)  # fails if a month waits for the one before it
        write(writer, path, *args, **options)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_beside_another)
        assert wh.fact("readings").compact(["seen"]) == 2
    assert len(_rows(wh)) == 40 and _files(wh) == {"2026-07": 1, "2026-08": 1}


def _parts(spark, hours, k):
    return frame(spark, "raw_production", [
        {"production_id": f"{k}-{h}", "ingest_seq": 100 * k + h, "part_serial_number": f"S{k}-{h}", "event_timestamp": f"2026-08-01 {h:02}:{k:02}:00",
         "machine_id": "M1", "line_id": "L1", "factory_id": "F1", "product_id": "P1", "shift_id": "SHIFT-M", "batch_id": "B", "is_good_part": True,
         "is_scrap": False, "is_rework": False, "ideal_cycle_time_sec": 30.0, "actual_cycle_time_sec": 30.0 + k, "energy_kwh": 1.0,
         "landed_at": ts("2026-08-02 00:00")} for h in hours])


def test_streamed_sums_are_merged_and_batches_follow_or_run_again(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    for epoch in range(3):
        process_epoch(wh, "production", _parts(spark, range(6), epoch), epoch, machines(spark), products(spark), None)
    before = sorted(map(tuple, stream_hourly_line(spark, wh).collect()))
    assert [r[4] for r in before] == [3] * 6
    report = [tuple(r) for r in compact_warehouse(wh).collect()]
    assert [(r[0], r[1], r[2], r[4]) for r in report] == [("hourly_line", "2026-08", 6, 1)] and report[0][3] >= 3
    assert sorted(map(tuple, stream_hourly_line(spark, wh).collect())) == before
    assert partial_sums(wh, "hourly").read().groupBy(*HOURLY_KEY).count().where("count > 1").count() == 0
    process_epoch(wh, "production", _parts(spark, range(6), 2), 2, machines(spark), products(spark), None)
    assert sorted(map(tuple, stream_hourly_line(spark, wh).collect())) == before
    process_epoch(wh, "production", _parts(spark, range(2), 3), 3, machines(spark), products(spark), None)
    assert sorted(r["total_parts"] for r in stream_hourly_line(spark, wh).collect()) == [3, 3, 3, 3, 4, 4]
