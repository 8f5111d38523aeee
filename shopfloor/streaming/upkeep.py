"""Maintenance of a warehouse that loads and streams fill in many small writes."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.plans.ingest import STREAMS
from shopfloor.plans.warehouse import Warehouse
from shopfloor.streaming.ingest import compact_partials, partial_sums, stream_hourly_line


def compact_warehouse(wh: Warehouse) -> DataFrame:
    """Merge the small files of all facts and of the streamed sums, month by month.

    Returns, per table and month, the rows and the files a reader has to open
    before and after. Tables without rows have no line. A run that finds
    nothing new rewrites nothing.
    """
    tables = {spec.source: wh.fact(spec.name) for spec in STREAMS.values()} | {"hourly_line": partial_sums(wh, "hourly")}
    before = {name: table.files() for name, table in tables.items()}
    with ThreadPoolExecutor() as pool:
        # the order of a load's own files: scans of one machine and period skip most of a month
        merges = [pool.submit(wh.fact(spec.name).compact, ["machine_id", spec.month_of]) for spec in STREAMS.values()]
        merges.append(pool.submit(compact_partials, wh))
    for merge in merges:
        merge.result()

    report = []
    for name, files in before.items():
        if files is None:
            continue
        then = files.groupBy("event_month").agg(F.sum("files").alias("files_before"))
        now = tables[name].files().groupBy("event_month").agg(F.sum("files").alias("files_after"), F.sum("rows").alias("row_count"))
        if name == "hourly_line":
            hours = stream_hourly_line(wh.spark, wh).groupBy(F.date_format("production_hour", "yyyy-MM").alias("event_month"))
            now = now.drop("row_count").join(hours.agg(F.count("*").alias("row_count")), "event_month")
        report.append(then.join(now, "event_month").select(F.lit(name).alias("table_name"), "event_month", "row_count", "files_before", "files_after"))
    if not report:
        return wh.spark.createDataFrame([], "table_name string, event_month string, row_count long, files_before long, files_after long")
    return reduce(DataFrame.unionByName, report)
