"""Batch load of the four raw streams into the warehouse.

Per stream: validate once, send rejects to the quarantine log with the raw
record as JSON, deduplicate the valid rows to the first landing per natural
key, append the rows whose key is new (partitioned by event month), and
append an audit row. The counts come from the landed files, the quarantine
and the persisted curated and new rows; nothing is collected but the counts.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators import curation as C
from shopfloor.operators import validation as V
from shopfloor.plans.warehouse import Warehouse
from shopfloor.sources import Landing
from shopfloor.sources.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class Stream:
    name: str            # fact table name
    source: str          # source_stream in the quarantine
    pipeline: str        # pipeline_name in the audit log
    raw: str             # landing table
    key: tuple
    month_of: str
    record_id: str
    source_row: str | None
    in_views: bool = False  # whether the daily and hourly tables are computed from it


STREAMS = {
    "production": Stream("production", "production", "production_stream", "raw_production",
                         tuple(C.PRODUCTION_KEY), "event_timestamp", "production_id", "ingest_seq", True),
    "telemetry": Stream("sensor_telemetry", "sensor", "sensor_telemetry_stream", "raw_telemetry",
                        tuple(C.TELEMETRY_KEY), "recorded_at", "telemetry_id", None),
    "downtime": Stream("downtime", "downtime", "downtime_stream", "raw_downtime",
                       tuple(C.DOWNTIME_KEY), "start_time", "downtime_id", None, True),
    "quality": Stream("quality", "quality", "quality_stream", "raw_quality",
                      tuple(C.QUALITY_KEY), "inspection_timestamp", "quality_id", None),
}

FACT_COLUMNS = {
    "production": C.PRODUCTION_COLUMNS,
    "telemetry": C.TELEMETRY_COLUMNS,
    "downtime": C.DOWNTIME_COLUMNS,
    "quality": C.QUALITY_COLUMNS,
}


def checked_stream(stream: str, raw: DataFrame, machines: DataFrame, products: DataFrame) -> DataFrame:
    if stream == "production":
        return V.production_checked(raw, machines, products)
    if stream == "telemetry":
        return V.telemetry_checked(raw, machines)
    if stream == "downtime":
        return V.downtime_checked(raw, machines)
    return V.quality_checked(raw)


def curate_checked(stream: str, checked: DataFrame) -> DataFrame:
    return {"production": C.curate_production, "telemetry": C.curate_telemetry,
            "downtime": C.curate_downtime, "quality": C.curate_quality}[stream](checked)


def quarantine_rows(checked: DataFrame, raw_columns: list[str], spec: Stream, batch_id: str,
                    rejected_at: dt.datetime) -> DataFrame:
    """Rejected rows as quarantine records; the raw record is kept as JSON with nulls."""
    raw_json = F.to_json(F.struct(*[F.col(c) for c in raw_columns]), {"ignoreNullFields": "false"})
    return (checked.where(F.col("rejection_reason").isNotNull())
            .select(F.lit(batch_id).alias("batch_identifier"), F.lit(spec.source).alias("source_stream"),
                    F.col(spec.record_id).alias("record_id"), raw_json.alias("raw_record"),
                    "rejection_reason", F.lit(rejected_at).alias("rejected_at")))


def ingest_stream(wh: Warehouse, landing: Landing, stream: str, batch_id: str) -> dict:
    """Load one raw stream; returns its audit row as a dict (also appended to the audit log)."""
    spec = STREAMS[stream]
    start = dt.datetime.now(dt.timezone.utc)
    raw = getattr(landing, spec.raw)
    status, error = "COMPLETED", None
    extracted = rejected = kept = loaded = 0
    try:
        checked = checked_stream(stream, raw, landing.machines, landing.products)
        extracted = raw.count()
        wh.append_log("quarantine", quarantine_rows(checked, raw.columns, spec, batch_id, start))
        quarantine = wh.read_log("quarantine")
        if quarantine is not None:  # counted from what was written, so the rules run once less
            rejected = quarantine.where((F.col("rejected_at") == F.lit(start)) & (F.col("source_stream") == spec.source)
                                        & (F.col("batch_identifier") == batch_id)).count()
        curated = curate_checked(stream, checked).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            kept = curated.count()
            loaded = wh.append_new(spec.name, curated, spec.key, spec.month_of, spec.in_views)
        finally:
            curated.unpersist()
    except Exception as exc:  # the audit row records the failure, then it propagates
        status, error = "FAILED", str(exc)
        raise
    finally:
        audit = append_audit(wh, spec.pipeline, batch_id, start, (extracted, rejected, kept, loaded), status, error)
    return audit


def append_audit(wh: Warehouse, pipeline: str, batch_id: str, start: dt.datetime, counts: tuple[int, int, int, int],
                 status: str = "COMPLETED", error: str | None = None) -> dict:
    """Append the audit row of a run that ends now; ``counts`` are rows extracted, rejected, kept of equal keys, and loaded."""
    end, (extracted, rejected, kept, loaded) = dt.datetime.now(dt.timezone.utc), counts
    audit = {
        "pipeline_name": pipeline, "batch_identifier": batch_id,
        "rows_extracted": extracted, "rows_rejected": rejected,
        "rows_deduplicated": max(0, extracted - rejected - kept), "rows_loaded": loaded,
        "status": status, "error_message": error, "start_time": start, "end_time": end,
        "execution_time_seconds": Decimal(f"{(end - start).total_seconds():.3f}"),
    }
    wh.append_log("etl_audit", wh.spark.createDataFrame([audit], AUDIT_SCHEMA))
    return audit


AUDIT_SCHEMA = ("pipeline_name string, batch_identifier string, rows_extracted bigint, "
                "rows_rejected bigint, rows_deduplicated bigint, rows_loaded bigint, status string, "
                "error_message string, start_time timestamp, end_time timestamp, "
                "execution_time_seconds decimal(10,3)")


def read_fact(wh: Warehouse, stream: str, start: dt.datetime | None = None, end: dt.datetime | None = None,
              months: list[str] | None = None) -> DataFrame | None:
    """A stored fact; with a time range or a list of months (yyyy-MM), only those month partitions are listed and read.

    Spark does not derive partition filters from a predicate on the event
    time, so the month bounds are stated on the partition column here; the
    caller still filters the exact range.
    """
    spec = STREAMS[stream]
    df = wh.read_fact(spec.name, [*FACT_COLUMNS[stream], "event_month"])
    if df is None:
        return None
    if start is not None:
        df = df.where(F.col("event_month") >= start.astimezone(dt.timezone.utc).strftime("%Y-%m"))
    if end is not None:
        df = df.where(F.col("event_month") <= end.astimezone(dt.timezone.utc).strftime("%Y-%m"))
    if months is not None:
        df = df.where(F.col("event_month").isin(months))
    return df.select(*FACT_COLUMNS[stream])


def fact_or_empty(wh: Warehouse, stream: str, months: list[str] | None = None) -> DataFrame:
    """Like ``read_fact``; a fact that no load has written yet has no rows."""
    fact = read_fact(wh, stream, months=months)
    if fact is not None:
        return fact
    raw, machines, products = (wh.spark.createDataFrame([], TABLE_SCHEMAS[table]) for table in (STREAMS[stream].raw, "machines", "products"))
    return curate_checked(stream, checked_stream(stream, raw, machines, products)).select(*FACT_COLUMNS[stream])
