"""Second try for quarantined records.

Many rejects only misspell an id: the wrong case, or blanks around it. Such ids
are matched once more with the registry, and records that then pass validation
join their facts. The quarantine itself is a log and stays as it is.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.timeparts import SHIFT_IDS
from shopfloor.operators.curation import first_landing
from shopfloor.plans.ingest import STREAMS, append_audit, checked_stream, curate_checked
from shopfloor.plans.warehouse import Warehouse, same_key
from shopfloor.sources.schemas import TABLE_SCHEMAS

#: Streams whose rejects are tried again, with the column that settles which of two records landing together came first.
REPLAYED = {"production": "ingest_seq", "telemetry": "telemetry_id", "downtime": "downtime_id"}


def _plain(name: str) -> Column:
    """An id without its case and the blanks around it."""
    return F.lower(F.expr(rf"trim(BOTH ' \t\r\n' FROM `{name}`)"))


def respelled(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``rows`` with the ids in ``column`` spelt as in ``ids`` (one column of the same name), where that is beyond doubt.

    An id that is known as it stands stays. Otherwise case and outer blanks
    are ignored, and if exactly one known id fits, its spelling is taken.
    Null, unknown and ambiguous ids stay as they are.
    """
    known = ids.groupBy(_plain(column).alias("_plain")).agg(F.collect_set(column).alias("_known"))
    # a null id has no match, and the busiest misspelling none to share with others
    found = rows.withColumn("_sent", _plain(column)).join(known, F.col("_sent") == F.col("_plain"), "left")
    only = F.when((F.size("_known") == 1) & ~F.array_contains("_known", F.col(column)), F.col("_known")[0])
    return found.withColumn(column, F.coalesce(only, F.col(column))).drop("_sent", "_plain", "_known")


def replay_stream(wh: Warehouse, stream: str, machines: DataFrame, products: DataFrame, batch_id: str) -> DataFrame:
    """Try the quarantined records of one stream again; returns those that joined the fact."""
    spec, start = STREAMS[stream], dt.datetime.now(dt.timezone.utc)
    spark, raw = wh.spark, TABLE_SCHEMAS[spec.raw]
    log = wh.read_log("quarantine")
    if log is None:
        log = spark.createDataFrame([], "source_stream string, raw_record string, rejection_reason string")
    sent = (log.where(F.col("source_stream") == spec.source)
               .select(F.from_json("raw_record", raw).alias("record"), F.col("rejection_reason").alias("first_reason"))
               .select("record.*", "first_reason"))
    shifts = spark.createDataFrame([(s,) for s in SHIFT_IDS], "shift_id string")
    for column, ids in (("machine_id", machines), ("product_id", products), ("shift_id", shifts)):
        if column in raw.fieldNames():
            sent = respelled(sent, column, ids.select(column))
    checked = checked_stream(stream, sent, machines, products).checkpoint()
    valid = first_landing(checked.where(F.col("rejection_reason").isNull()), spec.key, REPLAYED[stream]).checkpoint()
    new = wh.new_rows(spec.name, curate_checked(stream, valid), spec.key, spec.month_of).drop("event_month").checkpoint()
    loaded = wh.append_new(spec.name, new, spec.key, spec.month_of, spec.in_views)
    rejected = checked.where(F.col("rejection_reason").isNotNull()).count()
    append_audit(wh, f"{spec.pipeline}_replay", batch_id, start, (checked.count(), rejected, valid.count(), loaded))
    reasons = valid.select("first_reason", *[F.col(k).alias(f"_of_{k}") for k in spec.key])
    serial = F.col("part_serial_number") if "part_serial_number" in new.columns else F.lit(None).cast("string")
    return (new.join(reasons, same_key(spec.key, "_of_"))
               .select(F.lit(spec.source).alias("source_stream"), F.col(spec.record_id).alias("record_id"), "machine_id",
                       F.col(spec.month_of).alias("event_time"), serial.alias("part_serial_number"),
                       F.col("first_reason").alias("rejection_reason")))


def replay_quarantine(wh: Warehouse, machines: DataFrame, products: DataFrame, batch_id: str) -> DataFrame:
    """Load the quarantined records that pass once misspelt ids are mended; returns one row for each new fact row.

    Records whose natural key a fact already holds are left out, so a second
    run loads nothing. Each stream gets an audit row. The touched machine-days
    are noted, and ``update_views`` then brings the daily table up to date.
    """
    return reduce(DataFrame.unionByName, [replay_stream(wh, stream, machines, products, batch_id) for stream in REPLAYED])
