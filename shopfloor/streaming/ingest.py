"""Continuous ingestion of the raw streams with Structured Streaming.

Each landing folder is read as a file stream with the declared raw schema.
Every micro-batch (epoch) is processed by ``foreachBatch``:

1. validate; rejects go to ``stream_quarantine/epoch=N``;
2. deduplicate the batch to the first landing per natural key and drop keys
   that earlier epochs have stored, however long ago. Where the key holds the
   event time, an anti-join reads the stored keys of the event months in the
   batch. A part's serial says nothing of its time: a second stream takes in
   the batch and keeps the serials it has seen as state, so that a batch costs
   as much after years as on the first day;
3. materialise the new rows once, then write them to
   ``stream_facts/<fact>/epoch=N/event_month=.../`` and derive the epoch's
   increments (hourly partial sums, micro-stop window counts, sensor alerts)
   from the same rows into ``<table>/epoch=N``.

Every epoch output folder is written with overwrite, so if an epoch is run
again after a failure it replaces its own output: together with the
checkpointed source offsets this gives exactly-once results. Readers combine
the epoch folders (sums for partials, union for facts and alerts). The partial
sums of past epochs are merged by ``compact_partials``, so that readers need
not open a folder for every epoch there ever was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from shopfloor.functions.numeric import count_true, pct2, ratio, round_half_up
from shopfloor.operators import rules as R
from shopfloor.plans.ingest import FACT_COLUMNS, STREAMS, checked_stream, curate_checked, quarantine_rows
from shopfloor.plans.layers import LayeredTable
from shopfloor.plans.warehouse import Warehouse, not_stored
from shopfloor.session import path_exists, read_written
from shopfloor.sources.schemas import TABLE_SCHEMAS

HOURLY_KEY = ["production_hour", "factory_id", "line_id", "product_id"]
HOURLY_SUMS = ("production_hour timestamp, factory_id string, line_id string, product_id string, total_parts long, "
               "good_parts long, scrap_parts long, sum_actual decimal(38,2), sum_ideal decimal(38,2)")
SURGE_KEY = ["window_start", "window_end", "machine_id"]
SURGE_SUMS = "machine_id string, window_start timestamp, window_end timestamp, micro_stops long"
SURGE_WINDOW, SURGE_SLIDE, SURGE_THRESHOLD = "1 hour", "5 minutes", 4


def _epoch_path(base: str, epoch: int) -> str:
    return f"{base}/epoch={epoch}"


def _read_epochs(spark: SparkSession, base: str, before: int | None = None) -> DataFrame | None:
    df = read_written(spark, base)
    if df is not None and before is not None:
        df = df.where(F.col("epoch") < before)
    return df


def stored_keys(spark: SparkSession, wh: Warehouse, stream: str, before: int, months: list[str]) -> DataFrame | None:
    """Keys of the given event months that earlier epochs have stored."""
    spec = STREAMS[stream]
    df = _read_epochs(spark, f"{wh.root}/stream_facts/{spec.name}", before)
    return None if df is None else df.where(F.col("event_month").isin(months)).select(*spec.key)


def store_unseen(wh: Warehouse, stream: str, rows: DataFrame, epoch: int) -> tuple[DataFrame, DataFrame]:
    """Store the rows of an epoch whose key no earlier epoch had; returns all its rows as stored for this, and the new ones.

    The rows, one for each key, are handed to a stream of their own. Its state
    holds all keys seen. An epoch is handed over once: if it runs again, the
    second stream goes on where it stopped, and finds nothing new if it was
    through. Its own batches overwrite what they wrote before.
    """
    spark, spec = wh.spark, STREAMS[stream]
    handed, facts = f"{wh.root}/stream_handover/{spec.name}", f"{wh.root}/stream_facts/{spec.name}"
    if not path_exists(spark, f"{_epoch_path(handed, epoch)}/_SUCCESS"):
        rows.write.mode("overwrite").parquet(_epoch_path(handed, epoch))

    def store(new: DataFrame, _: int) -> None:
        (new.withColumn("event_month", F.date_format(spec.month_of, "yyyy-MM")).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("epoch", "event_month").parquet(facts))

    (spark.readStream.schema(StructType([*rows.schema.fields, StructField("epoch", IntegerType())])).parquet(handed).dropDuplicates(list(spec.key))
          .writeStream.foreachBatch(store).option("checkpointLocation", f"{wh.root}/stream_seen/{spec.name}")
          .trigger(availableNow=True).start().awaitTermination())
    rows, stored = spark.read.schema(rows.schema).parquet(_epoch_path(handed, epoch)), read_written(spark, _epoch_path(facts, epoch))
    return rows, rows.limit(0) if stored is None else stored.select(*rows.columns)


def hourly_partials(rows: DataFrame) -> DataFrame:
    """Additive hourly sums of new production rows (counts and cycle-time totals)."""
    return (rows.groupBy(F.date_trunc("hour", "event_timestamp").alias("production_hour"),
                         "factory_id", "line_id", "product_id")
            .agg(F.count(F.lit(1)).alias("total_parts"), count_true("is_good_part").alias("good_parts"),
                 count_true("is_scrap").alias("scrap_parts"),
                 F.sum("actual_cycle_time_sec").cast("decimal(38,2)").alias("sum_actual"),
                 F.sum("ideal_cycle_time_sec").cast("decimal(38,2)").alias("sum_ideal")))


def surge_partials(rows: DataFrame) -> DataFrame:
    """Micro-stop counts per machine and sliding one-hour window of new downtime rows."""
    return (rows.where(F.col("is_micro_stoppage"))
            .groupBy("machine_id", F.window("start_time", SURGE_WINDOW, SURGE_SLIDE).alias("w"))
            .agg(F.count(F.lit(1)).alias("micro_stops"))
            .select("machine_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "micro_stops"))


def partial_sums(wh: Warehouse, name: str) -> LayeredTable:
    return LayeredTable(wh.spark, f"{wh.root}/stream_{name}_partials", "epoch")


def write_partials(sums: DataFrame, key: list[str], path: str) -> None:
    """Write the sums of an epoch by month of the first key column, which is a time."""
    sums.withColumn("event_month", F.date_format(key[0], "yyyy-MM")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "static").partitionBy("event_month").parquet(path)


def read_partials(wh: Warehouse, name: str, schema: str) -> DataFrame:
    sums = partial_sums(wh, name).read()
    return wh.spark.createDataFrame([], schema) if sums is None else sums


def add_up(sums: DataFrame, key: list[str]) -> DataFrame:
    """One row per key with the totals of all other columns, in their own types."""
    return sums.groupBy(*key).agg(*(F.sum(f.name).cast(f.dataType).alias(f.name) for f in sums.schema if f.name not in key))


def compact_partials(wh: Warehouse) -> None:
    """Add up the partial sums of past epochs, month by month; what readers get stays the same."""
    for name, key in (("hourly", HOURLY_KEY), ("surge", SURGE_KEY)):
        partial_sums(wh, name).compact(key, lambda sums, key=key: add_up(sums, key))


def process_epoch(wh: Warehouse, stream: str, batch: DataFrame, epoch: int, machines: DataFrame,
                  products: DataFrame, rules: DataFrame | None) -> None:
    """Process one micro-batch of a raw stream (idempotent per epoch)."""
    spark = wh.spark
    spec = STREAMS[stream]
    now = dt.datetime.now(dt.timezone.utc)
    checked = checked_stream(stream, batch, machines, products).checkpoint()
    quarantine_rows(checked, batch.columns, spec, f"stream-{stream}-epoch-{epoch}", now) \
        .write.mode("overwrite").parquet(_epoch_path(f"{wh.root}/stream_quarantine/{spec.source}", epoch))
    curated = curate_checked(stream, checked)
    if spec.month_of in spec.key:
        months = [r[0] for r in curated.select(F.date_format(spec.month_of, "yyyy-MM")).distinct().collect()]
        existing = stored_keys(spark, wh, stream, epoch, months)
        new = (curated if existing is None else not_stored(curated, existing, spec.key)).checkpoint()
        (new.withColumn("event_month", F.date_format(spec.month_of, "yyyy-MM"))
            .write.mode("overwrite").partitionBy("event_month")
            .parquet(_epoch_path(f"{wh.root}/stream_facts/{spec.name}", epoch)))
    else:
        curated, new = store_unseen(wh, stream, curated, epoch)
    counts = checked.agg(F.count(F.lit(1)).alias("rows_extracted"),
                         F.count_if(F.col("rejection_reason").isNotNull()).alias("rows_rejected"))
    kept = curated.agg(F.count(F.lit(1)).alias("_kept"))
    loaded = new.agg(F.count(F.lit(1)).alias("rows_loaded"))
    (counts.crossJoin(kept).crossJoin(loaded)
        .select(F.lit(spec.pipeline).alias("pipeline_name"), F.lit(epoch).cast("bigint").alias("batch_epoch"),
                "rows_extracted", "rows_rejected",
                (F.col("rows_extracted") - F.col("rows_rejected") - F.col("_kept")).alias("rows_deduplicated"),
                "rows_loaded", F.lit(now).alias("processed_at"))
        .write.mode("overwrite").parquet(_epoch_path(f"{wh.root}/stream_audit/{spec.name}", epoch)))
    if stream == "production":
        write_partials(hourly_partials(new), HOURLY_KEY, _epoch_path(partial_sums(wh, "hourly").path, epoch))
    if stream == "downtime":
        write_partials(surge_partials(new), SURGE_KEY, _epoch_path(partial_sums(wh, "surge").path, epoch))
    if stream == "telemetry" and rules is not None:
        metrics = R.sensor_metrics(new)
        R.evaluate_rules(metrics, rules, machines) \
            .write.mode("overwrite").parquet(_epoch_path(f"{wh.root}/stream_alerts", epoch))


def start_stream_ingest(spark: SparkSession, wh: Warehouse, stream: str, source_dir: str,
                        checkpoint_dir: str, machines: DataFrame, products: DataFrame,
                        rules: DataFrame | None = None, max_files_per_trigger: int | None = 1,
                        available_now: bool = True) -> StreamingQuery:
    """Start the continuous load of one raw landing folder; without a file limit, a micro-batch takes all that is new."""
    spec = STREAMS[stream]
    source = spark.readStream.schema(TABLE_SCHEMAS[spec.raw])
    if max_files_per_trigger:
        source = source.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (source.parquet(source_dir).writeStream
              .foreachBatch(lambda df, epoch: process_epoch(wh, stream, df, epoch, machines, products, rules))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ---- readers of the streamed tables ---------------------------------------------------

def stream_fact(spark: SparkSession, wh: Warehouse, stream: str) -> DataFrame:
    df = _read_epochs(spark, f"{wh.root}/stream_facts/{STREAMS[stream].name}")
    return df.select(*FACT_COLUMNS[stream])


def stream_quarantine(spark: SparkSession, wh: Warehouse, source: str) -> DataFrame:
    return _read_epochs(spark, f"{wh.root}/stream_quarantine/{source}").drop("epoch")


def stream_hourly_line(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Hourly line performance from the summed epoch partials."""
    parts = read_partials(wh, "hourly", HOURLY_SUMS)
    agg = parts.groupBy(*HOURLY_KEY).agg(
        F.sum("total_parts").cast("bigint").alias("total_parts"),
        F.sum("good_parts").cast("bigint").alias("good_parts"),
        F.sum("scrap_parts").cast("bigint").alias("scrap_parts"),
        F.sum("sum_actual").alias("_actual"), F.sum("sum_ideal").alias("_ideal"))
    return agg.select(*HOURLY_KEY, "total_parts", "good_parts", "scrap_parts",
                      round_half_up(ratio("_actual", "total_parts"), 2).alias("avg_cycle_time_sec"),
                      round_half_up(ratio("_ideal", "total_parts"), 2).alias("target_cycle_time_sec"),
                      pct2("scrap_parts", "total_parts").alias("scrap_rate_pct"))


def stream_micro_stoppage_surge(spark: SparkSession, wh: Warehouse) -> DataFrame:
    parts = read_partials(wh, "surge", SURGE_SUMS)
    return (parts.groupBy("machine_id", "window_start", "window_end")
            .agg(F.sum("micro_stops").cast("bigint").alias("micro_stops"))
            .where(F.col("micro_stops") > SURGE_THRESHOLD))


def stream_alerts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return _read_epochs(spark, f"{wh.root}/stream_alerts").drop("epoch")
