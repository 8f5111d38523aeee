"""The warehouse folder: curated facts, logs, dimensions and published tables.

Layout under one root (a shared folder on the cluster):

    facts/<name>/load=N/event_month=yyyy-MM/...   curated facts, append-only, merged by maintenance runs
    logs/quarantine, logs/etl_audit        append-only logs
    dims/<name>                            append-only dimensions
    tables/<name>/v-<id>/...               table versions
    tables/<name>/_versions/               one small JSON record per published version

Appends are insert-if-absent on the natural key, so a re-run after a crash
converges on the same facts. Publishing writes a complete new version first
and then appends its version record; readers resolve the newest record, so
they see either the previous complete version or the new one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.plans.layers import LayeredTable
from shopfloor.session import path_exists, read_written


#: New keys that may be sent to every task, at about 100 bytes each.
FEW_KEYS = 1_000_000


def same_key(names: Sequence[str], prefix: str) -> list:
    """Join condition on equal keys, where null parts equal each other."""
    return [F.col(k).eqNullSafe(F.col(f"{prefix}{k}")) for k in names]


def not_stored(rows: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows whose key is not among the stored ones; null key parts equal each other.

    The new keys go to the stored ones, which are only scanned for them. The
    history is shuffled by key only if a load brings more than ``FEW_KEYS`` rows.
    Even then the rows themselves stay where they are, unless as many are known.
    """
    mine = rows.select(*[F.col(k).alias(f"_new_{k}") for k in key])
    few = mine.count() <= FEW_KEYS
    known = (stored.select(*key).join(F.broadcast(mine) if few else mine, same_key(key, "_new_"), "left_semi")
                   .select(*[F.col(k).alias(f"_stored_{k}") for k in key]))
    if not few:
        known = known.checkpoint()
        if known.count() <= FEW_KEYS:
            known = F.broadcast(known)
    return rows.join(known, same_key(key, "_stored_"), "left_anti")


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ---- paths -------------------------------------------------------------
    def fact_path(self, name: str) -> str:
        return f"{self.root}/facts/{name}"

    def log_path(self, name: str) -> str:
        return f"{self.root}/logs/{name}"

    def dim_path(self, name: str) -> str:
        return f"{self.root}/dims/{name}"

    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def fact(self, name: str) -> LayeredTable:
        return LayeredTable(self.spark, self.fact_path(name), "load")

    # ---- reading -----------------------------------------------------------
    def _read(self, path: str) -> DataFrame | None:
        return read_written(self.spark, path)

    def read_fact(self, name: str, columns: Sequence[str]) -> DataFrame | None:
        df = self.fact(name).read()
        return None if df is None else df.select(*columns)

    def read_log(self, name: str) -> DataFrame | None:
        return self._read(self.log_path(name))

    def read_dim(self, name: str) -> DataFrame | None:
        return self._read(self.dim_path(name))

    # ---- writing -----------------------------------------------------------
    def new_rows(self, name: str, rows: DataFrame, key: Sequence[str], month_of: str) -> DataFrame:
        """Rows whose key is not yet in the fact, with the month of ``month_of`` as event_month."""
        existing = self.read_fact(name, [*key, "event_month"])
        dated = rows.withColumn("event_month", F.date_format(F.col(month_of), "yyyy-MM"))
        if existing is not None and month_of in key:
            # The key holds the event time, so a stored duplicate lies in the
            # same month partition: read only the months this batch touches
            # (a calendar-bounded list), not the whole history.
            months = [r[0] for r in dated.select("event_month").distinct().collect()]
            existing = existing.where(F.col("event_month").isin(months))
        return dated if existing is None else not_stored(dated, existing, key)

    def append_new(self, name: str, rows: DataFrame, key: Sequence[str], month_of: str, note_days: bool = False) -> int:
        """Append rows whose key is not yet in the fact, partitioned by month of ``month_of``.

        Returns the number of rows written. The new rows are persisted for
        the count and the write, so the key check runs once; a first load
        needs none, and rows persisted by the caller are not held twice. With
        ``note_days`` the machine-days of new rows are noted in the log
        ``touched_days``, before the rows are written: a load that stops in
        between leaves days to look at again and never a change unseen.
        """
        held = rows.is_cached and self.fact(name).read() is None
        new = self.new_rows(name, rows, key, month_of)
        if not held:
            new.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            count = new.count()
            if note_days and count:
                self.append_log("touched_days", new.select("machine_id", "date_key").distinct()
                                .withColumn("noted_at", F.lit(dt.datetime.now(dt.timezone.utc))))
            # Rows are clustered by machine and event time inside each file, so
            # Parquet row-group statistics let one-machine, one-period scans skip
            # most of a month.
            (new.sortWithinPartitions("event_month", "machine_id", month_of)
                .write.mode("append").partitionBy("event_month").parquet(self.fact(name).open_folder()))
        finally:
            if not held:
                new.unpersist()
        return count

    def append_log(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.log_path(name))

    def append_dim(self, name: str, rows: DataFrame, key: str) -> DataFrame:
        """Insert seed rows whose key is absent; returns (key_value, action) per seed key."""
        existing = self.read_dim(name)
        seed_keys = rows.select(F.col(key).cast("string").alias("key_value")).distinct()
        if existing is None:
            new = rows
            report = seed_keys.withColumn("action", F.lit("inserted"))
        else:
            stored = existing.select(F.col(key).cast("string").alias("key_value")).distinct() \
                .withColumn("_stored", F.lit(True))
            new = rows.join(existing.select(key), key, "left_anti")
            report = (seed_keys.join(stored, "key_value", "left")
                      .select("key_value", F.when(F.col("_stored"), F.lit("kept"))
                              .otherwise(F.lit("inserted")).alias("action")))
        # The report must describe the state before this append, so it is
        # materialised first.
        report = report.checkpoint(eager=True)
        new.write.mode("append").parquet(self.dim_path(name))
        return report

    def publish(self, name: str, df: DataFrame) -> int:
        """Write a new complete version of a table, then make it the current one."""
        return self._publish(name, {"": df})

    def publish_together(self, name: str, tables: dict[str, DataFrame]) -> int:
        """Like ``publish`` for several tables: readers see all of one run, never a mix of two."""
        return self._publish(name, tables)

    def _publish(self, name: str, tables: dict[str, DataFrame]) -> int:
        version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        path, rows = f"{self.table_path(name)}/v-{version}", 0
        for part, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{path}/{part}".rstrip("/"))
            rows += self.spark.read.parquet(f"{path}/{part}".rstrip("/")).count()
        record = self.spark.createDataFrame([(version, path, rows)], "version string, path string, rows long")
        record.coalesce(1).write.mode("append").json(f"{self.table_path(name)}/_versions")
        return rows

    def current(self, name: str, part: str = "") -> DataFrame | None:
        """The newest published version of a table, or of one of those published together."""
        if not path_exists(self.spark, f"{self.table_path(name)}/_versions"):
            return None
        versions = self.spark.read.schema("version string, path string, rows long") \
            .json(f"{self.table_path(name)}/_versions")
        latest = versions.orderBy(F.col("version").desc()).select("path").limit(1).collect()
        if not latest:
            return None
        return self.spark.read.parquet(f"{latest[0]['path']}/{part}".rstrip("/"))
