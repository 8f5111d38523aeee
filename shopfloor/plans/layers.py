"""Tables filled by many small writes, and the merging of their files.

A table is a folder of numbered layers, each split by month:

    <table>/<level>=N/event_month=yyyy-MM/...
    <table>/_layouts/                        one small JSON record per merge

Batch loads append to the open layer, and each batch of a stream writes a layer
of its own. ``compact`` merges what came in since the last merge, month by
month, into a layer with a negative number. It then adds one record that names
the folders the table now consists of and closes the layers merged. Until that
record is there, readers use the folders of the record before: they see every
row once, also if a merge stops midway. Nothing is deleted, so a query that
started earlier still finds its files; closed layers that no record names any
more may be removed by the store's own clean-up.

A table has one writer at a time, a load or a merge, and any number of readers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.session import child_folders, path_exists, read_written

#: Size of a merged file: large enough to read in few requests, small enough for one task.
FILE_BYTES = 256 * 1024 * 1024

LAYOUT = "through long, folders array<string>"

#: Merges that run at the same time: each has few tasks, one for every file it writes.
AT_ONCE = 8


class LayeredTable:
    def __init__(self, spark: SparkSession, path: str, level: str):
        self.spark, self.path, self.level = spark, path, level

    def _layout(self) -> tuple[int, list[str]]:
        """The last closed layer, and the folders that hold all rows up to it."""
        if path_exists(self.spark, f"{self.path}/_layouts"):
            newest = self.spark.read.schema(LAYOUT).json(f"{self.path}/_layouts").orderBy(F.desc("through")).first()
            if newest:
                return newest["through"], newest["folders"]
        return -1, []

    def _layers(self) -> list[int]:
        prefix = f"{self.level}="
        return sorted(int(name.removeprefix(prefix)) for name in child_folders(self.spark, self.path) if name.startswith(prefix))

    def open_folder(self) -> str:
        """Where a load appends its rows."""
        return f"{self.path}/{self.level}={self._layout()[0] + 1}"

    def read(self) -> DataFrame | None:
        """The rows of the table with their layer and event_month, or None if nothing was written yet."""
        through, folders = self._layout()
        return self._read(folders, [n for n in self._layers() if n > through])

    def _read(self, folders: Sequence[str], layers: Sequence[int]) -> DataFrame | None:
        paths = [f"{self.path}/{f}" for f in [*folders, *(f"{self.level}={n}" for n in layers)]]
        return read_written(self.spark, *paths, base=self.path) if paths else None

    def files(self) -> DataFrame | None:
        """Data files, bytes and rows per month and layer, as a reader of the table finds them now."""
        rows = self.read()
        return None if rows is None else self._files(rows)

    def _files(self, rows: DataFrame) -> DataFrame:
        return (rows.groupBy("event_month", self.level, F.col("_metadata.file_path").alias("file"))
                .agg(F.max("_metadata.file_size").alias("bytes"), F.count("*").alias("rows"))
                .groupBy("event_month", self.level)
                .agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")))

    def compact(self, order: Sequence[str], combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                file_bytes: int = FILE_BYTES) -> int:
        """Merge the files of every month with new rows; returns the number of months rewritten.

        ``order`` sorts the rows within and across the files of a month.
        ``combine`` may replace the rows of a month by fewer that mean the same.
        A month takes in its earlier merges only if they are no larger than what
        is merged with them. A row is thus rewritten a few times at most, however
        often its month grows, and a month without new rows never.
        """
        through, folders = self._layout()
        layers = self._layers()
        # The newest layer of a stream may belong to a batch that stopped and will run again.
        fresh = [n for n in layers if n > through and path_exists(self.spark, f"{self.path}/{self.level}={n}/_SUCCESS")]
        stored = self._read(folders, fresh)
        if not fresh or stored is None:
            return 0
        is_new = F.col(self.level) > through
        months: dict[str, list] = {}
        for part in (self._files(stored).groupBy("event_month", F.when(~is_new, F.col(self.level)).alias("merged"))
                     .agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes"), F.collect_set(self.level).alias("layers"))
                     .orderBy(F.col("merged").isNotNull(), "bytes").collect()):
            months.setdefault(part["event_month"], []).append(part)

        target, kept, merged = min(0, *layers) - 1, [], {}
        for month, parts in sorted(months.items()):
            files = size = 0
            taken: list[int] = []
            if parts[0]["merged"] is None:
                for part in parts:
                    if taken and part["bytes"] > size:
                        break
                    files, size, taken = files + part["files"], size + part["bytes"], taken + part["layers"]
            wanted = ceil(size / file_bytes)
            if files > wanted:
                earlier = [n for n in taken if n <= through]
                rows = stored.where((F.col("event_month") == month) & (is_new | F.col(self.level).isin(earlier)))
                merged[f"{self.path}/{self.level}={target}/event_month={month}"] = (
                    combine(rows.drop("event_month", self.level)).repartitionByRange(wanted, *order).sortWithinPartitions(*order))
                kept.append(f"{self.level}={target}/event_month={month}")
            else:
                taken = []
            kept += [f"{self.level}={n}/event_month={month}" for part in parts for n in part["layers"] if n not in taken]
        with ThreadPoolExecutor(AT_ONCE) as pool:
            list(pool.map(lambda path: merged[path].write.parquet(path), merged))
        self._record(max(fresh), kept)
        return len(merged)

    def _record(self, through: int, folders: list[str]) -> None:
        self.spark.createDataFrame([(through, folders)], LAYOUT).coalesce(1).write.mode("append").json(f"{self.path}/_layouts")
