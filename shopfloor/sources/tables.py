"""Reading the landing tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.session import apply_job_conf
from shopfloor.sources.schemas import FIXED_SIZE_TABLES, TABLE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema.

    The folder is listed on each call, so files that landed since are read.

    Reference lists of fixed size come back wrapped in a broadcast hint, so
    every join against them stays map-side; tables that grow with the data
    (machines, incidents, the raw streams) are left to the planner and AQE,
    which broadcast them only when their measured size is under the limit.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if name in FIXED_SIZE_TABLES:
        df = F.broadcast(df)
    return df


class Landing:
    """The landing tables of one folder, read on first use.

    Every job starts from one, so the job settings (UTC above all) are applied here.
    """

    def __init__(self, spark: SparkSession, folder: str):
        apply_job_conf(spark)
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]
