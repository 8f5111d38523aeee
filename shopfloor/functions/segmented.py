"""Ordered window functions that stay parallel when one key is hot.

A plain ``Window.partitionBy(machine)`` sends every row of a machine to one
task; when one machine holds a large share of the rows that task becomes the
whole job. These helpers partition by (key, time bucket) instead and patch the
first rows of each bucket with a carry-in value computed on a per-bucket
summary, which has one row per key and bucket and is small. The result equals
the unsplit window exactly. The bucket column must be non-decreasing in the
order columns; ``time_buckets`` derives one from the ordering timestamp,
choosing per key the whole history, a day, an hour or a minute so that no
bucket exceeds a row budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_BUCKET_ROWS = 2_000_000


def time_buckets(df: DataFrame, keys: Sequence[str], ts: str, out: str,
                 max_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add ``out``: a bucket start derived from ``ts``, with the bucket length chosen per key.

    A key with at most ``max_rows`` rows in total keeps its whole history in
    one bucket; otherwise it is bucketed by day if its busiest day holds at
    most ``max_rows`` rows, by hour if its busiest hour would, else by minute.
    The choice comes from per-(key, day) counts, a map-side-combined
    aggregate with one row per key and day.
    """
    day = F.date_trunc("day", F.col(ts))
    per_day = df.groupBy(*keys, day.alias("_tb_day")).agg(F.count(F.lit(1)).alias("_tb_n"))
    sized = (per_day.groupBy(*keys)
             .agg(F.sum("_tb_n").alias("_tb_total"), F.max("_tb_n").alias("_tb_max"))
             .select(*keys,
                     F.when(F.col("_tb_total") <= max_rows, F.lit("all"))
                      .when(F.col("_tb_max") <= max_rows, F.lit("day"))
                      .when(F.col("_tb_max") <= max_rows * 24, F.lit("hour"))
                      .otherwise(F.lit("minute")).alias("_tb_unit")))
    bucket = (F.when(F.col("_tb_unit") == "all", F.lit(0).cast("timestamp"))
              .when(F.col("_tb_unit") == "day", day)
              .when(F.col("_tb_unit") == "hour", F.date_trunc("hour", F.col(ts)))
              .otherwise(F.date_trunc("minute", F.col(ts))))
    return df.join(sized, list(keys), "left").withColumn(out, bucket).drop("_tb_unit").repartition(*keys, out)


def _order(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc() for c in order]


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str,
                   value: str, out: str) -> DataFrame:
    """``lag(value)`` over ``keys`` ordered by ``order``: NULL on the first row of a key."""
    w = Window.partitionBy(*keys, bucket).orderBy(*_order(order))
    local = (df.withColumn("_seg_rn", F.row_number().over(w))
               .withColumn("_seg_lag", F.lag(value).over(w)))
    last = (df.groupBy(*keys, bucket)
              .agg(F.max_by(F.col(value), F.struct(*order)).alias("_seg_last")))
    carry = (last.withColumn("_seg_carry",
                             F.lag("_seg_last").over(Window.partitionBy(*keys).orderBy(bucket)))
                 .drop("_seg_last"))
    return (local.join(carry, [*keys, bucket], "left")
                 .withColumn(out, F.when(F.col("_seg_rn") == 1, F.col("_seg_carry"))
                                   .otherwise(F.col("_seg_lag")))
                 .drop("_seg_rn", "_seg_lag", "_seg_carry"))


def running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str,
                value: str, out: str, include_current: bool) -> DataFrame:
    """Max of ``value`` over earlier rows of the key (and the row itself if asked)."""
    end = 0 if include_current else -1
    w = (Window.partitionBy(*keys, bucket).orderBy(*_order(order))
               .rowsBetween(Window.unboundedPreceding, end))
    local = df.withColumn("_seg_local", F.max(value).over(w))
    summary = df.groupBy(*keys, bucket).agg(F.max(value).alias("_seg_bmax"))
    wb = (Window.partitionBy(*keys).orderBy(bucket)
                .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.withColumn("_seg_carry", F.max("_seg_bmax").over(wb)).drop("_seg_bmax")
    return (local.join(carry, [*keys, bucket], "left")
                 .withColumn(out, F.greatest(F.col("_seg_local"), F.col("_seg_carry")))
                 .drop("_seg_local", "_seg_carry"))


def with_neighbour_buckets(df: DataFrame, ts: str, bucket_seconds: int, reach_seconds: int,
                           bucket: str = "_bucket", context: str = "_is_context") -> DataFrame:
    """Copy each row into the following bucket when it lies within ``reach`` of it.

    Lets a look-back range window of length ``reach`` (≤ bucket length) run
    per (key, bucket): each bucket also sees the tail of the bucket before it,
    marked with ``context`` = true so the caller drops those rows afterwards.
    Every row is copied at most once.
    """
    secs = F.unix_seconds(F.col(ts))
    own = F.floor(secs / bucket_seconds)
    nxt = F.floor((secs + reach_seconds) / bucket_seconds)
    return (df.withColumn("_nb_pairs", F.array(
                F.struct(own.alias("b"), F.lit(False).alias("c")),
                F.struct(nxt.alias("b"), F.lit(True).alias("c"))))
              .withColumn("_nb", F.explode(F.col("_nb_pairs")))
              .where(~F.col("_nb.c") | (F.col("_nb.b") != own))
              .withColumn(bucket, F.col("_nb.b"))
              .withColumn(context, F.col("_nb.c"))
              .drop("_nb_pairs", "_nb"))
