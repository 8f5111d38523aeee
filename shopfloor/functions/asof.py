"""As-of join: the event nearest in time to a row, among those of the same key.

Rows and events are windowed together by key and hour, so a busy machine is
spread over as many tasks as it has hours. An hour without an earlier event
takes the last one of the hours before it, from a summary with one row per key
and hour. There is no range join, however far the event lies away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_event(rows: DataFrame, events: DataFrame, keys: Sequence[str], row_time: str, event_time: str,
                  out: str, after: bool = False) -> DataFrame:
    """``rows`` with ``out``: a struct of the last event at or before ``row_time``, or the first at or after it.

    Every row is kept; ``out`` is null where there is no such event or a key
    or time is null. Event times should be unique per key.
    """
    def turn(c: str):
        return F.col(c).desc() if after else F.col(c).asc()

    known = events.dropna(subset=[*keys, event_time])
    timeline = (rows.select(*keys, F.col(row_time).alias("_at"), F.struct(*rows.columns).alias("_row"))
                .unionByName(known.select(*keys, F.col(event_time).alias("_at"), F.struct(*events.columns).alias("_event")),
                             allowMissingColumns=True)
                .withColumn("_hour", F.date_trunc("hour", "_at")))
    order = Window.partitionBy(*keys, "_hour").orderBy(turn("_at"), F.col("_row").isNotNull())
    within = F.last("_event", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))

    edge = F.min_by if after else F.max_by
    hours = timeline.groupBy(*keys, "_hour").agg(edge("_event", F.when(F.col("_event").isNotNull(), F.col("_at"))).alias("_edge"))
    earlier = Window.partitionBy(*keys).orderBy(turn("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(*keys, "_hour", F.last("_edge", ignorenulls=True).over(earlier).alias("_carried"))

    return (timeline.withColumn("_within", within).where(F.col("_row").isNotNull())
            .join(carried, [*keys, "_hour"], "left")
            .select("_row.*", F.coalesce("_within", "_carried").alias(out)))
