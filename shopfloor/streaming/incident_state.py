"""Incident state kept current from the operator action stream.

Actions can land late, twice or out of acted_at order, but the state must
equal replaying all actions in (acted_at, action_id) order. The stream keeps,
for every incident, what its actions have set so far and when. A late action
then changes only the fields that no later one has set, and no action has to
be read again: a batch costs as much as the incidents it touches, however long
the log has grown. Each batch publishes those incidents as
``incident_versions/epoch=N``. The current state of an incident is its row from
the newest epoch, or its initial row. Epoch folders are overwritten when an
epoch runs again, so retries are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopfloor.operators import incidents as I
from shopfloor.plans.warehouse import Warehouse
from shopfloor.session import read_written
from shopfloor.sources.schemas import INCIDENT_ACTIONS


def publish_touched(wh: Warehouse, folded: DataFrame, epoch: int, incidents: DataFrame) -> None:
    """Store the current rows of the incidents whose actions a batch has changed."""
    folded = folded.checkpoint()  # read twice, and the stream's state may be updated only once
    initial = incidents.join(folded.select("incident_id"), "incident_id", "left_semi")
    I.apply_folded(initial, folded).write.mode("overwrite").parquet(f"{wh.root}/incident_versions/epoch={epoch}")


def start_incident_state(spark: SparkSession, wh: Warehouse, source_dir: str, checkpoint_dir: str,
                         incidents: DataFrame, staff: DataFrame, max_files_per_trigger: int | None = 1,
                         available_now: bool = True) -> StreamingQuery:
    source = spark.readStream.schema(INCIDENT_ACTIONS)
    if max_files_per_trigger:
        source = source.option("maxFilesPerTrigger", max_files_per_trigger)
    folded = I.fold_actions(I.applicable_actions(source.parquet(source_dir), incidents, staff))
    writer = (folded.writeStream.outputMode("update")
              .foreachBatch(lambda df, epoch: publish_touched(wh, df, epoch, incidents))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_incidents(spark: SparkSession, wh: Warehouse, incidents: DataFrame) -> DataFrame:
    """Newest published version of every incident, initial rows for untouched ones."""
    versions = read_written(spark, f"{wh.root}/incident_versions")
    base = incidents.select(*I.INCIDENT_COLUMNS)
    if versions is None:
        return base
    newest = (versions.withColumn("_rn", F.row_number().over(
        Window.partitionBy("incident_id").orderBy(F.col("epoch").desc())))
        .where(F.col("_rn") == 1).select(*I.INCIDENT_COLUMNS))
    untouched = base.join(newest.select("incident_id"), "incident_id", "left_anti")
    return newest.unionByName(untouched)
