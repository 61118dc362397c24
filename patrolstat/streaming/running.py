"""Running counts and frequency reports kept current from a stream.

The stream is aggregated with ``groupBy(...).count()`` in update mode:
each micro-batch emits the groups whose count changed, with their new
total. Those rows go to a change log folder, one sub-folder per batch id.
The current table is the latest total per group across the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patrolstat.functions.text import blank_to_empty
from patrolstat.operators.frequency import nest_counts


def write_batch_to(folder: str):
    """A foreachBatch function writing each batch to folder/batch_id=N."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
    return write


def start_running_counts(rows: DataFrame, columns: Sequence[str], changes_dir: str,
                         checkpoint_dir: str, count_name: str = "freq",
                         available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Start counting streaming ``rows`` per distinct ``columns``.

    Blanks are ''. With ``available_now`` the query processes what has
    arrived and stops; otherwise it runs every ``processing_time``.
    """
    counted = (rows.select([blank_to_empty(c).alias(c) for c in columns])
                   .groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name)))
    writer = (counted.writeStream.outputMode("update")
              .foreachBatch(write_batch_to(changes_dir))
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _change_rows(spark: SparkSession, changes_dir: str, columns: Sequence[str],
                 count_name: str, snapshot_dir: str | None) -> DataFrame:
    """Change-log rows, preceded by a compacted snapshot when one is given:
    batches up to the snapshot's batch id come from the snapshot."""
    log = spark.read.parquet(changes_dir).select(*columns, count_name, "batch_id")
    if snapshot_dir is None:
        return log
    snapshot = spark.read.parquet(snapshot_dir).select(*columns, count_name, "batch_id")
    upto = snapshot.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return log
    return snapshot.unionByName(log.where(F.col("batch_id") > F.lit(upto)))


def current_counts(spark: SparkSession, changes_dir: str, columns: Sequence[str],
                   count_name: str = "freq", snapshot_dir: str | None = None) -> DataFrame:
    """The latest total per group in the change log (and snapshot)."""
    rows = _change_rows(spark, changes_dir, columns, count_name, snapshot_dir)
    latest = (rows.groupBy(*columns)
                  .agg(F.max(F.struct("batch_id", count_name)).alias("_latest")))
    return latest.select(*columns, F.col(f"_latest.{count_name}").alias(count_name))


def current_report(spark: SparkSession, changes_dir: str, keys: Sequence[str],
                   details: Sequence[str], snapshot_dir: str | None = None) -> DataFrame:
    """The frequency report from the running counts per (keys, details)."""
    counts = current_counts(spark, changes_dir, [*keys, *details], snapshot_dir=snapshot_dir)
    return nest_counts(counts, keys, details)


def compact_changes(spark: SparkSession, changes_dir: str, snapshot_dir: str,
                    columns: Sequence[str], count_name: str = "freq",
                    previous_snapshot: str | None = None) -> None:
    """Fold the change log into a snapshot written to the new folder
    ``snapshot_dir``: one row per group with its latest total, tagged with
    the last batch id folded in. Readers given the snapshot skip the log's
    batches up to that id, so the log's older batch folders may then be
    removed by whoever runs the stream."""
    rows = _change_rows(spark, changes_dir, columns, count_name, previous_snapshot).persist()
    last_batch = rows.agg(F.max("batch_id")).first()[0]
    if last_batch is None:
        rows.unpersist()
        return
    latest = (rows.groupBy(*columns)
                  .agg(F.max(F.struct("batch_id", count_name)).alias("_latest")))
    (latest.select(*columns, F.col(f"_latest.{count_name}").alias(count_name),
                   F.lit(last_batch).cast("long").alias("batch_id"))
           .write.parquet(snapshot_dir))
    rows.unpersist()
