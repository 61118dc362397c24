"""Delivered files loaded as they land, file by file, exactly once.

Landed files hold delivered lines as (path, line_no, line) rows, every
delivered file entirely within one landed file. The file source remembers
which landed files it has processed, so a restart resumes with the next
file and a rerun skips what is loaded. Each micro-batch is parsed with the
batch rules of ``sources.feed`` (a file's header comes with its lines) and
written to target/batch_id=N and quarantine/batch_id=N in overwrite mode,
so a replayed batch replaces its own output.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from patrolstat.sources.feed import FileKind, load_rows, quarantined

FEED_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])


def start_feed_load(spark: SparkSession, landing_dir: str, kind: FileKind, target_dir: str,
                    quarantine_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None,
                    available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    """Start loading landed files of ``kind``. With ``available_now`` the
    query loads what has landed and stops; otherwise it checks for new
    files every ``processing_time``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(landing_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        load_rows(batch, kind).write.mode("overwrite").parquet(f"{target_dir}/batch_id={batch_id}")
        quarantined(batch, kind).write.mode("overwrite").parquet(
            f"{quarantine_dir}/batch_id={batch_id}")
        batch.unpersist()

    writer = (lines.writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_loaded(spark: SparkSession, target_dir: str) -> DataFrame:
    """The loaded rows, without the batch id."""
    return spark.read.parquet(target_dir).drop("batch_id")
