"""Street crimes enriched as they stream in.

A stream-static inner join pairs each arriving crime with the area rows
of equal lsoa_code and lsoa_name. The profile is fixed for the run and
should be a stored table (or a checkpointed DataFrame) so that every
micro-batch reads it instead of recomputing it. The file sink records
committed files in its own log, so the sink holds each input row once
even after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from patrolstat.plans.street import street_enriched


def enrich_stream(crimes: DataFrame, profile: DataFrame) -> DataFrame:
    """Streaming crimes joined to the static profile (street_enriched rows)."""
    return street_enriched(crimes, profile)


def start_enrichment(crimes: DataFrame, profile: DataFrame, sink_dir: str,
                     checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    writer = (enrich_stream(crimes, profile).writeStream.format("parquet")
              .outputMode("append")
              .option("path", sink_dir)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Committed rows of a file sink (files listed in its log only)."""
    return spark.read.parquet(sink_dir)
