"""Street crimes matched with their outcomes while both feeds stream in.

A crime's outcomes are published up to six months before or after the month
it was filed for. The match is a stream-to-stream outer join: watermarks
tell when a crime's months are over, so that it can be reported without an
outcome and forgotten. Spark wants join ranges of fixed length, so months
are put on a clock on which each takes one day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patrolstat.functions.text import file_month, not_blank
from patrolstat.plans.outcomes import MONTH_PATTERN, month_number

REACH_MONTHS = 6
# What a micro-batch takes of each feed bounds the rows that are new in its state.
BATCH_BYTES = 256 * 1024 * 1024
SINK_SCHEMA = "crime_id string, filed string, outcome_month string, outcome_type string"


def month_files(spark: SparkSession, folder: str, schema, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stream of Parquet files that land in month order, each with rows of
    one file month. A micro-batch takes all that have landed, up to about
    ``batch_bytes``, so that a backlog of small files is caught up at once."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(folder)


def _dated(rows: DataFrame, month: str, clock: str) -> DataFrame:
    """Identified rows of a valid file month, with that month and its time
    on the clock. Rows count as late once a later month has been seen."""
    days: Column = month_number(F.col(month))
    dated = rows.where(not_blank("crime_id")).withColumn(month, file_month("source_file"))
    return (dated.where(F.col(month).rlike(MONTH_PATTERN))
            .withColumn(clock, F.timestamp_seconds(days * 86_400)).withWatermark(clock, "1 second"))


def matched_outcomes(crimes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(crime_id, filed, outcome_month, outcome_type) of two streams as given
    by ``month_files``, for every month a crime is filed for: a row per outcome
    within six months of it, or one with '' where both feeds have passed that
    time without any. One more row, whose outcome is null, tells that the crime
    was filed.

    Everything is forgotten after six months. A crime may be published again
    at any time, and months of one micro-batch come in no order, so it is left
    to ``read_matches`` to keep what belongs to a crime's first month. A
    repeated outcome row gives a repeated result.
    """
    filed = (_dated(crimes, "filed", "filed_at").select("crime_id", "filed", "filed_at")
             .dropDuplicates(["crime_id", "filed_at"]))
    events = (_dated(outcomes.where(not_blank("outcome_type")), "outcome_month", "published_at")
              .select(F.col("crime_id").alias("event_id"), "outcome_month", "outcome_type", "published_at"))
    reach = F.expr(f"INTERVAL {REACH_MONTHS} DAYS")
    near = ((F.col("published_at") >= F.col("filed_at") - reach)
            & (F.col("published_at") <= F.col("filed_at") + reach))
    matches = filed.join(events, (F.col("crime_id") == F.col("event_id")) & near, "left_outer").select(
        "crime_id", "filed", F.coalesce("outcome_month", F.lit("")).alias("outcome_month"),
        F.coalesce("outcome_type", F.lit("")).alias("outcome_type"))
    none = F.lit(None).cast("string")
    return matches.union(filed.select("crime_id", "filed", none, none))


def start_matching(crimes: DataFrame, outcomes: DataFrame, sink: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Append matches to the Parquet folder ``sink``, each exactly once. A
    restart goes on after the last micro-batch that was finished."""
    writer = (matched_outcomes(crimes, outcomes).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_matches(spark: SparkSession, sink: str) -> DataFrame:
    """The matches found so far of each crime's first file month, each once."""
    first = F.min("filed").over(Window.partitionBy("crime_id"))
    return (spark.read.schema(SINK_SCHEMA).parquet(sink).withColumn("first", first)
            .where((F.col("filed") == F.col("first")) & F.col("outcome_month").isNotNull())
            .drop("first").distinct())


# Reference SQL: the final result over whole tables.
_MONTHS = "CAST({0}[1:4] AS INT) * 12 + CAST({0}[6:7] AS INT)"
CRIME_OUTCOME_MATCH_SQL = f"""
WITH street AS (SELECT crime_id, source_file[1:7] AS m FROM street_crimes
                WHERE regexp_full_match(source_file[1:7], '\\d{{4}}-(0[1-9]|1[0-2])')),
published AS (SELECT crime_id, source_file[1:7] AS m, outcome_type FROM crime_outcomes
              WHERE regexp_full_match(source_file[1:7], '\\d{{4}}-(0[1-9]|1[0-2])')),
crimes AS (SELECT crime_id, min(m) AS filed FROM street WHERE crime_id <> '' GROUP BY crime_id),
matches AS (
  SELECT DISTINCT c.crime_id, filed, m, outcome_type FROM crimes AS c JOIN published AS p
  ON p.crime_id = c.crime_id AND outcome_type <> ''
     AND abs({_MONTHS.format("m")} - ({_MONTHS.format("filed")})) <= {REACH_MONTHS}),
passed AS (SELECT least((SELECT max({_MONTHS.format("m")}) FROM street), (SELECT max({_MONTHS.format("m")}) FROM published)) AS n)
SELECT * FROM matches UNION ALL
SELECT crime_id, filed, '', '' FROM crimes, passed
WHERE {_MONTHS.format("filed")} + {REACH_MONTHS} < n AND crime_id NOT IN (SELECT crime_id FROM matches)
"""
