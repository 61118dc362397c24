"""Current state of each identified crime: latest version and outcome.

Crimes are re-published in later monthly files with newer outcomes, and
outcome events are published separately. These jobs keep one row per
crime_id. Each is an aggregate of ``max(struct(order, row))``: partial
on the map side, so a crime id with many copies costs one candidate per
task, and idempotent, so merging the same rows again changes nothing (the
property an upsert target needs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.text import clean_text, file_month, not_blank
from patrolstat.operators.latest import latest_by_key
from patrolstat.plans.quality import STREET_TABLE_COLUMNS
from patrolstat.plans.sqlparts import blank
from patrolstat.sources.tables import read_table

OUTCOME_EVENT_COLUMNS = ["crime_id", "month", "outcome_type"]


def _identified(crimes: DataFrame) -> DataFrame:
    return clean_text(crimes.where(not_blank("crime_id")).select(*STREET_TABLE_COLUMNS))


def latest_crimes(crimes: DataFrame) -> DataFrame:
    """One row per crime_id from the latest monthly file; ties to the
    greatest outcome, then source_file, then the other columns in order."""
    rows = _identified(crimes)
    others = [c for c in STREET_TABLE_COLUMNS if c not in ("crime_id", "outcome", "source_file")]
    order = [file_month("source_file"), "outcome", "source_file", *others]
    return latest_by_key(rows, "crime_id", order, STREET_TABLE_COLUMNS)


def merge_latest_crimes(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming crime rows into a current-crimes table: a crime's
    row is replaced only by a row from a newer file (or a greater tie)."""
    return latest_crimes(current.select(*STREET_TABLE_COLUMNS)
                         .unionByName(incoming.select(*STREET_TABLE_COLUMNS)))


def crime_outcome_merge(crimes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each identified crime's up-to-date outcome: the latest published
    outcome event if there is one, else the outcome of its latest street
    row. Both sides are reduced to one row per crime_id before joining."""
    street = _identified(crimes).select(
        "crime_id", file_month("source_file").alias("file_month"), "outcome")
    street_latest = (street.groupBy("crime_id")
                           .agg(F.max(F.struct("file_month", "outcome")).alias("s")))
    events = clean_text(outcomes.where(not_blank("crime_id") & not_blank("outcome_type"))
                        .select(*OUTCOME_EVENT_COLUMNS))
    event_latest = (events.groupBy("crime_id")
                          .agg(F.max(F.struct("month", "outcome_type")).alias("e")))
    merged = street_latest.join(event_latest, "crime_id", "left")
    has_event = F.col("e").isNotNull()
    return merged.select(
        "crime_id",
        F.when(has_event, F.col("e.outcome_type")).otherwise(F.col("s.outcome")).alias("last_outcome"),
        F.when(has_event, F.col("e.month")).otherwise(F.col("s.file_month")).alias("outcome_month"),
        F.when(has_event, "outcomes").otherwise("street").alias("source"))


def crime_outcome_history(outcomes: DataFrame, crimes: DataFrame) -> DataFrame:
    """Per crime id of the outcome events: its distinct (month,
    outcome_type) events in order, and whether it has a street row."""
    events = clean_text(outcomes.where(not_blank("crime_id"))
                        .select(*OUTCOME_EVENT_COLUMNS)).distinct()
    history = (events.groupBy("crime_id")
                     .agg(F.sort_array(F.collect_list(F.struct("month", "outcome_type")))
                          .alias("events")))
    known = (_identified(crimes).select("crime_id").distinct()
             .withColumn("in_street", F.lit(True)))
    return (history.join(known, "crime_id", "left")
                   .select("crime_id", "events",
                           F.coalesce("in_street", F.lit(False)).alias("in_street")))


def street_crimes_latest_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_crimes(read_table(spark, tables_dir, "street_crimes"))


def crime_outcome_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crime_outcome_history(read_table(spark, tables_dir, "crime_outcomes"),
                                 read_table(spark, tables_dir, "street_crimes"))


# Reference SQL.
_ALL = ", ".join(f"{blank(c)} AS {c}" for c in STREET_TABLE_COLUMNS)
_OTHERS = [c for c in STREET_TABLE_COLUMNS if c not in ("crime_id", "outcome", "source_file")]

STREET_CRIMES_LATEST_SQL = f"""
SELECT {", ".join(STREET_TABLE_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY crime_id ORDER BY substr(source_file, 1, 7) DESC,
         outcome DESC, source_file DESC, {", ".join(f"{c} DESC" for c in _OTHERS)}) AS rn
  FROM (SELECT {_ALL} FROM street_crimes) AS s WHERE crime_id <> '') AS r
WHERE rn = 1
"""

CRIME_OUTCOME_MERGE_SQL = f"""
WITH s AS (
  SELECT crime_id, substr({blank('source_file')}, 1, 7) AS file_month,
         {blank('outcome')} AS outcome
  FROM street_crimes WHERE {blank('crime_id')} <> ''),
sl AS (SELECT crime_id, file_month, outcome FROM (
  SELECT *, row_number() OVER (PARTITION BY crime_id ORDER BY file_month DESC, outcome DESC) rn
  FROM s) WHERE rn = 1),
e AS (SELECT crime_id, {blank('month')} AS month, outcome_type FROM crime_outcomes
      WHERE {blank('outcome_type')} <> '' AND {blank('crime_id')} <> ''),
el AS (SELECT crime_id, month, outcome_type FROM (
  SELECT *, row_number() OVER (PARTITION BY crime_id ORDER BY month DESC, outcome_type DESC) rn
  FROM e) WHERE rn = 1)
SELECT sl.crime_id,
       CASE WHEN el.crime_id IS NOT NULL THEN el.outcome_type ELSE sl.outcome END AS last_outcome,
       CASE WHEN el.crime_id IS NOT NULL THEN el.month ELSE sl.file_month END AS outcome_month,
       CASE WHEN el.crime_id IS NOT NULL THEN 'outcomes' ELSE 'street' END AS source
FROM sl LEFT JOIN el ON el.crime_id = sl.crime_id
"""

CRIME_OUTCOME_HISTORY_SQL = f"""
SELECT h.crime_id, h.events, (k.crime_id IS NOT NULL) AS in_street
FROM (SELECT crime_id, list(struct_pack(month := month, outcome_type := outcome_type)
                            ORDER BY month, outcome_type) AS events
      FROM (SELECT DISTINCT crime_id, {blank('month')} AS month,
                   {blank('outcome_type')} AS outcome_type
            FROM crime_outcomes WHERE {blank('crime_id')} <> '') AS d
      GROUP BY crime_id) AS h
LEFT JOIN (SELECT DISTINCT crime_id FROM street_crimes
           WHERE {blank('crime_id')} <> '') AS k ON k.crime_id = h.crime_id
"""
