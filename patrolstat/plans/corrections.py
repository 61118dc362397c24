"""Outcome counts that stay right while outcome files are delivered again.

A newer delivery of a file may bring events, drop some and give others
another outcome. Each delivery is therefore compared with the file's
previous one, and reports are corrected by what was added and removed
instead of being counted anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.functions.text import clean_text, force_from_source_file
from patrolstat.plans.current_state import replace_delivered_files
from patrolstat.plans.outcomes import DELIVERED_COLUMNS
from patrolstat.sources.stored_table import StoredTable
from patrolstat.sources.tables import read_table

EVENT_FIELDS = [c for c in DELIVERED_COLUMNS if c != "delivered_at"]
COUNTS_SCHEMA = ("source_file string, delivered_at string, outcome_type string, events bigint, "
                 "file_month string")


def delivery_corrections(deliveries: DataFrame) -> DataFrame:
    """Per delivery (source_file, delivered_at) and outcome_type that it
    changes: the events added to and removed from the file's previous
    delivery, and the total it now has.

    Deliveries of a file are numbered in order of time. An event that is in
    number k but not in k - 1 was added by k; one that is in k but not in
    k + 1 was removed by k + 1. So events meet only themselves, in one
    aggregate, however many events two deliveries share.
    """
    rows = clean_text(deliveries.select(*DELIVERED_COLUMNS))
    numbers = (rows.select("source_file", "delivered_at").distinct()
               .withColumn("k", F.row_number().over(Window.partitionBy("source_file").orderBy("delivered_at")))
               .withColumn("last", F.count(F.lit(1)).over(Window.partitionBy("source_file")).cast("int")))
    events = (rows.join(numbers, ["source_file", "delivered_at"]).groupBy(*EVENT_FIELDS)
              .agg(F.collect_set("k").alias("ks"), F.max("last").alias("last")))
    change = lambda k, added, removed, total: F.struct(
        k.alias("k"), added.cast("int").alias("added"), removed.cast("int").alias("removed"),
        total.cast("int").alias("total"))
    no, yes, ks = F.lit(False), F.lit(True), F.col("ks")
    here = F.transform(ks, lambda k: change(k, ~F.array_contains(ks, k - 1), no, yes))
    gone = F.filter(F.transform(ks, lambda k: k + 1), lambda k: (k <= F.col("last")) & ~F.array_contains(ks, k))
    changes = F.concat(here, F.transform(gone, lambda k: change(k, no, yes, no)))
    sums = (events.select("source_file", "outcome_type", F.inline(changes))
            .groupBy("source_file", "outcome_type", "k")
            .agg(*[F.sum(c).alias(c) for c in ("added", "removed", "total")])
            .where((F.col("added") > 0) | (F.col("removed") > 0)))
    return sums.join(numbers, ["source_file", "k"]).select(
        "source_file", "delivered_at", "outcome_type", "added", "removed", "total")


def counts_store(spark: SparkSession, folder: str) -> StoredTable:
    """Events per outcome file and type in the file's newest delivery, by
    file month."""
    return StoredTable(spark, folder, COUNTS_SCHEMA, "file_month")


def update_outcome_counts(store: StoredTable, deliveries: DataFrame) -> list[str]:
    """Correct the stored counts by delivered files; returns the months that
    were written. Late and repeated deliveries leave them as they are."""
    events = clean_text(deliveries.select(*DELIVERED_COLUMNS)).distinct()
    return replace_delivered_files(store, events.groupBy("source_file", "delivered_at", "outcome_type")
                                   .agg(F.count(F.lit(1)).alias("events")))


def current_outcome_counts(store: StoredTable) -> DataFrame:
    """Current outcome events per force and outcome type."""
    return (store.rows().groupBy(force_from_source_file("source_file", "-outcomes.csv").alias("force"), "outcome_type")
            .agg(F.sum("events").alias("events")))


def outcome_report_corrections_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_corrections(read_table(spark, tables_dir, "outcome_deliveries"))


# Reference SQL: every delivery beside the file's previous one.
_FIELDS = ", ".join(EVENT_FIELDS)
OUTCOME_REPORT_CORRECTIONS_SQL = f"""
WITH events AS (SELECT DISTINCT {", ".join(f"coalesce({c}, '') AS {c}" for c in DELIVERED_COLUMNS)} FROM outcome_deliveries),
times AS (SELECT source_file, delivered_at, lag(delivered_at) OVER (PARTITION BY source_file ORDER BY delivered_at) AS before
          FROM (SELECT DISTINCT source_file, delivered_at FROM events)),
old AS (SELECT {_FIELDS}, t.delivered_at FROM events AS e
        JOIN times AS t USING (source_file) WHERE e.delivered_at = t.before),
added AS (SELECT {_FIELDS}, delivered_at FROM events EXCEPT SELECT * FROM old),
removed AS (SELECT * FROM old EXCEPT SELECT {_FIELDS}, delivered_at FROM events),
changes AS (SELECT source_file, delivered_at, outcome_type, 1 AS a, 0 AS r, 0 AS t FROM added
  UNION ALL SELECT source_file, delivered_at, outcome_type, 0, 1, 0 FROM removed
  UNION ALL SELECT source_file, delivered_at, outcome_type, 0, 0, 1 FROM events)
SELECT source_file, delivered_at, outcome_type, CAST(sum(a) AS BIGINT), CAST(sum(r) AS BIGINT), CAST(sum(t) AS BIGINT)
FROM changes GROUP BY ALL HAVING sum(a) + sum(r) > 0
"""
