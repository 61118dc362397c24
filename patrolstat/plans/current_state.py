"""Stored tables of current crimes and outcome events, updated in place.

Deliveries may come late, in any order and more than once: a crime keeps the
row of its newest street file and its newest outcome event, and an outcome
file keeps the events of its newest delivery. Only partitions in which
something changed are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.text import blank_to_empty, clean_text, file_month, not_blank
from patrolstat.operators.joins import prepare_small_side
from patrolstat.plans.outcomes import DELIVERED_COLUMNS, MONTH_PATTERN
from patrolstat.plans.quality import STREET_TABLE_COLUMNS
from patrolstat.session import new_shared_folder
from patrolstat.sources.stored_table import StoredTable, written
from patrolstat.sources.tables import read_table

# A crime's row, ordered so that the greatest one is current.
CRIME_ORDER = ["file_month", "outcome", "source_file",
               *[c for c in STREET_TABLE_COLUMNS if c not in ("crime_id", "outcome", "source_file")]]
_CRIME = ", ".join(f"{c}: string" for c in CRIME_ORDER)
CURRENT_CRIMES_SCHEMA = (f"crime_id string, crime struct<{_CRIME}>, "
                         "event struct<month: string, outcome_type: string>, since string")
OUTCOME_EVENTS_SCHEMA = ", ".join(f"{c} string" for c in [*DELIVERED_COLUMNS, "file_month"])


def _month_folder(source_file: str) -> Column:
    """The month a file was delivered for, as a partition; 'other' if its
    name does not begin with one."""
    month = file_month(source_file)
    return F.when(month.rlike(MONTH_PATTERN), month).otherwise("other")


def crimes_store(spark: SparkSession, folder: str) -> StoredTable:
    """One row per crime_id: its current street row (null while only
    outcomes are known), its newest outcome event (null without one) and
    the month ``since`` when the table first had it, which it is stored by."""
    return StoredTable(spark, folder, CURRENT_CRIMES_SCHEMA, "since")


def _incoming(crimes: DataFrame | None, outcomes: DataFrame | None) -> DataFrame:
    """Street rows and outcome events in the columns of the stored table."""
    parts = []
    if crimes is not None:
        rows = clean_text(crimes.where(not_blank("crime_id")).select(*STREET_TABLE_COLUMNS))
        rows = rows.withColumns({"file_month": file_month("source_file"), "since": _month_folder("source_file")})
        parts.append(rows.select("crime_id", F.struct(*CRIME_ORDER).alias("crime"),
                                 F.lit(None).cast("struct<month: string, outcome_type: string>").alias("event"),
                                 "since"))
    if outcomes is not None:
        events = outcomes.where(not_blank("crime_id") & not_blank("outcome_type"))
        parts.append(events.select(
            "crime_id", F.lit(None).cast(f"struct<{_CRIME}>").alias("crime"),
            F.struct(blank_to_empty("month").alias("month"), "outcome_type").alias("event"),
            _month_folder("source_file").alias("since")))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.groupBy("crime_id").agg(F.max("crime").alias("crime"), F.max("event").alias("event"),
                                        F.min("since").alias("since"))


def update_current_crimes(store: StoredTable, crimes: DataFrame | None = None,
                          outcomes: DataFrame | None = None) -> list[str]:
    """Bring delivered street rows and outcome events into the stored
    table; returns the partitions that were written.

    A crime stays in the partition it was first stored in, so the stored ids
    alone tell which partitions a delivery can change.
    """
    if crimes is None and outcomes is None:
        return []
    store.finish_changes()
    incoming, stored = written(_incoming(crimes, outcomes), "delivered-crimes"), store.rows()
    if stored.isEmpty():
        store.replace_partitions(incoming)
        return sorted(r.since for r in incoming.select("since").distinct().collect())
    incoming = prepare_small_side(incoming)
    better = lambda part: F.col(f"i.{part}").isNotNull() & (
        F.col(f"s.{part}").isNull() | (F.col(f"i.{part}") > F.col(f"s.{part}")))
    changes = (incoming.alias("i").join(stored.alias("s"), "crime_id", "left")
               .where(F.col("s.since").isNull() | better("crime") | better("event"))
               .select(F.coalesce("s.since", "i.since").alias("since")))
    # At most one row per month.
    changed = sorted(r.since for r in changes.distinct().collect())
    if not changed:
        return []
    kept = stored.where(F.col("since").isin(changed))
    known = stored.select("crime_id", F.col("since").alias("home"))
    arrived = (incoming.join(known, "crime_id", "left")
               .withColumn("since", F.coalesce("home", "since")).drop("home")
               .where(F.col("since").isin(changed)))
    store.replace_partitions(kept.unionByName(arrived).groupBy("crime_id", "since").agg(
        F.max("crime").alias("crime"), F.max("event").alias("event")))
    return changed


def current_crime_outcomes(store: StoredTable) -> DataFrame:
    """Each stored crime's up-to-date outcome: that of its newest outcome
    event if it has one, else that of its street row."""
    has_event = F.col("event").isNotNull()
    return store.rows().where("crime IS NOT NULL").select(
        "crime_id",
        F.when(has_event, F.col("event.outcome_type")).otherwise(F.col("crime.outcome")).alias("last_outcome"),
        F.when(has_event, F.col("event.month")).otherwise(F.col("crime.file_month")).alias("outcome_month"),
        F.when(has_event, "outcomes").otherwise("street").alias("source"))


def events_store(spark: SparkSession, folder: str) -> StoredTable:
    """The outcome events of each file's newest delivery, by file month."""
    return StoredTable(spark, folder, OUTCOME_EVENTS_SCHEMA, "file_month")


def replace_delivered_files(store: StoredTable, incoming: DataFrame) -> list[str]:
    """Replace the stored rows of every file that ``incoming`` has a newer
    delivery of; returns the partitions that were written.

    Both hold source_file and delivered_at, and the table is stored by file
    month. Deliveries that are stored already, or older, change nothing.
    """
    store.finish_changes()
    stored = store.rows()
    time = F.max("delivered_at").alias("newest")
    held = stored.groupBy("source_file").agg(time).withColumnRenamed("newest", "held")
    newest = incoming.groupBy("source_file").agg(time).join(held, "source_file", "left")
    newer = written(newest.where(F.col("held").isNull() | (F.col("newest") > F.col("held")))
                    .select("source_file", F.col("newest").alias("delivered_at"),
                            _month_folder("source_file").alias(store.partition)), "newer-files")
    # At most one row per month.
    changed = sorted(r[0] for r in newer.select(store.partition).distinct().collect())
    if changed:
        files = prepare_small_side(newer)
        kept = stored.where(F.col(store.partition).isin(changed)).join(files, "source_file", "left_anti")
        rows = incoming.join(files, ["source_file", "delivered_at"]).distinct()
        store.replace_partitions(kept.unionByName(rows))
    return changed


def update_outcome_events(store: StoredTable, deliveries: DataFrame) -> list[str]:
    """Bring delivered outcome files into the table of ``events_store``."""
    return replace_delivered_files(store, clean_text(deliveries.select(*DELIVERED_COLUMNS)))


def crime_outcome_merge_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the street crimes and published outcomes into a stored table
    and read every crime's current outcome."""
    store = crimes_store(spark, new_shared_folder(spark, "current-crimes"))
    update_current_crimes(store, read_table(spark, tables_dir, "street_crimes"),
                          read_table(spark, tables_dir, "crime_outcomes"))
    return current_crime_outcomes(store)


def outcome_files_refresh_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the newest delivery of every outcome file and read the table."""
    store = events_store(spark, new_shared_folder(spark, "outcome-events"))
    update_outcome_events(store, read_table(spark, tables_dir, "outcome_deliveries"))
    return store.rows().select(*DELIVERED_COLUMNS)
