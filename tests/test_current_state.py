"""Stored tables of current crimes and outcome events: deliveries in any
order, late or repeated, and runs that were stopped, end in the same table
as all deliveries at once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from patrolstat.plans import crimes, current_state, outcomes
from patrolstat.sources.tables import read_table
from tests.oracle import assert_same, duck, spark_rows


def part_of(rows, k, n):
    """The rows of every n-th delivered file."""
    return rows.where(F.pmod(F.xxhash64("source_file"), F.lit(n)) == k)


def written_files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(f"{folder}/rows") for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_queries_equal_sql(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    con = duck(tables_dir)
    assert_same(current_state.crime_outcome_merge_from_tables(spark, tables_dir), con, crimes.CRIME_OUTCOME_MERGE_SQL)
    assert_same(current_state.outcome_files_refresh_from_tables(spark, tables_dir), con,
                outcomes.OUTCOME_FILES_REFRESH_SQL)


def test_crimes_merge_in_any_order_and_after_a_stop(spark, data_root, scratch):
    street = read_table(spark, f"{data_root}/sf0.001", "street_crimes")
    events = read_table(spark, f"{data_root}/sf0.001", "crime_outcomes")
    store = current_state.crimes_store(spark, scratch)
    assert current_state.update_current_crimes(store) == []
    # Outcomes first, so most of their crimes are not known yet.
    assert current_state.update_current_crimes(store, outcomes=part_of(events, 1, 2))
    current_state.update_current_crimes(store, crimes=part_of(street, 1, 2))
    # A run that stops after its change is ready: the next run applies it.
    prepare, store._apply = store._apply, lambda change: None
    current_state.update_current_crimes(store, part_of(street, 0, 2), part_of(events, 0, 2))
    store._apply = prepare
    store = current_state.crimes_store(spark, scratch)
    assert current_state.update_current_crimes(store, part_of(street, 0, 2), part_of(events, 0, 2)) == []
    want = spark_rows(crimes.crime_outcome_merge(street, events))
    assert spark_rows(current_state.current_crime_outcomes(store)) == want
    # Old and repeated deliveries write nothing.
    before = written_files(scratch)
    assert current_state.update_current_crimes(store, part_of(street, 1, 2), events) == []
    assert written_files(scratch) == before
    # A new outcome of one crime rewrites that crime's partition alone.
    row = store.rows().where("crime IS NOT NULL").orderBy("crime_id").first()
    new = events.limit(1).withColumns({"crime_id": F.lit(row.crime_id), "month": F.lit("2999-01"),
                                       "outcome_type": F.lit("made up")})
    assert current_state.update_current_crimes(store, outcomes=new) == [row.since]
    after = written_files(scratch)
    assert all(f"since={row.since}/" in name for name in before.keys() ^ after.keys())
    got = current_state.current_crime_outcomes(store).where(F.col("crime_id") == row.crime_id).first()
    assert (got.last_outcome, got.outcome_month, got.source) == ("made up", "2999-01", "outcomes")


def test_outcome_files_are_replaced_by_newer_deliveries_only(spark, data_root, scratch):
    deliveries = read_table(spark, f"{data_root}/sf0.001", "outcome_deliveries")
    store = current_state.events_store(spark, scratch)
    first, last = deliveries.where("delivered_at < '2016'"), deliveries.where("delivered_at >= '2016'")
    current_state.update_outcome_events(store, last)
    current_state.update_outcome_events(store, first)
    want = spark_rows(outcomes.refreshed_outcomes(deliveries))
    stored = lambda: spark_rows(store.rows().select(*current_state.DELIVERED_COLUMNS))
    assert stored() == want
    before = written_files(scratch)
    assert current_state.update_outcome_events(store, deliveries) == []
    assert written_files(scratch) == before
    newest = deliveries.orderBy(F.desc("delivered_at")).limit(1).withColumn("delivered_at", F.lit("2999"))
    file = newest.first().source_file
    assert current_state.update_outcome_events(store, newest) == [file[:7]]
    assert store.rows().where(F.col("source_file") == file).count() == 1
    assert {f for f in before.keys() ^ written_files(scratch).keys() if f"file_month={file[:7]}/" not in f} == set()
