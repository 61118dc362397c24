"""Corrections by redelivered outcome files, and the counts they keep."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from patrolstat.functions.text import force_from_source_file
from patrolstat.plans import corrections, outcomes
from patrolstat.sources.tables import read_table
from tests.oracle import assert_same, duck, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_corrections_equal_comparing_deliveries(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    got = corrections.outcome_report_corrections_from_tables(spark, tables_dir)
    assert_same(got, duck(tables_dir), corrections.OUTCOME_REPORT_CORRECTIONS_SQL)


def test_changes_add_up_to_the_stored_counts(spark, data_root, scratch):
    deliveries = read_table(spark, f"{data_root}/sf0.001", "outcome_deliveries")
    store = corrections.counts_store(spark, scratch)
    half = F.pmod(F.xxhash64("source_file", "delivered_at"), F.lit(2)) == 0
    assert corrections.update_outcome_counts(store, deliveries.where(half))
    corrections.update_outcome_counts(store, deliveries.where(~half))
    assert corrections.update_outcome_counts(store, deliveries) == []
    force = force_from_source_file("source_file", "-outcomes.csv").alias("force")
    newest = outcomes.refreshed_outcomes(deliveries).groupBy(force, "outcome_type").count()
    got = spark_rows(corrections.current_outcome_counts(store))
    assert got == spark_rows(newest)
    totals = Counter()
    for r in corrections.delivery_corrections(deliveries).select(force, "*").collect():
        totals[r.force, r.outcome_type] += r.added - r.removed
    assert {(*key, n) for key, n in totals.items() if n} == set(got)
