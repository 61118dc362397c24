"""Laws the jobs must keep on the table folders: repeats that change
nothing, merges that are idempotent, sums that add up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from patrolstat.plans import areas, crimes, street
from patrolstat.sources.tables import read_table
from tests.oracle import spark_rows


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_repeated_postcodes_change_nothing(spark, tables_dir):
    classes = read_table(spark, tables_dir, "area_classes")
    postcodes = read_table(spark, tables_dir, "postcode_areas")
    doubled = postcodes.unionByName(postcodes.sample(fraction=0.3, seed=7))
    assert spark_rows(areas.area_profile(classes, doubled)) == spark_rows(
        areas.area_profile(classes, postcodes))


def test_merging_the_same_crimes_again_changes_nothing(spark, tables_dir):
    rows = read_table(spark, tables_dir, "street_crimes")
    latest = crimes.latest_crimes(rows)
    assert spark_rows(crimes.merge_latest_crimes(latest, rows)) == spark_rows(latest)
    assert spark_rows(crimes.merge_latest_crimes(latest, latest)) == spark_rows(latest)


def test_outcome_merge_ignores_repeated_events(spark, tables_dir):
    rows = read_table(spark, tables_dir, "street_crimes")
    events = read_table(spark, tables_dir, "crime_outcomes")
    once = crimes.crime_outcome_merge(rows, events)
    twice = crimes.crime_outcome_merge(rows, events.unionByName(events))
    assert spark_rows(twice) == spark_rows(once)


def test_report_frequencies_add_up(spark, tables_dir):
    enriched = street.street_enriched_from_tables(spark, tables_dir)
    report = street.crime_by_area(enriched)
    total = report.select(F.aggregate("reports", F.lit(0).cast("bigint"),
                                      lambda acc, e: acc + e["freq"]).alias("n")).agg(F.sum("n"))
    assert total.first()[0] == enriched.count()
    audit = street.unmatched_crimes_audit_from_tables(spark, tables_dir).agg(F.sum("crimes"))
    profile = areas.area_profile_from_tables(spark, tables_dir)
    rows = read_table(spark, tables_dir, "street_crimes")
    matched = rows.join(profile.select("lsoa_code", "lsoa_name").distinct(),
                        ["lsoa_code", "lsoa_name"], "left_semi").count()
    assert (audit.first()[0] or 0) + matched == rows.count()
