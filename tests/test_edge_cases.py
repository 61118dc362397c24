"""Hand-made edge cases: votes and ties, list order, blanks, parentheses,
report text round trips and document shape. All rows here are made up
for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from patrolstat.operators.frequency import frequency_report
from patrolstat.plans.areas import area_profile, area_profile_ties
from patrolstat.plans.documents import gender_documents, legacy_report_text, report_text_export
from patrolstat.plans.searches import searches_by_ethnicity, searches_by_gender_hour
from patrolstat.plans.street import street_enriched, unmatched_crimes_audit
from patrolstat.schemas import (
    AREA_CLASS_COLUMNS, POSTCODE_COLUMNS, STOP_SEARCH_COLUMNS, text_schema,
)
from patrolstat.sources.report_text import parse_report_lines


def _classes(spark, rows):
    full = [dict(zip(AREA_CLASS_COLUMNS, [None] * 11), **r) for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in AREA_CLASS_COLUMNS) for r in full],
                                 text_schema(AREA_CLASS_COLUMNS))


def _oa(oa, region, sg, ag, sub):
    return {"oa_code": oa, "la_code": "LA", "la_name": "A", "region_code": region,
            "region_name": "Region " + region, "super_group": sg, "area_group": ag,
            "sub_group": sub}


def _postcodes(spark, links):
    rows = [(f"P{i}", f"P {i}", oa, lsoa, name, "M", "M", "LA", "A", "", "0")
            for i, (oa, lsoa, name) in enumerate(links)]
    return spark.createDataFrame(rows, text_schema(POSTCODE_COLUMNS))


def test_one_vote_per_output_area_not_per_postcode(spark):
    classes = _classes(spark, [_oa("O1", "R", "X", "x", "x1"), _oa("O2", "R", "X", "x", "x1"),
                               _oa("O3", "R", "Y", "y", "y1")])
    links = [("O1", "L", "Town 1"), ("O2", "L", "Town 1")] + [("O3", "L", "Town 1")] * 50
    row = area_profile(classes, _postcodes(spark, links)).collect()
    assert [(r.super_group, r.sub_group) for r in row] == [("X", "x1")]


def test_joint_tuple_wins_not_per_column_mode(spark):
    classes = _classes(spark, [
        _oa("O1", "R", "A", "a", "1"), _oa("O2", "R", "A", "a", "1"),
        _oa("O3", "R", "A", "b", "2"), _oa("O4", "R", "A", "b", "2"),
        _oa("O5", "R", "B", "c", "3"), _oa("O6", "R", "B", "c", "3"), _oa("O7", "R", "B", "c", "3"),
    ])
    links = [(f"O{i}", "L", "Town") for i in range(1, 8)]
    rows = area_profile(classes, _postcodes(spark, links)).collect()
    assert [(r.super_group, r.area_group, r.sub_group) for r in rows] == [("B", "c", "3")]


def test_ties_go_to_smallest_and_two_regions_give_two_rows(spark):
    classes = _classes(spark, [_oa("O1", "R1", "B", "b", "b1"), _oa("O2", "R2", "A", "a", "a1"),
                               _oa("O3", "R1", None, None, None)])
    postcodes = _postcodes(spark, [("O1", "L", "Town"), ("O2", "L", "Town"), ("O3", "L", "Town")])
    rows = sorted(tuple(r) for r in area_profile(classes, postcodes).collect())
    assert rows == [("L", "Town", "R1", "Region R1", "A", "a", "a1"),
                    ("L", "Town", "R2", "Region R2", "A", "a", "a1")]
    ties = area_profile_ties(classes, postcodes).collect()
    assert [(t.lsoa_code, t.votes, t.tied, t.super_group) for t in ties] == [("L", 1, 2, "A")]


def test_enrichment_needs_exact_code_and_name(spark):
    profile = spark.createDataFrame(
        [("L1", "Town 1", "R", "Region", "A", "a", "a1"), ("L1", "Town 1", "R2", "Other", "A", "a", "a1")],
        "lsoa_code string, lsoa_name string, region_code string, region_name string, "
        "super_group string, area_group string, sub_group string")
    crimes = spark.createDataFrame(
        [("L1", "Town 1", "Burglary", None), ("L1", "TOWN 1", "Burglary", ""),
         ("", "", "Robbery", "x"), (None, "Town 1", "Robbery", "x"), ("L9", "Town 9", "Drugs", "")],
        "lsoa_code string, lsoa_name string, crime_type string, outcome string")
    enriched = street_enriched(crimes, profile).collect()
    assert len(enriched) == 2 and all(r.outcome == "" for r in enriched)
    audit = {r.reason: r.crimes for r in unmatched_crimes_audit(crimes, profile).collect()}
    assert audit == {"name_mismatch": 1, "blank_area": 2, "unknown_code": 1}


def test_list_order_by_count_then_value(spark):
    rows = [("k", "b")] * 2 + [("k", "a")] * 2 + [("k", "c")] * 10
    df = spark.createDataFrame(rows, "key string, detail string")
    report = frequency_report(df, ["key"], ["detail"]).collect()[0]
    assert [(e.detail, e.freq) for e in report.reports] == [("c", 10), ("a", 2), ("b", 2)]


def test_report_is_independent_of_partitioning(spark, data_root):
    searches = spark.read.parquet(f"{data_root}/odd/stop_searches.parquet")
    a = searches_by_ethnicity(searches).collect()
    b = searches_by_ethnicity(searches.repartition(17)).collect()
    assert sorted(map(str, a)) == sorted(map(str, b))
    total = sum(e.freq for r in a for e in r.reports)
    assert total == searches.count()
    for r in a:
        freqs = [e.freq for e in r.reports]
        assert freqs == sorted(freqs, reverse=True)


def _search_rows(spark, rows):
    full = [tuple(r.get(c) for c in STOP_SEARCH_COLUMNS) for r in rows]
    return spark.createDataFrame(full, text_schema(STOP_SEARCH_COLUMNS))


def test_blank_group_text_and_parse_back(spark):
    searches = _search_rows(spark, [{"search_type": "Person search"}])
    lines = report_text_export(searches_by_ethnicity(searches))
    assert [r.line for r in lines.collect()] == [",,[,,,1]"]
    parsed = parse_report_lines(lines.withColumnRenamed("line", "value"),
                                ["self_ethnicity", "age_range"],
                                ["obj_of_search", "outcome", "outcome_linked"]).collect()[0]
    assert (parsed.self_ethnicity, parsed.age_range) == ("", "")
    assert [tuple(e) for e in parsed.reports] == [("", "", "", 1)]


def test_parentheses_kept_then_stripped_after_grouping(spark):
    searches = _search_rows(spark, [
        {"self_ethnicity": "Group (E1)", "age_range": "18-24"},
        {"self_ethnicity": "Group E1", "age_range": "18-24"}])
    lines = report_text_export(searches_by_ethnicity(searches))
    assert sorted(r.line for r in lines.collect()) == ["Group (E1),18-24,[,,,1]",
                                                       "Group E1,18-24,[,,,1]"]
    legacy = [r.line for r in legacy_report_text(lines).collect()]
    assert legacy == ["Group E1,18-24,[,,,1]"] * 2


def test_unwritable_value_fails(spark):
    searches = _search_rows(spark, [{"self_ethnicity": "A, B", "age_range": "18-24"}])
    with pytest.raises(Exception):
        report_text_export(searches_by_ethnicity(searches)).collect()
    searches = _search_rows(spark, [{"obj_of_search": " leading", "age_range": "18-24"}])
    with pytest.raises(Exception):
        report_text_export(searches_by_ethnicity(searches)).collect()


def test_hour_is_local_text(spark):
    searches = _search_rows(spark, [
        {"search_date": "2016-06-02T00:45:00+01:00"}, {"search_date": "unknown"},
        {"search_date": "2016-06-02 13:00:00"}, {"search_date": "2016-01-02T07:10:00Z"},
        {"search_date": None}])
    hours = sorted(r.hour for r in searches_by_gender_hour(searches).collect())
    assert hours == ["", "00", "07"]


def test_gender_document_shape(spark):
    searches = _search_rows(spark, [{"gender": "Male", "search_date": "2016-06-02T09:00:00+01:00",
                                     "clothing_removal": "False"}])
    doc = json.loads(gender_documents(searches_by_gender_hour(searches))
                     .select(F.to_json(F.struct("*")).alias("j")).first().j)
    assert doc == {"gender": "Male", "age": "", "hour": "09", "reports": [
        {"obj_of_search": "", "outcome": "", "outcome_linked": "", "clothing_removal": "False",
         "freq": 1}]}


def test_files_added_to_a_folder_are_seen_by_the_next_call(spark, tmp_path):
    from patrolstat.operators.joins import join_small_side
    folder = str(tmp_path / "areas")
    rows = spark.range(10).withColumnRenamed("id", "k")
    spark.range(2).withColumnRenamed("id", "k").write.parquet(folder)
    assert join_small_side(rows, spark.read.parquet(folder), ["k"]).count() == 2
    spark.range(2, 5).withColumnRenamed("id", "k").write.mode("append").parquet(folder)
    assert join_small_side(rows, spark.read.parquet(folder), ["k"]).count() == 5
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_incremental_report_takes_late_files_and_emptied_months(spark, tmp_path):
    from patrolstat.plans import incremental
    from patrolstat.schemas import AREA_KEYS
    store = str(tmp_path / "store")
    profile = spark.createDataFrame([("E1", "Area 1", "s", "g", "u")], ", ".join(f"{c} string" for c in AREA_KEYS))
    crimes = lambda *rows: spark.createDataFrame(
        [(code, "Area 1", "Theft", "None", f"{month}/{month}-{force}-street.csv") for code, month, force in rows],
        "lsoa_code string, lsoa_name string, crime_type string, outcome string, source_file string")
    total = lambda: sum(e.freq for r in incremental.read_report(spark, store).collect() for e in r.reports)
    incremental.run_incremental(spark, crimes(("E9", "2016-01", "a")), profile, store)
    assert total() == 0
    both = [("E1", "2016-01", "b"), ("E9", "2016-01", "a")]
    assert incremental.run_incremental(spark, crimes(*both), profile, store) == ["2016-01"]
    assert total() == 1
    incremental.run_incremental(spark, crimes(("E9", "2016-01", "b")), profile, store, rerun=["2016-01"])
    assert total() == 0


def test_incremental_report_reads_crimes_once_for_all_months(spark, tmp_path):
    from patrolstat.plans import incremental
    from patrolstat.schemas import AREA_KEYS
    profile = spark.createDataFrame([("E1", "Area 1", "s", "g", "u")], ", ".join(f"{c} string" for c in AREA_KEYS))
    months, reads = [f"2016-{m:02}" for m in range(1, 8)], spark.sparkContext.accumulator(0)

    def counted(file):
        reads.add(1)
        return file

    crimes = spark.createDataFrame([("E1", "Area 1", "Theft", "None", f"{m}/{m}-a-street.csv") for m in months],
                                   "lsoa_code string, lsoa_name string, crime_type string, outcome string, source_file string")
    crimes = crimes.withColumn("source_file", F.udf(counted)("source_file"))
    store = str(tmp_path / "store")
    assert incremental.run_incremental(spark, crimes, profile, store) == months
    assert reads.value <= 4 * len(months)
    assert [e.freq for r in incremental.read_report(spark, store).collect() for e in r.reports] == [7]
