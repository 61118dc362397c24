"""Delivered-file loading against a plain-Python CSV model, on the table
folders and on hand-made files with odd lines."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from patrolstat.plans import delivery
from patrolstat.sources.feed import STREET_FILES, load_rows, quarantined
from tests.feed_model import model_load

HEADER = ("Crime ID,Month,Reported by,Falls within,Longitude,Latitude,Location,"
          "LSOA code,LSOA name,Crime type,Last outcome category,Context")


def _feed_rows(path):
    t = pq.read_table(path).to_pylist()
    return [(r["path"], r["line_no"], r["line"]) for r in t]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_loads_match_model(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    rows = _feed_rows(f"{tables_dir}/feed_lines.parquet")
    loaded, quarantine = model_load(rows)
    jobs = {
        "/street/": delivery.street_files_load_from_tables,
        "/stop-and-search/": delivery.stop_search_files_load_from_tables,
        "/lookup/": delivery.postcode_lookup_load_from_tables,
    }
    for marker, job in jobs.items():
        got = Counter(tuple(r) for r in job(spark, tables_dir).collect())
        assert got == Counter(loaded[marker]), marker
    got_q = Counter(tuple(r) for r in
                    delivery.feed_line_quarantine_from_tables(spark, tables_dir).collect())
    assert got_q == Counter(quarantine)


def test_odd_lines(spark):
    # Made-up street file lines for the test: a BOM header, CR endings, a
    # repeated header, an empty line, a short line, a long line and quoted
    # commas and quotes.
    path = "delivery-001/street/2016-01/2016-01-testshire-street.csv"
    good = 'a1,2016-01,P,P,-1.0,52.0,"On or near ""A"", B",L1,"Town, East",Burglary,,'
    lines = [
        "\ufeff" + HEADER + "\r",
        good + "\r",
        HEADER,
        "",
        "\r",
        "a2,2016-01,P,P",
        good + ",EXTRA",
        good,
    ]
    feed = spark.createDataFrame(
        [(path, i + 1, line) for i, line in enumerate(lines)], "path string, line_no bigint, line string")
    rows = load_rows(feed, STREET_FILES).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [2, 8]
    assert rows[0].location == 'On or near "A", B'
    assert rows[0].lsoa_name == "Town, East"
    assert rows[0].outcome == "" and rows[0].context == ""
    q = quarantined(feed, STREET_FILES).orderBy("line_no").collect()
    assert [(r.line_no, r.fields, r.reason) for r in q] == [
        (6, 4, "too_few_fields"), (7, 13, "too_many_fields")]
    expected_loaded, expected_q = model_load([(path, i + 1, line) for i, line in enumerate(lines)])
    assert Counter(tuple(r) for r in rows) == Counter(expected_loaded["/street/"])
    assert Counter(tuple(r) for r in q) == Counter(expected_q)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loads_match_reference_sql(spark, data_root, folder):
    from tests.oracle import assert_same, duck
    tables_dir = f"{data_root}/{folder}"
    con = duck(tables_dir)
    cases = [
        (delivery.street_files_load_from_tables, delivery.STREET_FILES_LOAD_SQL),
        (delivery.stop_search_files_load_from_tables, delivery.STOP_SEARCH_FILES_LOAD_SQL),
        (delivery.postcode_lookup_load_from_tables, delivery.POSTCODE_LOOKUP_LOAD_SQL),
        (delivery.feed_line_quarantine_from_tables, delivery.FEED_LINE_QUARANTINE_SQL),
        (delivery.delivery_searches_by_ethnicity_from_tables,
         delivery.DELIVERY_SEARCHES_BY_ETHNICITY_SQL),
        (delivery.delivery_crime_documents_from_tables, delivery.DELIVERY_CRIME_DOCUMENTS_SQL),
    ]
    for job, sql in cases:
        assert_same(job(spark, tables_dir), con, sql)
