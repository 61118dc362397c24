"""Command-line jobs on small CSV trees written by the test."""

from __future__ import annotations

import os

import pytest

from patrolstat.cli import main
from patrolstat.plans.areas import area_profile
from patrolstat.plans.current_state import events_store
from patrolstat.schemas import AREA_CLASS_COLUMNS, POSTCODE_COLUMNS
from patrolstat.sources.csv_files import read_csv
from patrolstat.sources.report_text import read_report_text

SEARCH_HEADER = ("Type,Date,Part of a policing operation,Policing operation,Latitude,"
                 "Longitude,Gender,Age range,Self-defined ethnicity,Officer-defined ethnicity,"
                 "Legislation,Object of search,Outcome,Outcome linked to object of search,"
                 "Removal of more than just outer clothing")


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def _search(date, gender, ethnicity):
    return (f"Person search,{date},false,,52.1,-1.2,{gender},18-24,{ethnicity},White,"
            "Misuse of Drugs Act 1971 (section 23),Controlled drugs,"
            "Nothing found - no further action,,False")


@pytest.fixture()
def search_tree(tmp_path):
    root = tmp_path / "searches"
    depths = ["2016-01", "archive/2016/2016-02", "x/y/z/2016-03"]
    for i, folder in enumerate(depths):
        _write(str(root / folder / f"f{i}-stop-and-search.csv"), [
            SEARCH_HEADER,
            _search("2016-06-02T00:45:00+01:00", "Male", "White - White British (W1)"),
            _search("unknown", "", ""),
        ])
    return str(root)


def test_header_skipped_in_every_file_at_any_depth(spark, search_tree, tmp_path):
    out = str(tmp_path / "report")
    main(["searches-by-ethnicity", "--input", search_tree, "--output", out])
    report = read_report_text(spark, out, ["self_ethnicity", "age_range"],
                              ["obj_of_search", "outcome", "outcome_linked"])
    rows = {(r.self_ethnicity, r.age_range): [tuple(e) for e in r.reports]
            for r in report.collect()}
    assert sum(e[-1] for entries in rows.values() for e in entries) == 6
    assert ("White - White British (W1)", "18-24") in rows
    assert not any("Self-defined" in k[0] for k in rows)


def test_gender_hour_and_missing_paths(spark, search_tree, tmp_path):
    out = str(tmp_path / "hours")
    main(["searches-by-gender-hour", "--input", search_tree, "--output", out])
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == [",18-24,,[Controlled drugs,Nothing found - no further action,,False,3]",
                     "Male,18-24,00,[Controlled drugs,Nothing found - no further action,,False,3]"]
    with pytest.raises(Exception):
        main(["searches-by-gender-hour", "--input", str(tmp_path / "nowhere"),
              "--output", str(tmp_path / "x")])
    empty = str(tmp_path / "empty")
    main(["searches-by-gender-hour", "--input", str(tmp_path / "nowhere"),
          "--output", empty, "--missing-ok"])
    assert spark.read.text(empty).count() == 0


def test_extract_and_strip_header_keep_blanks(spark, search_tree, tmp_path):
    out = str(tmp_path / "extract")
    main(["stop-search-extract", "--input", search_tree, "--output", out])
    rows = read_csv(spark, out, ["a", "b", "c", "d", "e", "f", "g", "h", "i"], header=False)
    assert rows.count() == 6
    assert rows.where("e = ''").count() == 3
    copy = str(tmp_path / "copy")
    main(["strip-header", "--input", search_tree, "--output", copy])
    assert spark.read.text(copy).where("value LIKE 'Type,%'").count() == 0
    assert spark.read.text(copy).count() == 6


def test_area_profile_job(spark, tmp_path):
    # Made-up census rows for the test: two output areas in one LSOA, one
    # of them named with a comma inside quotes in the lookup.
    classes = tmp_path / "classes" / "classes.csv"
    _write(str(classes), [
        ",".join(AREA_CLASS_COLUMNS),
        'OA1,LA1,"Town, East",R1,Region,1,Alpha,1a,Alpha A,1a1,Alpha A1',
        'OA2,LA1,"Town, East",R1,Region,2,Beta,2a,Beta A,2a1,Beta A1',
        "OA3,LA1,Short,R1",
    ])
    lookup = tmp_path / "lookup" / "lookup.csv"
    _write(str(lookup), [
        ",".join(f'"{c}"' for c in POSTCODE_COLUMNS),
        '"P1","P 1","OA1","L1","Town, East 001A","M1","M","LA1","Town, East","","0"',
        '"P2","P 2","OA1","L1","Town, East 001A","M1","M","LA1","Town, East","","0"',
        '"P3","P 3","OA2","L1","Town, East 001A","M1","M","LA1","Town, East","","0"',
    ])
    out = str(tmp_path / "profile")
    main(["area-profile", "--classes", str(classes), "--lookup", str(lookup), "--output", out])
    got = read_csv(spark, out, ["lsoa_code", "lsoa_name", "region_code", "region_name",
                                "super_group", "area_group", "sub_group"], header=False)
    assert [tuple(r) for r in got.collect()] == [
        ("L1", "Town, East 001A", "R1", "Region", "Alpha", "Alpha A", "Alpha A1")]
    direct = area_profile(read_csv(spark, str(classes), AREA_CLASS_COLUMNS),
                          read_csv(spark, str(lookup), POSTCODE_COLUMNS))
    assert direct.count() == 1


STREET_HEADER = ("Crime ID,Month,Reported by,Falls within,Longitude,Latitude,Location,"
                 "LSOA code,LSOA name,Crime type,Last outcome category,Context")


def _crime(crime_id, month, outcome):
    return f"{crime_id},{month},P,P,-1.0,52.0,On or near A,L1,Town 1,Burglary,{outcome},"


def test_merge_latest_crimes_is_idempotent(spark, tmp_path):
    street = tmp_path / "street"
    _write(str(street / "2016-01" / "2016-01-testshire-street.csv"),
           [STREET_HEADER, _crime("c1", "2016-01", "Under investigation"),
            _crime("c2", "2016-01", "Local resolution")])
    _write(str(street / "2016-03" / "2016-03-testshire-street.csv"),
           [STREET_HEADER, _crime("c1", "2016-01", "Offender given a caution")])
    first = str(tmp_path / "current1")
    main(["merge-latest-crimes", "--input", str(street), "--output", first])
    rows = {r.crime_id: (r.outcome, r.source_file) for r in spark.read.parquet(first).collect()}
    assert rows == {"c1": ("Offender given a caution", "2016-03/2016-03-testshire-street.csv"),
                    "c2": ("Local resolution", "2016-01/2016-01-testshire-street.csv")}
    second = str(tmp_path / "current2")
    main(["merge-latest-crimes", "--input", str(street), "--current", first, "--output", second])
    again = {r.crime_id: (r.outcome, r.source_file) for r in spark.read.parquet(second).collect()}
    assert again == rows


def test_load_delivery_from_text_files(spark, tmp_path):
    delivery = tmp_path / "delivery-001"
    _write(str(delivery / "street" / "2016-01" / "2016-01-testshire-street.csv"),
           ["\ufeff" + STREET_HEADER, _crime("c1", "2016-01", ""), "c2,2016-01", STREET_HEADER])
    out = str(tmp_path / "loaded")
    main(["load-delivery", "--input", str(delivery), "--output", out])
    loaded = spark.read.parquet(f"{out}/street").collect()
    assert [(r.line_no, r.crime_id, r.outcome) for r in loaded] == [(2, "c1", "")]
    quarantine = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(r.line_no, r.fields, r.reason) for r in quarantine] == [(3, 2, "too_few_fields")]


def test_stream_report_jobs(spark, tmp_path, search_tree):
    landing = str(tmp_path / "landing")
    rows = read_csv(spark, search_tree, [c.lower() for c in [
        "search_type", "search_date", "part_of_operation", "operation", "latitude", "longitude",
        "gender", "age_range", "self_ethnicity", "officer_ethnicity", "legislation",
        "obj_of_search", "outcome", "outcome_linked", "clothing_removal"]])
    rows.write.parquet(landing)
    changes, checkpoint = str(tmp_path / "changes"), str(tmp_path / "ckpt")
    main(["stream-report", "--input", landing, "--checkpoint", checkpoint, "--changes", changes,
          "--report", "legislation"])
    rows.write.mode("append").parquet(landing)
    main(["stream-report", "--input", landing, "--checkpoint", checkpoint, "--changes", changes,
          "--report", "legislation"])
    out = str(tmp_path / "current")
    main(["current-report", "--changes", changes, "--output", out, "--report", "legislation"])
    report = spark.read.parquet(out).collect()
    assert [(r.legislation, [e.freq for e in r.reports]) for r in report] == [
        ("Misuse of Drugs Act 1971 (section 23)", [12])]


def test_stream_enrich_and_crime_report(spark, tmp_path):
    profile = str(tmp_path / "profile")
    spark.createDataFrame([("L1", "Town 1", "R", "Region", "A", "a", "a1")],
                          "a string, b string, c string, d string, e string, f string, g string") \
        .write.csv(profile)
    crimes = spark.createDataFrame(
        [("x", "2016-01", "L1", "Town 1", "Burglary", "Under investigation"),
         ("y", "2016-01", "L1", "TOWN 1", "Burglary", "")],
        "crime_id string, month string, lsoa_code string, lsoa_name string, "
        "crime_type string, outcome string")
    landing = str(tmp_path / "landing")
    crimes.write.parquet(landing)
    sink = str(tmp_path / "sink")
    for _ in range(2):
        main(["stream-enrich", "--input", landing, "--profile", profile, "--output", sink,
              "--checkpoint", str(tmp_path / "ckpt")])
    assert [(r.lsoa_name, r.crime_type) for r in spark.read.parquet(sink).collect()] == [
        ("Town 1", "Burglary")]
    changes = str(tmp_path / "changes")
    main(["stream-report", "--input", landing, "--profile", profile, "--checkpoint",
          str(tmp_path / "ckpt2"), "--changes", changes, "--report", "crime-by-area"])
    out = str(tmp_path / "report")
    main(["current-report", "--changes", changes, "--output", out, "--report", "crime-by-area"])
    row = spark.read.parquet(out).first()
    assert [(e.crime_type, e.outcome, e.freq) for e in row.reports] == [
        ("Burglary", "Under investigation", 1)]


def test_street_lines_need_every_field(spark, tmp_path):
    from patrolstat.schemas import STREET_COLUMNS
    good = _crime("c1", "2016-01", "Local resolution")
    fields = good.split(",")
    lines = [STREET_HEADER, "", ",".join(fields[:9]), ",".join(fields[:10]),
             ",".join(fields[:11]), good, good + ",EXTRA"]
    path = tmp_path / "street" / "2016-01" / "2016-01-testshire-street.csv"
    _write(str(path), lines)
    rows = read_csv(spark, str(tmp_path / "street"), STREET_COLUMNS).collect()
    assert [(r.crime_id, r.outcome, r.context) for r in rows] == [("c1", "Local resolution", "")]


def test_stored_crimes_take_in_deliveries(spark, tmp_path):
    street, outcomes, store = (str(tmp_path / name) for name in ("street", "outcomes", "store"))
    _write(f"{street}/2016-01/2016-01-testshire-street.csv",
           [STREET_HEADER, _crime("c1", "2016-01", "Under investigation"), _crime("c2", "2016-01", "")])
    _write(f"{outcomes}/2016-02/2016-02-testshire-outcomes.csv",
           ["a,b,c,d,e,f,g,h,i,j", "c1,2016-02,P,P,-1.0,52.0,On or near A,L1,Town 1,Local resolution"])
    main(["update-crimes", "--street", street, "--store", store])
    for _ in range(2):
        main(["update-crimes", "--outcomes", outcomes, "--store", store])
    main(["current-crime-outcomes", "--store", store, "--output", str(tmp_path / "out")])
    rows = {tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert rows == {("c1", "Local resolution", "2016-02", "outcomes"), ("c2", "", "2016-01", "street")}
    events = str(tmp_path / "events")
    for time in ("2016-03-02", "2016-03-01"):
        main(["update-outcome-files", "--input", outcomes, "--delivered-at", time, "--store", events])
    assert [r.delivered_at for r in events_store(spark, events).rows().collect()] == ["2016-03-02"]


def test_searches_by_area_job(spark, search_tree, tmp_path):
    profile, street, out = (str(tmp_path / name) for name in ("profile", "street", "by-area"))
    _write(f"{profile}/areas.csv", ["L1,Town 1,R,Region,A,a,a1", "L2,Town 2,R,Region,B,b,b1"])
    _write(f"{street}/2016-01/2016-01-testshire-street.csv", [
        STREET_HEADER, "c1,2016-01,P,P,-1.2,52.11,On or near A,L1,Town 1,Burglary,,",
        "c2,2016-01,P,P,-1.2,53.0,On or near B,L2,Town 2,Burglary,,"])
    main(["searches-by-area", "--input", search_tree, "--street", street, "--profile", profile, "--output", out])
    rows = {tuple(r) for r in read_csv(spark, out, ["area", "a", "b", "c", "searches", "crimes"], header=False).collect()}
    assert rows == {("L1", "A", "a", "a1", "6", "1"), ("L2", "B", "b", "b1", "0", "1")}


def test_lines_go_only_for_a_field_that_is_read(spark, tmp_path, capsys):
    fields = _crime("c1", "2016-01", "Local resolution").split(",")
    # Made up: lines cut off before the outcome, after it, and one too long.
    _write(str(tmp_path / "street" / "2016-01" / "2016-01-testshire-street.csv"), [
        STREET_HEADER, ",".join(fields), ",".join(fields[:10]), ",".join(fields[:11]),
        ",".join([*fields, "more"]), '"a,b",2016-01'])
    out = str(tmp_path / "counts")
    main(["street-outcome-counts", "--input", str(tmp_path / "street"), "--output", out])
    rows = read_csv(spark, out, ["outcome", "n"], header=False).collect()
    assert [tuple(r) for r in rows] == [("Local resolution", "3")]
    assert "dropped 2 of 5 lines" in capsys.readouterr().err


def test_deliveries_set_malformed_lines_aside_by_default(spark, tmp_path, capsys):
    folder = tmp_path / "delivery" / "stop-and-search" / "2016-01"
    _write(str(folder / "2016-01-testshire-stop-and-search.csv"),
           [SEARCH_HEADER, _search("2016-06-02", "Male", "W"), "cut,off"])
    out = str(tmp_path / "report")
    main(["delivery-searches-by-ethnicity", "--input", str(tmp_path / "delivery"), "--output", out])
    assert [(r.line_no, r.fields) for r in spark.read.parquet(f"{out}-quarantine").collect()] == [(3, 2)]
    collection = str(tmp_path / "collection")
    main(["ethnicity-documents", "--input", str(folder), "--collection", collection])
    assert "1 documents written" in capsys.readouterr().out
