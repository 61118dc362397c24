"""Month-by-month report and streams on small made-up rows: stops,
restarts and reruns count every row exactly once."""

from __future__ import annotations

from patrolstat.operators.frequency import frequency_report
from patrolstat.plans import incremental, street
from patrolstat.sources.feed import STREET_FILES, load_rows
from patrolstat.streaming import feed_stream, running
from tests.oracle import spark_rows

PROFILE = ("lsoa_code string, lsoa_name string, region_code string, region_name string, "
           "super_group string, area_group string, sub_group string")
CRIMES = ("crime_id string, month string, lsoa_code string, lsoa_name string, "
          "crime_type string, outcome string, source_file string")


def _crimes(spark):
    rows = []
    for month in ("2016-01", "2016-02", "2016-03"):
        src = f"{month}/{month}-testshire-street.csv"
        rows += [("a", month, "L1", "Town 1", "Burglary", "Under investigation", src)] * 2
        rows += [("b", month, "L1", "Town 1", "Robbery", None, src),
                 ("c", month, "L2", "Town 2", "Burglary", "", src),
                 ("d", month, "L9", "Nowhere", "Drugs", "", src)]
    # A late row: crime month 2016-01 filed in the March file.
    rows.append(("e", "2016-01", "L2", "Town 2", "Drugs", "", "2016-03/2016-03-testshire-street.csv"))
    return spark.createDataFrame(rows, CRIMES)


def _profile(spark):
    return spark.createDataFrame([("L1", "Town 1", "R", "Region", "A", "a", "a1"),
                                  ("L2", "Town 2", "R", "Region", "B", "b", "b1")], PROFILE)


def test_incremental_report_survives_stop_and_rerun(spark, tmp_path):
    crimes, profile = _crimes(spark), _profile(spark)
    store = str(tmp_path / "store")
    first = incremental.run_incremental(spark, crimes, profile, store, max_months=1)
    assert first == ["2016-01"]
    assert incremental.run_incremental(spark, crimes, profile, store) == ["2016-02", "2016-03"]
    incremental.run_incremental(spark, crimes, profile, store, max_months=0, rerun=["2016-02"])
    assert incremental.run_incremental(spark, crimes, profile, store) == []
    want = street.crime_by_area(street.street_enriched(crimes, profile))
    assert spark_rows(incremental.read_report(spark, store)) == spark_rows(want)


def test_running_report_across_restart(spark, tmp_path):
    crimes = _crimes(spark)
    landing, changes, checkpoint = (str(tmp_path / n) for n in ("landing", "changes", "ckpt"))
    crimes.where("month = '2016-01'").write.parquet(landing)
    keys, details = ["lsoa_code"], ["crime_type"]

    def run():
        rows = spark.readStream.schema(crimes.schema).parquet(landing)
        running.start_running_counts(rows, [*keys, *details], changes, checkpoint).awaitTermination()

    run()
    crimes.where("month <> '2016-01'").write.mode("append").parquet(landing)
    run()
    run()
    got = running.current_report(spark, changes, keys, details)
    want = spark_rows(frequency_report(crimes, keys, details))
    assert spark_rows(got) == want
    snapshot = str(tmp_path / "snapshot")
    running.compact_changes(spark, changes, snapshot, [*keys, *details])
    crimes.where("month = '2016-03'").write.mode("append").parquet(landing)
    run()
    doubled = frequency_report(crimes.unionByName(crimes.where("month = '2016-03'")), keys, details)
    compacted = running.current_report(spark, changes, keys, details, snapshot_dir=snapshot)
    assert spark_rows(compacted) == spark_rows(doubled)
    assert spark_rows(running.current_report(spark, changes, keys, details)) == spark_rows(doubled)


def test_feed_stream_loads_each_file_once(spark, tmp_path):
    # Made-up delivered lines for the test, two files.
    header = "Crime ID,Month,Reported by,Falls within,Longitude,Latitude,Location,LSOA code," \
             "LSOA name,Crime type,Last outcome category,Context"
    lines = []
    for name in ("2016-01/2016-01-a-street.csv", "2016-02/2016-02-b-street.csv"):
        path = f"delivery-001/street/{name}"
        lines += [(path, 1, header), (path, 2, "x,2016-01,P,P,,,On or near A,L1,T,Drugs,,"),
                  (path, 3, "short,line"), (path, 4, header)]
    feed = spark.createDataFrame(lines, "path string, line_no bigint, line string")
    landing, target, quarantine, checkpoint = (
        str(tmp_path / n) for n in ("landing", "target", "quarantine", "ckpt"))
    feed.repartition("path").write.parquet(landing)
    for _ in range(2):
        feed_stream.start_feed_load(spark, landing, STREET_FILES, target, quarantine, checkpoint,
                                    max_files_per_trigger=1).awaitTermination()
    loaded = feed_stream.read_loaded(spark, target)
    assert spark_rows(loaded.select(*load_rows(feed, STREET_FILES).columns)) == spark_rows(
        load_rows(feed, STREET_FILES))
    assert spark.read.parquet(quarantine).count() == 2
