"""Crimes matched with outcomes from two streams of made-up monthly files."""

from __future__ import annotations

from patrolstat.streaming.outcome_match import month_files, read_matches, start_matching

STREET, EVENTS = "crime_id string, source_file string", "crime_id string, outcome_type string, source_file string"


def test_matches_and_timeouts_survive_restarts(spark, tmp_path):
    street = {"2014-11": ["old", "a"], "2014-12": ["b", "b", None, ""], "2015-01": ["c"], "2015-06": ["a"],
              "2015-07": ["late"], "2015-08": []}
    events = {"2014-11": [("c", "early")], "2014-12": [("b", "x"), ("b", "x"), ("b", ""), ("b", None)],
              "2015-01": [("b", "y"), ("unknown", "x")], "2015-05": [("a", "in time")], "2015-06": [("old", "too late")],
              "2015-08": [("late", "z")]}
    folders = [str(tmp_path / name) for name in ("street", "events", "sink", "checkpoint")]

    def run(months):
        for month in months:
            for folder, files, schema in ((folders[0], street, STREET), (folders[1], events, EVENTS)):
                rows = [(*(r if isinstance(r, tuple) else (r,)), f"{month}/{month}-x.csv") for r in files.get(month, [])]
                spark.createDataFrame(rows or [(None,) * (schema.count(",")) + (f"{month}/x.csv",)], schema).coalesce(1) \
                    .write.mode("append").parquet(folder)
        start_matching(month_files(spark, folders[0], STREET), month_files(spark, folders[1], EVENTS),
                       *folders[2:]).awaitTermination()
        return {tuple(r) for r in read_matches(spark, folders[2]).collect()}

    assert run(["2014-11", "2014-12"]) == {("b", "2014-12", "2014-12", "x")}
    assert run([]) == {("b", "2014-12", "2014-12", "x")}
    assert run(["2015-01", "2015-05", "2015-06", "2015-07", "2015-08"]) == {
        ("b", "2014-12", "2014-12", "x"), ("b", "2014-12", "2015-01", "y"), ("c", "2015-01", "2014-11", "early"),
        ("a", "2014-11", "2015-05", "in time"), ("old", "2014-11", "", ""), ("late", "2015-07", "2015-08", "z")}


def test_a_backlog_of_months_is_caught_up_at_once(spark, tmp_path):
    months = [f"2015-{m:02}" for m in range(1, 13)]
    folders = [str(tmp_path / name) for name in ("street", "events", "sink", "checkpoint")]
    # Crimes filed again later keep their first month, whatever the order within a micro-batch.
    for month in months:
        file = f"{month}/{month}-x.csv"
        crimes = [f"c{k}" for k in range(20) if month in (months[k % 3], months[k % 3 + 5])] + ["last"] * (month == months[-1])
        spark.createDataFrame([(crime, file) for crime in crimes], STREET).coalesce(1).write.mode("append").parquet(folders[0])
        found = [f"c{k}" for k in range(20) if month == months[k % 3 + 8 - k % 2 * 5]] + ["none"] * (month == months[-1])
        spark.createDataFrame([(crime, "x", file) for crime in found], EVENTS).coalesce(1).write.mode("append").parquet(folders[1])
    query = start_matching(month_files(spark, folders[0], STREET), month_files(spark, folders[1], EVENTS), *folders[2:])
    query.awaitTermination()
    assert len(query.recentProgress) <= 3
    assert {tuple(r) for r in read_matches(spark, folders[2]).collect()} == {
        (f"c{k}", months[k % 3], months[k % 3 + 3], "x") if k % 2 else (f"c{k}", months[k % 3], "", "") for k in range(20)}
