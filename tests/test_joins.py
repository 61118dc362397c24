"""Size-checked broadcast: small sides are broadcast, large ones shuffle,
and both give the same rows."""

from __future__ import annotations

from patrolstat.operators.joins import join_small_side, measured_bytes
from tests.oracle import spark_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_measured_bytes_counts_text(spark):
    df = spark.createDataFrame([("abc", "de"), (None, "")], "a string, b string")
    assert measured_bytes(df) == 2 * 32 + 4 * 8 + 3 + 2


def test_broadcast_only_within_bound(spark):
    large = spark.range(5000).selectExpr("CAST(id % 50 AS STRING) AS k", "id")
    small = spark.range(50).selectExpr("CAST(id AS STRING) AS k", "id * 2 AS v")
    broadcast = join_small_side(large, small, ["k"])
    shuffled = join_small_side(large, small, ["k"], max_bytes=10)
    assert spark_rows(broadcast) == spark_rows(shuffled)
    assert "BroadcastHashJoin" in _plan(broadcast)
    assert "SortMergeJoin" in _plan(shuffled)


def test_hot_key_gives_whole_results(spark):
    # Made-up skewed rows: one area holds a third of all crimes.
    from pyspark.sql import functions as F

    from patrolstat.operators.frequency import frequency_report
    rows = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(
            (F.col("id") % 997).cast("string")).alias("k"),
        (F.col("id") % 7).cast("string").alias("detail"))
    areas = spark.range(997).selectExpr("CAST(id AS STRING) AS k", "'x' AS cls").unionByName(
        spark.createDataFrame([("HOT", "y")], "k string, cls string"))
    shuffled = join_small_side(rows, areas, ["k"], max_bytes=0)
    broadcast = join_small_side(rows, areas, ["k"])
    assert shuffled.count() == broadcast.count() == 30000
    report = frequency_report(shuffled, ["k"], ["detail"])
    hot = report.where("k = 'HOT'").first()
    assert sum(e.freq for e in hot.reports) == 10000
    assert [e.freq for e in hot.reports] == sorted((e.freq for e in hot.reports), reverse=True)
    brute = {(r.k, r.detail): r["count"] for r in rows.groupBy("k", "detail").count().collect()}
    got = {(r.k, e.detail): e.freq for r in report.collect() for e in r.reports}
    assert got == brute
