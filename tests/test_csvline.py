"""CSV line splitting against the standard library reader."""

from __future__ import annotations

import csv

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patrolstat.functions.csvline import split_csv_line


def _split(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    rows = df.select("i", split_csv_line("line").alias("f")).orderBy("i").collect()
    return [list(r.f) for r in rows]


def _encode(fields):
    out = []
    for value in fields:
        if any(ch in value for ch in ',"') or value.startswith(" "):
            out.append('"' + value.replace('"', '""') + '"')
        else:
            out.append(value)
    return ",".join(out)


def test_hand_cases(spark):
    lines = [",a", "a,", "a,,b", '"a,b",c', '"x ""q"", y",z,', '"",""', "plain"]
    assert _split(spark, lines) == [next(csv.reader([line])) for line in lines]


def test_long_quoted_field(spark):
    value = ('text, with "quotes" and commas ' * 8000).strip()
    line = "a," + _encode([value]) + ",b"
    assert _split(spark, [line]) == [["a", value, "b"]]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.text(alphabet='ab ,"xé', max_size=6), min_size=1, max_size=8),
                min_size=1, max_size=10))
def test_round_trip_of_encoded_fields(spark, rows):
    lines = [_encode(fields) for fields in rows]
    got = _split(spark, lines)
    assert got == [list(fields) for fields in rows]
    # Empty lines are dropped before splitting; the standard reader sees
    # no field in them at all.
    assert [g for g, line in zip(got, lines) if line] == [
        next(csv.reader([line])) for line in lines if line]


def test_field_count_column(spark):
    df = spark.createDataFrame([("a,b,c",)], "line string")
    assert df.select(F.size(split_csv_line("line"))).first()[0] == 3


def test_broken_quotes_lose_no_text(spark):
    # Lines damaged on purpose for this test.
    assert _split(spark, ['a,"b"c,d', 'a,"b,c', '"', 'a,""']) == [
        ["a", '"b"c', "d"], ["a", '"b,c'], ['"'], ["a", ""]]
