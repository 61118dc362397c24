"""Line numbers of delivered files that several tasks read together."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from patrolstat.sources.stored_table import written
from patrolstat.sources.text_files import feed_from_text_files, numbered_lines, read_lines


def test_lines_of_split_files_are_numbered_in_order(spark, tmp_path):
    # Made up: blank lines, lines far longer than a block, carriage returns,
    # no last line feed, an empty file.
    files = {
        "a/street/one.csv": "".join(f"{k},é{'x' * (k * 37 % 200)}\n" for k in range(2_000)),
        "b/two.csv": "head\r\n\n\n" + "y" * 30_000 + "\nlast", "empty.csv": "", "c.csv": "\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    want = Counter()
    for name, text in files.items():
        lines = text.split("\n")
        want.update((name, k, line) for k, line in enumerate(lines[:-1] if lines[-1] == "" else lines, 1))
    name = F.substring_index("path", f"{tmp_path.name}/", -1).alias("name")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000b")
    try:
        stored = written(read_lines(spark, str(tmp_path)), "lines")
        assert stored.select("path", "block").distinct().count() > 20
        got = numbered_lines(stored).select(name, "line_no", "line")
        assert Counter(map(tuple, got.collect())) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    whole = feed_from_text_files(spark, str(tmp_path)).select(name, "line_no", "line")
    assert Counter(map(tuple, whole.collect())) == want
