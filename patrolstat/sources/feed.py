"""Raw delivered lines to typed rows, with malformed lines set aside.

A delivery is a set of text files, given as rows (path, line_no, line):
each distinct path is a file and line_no orders its lines from 1. The file
kind is recognised from a folder name in the path. Per file:

- one trailing carriage return is dropped from every line, and a leading
  byte-order mark (U+FEFF) from line 1;
- line 1 is the header and is dropped, as are later lines equal to it
  (headers repeated inside concatenated files) and empty lines;
- every other line is split as CSV; exactly the kind's field count gives a
  row, any other count sends the line to quarantine with the reason.

Plan: the header of each file is joined back to its lines on ``path``.
The header side has one row per file; it is broadcast when its measured
size is small (``operators.joins``), and otherwise the shuffle join lets
AQE split a file that holds a large share of all lines across tasks. Splitting runs in the JVM
(``functions.csvline``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstat.functions.csvline import split_csv_line
from patrolstat.operators.joins import join_small_side
from patrolstat.schemas import POSTCODE_COLUMNS, STOP_SEARCH_COLUMNS, STREET_COLUMNS


@dataclass(frozen=True)
class FileKind:
    """A kind of delivered file: the folder marking it and its columns."""

    name: str
    marker: str
    columns: tuple[str, ...]

    @property
    def field_count(self) -> int:
        return len(self.columns)


STREET_FILES = FileKind("street", "/street/", tuple(STREET_COLUMNS))
STOP_SEARCH_FILES = FileKind("stop_search", "/stop-and-search/", tuple(STOP_SEARCH_COLUMNS))
LOOKUP_FILES = FileKind("lookup", "/lookup/", tuple(POSTCODE_COLUMNS))
FILE_KINDS = (STREET_FILES, STOP_SEARCH_FILES, LOOKUP_FILES)

QUARANTINE_COLUMNS = ["path", "line_no", "fields", "reason", "line"]


def clean_lines(feed: DataFrame) -> DataFrame:
    """Drop one trailing CR from each line and a BOM from line 1."""
    line = F.col("line")
    no_cr = F.when(line.endswith("\r"), F.substr(line, F.lit(1), F.length(line) - 1)).otherwise(line)
    no_bom = F.when((F.col("line_no") == 1) & no_cr.startswith("\ufeff"),
                    F.substr(no_cr, F.lit(2))).otherwise(no_cr)
    return feed.withColumn("line", no_bom)


def data_lines(feed: DataFrame, kind: FileKind) -> DataFrame:
    """Cleaned, non-empty, non-header lines of one kind's files, with the
    split fields in ``_fields``."""
    lines = clean_lines(feed.where(F.col("path").contains(kind.marker))
                        .select("path", "line_no", "line"))
    headers = (lines.where(F.col("line_no") == 1)
                    .select("path", F.col("line").alias("_header")))
    body = join_small_side(lines.where((F.col("line_no") != 1) & (F.col("line") != "")),
                           headers, ["path"], "left")
    body = body.where(F.col("_header").isNull() | (F.col("line") != F.col("_header")))
    return body.select("path", "line_no", "line", split_csv_line("line").alias("_fields"))


def load_rows(feed: DataFrame, kind: FileKind) -> DataFrame:
    """Lines with exactly the kind's field count, as typed text rows."""
    lines = data_lines(feed, kind)
    good = lines.where(F.size("_fields") == kind.field_count)
    # get() rather than [i]: the optimizer may evaluate a later filter on a
    # field before the field-count filter, and get() is safe on short lines.
    return good.select("path", "line_no", *[
        F.get("_fields", i).alias(name) for i, name in enumerate(kind.columns)])


def quarantined(feed: DataFrame, kind: FileKind) -> DataFrame:
    """Lines whose field count differs from the kind's, with the reason."""
    lines = data_lines(feed, kind).withColumn("fields", F.size("_fields").cast("bigint"))
    bad = lines.where(F.col("fields") != kind.field_count)
    reason = F.when(F.col("fields") < kind.field_count, "too_few_fields").otherwise("too_many_fields")
    return bad.select("path", "line_no", "fields", reason.alias("reason"), "line")


def _kind_tags(kinds: tuple[FileKind, ...]) -> F.Column:
    """array<int> of the field counts of the kinds whose folder marker the
    path contains (usually exactly one)."""
    tags = F.array(*[F.when(F.col("path").contains(k.marker), F.lit(k.field_count))
                     for k in kinds])
    return F.filter(tags, lambda t: t.isNotNull())


def quarantine_all(feed: DataFrame, kinds: tuple[FileKind, ...] = FILE_KINDS) -> DataFrame:
    """Quarantined lines of every known file kind, in one pass: each line
    is tagged with its kind's field count, all files share one header
    join, and lines of paths of no known kind are skipped."""
    known = F.lit(False)
    for k in kinds:
        known = known | F.col("path").contains(k.marker)
    tagged = (feed.where(known)
                  .select("path", "line_no", "line", F.explode(_kind_tags(kinds)).alias("_want")))
    lines = clean_lines(tagged)
    headers = (lines.where(F.col("line_no") == 1)
                    .select("path", "_want", F.col("line").alias("_header")))
    body = join_small_side(lines.where((F.col("line_no") != 1) & (F.col("line") != "")),
                           headers, ["path", "_want"], "left")
    body = body.where(F.col("_header").isNull() | (F.col("line") != F.col("_header")))
    counted = body.withColumn("fields", F.size(split_csv_line("line")).cast("bigint"))
    bad = counted.where(F.col("fields") != F.col("_want"))
    reason = F.when(F.col("fields") < F.col("_want"), "too_few_fields").otherwise("too_many_fields")
    return bad.select("path", "line_no", "fields", reason.alias("reason"), "line")
