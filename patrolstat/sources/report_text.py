"""The bracketed one-line-per-group report text, out and back.

A line reads ``k1,k2,[d1,d2,d3,7, d1,d2,d3,3]``: the key values, then the
entries joined by ', ', each entry being its detail values and frequency
joined by ','. The format has no escaping, so a value holding a comma, a
square bracket or a line break, or a detail starting with a space, could
not be read back; formatting fails the job on such a value instead of
writing an ambiguous line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UNSAFE = r"[,\[\]\r\n]"


def _unsafe(value: Column, detail: bool) -> Column:
    bad = value.rlike(_UNSAFE)
    return (bad | value.startswith(" ")) if detail else bad


def format_report_lines(report: DataFrame, keys: Sequence[str], details: Sequence[str],
                        freq: str = "freq", reports: str = "reports",
                        strip_parentheses: bool = False,
                        keep: Sequence[str] = ()) -> DataFrame:
    """One ``line`` per report row. With ``strip_parentheses`` every '(' and
    ')' is removed after formatting (the legacy layout). ``keep`` columns
    are carried alongside, e.g. to partition the written files."""
    entry_text = F.transform(reports, lambda e: F.concat_ws(
        ",", *[e[d] for d in details], e[freq].cast("string")))
    line = F.concat(F.concat_ws(",", *[F.col(k) for k in keys]), F.lit(",["),
                    F.array_join(entry_text, ", "), F.lit("]"))
    bad_key = F.lit(False)
    for k in keys:
        bad_key = bad_key | _unsafe(F.col(k), detail=False)
    bad_detail = F.exists(reports, lambda e: _or_all(
        [_unsafe(e[d], detail=True) for d in details]))
    checked = F.when(bad_key | bad_detail, F.raise_error(F.concat(
        F.lit("report value cannot be written as report text: "),
        F.concat_ws("|", *[F.col(k) for k in keys])))).otherwise(line)
    if strip_parentheses:
        checked = F.translate(checked, "()", "")
    return report.select(*keep, checked.alias("line"))


def _or_all(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out


def write_report_text(report: DataFrame, path: str, keys: Sequence[str],
                      details: Sequence[str], mode: str = "error",
                      strip_parentheses: bool = False) -> None:
    """Write the report as text files, one line per group."""
    (format_report_lines(report, keys, details, strip_parentheses=strip_parentheses)
        .write.mode(mode).text(path))


def parse_report_lines(lines: DataFrame, keys: Sequence[str], details: Sequence[str],
                       freq: str = "freq", reports: str = "reports",
                       column: str = "value") -> DataFrame:
    """Nested report rows from report text lines (the inverse of
    ``format_report_lines``)."""
    parts = F.split(F.col(column), ",", len(keys) + 1)
    rest = F.get(parts, len(keys))
    body = F.when(rest.startswith("[") & rest.endswith("]"),
                  F.substr(rest, F.lit(2), F.length(rest) - 2)).otherwise(rest)
    entries = F.transform(F.split(body, ", ", -1), lambda e: F.split(e, ",", -1))
    nested = F.transform(entries, lambda f: F.struct(
        *[F.get(f, i).alias(d) for i, d in enumerate(details)],
        F.get(f, len(details)).cast("bigint").alias(freq)))
    return lines.select(*[F.get(parts, i).alias(k) for i, k in enumerate(keys)],
                        nested.alias(reports))


def read_report_text(spark: SparkSession, path: str, keys: Sequence[str],
                     details: Sequence[str]) -> DataFrame:
    """Read report text files back into nested rows."""
    return parse_report_lines(spark.read.text(path), keys, details)
