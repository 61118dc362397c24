"""Frequency-ranked nested reports.

A report groups rows by key columns and lists, per group, every distinct
combination of detail columns with its row count, most frequent first:

    keys..., reports: array<struct<details..., freq: bigint>>

Plan: count rows per (keys, details) with partial (map-side) aggregation,
then gather the counted rows per key and sort each list. The second step
sees one row per distinct detail combination, not one per input row, so a
group's list is bounded by the number of distinct details however many
rows a hot key holds, and the hot key is already pre-aggregated on every
mapper before the first shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolstat.functions.text import blank_to_empty

_NEG = "_neg_freq"


def count_by(df: DataFrame, columns: Sequence[str], name: str = "freq") -> DataFrame:
    """Rows per distinct value of ``columns``; blanks (null or '') are ''."""
    return (df.select([blank_to_empty(c).alias(c) for c in columns])
              .groupBy(*columns).agg(F.count(F.lit(1)).alias(name)))


def report_entries_sorted(entries: Column, details: Sequence[str],
                          freq: str = "freq") -> Column:
    """Sort an array of (_neg_freq, details...) structs and restore freq.

    Ordering: freq descending, then each detail ascending in code-point
    order (Spark compares strings by their UTF-8 bytes, which preserves
    code-point order).
    """
    ordered = F.sort_array(entries)
    return F.transform(ordered, lambda e: F.struct(
        *[e[d].alias(d) for d in details], (-e[_NEG]).alias(freq)))


def nest_counts(counted: DataFrame, keys: Sequence[str], details: Sequence[str],
                freq: str = "freq", reports: str = "reports") -> DataFrame:
    """Gather already counted rows (keys, details, freq) into sorted lists."""
    entry = F.struct(F.negative(F.col(freq)).alias(_NEG), *[F.col(d) for d in details])
    nested = counted.groupBy(*keys).agg(F.collect_list(entry).alias("_entries"))
    return nested.select(*keys, report_entries_sorted(
        F.col("_entries"), details, freq).alias(reports))


def frequency_report(df: DataFrame, keys: Sequence[str], details: Sequence[str],
                     freq: str = "freq", reports: str = "reports") -> DataFrame:
    """Per key, the frequency-ranked list of distinct detail tuples.

    Blanks (null or '') are '' and form groups and entries like any other
    value. Lists are never truncated.
    """
    counted = count_by(df, [*keys, *details], freq)
    return nest_counts(counted, keys, details, freq, reports)
