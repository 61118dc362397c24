"""Months in which recorded crime shifts to a new level.

Changes in recording practice show as steps in monthly counts. Pettitt's
rank test finds the most likely step of a series; the series is cut there
and both sides are tested again, until no step is left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.text import clean_text
from patrolstat.plans.outcomes import MONTH_PATTERN, month_number
from patrolstat.sources.tables import read_table

SIGNIFICANT = 0.05
SHIFT_SCHEMA = ("falls_within string, crime_type string, month string, before double, after double, "
                "p_value double")


def level_shifts(counts: np.ndarray, start: int = 0) -> Iterator[tuple[int, float, float, float]]:
    """(position, mean before, mean after, p) of every shift in ``counts``:
    the position where the new level begins and the means of the two runs."""
    n = len(counts)
    if n < 2:
        return
    # Cell (i, j) tells whether the series rises (1) or falls (-1) from i to j.
    signs = np.sign(counts[None, :] - counts[:, None])
    rises = np.array([signs[:k, k:].sum() for k in range(1, n)])
    k = int(np.abs(rises).argmax()) + 1
    p = 2 * math.exp(-6 * float(rises[k - 1]) ** 2 / (n ** 3 + n ** 2))
    if p <= SIGNIFICANT:
        yield start + k, float(counts[:k].mean()), float(counts[k:].mean()), p
        yield from level_shifts(counts[:k], start)
        yield from level_shifts(counts[k:], start + k)


def crime_count_shifts(crimes: DataFrame) -> DataFrame:
    """Per force and crime type the months in which its monthly count shifts,
    the mean counts around the shift and its p-value. Months without crimes
    count as 0, from the table's first month to its last.

    Crimes are counted first, so a series has a number per month only.
    """
    months = clean_text(crimes.select("falls_within", "crime_type", "month")).where(
        F.col("month").rlike(MONTH_PATTERN)).withColumn("number", month_number(F.col("month")))
    counts = months.groupBy("falls_within", "crime_type", "number").agg(F.count(F.lit(1)).alias("crimes"))
    first, last = months.agg(F.min("number"), F.max("number")).first()

    def shifts(key: tuple[str, str], rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(last - first + 1, np.int64)
        series[rows["number"] - first] = rows["crimes"]
        found = []
        for k, before, after, p in level_shifts(series):
            year, month = divmod(first + k - 1, 12)
            found.append((*key, f"{year:04}-{month + 1:02}", before, after, p))
        return pd.DataFrame(found, columns=["falls_within", "crime_type", "month", "before", "after", "p_value"])

    return counts.groupBy("falls_within", "crime_type").applyInPandas(shifts, SHIFT_SCHEMA)


def crime_count_shifts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crime_count_shifts(read_table(spark, tables_dir, "street_crimes"))
