"""File-to-file jobs: flat CSV exports, header stripping, and reading
written job output back, as jobs pass data to one another through files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.plans.street import crime_by_area
from patrolstat.schemas import (
    STOP_SEARCH_COLUMNS, STOP_SEARCH_EXTRACT_COLUMNS, STREET_ENRICHED_COLUMNS,
)
from patrolstat.sources.csv_files import read_csv, write_csv


def strip_header(spark: SparkSession, source: str, target: str,
                 columns: list[str] | None = None, mode: str = "error") -> None:
    """Copy a headed CSV dataset (files at any depth, a header in every
    file) to ``target`` as headerless CSV. Every data row is kept."""
    rows = read_csv(spark, source, columns or STOP_SEARCH_COLUMNS, header=True,
                    recursive=True, drop_malformed=False)
    write_csv(rows, target, mode=mode)


def read_stop_search_copy(spark: SparkSession, path: str) -> DataFrame:
    """A headerless copy of stop-and-search files, 15 text columns."""
    return read_csv(spark, path, STOP_SEARCH_COLUMNS, header=False, drop_malformed=False)


def read_stop_search_extract(spark: SparkSession, path: str) -> DataFrame:
    """Headerless extract CSV written by ``write_csv``, 9 text columns."""
    return read_csv(spark, path, STOP_SEARCH_EXTRACT_COLUMNS, header=False,
                    drop_malformed=False)


def read_enriched_csv(spark: SparkSession, path: str) -> DataFrame:
    """Enriched crimes written as headerless CSV; every line is data."""
    return read_csv(spark, path, STREET_ENRICHED_COLUMNS, header=False, drop_malformed=False)


def crime_by_area_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The crime-by-area report built from enrichment output files."""
    return crime_by_area(read_enriched_csv(spark, path))


def collection_totals(documents: DataFrame) -> DataFrame:
    """One row: the number of documents and the sum of ``freq`` over every
    report entry of every document (0 and 0 for an empty collection)."""
    entry_sum = F.aggregate("reports", F.lit(0).cast("bigint"),
                            lambda acc, e: acc + F.coalesce(e["freq"], F.lit(0)))
    return documents.agg(
        F.count(F.lit(1)).alias("documents"),
        F.coalesce(F.sum(entry_sum), F.lit(0)).cast("bigint").alias("searches"))
