"""Read the project's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "area_classes", "postcode_areas", "street_crimes", "crime_outcomes",
    "stop_searches", "feed_lines", "outcome_deliveries",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet``; filters and projections applied later
    are pushed into the Parquet scan by the optimizer."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
