"""Data-quality audits of the delivered crime and search tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.text import (
    blank_to_empty, clean_text, file_month, force_from_source_file, not_blank,
)
from patrolstat.plans.searches import SEARCH_SUFFIX
from patrolstat.plans.sqlparts import blank
from patrolstat.plans.street import NO_SUSPECT, force_sql
from patrolstat.sources.tables import read_table

STREET_TABLE_COLUMNS = [
    "crime_id", "month", "reported_by", "falls_within", "longitude", "latitude",
    "location", "lsoa_code", "lsoa_name", "crime_type", "outcome", "context",
    "source_file",
]

# Size of the HyperLogLog sketches, as a power of two: a standard error below
# 1% keeps every estimate well inside a 5% relative error. Sketches of groups
# with few values stay small.
SKETCH_LOG_SIZE = 14


def duplicate_crime_ids(crimes: DataFrame) -> DataFrame:
    """Crime ids on two or more rows: copies, and distinct row versions.

    Rows are first counted per id and version (blanks as ''), a partial
    aggregate that collapses exact repeats before any shuffle; the second
    aggregate sums copies and counts versions per id. The digest of its
    fields stands for a version, so that the text columns are not shuffled.
    """
    rows = clean_text(crimes.where(not_blank("crime_id")).select(*STREET_TABLE_COLUMNS))
    version = F.unhex(F.md5(F.to_json(F.array(*STREET_TABLE_COLUMNS))))
    versions = rows.groupBy("crime_id", version.alias("_version")).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("crime_id")
                    .agg(F.sum("_n").cast("bigint").alias("copies"),
                         F.count(F.lit(1)).alias("versions"))
                    .where(F.col("copies") >= 2))


def late_records_audit(crimes: DataFrame, searches: DataFrame) -> DataFrame:
    """Rows per table, filing force and file month, and how many of them
    belong to an earlier month than the file they came in."""
    def shaped(df: DataFrame, table: str, own_month: F.Column, suffix: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"),
                         force_from_source_file("source_file", suffix).alias("force"),
                         file_month("source_file").alias("file_month"),
                         blank_to_empty(own_month).alias("own_month"))

    rows = shaped(crimes, "street_crimes", F.col("month"), "-street.csv").unionByName(
        shaped(searches, "stop_searches", F.substring(F.col("search_date"), 1, 7), SEARCH_SUFFIX))
    late = (F.length("own_month") == 7) & (F.col("own_month") < F.col("file_month"))
    return (rows.groupBy("table_name", "force", "file_month")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late")))


def approx_distinct_crimes_by_force_month(crimes: DataFrame) -> DataFrame:
    """Estimated distinct crime ids per (falls_within, month), by a
    mergeable sketch rather than an exact distinct count."""
    return (crimes.where(not_blank("crime_id"))
                  .groupBy(blank_to_empty("falls_within").alias("falls_within"),
                           blank_to_empty("month").alias("month"))
                  .agg(F.hll_sketch_estimate(F.hll_sketch_agg("crime_id", SKETCH_LOG_SIZE))
                        .cast("double").alias("distinct_crimes")))


def approx_distinct_locations_by_area(crimes: DataFrame) -> DataFrame:
    """Estimated distinct location texts per lsoa_code, a blank one included.
    The sketch passes over empty texts, so each gets a character before it."""
    return (crimes.where(not_blank("lsoa_code"))
                  .groupBy("lsoa_code")
                  .agg(F.hll_sketch_estimate(F.hll_sketch_agg(
                      F.concat(F.lit("="), blank_to_empty("location")), SKETCH_LOG_SIZE))
                        .cast("double").alias("locations")))


def duplicate_crime_ids_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_crime_ids(read_table(spark, tables_dir, "street_crimes"))


def late_records_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_records_audit(read_table(spark, tables_dir, "street_crimes"),
                              read_table(spark, tables_dir, "stop_searches"))


def approx_distinct_crimes_by_force_month_from_tables(spark: SparkSession,
                                                      tables_dir: str) -> DataFrame:
    return approx_distinct_crimes_by_force_month(read_table(spark, tables_dir, "street_crimes"))


def approx_distinct_locations_by_area_from_tables(spark: SparkSession,
                                                  tables_dir: str) -> DataFrame:
    return approx_distinct_locations_by_area(read_table(spark, tables_dir, "street_crimes"))


# Reference SQL.
DUPLICATE_CRIME_IDS_SQL = f"""
SELECT crime_id, count(*) AS copies,
       count(DISTINCT [{", ".join(blank(c) for c in STREET_TABLE_COLUMNS)}]) AS versions
FROM street_crimes WHERE {blank('crime_id')} <> ''
GROUP BY crime_id HAVING count(*) >= 2
"""

LATE_RECORDS_AUDIT_SQL = f"""
SELECT table_name, force, file_month, count(*) AS rows,
       count(*) FILTER (WHERE length(own_month) = 7 AND own_month < file_month) AS late
FROM (
  SELECT 'street_crimes' AS table_name, {force_sql('source_file', '-street.csv')} AS force,
         substr({blank('source_file')}, 1, 7) AS file_month, {blank('month')} AS own_month
  FROM street_crimes
  UNION ALL
  SELECT 'stop_searches', {force_sql('source_file', SEARCH_SUFFIX)},
         substr({blank('source_file')}, 1, 7), substr({blank('search_date')}, 1, 7)
  FROM stop_searches) AS t
GROUP BY ALL
"""

# Exact distinct counts that the estimates approximate.
EXACT_DISTINCT_CRIMES_BY_FORCE_MONTH_SQL = f"""
SELECT {blank('falls_within')} AS falls_within, {blank('month')} AS month,
       count(DISTINCT crime_id) AS distinct_crimes
FROM street_crimes WHERE {blank('crime_id')} <> '' GROUP BY ALL
"""

EXACT_DISTINCT_LOCATIONS_BY_AREA_SQL = f"""
SELECT lsoa_code, count(DISTINCT {blank('location')}) AS locations
FROM street_crimes WHERE {blank('lsoa_code')} <> '' GROUP BY ALL
"""


def crime_type_monthly_counts(crimes: DataFrame) -> DataFrame:
    """Crimes per crime month and crime type, with how many closed with no
    suspect identified: the monthly trend behind the classifier's base
    rates. Rows count in their own month, late-filed ones included."""
    rows = clean_text(crimes.select("month", "crime_type", "outcome"))
    hit = F.when(F.col("outcome") == NO_SUSPECT, 1).otherwise(0)
    return (rows.groupBy("month", "crime_type")
                .agg(F.count(F.lit(1)).alias("crimes"),
                     F.sum(hit).cast("bigint").alias("no_suspect")))


def outcome_type_counts(outcomes: DataFrame) -> DataFrame:
    """Outcome events per outcome type (blank as ''), and the number of
    distinct crimes each type was published for."""
    rows = clean_text(outcomes.select("crime_id", "outcome_type"))
    per_crime = rows.groupBy("outcome_type", "crime_id").agg(F.count(F.lit(1)).alias("_n"))
    return (per_crime.groupBy("outcome_type")
                     .agg(F.sum("_n").cast("bigint").alias("events"),
                          F.count(F.lit(1)).alias("crimes")))


def crime_type_monthly_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crime_type_monthly_counts(read_table(spark, tables_dir, "street_crimes"))


def outcome_type_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcome_type_counts(read_table(spark, tables_dir, "crime_outcomes"))


CRIME_TYPE_MONTHLY_COUNTS_SQL = f"""
SELECT {blank('month')} AS month, {blank('crime_type')} AS crime_type, count(*) AS crimes,
       count(*) FILTER (WHERE outcome = '{NO_SUSPECT}') AS no_suspect
FROM street_crimes GROUP BY ALL
"""

OUTCOME_TYPE_COUNTS_SQL = f"""
SELECT {blank('outcome_type')} AS outcome_type, count(*) AS events,
       count(DISTINCT crime_id) AS crimes
FROM crime_outcomes GROUP BY ALL
"""
