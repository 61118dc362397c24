"""Reports shaped as documents and as bracketed report text.

Documents keep the report's list order and show blank fields as '' so
that every key is present; ``freq`` stays a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, LongType, StringType, StructField, StructType,
)

from patrolstat.plans.searches import (
    ETHNICITY_DETAILS, ETHNICITY_KEYS, SEARCHES_BY_ETHNICITY_SQL,
    SEARCHES_BY_GENDER_HOUR_SQL,
    SEARCHES_WITH_HOUR_SQL,
    searches_by_gender_hour_from_tables, searches_by_ethnicity_from_tables,
)
from patrolstat.plans.street import CRIME_BY_AREA_SQL, crime_by_area_from_tables
from patrolstat.sources.report_text import format_report_lines


def _entries(details: list[str]) -> ArrayType:
    return ArrayType(StructType(
        [StructField(d, StringType()) for d in details] + [StructField("freq", LongType())]))


AREA_DOCUMENT_SCHEMA = StructType(
    [StructField(c, StringType()) for c in
     ["lsoa_code", "lsoa_name", "super_group", "group", "sub_group"]]
    + [StructField("reports", _entries(["crime_type", "outcome"]))])
ETHNICITY_DOCUMENT_SCHEMA = StructType(
    [StructField("ethnicity", StringType()), StructField("age", StringType()),
     StructField("reports", _entries(ETHNICITY_DETAILS))])
GENDER_DOCUMENT_SCHEMA = StructType(
    [StructField("gender", StringType()), StructField("age", StringType()),
     StructField("hour", StringType()),
     StructField("reports", _entries(
         ["obj_of_search", "outcome", "outcome_linked", "clothing_removal"]))])


def area_documents(report: DataFrame) -> DataFrame:
    """Crime-by-area rows as documents; ``area_group`` is stored as ``group``."""
    return report.select("lsoa_code", "lsoa_name", "super_group",
                         F.col("area_group").alias("group"), "sub_group", "reports")


def ethnicity_documents(report: DataFrame) -> DataFrame:
    return report.select(F.col("self_ethnicity").alias("ethnicity"),
                         F.col("age_range").alias("age"), "reports")


def gender_documents(report: DataFrame) -> DataFrame:
    return report.select("gender", F.col("age_range").alias("age"), "hour", "reports")


def report_text_export(report: DataFrame) -> DataFrame:
    """The ethnicity report as bracketed text lines (column ``line``)."""
    return format_report_lines(report, ETHNICITY_KEYS, ETHNICITY_DETAILS)


def legacy_report_text(lines: DataFrame) -> DataFrame:
    """Report text with every parenthesis removed, as older consumers of
    the report expect. Grouping happened before, so groups differing only
    in parentheses stay separate lines."""
    return lines.select(F.translate("line", "()", "").alias("line"))


def area_documents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_documents(crime_by_area_from_tables(spark, tables_dir))


def ethnicity_documents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ethnicity_documents(searches_by_ethnicity_from_tables(spark, tables_dir))


def gender_documents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gender_documents(searches_by_gender_hour_from_tables(spark, tables_dir))


def report_text_export_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_text_export(searches_by_ethnicity_from_tables(spark, tables_dir))


def legacy_report_text_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legacy_report_text(report_text_export_from_tables(spark, tables_dir))


# Reference SQL.
AREA_DOCUMENTS_SQL = f"""
SELECT lsoa_code, lsoa_name, super_group, area_group AS "group", sub_group, reports
FROM ({CRIME_BY_AREA_SQL}) AS r
"""

ETHNICITY_DOCUMENTS_SQL = f"""
SELECT self_ethnicity AS ethnicity, age_range AS age, reports
FROM ({SEARCHES_BY_ETHNICITY_SQL}) AS r
"""

GENDER_DOCUMENTS_SQL = f"""
SELECT gender, age_range AS age, hour, reports
FROM ({SEARCHES_BY_GENDER_HOUR_SQL}) AS r
"""

REPORT_TEXT_EXPORT_SQL = f"""
SELECT self_ethnicity || ',' || age_range || ',[' ||
       string_agg(obj_of_search || ',' || outcome || ',' || outcome_linked || ','
                  || CAST(freq AS VARCHAR), ', '
                  ORDER BY freq DESC, obj_of_search, outcome, outcome_linked) || ']' AS line
FROM (SELECT self_ethnicity, age_range, obj_of_search, outcome, outcome_linked,
             count(*) AS freq
      FROM ({SEARCHES_WITH_HOUR_SQL}) AS s GROUP BY ALL) AS counted
GROUP BY self_ethnicity, age_range
"""

LEGACY_REPORT_TEXT_SQL = f"""
SELECT translate(line, '()', '') AS line FROM ({REPORT_TEXT_EXPORT_SQL}) AS t
"""

# Number of documents and of searches they cover, for a collection holding
# the ethnicity documents once.
ETHNICITY_COLLECTION_TOTALS_SQL = """
SELECT (SELECT count(*) FROM (SELECT DISTINCT coalesce(self_ethnicity, ''),
                                     coalesce(age_range, '') FROM stop_searches)) AS documents,
       (SELECT count(*) FROM stop_searches) AS searches
"""

ETHNICITY_RERUN_COUNTS_SQL = """
SELECT 2 * n AS after_appends, n AS after_overwrite
FROM (SELECT count(*) AS n FROM (SELECT DISTINCT coalesce(self_ethnicity, ''),
                                        coalesce(age_range, '') FROM stop_searches))
"""
