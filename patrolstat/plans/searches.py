"""Stop-and-search reports.

Each report is a frequency report (see ``operators.frequency``): count
rows per (keys, details) with map-side partial aggregation, then gather
and sort one list per key. The largest group (e.g. White British 18-24)
is pre-aggregated before the shuffle, and its list holds one entry per
distinct detail tuple.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.text import (
    blank_to_empty, clean_text, extract_hour, force_from_source_file,
)
from patrolstat.operators.frequency import count_by, frequency_report
from patrolstat.plans.sqlparts import blank, report_sql
from patrolstat.plans.street import force_sql
from patrolstat.schemas import STOP_SEARCH_COLUMNS, STOP_SEARCH_EXTRACT_COLUMNS
from patrolstat.sources.tables import read_table

ETHNICITY_KEYS = ["self_ethnicity", "age_range"]
ETHNICITY_DETAILS = ["obj_of_search", "outcome", "outcome_linked"]
GENDER_HOUR_KEYS = ["gender", "age_range", "hour"]
GENDER_HOUR_DETAILS = ["obj_of_search", "outcome", "outcome_linked", "clothing_removal"]
LEGISLATION_DETAILS = ["outcome", "outcome_linked"]
SEARCH_SUFFIX = "-stop-and-search.csv"


def stop_search_extract(searches: DataFrame) -> DataFrame:
    """Nine reporting fields; longitude before latitude, officer-defined
    ethnicity. Values are copied unchanged, blanks as ''."""
    return clean_text(searches.select(*STOP_SEARCH_EXTRACT_COLUMNS))


def stop_search_fields(searches: DataFrame) -> DataFrame:
    """The 15 delivered fields of each search, blanks as ''."""
    return clean_text(searches.select(*STOP_SEARCH_COLUMNS))


def searches_by_ethnicity(searches: DataFrame) -> DataFrame:
    return frequency_report(searches, ETHNICITY_KEYS, ETHNICITY_DETAILS)


def with_hour(searches: DataFrame) -> DataFrame:
    """Add ``hour``: the local hour as written in search_date."""
    return searches.withColumn("hour", extract_hour("search_date"))


def searches_by_gender_hour(searches: DataFrame) -> DataFrame:
    return frequency_report(with_hour(searches), GENDER_HOUR_KEYS, GENDER_HOUR_DETAILS)


def outcomes_by_legislation(searches: DataFrame) -> DataFrame:
    return frequency_report(searches, ["legislation"], LEGISLATION_DETAILS)


def with_force(searches: DataFrame) -> DataFrame:
    return searches.withColumn(
        "force", force_from_source_file("source_file", SEARCH_SUFFIX))


def outcomes_by_force_legislation(searches: DataFrame) -> DataFrame:
    return frequency_report(with_force(searches), ["force", "legislation"],
                            LEGISLATION_DETAILS)


OFFSET_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}\z"
UTC_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def search_date_form(c: str) -> F.Column:
    """'blank', 'offset', 'utc', 'no_t' or 'other' for a date text."""
    d = blank_to_empty(c)
    return (F.when(d == "", "blank")
             .when(d.rlike(OFFSET_FORM), "offset")
             .when(d.rlike(UTC_FORM), "utc")
             .when(F.instr(d, "T") == 0, "no_t")
             .otherwise("other"))


def search_date_audit(searches: DataFrame) -> DataFrame:
    forms = searches.select(search_date_form("search_date").alias("form"))
    return count_by(forms, ["form"], "searches")


NOTHING_FOUND = "Nothing found - no further action"


def search_find_rate_by_ethnicity(searches: DataFrame) -> DataFrame:
    """Per self-defined ethnicity (blank as ''): searches, those with a
    recorded outcome other than nothing found, and their share. The same
    counts as the ethnicity report summed over age ranges and objects."""
    rows = clean_text(searches.select("self_ethnicity", "outcome"))
    found = F.when((F.col("outcome") != "") & (F.col("outcome") != NOTHING_FOUND), 1).otherwise(0)
    return (rows.groupBy("self_ethnicity")
                .agg(F.count(F.lit(1)).alias("searches"),
                     F.sum(found).cast("bigint").alias("found"))
                .withColumn("find_rate", F.col("found") / F.col("searches")))


def searches_by_force_month(searches: DataFrame) -> DataFrame:
    """Searches per filing force and the search's own month (the first 7
    characters of search_date, '' when blank), with how many of them were
    filed in a later monthly file. Late rows count in their own month."""
    month = F.substring(blank_to_empty("search_date"), 1, 7)
    file_month = F.substring(blank_to_empty("source_file"), 1, 7)
    rows = with_force(searches).select("force", month.alias("month"),
                                       file_month.alias("_file_month"))
    late = (F.length("month") == 7) & (F.col("month") < F.col("_file_month"))
    return (rows.groupBy("force", "month")
                .agg(F.count(F.lit(1)).alias("searches"),
                     F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late")))


def _searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_searches")


def stop_search_extract_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stop_search_extract(_searches(spark, tables_dir))


def searches_by_ethnicity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return searches_by_ethnicity(_searches(spark, tables_dir))


def searches_by_gender_hour_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return searches_by_gender_hour(_searches(spark, tables_dir))


def outcomes_by_legislation_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcomes_by_legislation(_searches(spark, tables_dir))


def outcomes_by_force_legislation_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcomes_by_force_legislation(_searches(spark, tables_dir))


def search_date_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_date_audit(_searches(spark, tables_dir))


def search_find_rate_by_ethnicity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_find_rate_by_ethnicity(_searches(spark, tables_dir))


def searches_by_force_month_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return searches_by_force_month(_searches(spark, tables_dir))


# Reference SQL.
STOP_SEARCH_EXTRACT_SQL = "SELECT " + ", ".join(
    f"{blank(c)} AS {c}" for c in STOP_SEARCH_EXTRACT_COLUMNS) + " FROM stop_searches"

STOP_SEARCH_FIELDS_SQL = "SELECT " + ", ".join(
    f"{blank(c)} AS {c}" for c in STOP_SEARCH_COLUMNS) + " FROM stop_searches"

_HOUR_SQL = ("CASE WHEN strpos(coalesce(search_date, ''), 'T') > 0 "
             "THEN split_part(substr(search_date, strpos(search_date, 'T') + 1), ':', 1) "
             "ELSE '' END")

SEARCHES_WITH_HOUR_SQL = (
    "SELECT " + ", ".join(f"{blank(c)} AS {c}" for c in STOP_SEARCH_COLUMNS)
    + f", {_HOUR_SQL} AS hour, {force_sql('source_file', SEARCH_SUFFIX)} AS force"
    + " FROM stop_searches")

SEARCHES_BY_ETHNICITY_SQL = report_sql(SEARCHES_WITH_HOUR_SQL, ETHNICITY_KEYS, ETHNICITY_DETAILS)
SEARCHES_BY_GENDER_HOUR_SQL = report_sql(
    SEARCHES_WITH_HOUR_SQL, GENDER_HOUR_KEYS, GENDER_HOUR_DETAILS)
OUTCOMES_BY_LEGISLATION_SQL = report_sql(
    SEARCHES_WITH_HOUR_SQL, ["legislation"], LEGISLATION_DETAILS)
OUTCOMES_BY_FORCE_LEGISLATION_SQL = report_sql(
    SEARCHES_WITH_HOUR_SQL, ["force", "legislation"], LEGISLATION_DETAILS)

SEARCH_DATE_AUDIT_SQL = f"""
SELECT CASE
  WHEN {blank('search_date')} = '' THEN 'blank'
  WHEN regexp_full_match(search_date, '{OFFSET_FORM[1:-2]}') THEN 'offset'
  WHEN regexp_full_match(search_date, '{UTC_FORM[1:-2]}') THEN 'utc'
  WHEN strpos(search_date, 'T') = 0 THEN 'no_t'
  ELSE 'other' END AS form, count(*) AS searches
FROM stop_searches GROUP BY ALL
"""

SEARCH_FIND_RATE_BY_ETHNICITY_SQL = f"""
SELECT {blank('self_ethnicity')} AS self_ethnicity, count(*) AS searches,
       count(*) FILTER (WHERE {blank('outcome')} NOT IN ('', '{NOTHING_FOUND}')) AS found,
       count(*) FILTER (WHERE {blank('outcome')} NOT IN ('', '{NOTHING_FOUND}')) / count(*)
         AS find_rate
FROM stop_searches GROUP BY ALL
"""

SEARCHES_BY_FORCE_MONTH_SQL = f"""
SELECT force, month, count(*) AS searches,
       count(*) FILTER (WHERE length(month) = 7 AND month < file_month) AS late
FROM (SELECT {force_sql('source_file', SEARCH_SUFFIX)} AS force,
             substr({blank('search_date')}, 1, 7) AS month,
             substr({blank('source_file')}, 1, 7) AS file_month
      FROM stop_searches) AS s
GROUP BY ALL
"""
