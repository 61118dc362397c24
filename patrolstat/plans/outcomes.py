"""Outcome events: files delivered again, late events, and how departments'
searches and crimes end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.text import (
    blank_to_empty, clean_text, file_month, force_from_source_file, not_blank,
)
from patrolstat.operators.frequency import count_by
from patrolstat.plans.searches import SEARCH_SUFFIX
from patrolstat.schemas import OUTCOME_COLUMNS
from patrolstat.sources.tables import read_table

DELIVERED_COLUMNS = [*OUTCOME_COLUMNS, "source_file", "delivered_at"]
EVENT_COLUMNS = ["crime_id", "month", "outcome_type", "source_file"]
LATE_AFTER_MONTHS = 6
MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"

# Search outcomes in the wording that crime outcomes use.
CRIME_WORDING = {
    "Offender cautioned": "Offender given a caution",
    "Offender given drugs possession warning": "Offender given a drugs possession warning",
}


def refreshed_outcomes(deliveries: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The stored outcome events after ``deliveries`` have come in: of each
    file only the rows of its newest delivery, each distinct row once.

    Older deliveries and ones that came before change nothing, so a run that
    was stopped can be repeated. The newest time per file comes from a
    partial aggregate; only (file, time) pairs are compared with it.
    """
    rows = clean_text(deliveries.select(*DELIVERED_COLUMNS))
    if stored is not None:
        rows = rows.union(stored.select(*DELIVERED_COLUMNS))
    newest = rows.groupBy("source_file").agg(F.max("delivered_at").alias("delivered_at"))
    return rows.join(newest, ["source_file", "delivered_at"]).select(*DELIVERED_COLUMNS).distinct()


def month_number(month: Column) -> Column:
    """Months since year 0 of a yyyy-MM text; null for any other text."""
    return F.when(month.rlike(MONTH_PATTERN), F.substring(month, 1, 4).try_cast("int") * 12
                  + F.substring(month, 6, 2).try_cast("int"))


def outcome_late_audit(outcomes: DataFrame, refreshed: DataFrame, crimes: DataFrame) -> DataFrame:
    """Per force its distinct outcome events, those published more than six
    months after the crime's first month, and those that lack a month."""
    events = clean_text(outcomes.select(*EVENT_COLUMNS).union(refreshed.select(*EVENT_COLUMNS))).distinct()
    first = (crimes.where(not_blank("crime_id")).groupBy("crime_id")
                   .agg(F.min(month_number(F.col("month"))).alias("crime_month")))
    age = month_number(file_month("source_file")) - F.col("crime_month")
    return (events.join(first, "crime_id", "left")
                  .groupBy(force_from_source_file("source_file", "-outcomes.csv").alias("force"))
                  .agg(F.count(F.lit(1)).alias("events"),
                       F.count_if(age > LATE_AFTER_MONTHS).alias("late"),
                       F.count_if(age.isNull()).alias("undated")))


def department_outcome_comparison(searches: DataFrame, crimes: DataFrame) -> DataFrame:
    """Per force and outcome, how many of its searches and of its crimes end
    so, and their share of the force's searches and crimes (null without any)."""
    def counted(rows: DataFrame, suffix: str, outcome: Column, name: str) -> DataFrame:
        return count_by(rows.select(force_from_source_file("source_file", suffix).alias("force"),
                                    outcome.alias("outcome")), ["force", "outcome"], name)

    outcome = blank_to_empty("outcome")
    wording = F.create_map(*[F.lit(x) for pair in CRIME_WORDING.items() for x in pair])
    both = counted(searches, SEARCH_SUFFIX, F.coalesce(F.try_element_at(wording, outcome), outcome), "searches").join(
        counted(crimes, "-street.csv", outcome, "crimes"), ["force", "outcome"], "full")
    both = both.fillna(0, ["searches", "crimes"])
    totals = both.groupBy("force").agg(F.sum("searches").alias("all_searches"), F.sum("crimes").alias("all_crimes"))
    return both.join(totals, "force").select(
        "force", "outcome", "searches", "crimes",
        F.try_divide("searches", "all_searches").alias("search_share"),
        F.try_divide("crimes", "all_crimes").alias("crime_share"))


def outcome_files_refresh_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refreshed_outcomes(read_table(spark, tables_dir, "outcome_deliveries"))


def crime_outcome_late_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcome_late_audit(read_table(spark, tables_dir, "crime_outcomes"),
                              outcome_files_refresh_from_tables(spark, tables_dir),
                              read_table(spark, tables_dir, "street_crimes"))


def department_outcome_comparison_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return department_outcome_comparison(read_table(spark, tables_dir, "stop_searches"),
                                         read_table(spark, tables_dir, "street_crimes"))


# Reference SQL.
OUTCOME_FILES_REFRESH_SQL = f"""
SELECT DISTINCT {", ".join(f"coalesce({c}, '') AS {c}" for c in DELIVERED_COLUMNS)}
FROM outcome_deliveries AS d
WHERE delivered_at = (SELECT max(delivered_at) FROM outcome_deliveries AS n WHERE n.source_file = d.source_file)
"""


def _force(suffix: str) -> str:
    return rf"regexp_replace(regexp_replace(split_part(source_file, '/', -1), '^\d{{4}}-\d\d-', ''), '{suffix}$', '')"


def _number(month: str) -> str:
    return (rf"CASE WHEN regexp_full_match({month}, '\d{{4}}-(0[1-9]|1[0-2])') "
            f"THEN CAST({month}[1:4] AS INT) * 12 + CAST({month}[6:7] AS INT) END")


CRIME_OUTCOME_LATE_AUDIT_SQL = f"""
WITH events AS (
  SELECT crime_id, month, coalesce(outcome_type, '') AS outcome_type, source_file FROM crime_outcomes
  UNION SELECT crime_id, month, outcome_type, source_file FROM ({OUTCOME_FILES_REFRESH_SQL}) AS r),
first AS (SELECT crime_id, min({_number("month")}) AS m FROM street_crimes WHERE crime_id <> '' GROUP BY crime_id),
aged AS (SELECT {_force("-outcomes.csv")} AS force, {_number("source_file[1:7]")} - m AS age
         FROM events LEFT JOIN first USING (crime_id))
SELECT force, count(*), count(*) FILTER (age > 6), count(*) FILTER (age IS NULL) FROM aged GROUP BY force
"""

DEPARTMENT_OUTCOME_COMPARISON_SQL = f"""
WITH rows AS (
  SELECT {_force("-stop-and-search.csv")} AS force, CASE coalesce(outcome, '')
    {" ".join(f"WHEN '{a}' THEN '{b}'" for a, b in CRIME_WORDING.items())} ELSE coalesce(outcome, '') END AS outcome,
    1 AS s, 0 AS c FROM stop_searches
  UNION ALL SELECT {_force("-street.csv")}, coalesce(outcome, ''), 0, 1 FROM street_crimes),
counts AS (SELECT force, outcome, sum(s) AS s, sum(c) AS c FROM rows GROUP BY ALL)
SELECT force, outcome, CAST(s AS BIGINT), CAST(c AS BIGINT),
  s / nullif(sum(s) OVER (PARTITION BY force), 0), c / nullif(sum(c) OVER (PARTITION BY force), 0) FROM counts
"""
