"""Street crimes: enrichment with the area profile and the crime reports.

Enrichment pairs each crime with every area-profile row of exactly equal
lsoa_code and lsoa_name (an inner equi-join on both columns). A crime with
a blank, unknown or differently spelt area is dropped; one whose LSOA has
two profile rows (two names or regions) appears twice. The crime table is
the large, skewed side (one city-centre LSOA may hold a large share of all
rows): AQE broadcasts the profile when its measured size is small and
otherwise splits the skewed partitions of the sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.text import clean_text, force_from_source_file, not_blank
from patrolstat.operators.frequency import count_by, frequency_report
from patrolstat.operators.joins import prepare_small_side
from patrolstat.plans.areas import AREA_PROFILE_SQL, area_profile
from patrolstat.plans.sqlparts import blank, report_sql
from patrolstat.schemas import (
    AREA_KEYS, CLASS_LEVELS, ML_DATASET_COLUMNS, STREET_ENRICHED_COLUMNS,
    STREET_ENRICHED_GEO_COLUMNS,
)
from patrolstat.sources.stored_table import written
from patrolstat.sources.tables import read_table

NO_SUSPECT = "Investigation complete; no suspect identified"
CRIME_DETAILS = ["crime_type", "outcome"]


def enrichment_areas(profile: DataFrame) -> DataFrame:
    """The profile's join columns, stored once, measured and prepared for
    joining (see ``operators.joins``); reuse it to enrich several batches of
    crimes."""
    return prepare_small_side(written(profile.select(*AREA_KEYS), "areas"))


def enrich_crimes(crimes: DataFrame, profile: DataFrame, columns: list[str],
                  areas: DataFrame | None = None) -> DataFrame:
    """Crimes paired with their area rows, projected to ``columns``.

    ``columns`` name area columns (lsoa_code, lsoa_name and the class
    levels) and crime columns; blanks come out as ''. ``areas`` is an
    already prepared ``enrichment_areas(profile)``.
    """
    crime_cols = [c for c in columns if c not in AREA_KEYS]
    located = crimes.where(not_blank("lsoa_code") & not_blank("lsoa_name"))
    c = clean_text(located.select("lsoa_code", "lsoa_name", *crime_cols))
    prepared = areas if areas is not None else enrichment_areas(profile)
    return c.join(prepared, ["lsoa_code", "lsoa_name"]).select(*columns)


def street_enriched(crimes: DataFrame, profile: DataFrame,
                    areas: DataFrame | None = None) -> DataFrame:
    return enrich_crimes(crimes, profile, STREET_ENRICHED_COLUMNS, areas)


def street_enriched_geo(crimes: DataFrame, profile: DataFrame) -> DataFrame:
    return enrich_crimes(crimes, profile, STREET_ENRICHED_GEO_COLUMNS)


def ml_dataset(crimes: DataFrame, profile: DataFrame) -> DataFrame:
    return enrich_crimes(crimes, profile, ML_DATASET_COLUMNS)


def crime_by_area(enriched: DataFrame) -> DataFrame:
    """Per area and classification, the ranked (crime_type, outcome) list."""
    return frequency_report(enriched, AREA_KEYS, CRIME_DETAILS)


def crimes_by_classification(enriched: DataFrame) -> DataFrame:
    """Crimes per classification and crime type, and how many LSOAs."""
    return (enriched.groupBy(*CLASS_LEVELS, "crime_type")
                    .agg(F.count(F.lit(1)).alias("crimes"),
                         F.count_distinct("lsoa_code").alias("areas")))


def unmatched_areas(crimes: DataFrame, profile: DataFrame) -> DataFrame:
    """Areas (lsoa_code, lsoa_name) whose crimes enrichment drops, with the
    number of crimes and the reason.

    Crimes are first counted per (lsoa_code, lsoa_name) with a partial
    aggregate, so the joins against the profile see one row per distinct
    area text rather than one per crime; AQE picks their strategy.
    """
    per_area = count_by(crimes, ["lsoa_code", "lsoa_name"], "crimes")
    area_pairs = profile.select("lsoa_code", "lsoa_name").distinct()
    pairs = area_pairs.withColumn("_matched", F.lit(True))
    codes = area_pairs.select("lsoa_code").distinct().withColumn("_known", F.lit(True))
    flagged = (per_area.join(pairs, ["lsoa_code", "lsoa_name"], "left")
                       .join(codes, ["lsoa_code"], "left"))
    reason = (F.when((F.col("lsoa_code") == "") | (F.col("lsoa_name") == ""), "blank_area")
               .when(F.col("_matched").isNotNull(), F.lit(None))
               .when(F.col("_known").isNotNull(), "name_mismatch")
               .otherwise("unknown_code"))
    return (flagged.select("lsoa_code", "lsoa_name", "crimes", reason.alias("reason"))
                   .where(F.col("reason").isNotNull()))


def unmatched_crimes_audit(crimes: DataFrame, profile: DataFrame) -> DataFrame:
    """Crimes that enrichment drops, counted by reason."""
    return (unmatched_areas(crimes, profile).groupBy("reason")
            .agg(F.sum("crimes").cast("bigint").alias("crimes")))


def street_outcome_counts(crimes: DataFrame) -> DataFrame:
    """Raw crimes per last outcome category (blank outcome as '')."""
    return count_by(crimes, ["outcome"])


def street_outcomes_by_force(crimes: DataFrame) -> DataFrame:
    """Crimes per filing department (from the file name) and outcome."""
    forced = crimes.select(
        force_from_source_file("source_file", "-street.csv").alias("force"), "outcome")
    return count_by(forced, ["force", "outcome"])


def no_suspect_rate_by_crime_type(crimes: DataFrame) -> DataFrame:
    """Share of crimes per crime type closed with no suspect identified."""
    hit = F.when(F.col("outcome") == NO_SUSPECT, 1).otherwise(0)
    return (clean_text(crimes.select("crime_type", "outcome"))
            .groupBy("crime_type")
            .agg(F.count(F.lit(1)).alias("crimes"), F.sum(hit).cast("bigint").alias("no_suspect"))
            .withColumn("rate", F.col("no_suspect") / F.col("crimes")))


def _profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_profile(read_table(spark, tables_dir, "area_classes"),
                        read_table(spark, tables_dir, "postcode_areas"))


def _crimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "street_crimes")


def street_enriched_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return street_enriched(_crimes(spark, tables_dir), _profile(spark, tables_dir))


def street_enriched_geo_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return street_enriched_geo(_crimes(spark, tables_dir), _profile(spark, tables_dir))


def ml_dataset_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml_dataset(_crimes(spark, tables_dir), _profile(spark, tables_dir))


def crime_by_area_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crime_by_area(street_enriched_from_tables(spark, tables_dir))


def crimes_by_classification_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crimes_by_classification(street_enriched_from_tables(spark, tables_dir))


def unmatched_crimes_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_crimes_audit(_crimes(spark, tables_dir), _profile(spark, tables_dir))


def street_outcome_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return street_outcome_counts(_crimes(spark, tables_dir))


def street_outcomes_by_force_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return street_outcomes_by_force(_crimes(spark, tables_dir))


def no_suspect_rate_by_crime_type_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return no_suspect_rate_by_crime_type(_crimes(spark, tables_dir))


# Reference SQL.
def enriched_sql(crime_columns: list[str], crimes: str = "street_crimes") -> str:
    """Reference SQL pairing crimes (a table name or a parenthesised
    SELECT) with the area profile."""
    picked = ", ".join(f"{blank('s.' + c)} AS {c}" for c in crime_columns)
    return f"""
SELECT a.lsoa_code, a.lsoa_name, a.super_group, a.area_group, a.sub_group, {picked}
FROM {crimes} AS s
JOIN ({AREA_PROFILE_SQL}) AS a
  ON a.lsoa_code = s.lsoa_code AND a.lsoa_name = s.lsoa_name
WHERE {blank('s.lsoa_code')} <> '' AND {blank('s.lsoa_name')} <> ''
"""


STREET_ENRICHED_SQL = enriched_sql(["crime_type", "outcome"])
STREET_ENRICHED_GEO_SQL = enriched_sql(
    ["month", "longitude", "latitude", "crime_type", "outcome"])
ML_DATASET_SQL = enriched_sql(
    ["crime_type", "outcome", "month", "longitude", "latitude", "location"])

CRIME_BY_AREA_SQL = report_sql(STREET_ENRICHED_SQL, AREA_KEYS, CRIME_DETAILS)

CRIMES_BY_CLASSIFICATION_SQL = f"""
SELECT super_group, area_group, sub_group, crime_type, count(*) AS crimes,
       count(DISTINCT lsoa_code) AS areas
FROM ({STREET_ENRICHED_SQL}) AS e GROUP BY ALL
"""

UNMATCHED_CRIMES_AUDIT_SQL = f"""
WITH p AS ({AREA_PROFILE_SQL}),
s AS (SELECT {blank('lsoa_code')} AS lsoa_code, {blank('lsoa_name')} AS lsoa_name
      FROM street_crimes),
r AS (
  SELECT CASE
    WHEN s.lsoa_code = '' OR s.lsoa_name = '' THEN 'blank_area'
    WHEN EXISTS (SELECT 1 FROM p WHERE p.lsoa_code = s.lsoa_code
                 AND p.lsoa_name = s.lsoa_name) THEN NULL
    WHEN EXISTS (SELECT 1 FROM p WHERE p.lsoa_code = s.lsoa_code) THEN 'name_mismatch'
    ELSE 'unknown_code' END AS reason
  FROM s)
SELECT reason, count(*) AS crimes FROM r WHERE reason IS NOT NULL GROUP BY reason
"""

STREET_OUTCOME_COUNTS_SQL = f"""
SELECT {blank('outcome')} AS outcome, count(*) AS freq FROM street_crimes GROUP BY ALL
"""


def force_sql(column: str, suffix: str) -> str:
    """SQL for the filing department named in a source_file text."""
    name = f"regexp_replace(string_split({blank(column)}, '/')[-1], '^[0-9]{{4}}-[0-9]{{2}}-', '')"
    return (f"CASE WHEN suffix({name}, '{suffix}') "
            f"THEN left({name}, length({name}) - {len(suffix)}) ELSE {name} END")


STREET_OUTCOMES_BY_FORCE_SQL = f"""
SELECT {force_sql('source_file', '-street.csv')} AS force, {blank('outcome')} AS outcome,
       count(*) AS freq
FROM street_crimes GROUP BY ALL
"""

NO_SUSPECT_RATE_BY_CRIME_TYPE_SQL = f"""
SELECT {blank('crime_type')} AS crime_type, count(*) AS crimes,
       count(*) FILTER (WHERE outcome = '{NO_SUSPECT}') AS no_suspect,
       count(*) FILTER (WHERE outcome = '{NO_SUSPECT}') / count(*) AS rate
FROM street_crimes GROUP BY ALL
"""
