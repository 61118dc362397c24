"""Crime counts of areas beside those of areas of the same classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.text import clean_text, not_blank
from patrolstat.operators.joins import prepare_small_side
from patrolstat.plans.areas import AREA_PROFILE_SQL, area_profile_from_tables
from patrolstat.schemas import CLASS_LEVELS
from patrolstat.sources.stored_table import written
from patrolstat.sources.tables import read_table


def area_crime_rate(crimes: DataFrame, profile: DataFrame) -> DataFrame:
    """Crimes per area and month, with the area's classification, the number
    of areas of that class and their mean crimes in that month.

    Crimes count once where their area code and name are in ``profile``,
    however many rows match. Areas without crimes count as 0 in the mean.
    Crimes are counted before anything but the small profile is joined.
    """
    profile = written(profile.select("lsoa_code", "lsoa_name", *CLASS_LEVELS), "areas")
    names = prepare_small_side(profile.select("lsoa_code", "lsoa_name").distinct())
    located = crimes.where(not_blank("lsoa_code") & not_blank("lsoa_name"))
    counts = (clean_text(located.select("lsoa_code", "lsoa_name", "month"))
              .join(names, ["lsoa_code", "lsoa_name"], "left_semi")
              .groupBy("lsoa_code", "month").agg(F.count(F.lit(1)).alias("crimes")))
    classes = profile.select("lsoa_code", *CLASS_LEVELS).distinct()
    sizes = classes.groupBy(*CLASS_LEVELS).agg(F.count_distinct("lsoa_code").alias("class_areas"))
    rows = counts.join(classes, "lsoa_code")
    totals = rows.groupBy(*CLASS_LEVELS, "month").agg(F.sum("crimes").alias("total"))
    return (rows.join(totals, [*CLASS_LEVELS, "month"]).join(sizes, CLASS_LEVELS)
                .select("lsoa_code", "month", *CLASS_LEVELS, "crimes", "class_areas",
                        (F.col("total") / F.col("class_areas")).alias("class_mean")))


def area_crime_rate_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_crime_rate(read_table(spark, tables_dir, "street_crimes"),
                           area_profile_from_tables(spark, tables_dir))


# Reference SQL.
AREA_CRIME_RATE_SQL = f"""
WITH profile AS ({AREA_PROFILE_SQL}),
classes AS (SELECT DISTINCT lsoa_code, {", ".join(CLASS_LEVELS)} FROM profile),
counts AS (SELECT lsoa_code, month, count(*) AS crimes FROM street_crimes
           WHERE lsoa_code <> '' AND lsoa_name <> '' AND (lsoa_code, lsoa_name) IN (SELECT (lsoa_code, lsoa_name) FROM profile) GROUP BY ALL),
sizes AS (SELECT {", ".join(CLASS_LEVELS)}, count(DISTINCT lsoa_code) AS class_areas FROM classes GROUP BY ALL)
SELECT lsoa_code, month, {", ".join(CLASS_LEVELS)}, crimes, class_areas,
  sum(crimes) OVER (PARTITION BY {", ".join(CLASS_LEVELS)}, month) / class_areas
FROM counts JOIN classes USING (lsoa_code) JOIN sizes USING ({", ".join(CLASS_LEVELS)})
"""
