"""Likely areas of crimes whose area the profile does not know by its exact
code and name: misspelt, differently capitalised or renumbered ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.text import not_blank
from patrolstat.operators.similar_names import within_edits
from patrolstat.plans.areas import area_profile
from patrolstat.plans.street import unmatched_areas
from patrolstat.sources.tables import read_table

MOST_EDITS = 2


def _plain(name: str) -> Column:
    """A name without the differences that say nothing about its area."""
    return F.lower(F.trim(name))


def unmatched_area_links(crimes: DataFrame, profile: DataFrame) -> DataFrame:
    """Per unmatched (lsoa_code, lsoa_name) and its crimes: the known area
    with the nearest name, the edits between them, and how many areas are as
    near. Where several are, the row's own code decides, or none."""
    known = profile.where(not_blank("lsoa_name")).select("lsoa_code", _plain("lsoa_name").alias("known")).distinct()
    rows = (unmatched_areas(crimes, profile).where("reason <> 'blank_area'")
            .select("lsoa_code", "lsoa_name", "crimes", _plain("lsoa_name").alias("name")))
    near = (within_edits(rows, known, MOST_EDITS).join(known, "known")
            .groupBy("name", F.col("lsoa_code").alias("code")).agg(F.min("distance").alias("distance")))
    nearest = (near.groupBy("name", "distance").agg(F.collect_list("code").alias("codes"))
               .groupBy("name").agg(F.min_by(F.struct("distance", "codes"), "distance").alias("best")))
    codes = F.col("best.codes")
    linked = (F.when(F.size(codes) == 1, F.get(codes, F.lit(0)))
              .when(F.array_contains(codes, F.col("lsoa_code")), F.col("lsoa_code")))
    return rows.join(nearest, "name", "left").select(
        "lsoa_code", "lsoa_name", "crimes", linked.alias("linked_code"),
        F.col("best.distance").cast("bigint").alias("edits"),
        F.coalesce(F.size(codes), F.lit(0)).cast("bigint").alias("candidates"))


def unmatched_area_links_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_area_links(
        read_table(spark, tables_dir, "street_crimes"),
        area_profile(read_table(spark, tables_dir, "area_classes"), read_table(spark, tables_dir, "postcode_areas")))
