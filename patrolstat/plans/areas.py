"""Area profile: the dominant census classification of each LSOA.

Census output areas (OAs) carry a three-level classification. The postcode
lookup links OAs to LSOAs, with many postcodes per OA. Each distinct
(oa_code, lsoa_code, lsoa_name) link is one vote for its OA's
classification (repeated postcodes add nothing), and an LSOA's winner is
the classification with most votes, ties going to the smallest
(super_group, area_group, sub_group) in code-point order.

Plan: de-duplicate links, join them to the classes on oa_code, count votes
per (LSOA, classification) with a partial aggregate and pick the winner
with ``min(struct(-votes, classification))``, then join the winner back to
every distinct (name, region) row of the LSOA. All steps are hash
aggregates or equi-joins; AQE broadcasts a side when its measured size is
small and otherwise shuffles both sides on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.text import clean_text, not_blank
from patrolstat.operators.voting import rank_votes, tally_votes, top_votes
from patrolstat.plans.sqlparts import blank
from patrolstat.schemas import AREA_PROFILE_COLUMNS, CLASS_LEVELS
from patrolstat.sources.tables import read_table


def output_area_links(postcodes: DataFrame) -> DataFrame:
    """Distinct (oa_code, lsoa_code, lsoa_name) links with non-blank codes
    and the number of distinct postcodes (pcd7) supporting each."""
    linked = postcodes.where(not_blank("oa_code") & not_blank("lsoa_code"))
    p = clean_text(linked.select("pcd7", "oa_code", "lsoa_code", "lsoa_name"))
    return (p.groupBy("oa_code", "lsoa_code", "lsoa_name")
             .agg(F.count_distinct("pcd7").alias("postcodes")))


def area_votes(classes: DataFrame, postcodes: DataFrame) -> DataFrame:
    """One row per distinct link whose OA is fully classified: lsoa_code,
    lsoa_name, region_code, region_name and the three class names."""
    linked = postcodes.where(not_blank("oa_code") & not_blank("lsoa_code"))
    links = clean_text(linked.select("oa_code", "lsoa_code", "lsoa_name")).distinct()
    classified = classes.where(not_blank("oa_code"))
    for level in CLASS_LEVELS:
        classified = classified.where(not_blank(level))
    classified = clean_text(classified.select("oa_code", "region_code", "region_name",
                                              *CLASS_LEVELS))
    return (links.join(classified, "oa_code")
                 .select("lsoa_code", "lsoa_name", "region_code", "region_name",
                         *CLASS_LEVELS))


def area_profile(classes: DataFrame, postcodes: DataFrame) -> DataFrame:
    """One row per distinct (lsoa_code, lsoa_name, region_code, region_name)
    among voting links, with its LSOA's winning classification."""
    votes = area_votes(classes, postcodes)
    tally = tally_votes(votes, "lsoa_code", CLASS_LEVELS)
    winners = top_votes(tally, "lsoa_code", CLASS_LEVELS).drop("votes")
    attributes = votes.select("lsoa_code", "lsoa_name", "region_code",
                              "region_name").distinct()
    return attributes.join(winners, "lsoa_code").select(AREA_PROFILE_COLUMNS)


def area_class_votes(classes: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Every classification each LSOA received, its vote count and rank."""
    tally = tally_votes(area_votes(classes, postcodes), "lsoa_code", CLASS_LEVELS)
    return rank_votes(tally, "lsoa_code", CLASS_LEVELS).select(
        "lsoa_code", *CLASS_LEVELS, "votes", "rank")


def area_profile_ties(classes: DataFrame, postcodes: DataFrame) -> DataFrame:
    """LSOAs whose winner was decided by the tie-break: the top vote count,
    the number of classifications sharing it, and the winner."""
    tally = tally_votes(area_votes(classes, postcodes), "lsoa_code", CLASS_LEVELS)
    top = top_votes(tally, "lsoa_code", CLASS_LEVELS, with_ties=True)
    return (top.where(F.col("tied") >= 2)
               .select("lsoa_code", "votes", "tied", *CLASS_LEVELS))


def area_name_conflicts(profile: DataFrame) -> DataFrame:
    """LSOAs listed in the profile under more than one name or region."""
    return (profile.groupBy("lsoa_code")
                   .agg(F.count_distinct("lsoa_name").alias("names"),
                        F.count_distinct("region_code").alias("regions"))
                   .where((F.col("names") > 1) | (F.col("regions") > 1)))


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, tables_dir, "area_classes"),
            read_table(spark, tables_dir, "postcode_areas"))


def area_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_profile(*_inputs(spark, tables_dir))


def area_class_votes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_class_votes(*_inputs(spark, tables_dir))


def area_profile_ties_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_profile_ties(*_inputs(spark, tables_dir))


def area_name_conflicts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_name_conflicts(area_profile_from_tables(spark, tables_dir))


def output_area_links_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return output_area_links(read_table(spark, tables_dir, "postcode_areas"))


# Reference SQL. Distinct non-blank links joined to fully classified OAs.
AREA_VOTES_SQL = f"""
SELECT l.lsoa_code, l.lsoa_name, {blank('c.region_code')} AS region_code,
       {blank('c.region_name')} AS region_name,
       c.super_group, c.area_group, c.sub_group
FROM (SELECT DISTINCT oa_code, lsoa_code, {blank('lsoa_name')} AS lsoa_name
      FROM postcode_areas
      WHERE {blank('oa_code')} <> '' AND {blank('lsoa_code')} <> '') AS l
JOIN area_classes AS c ON c.oa_code = l.oa_code
WHERE {blank('c.super_group')} <> '' AND {blank('c.area_group')} <> ''
  AND {blank('c.sub_group')} <> ''
"""

AREA_VOTE_RANKS_SQL = f"""
SELECT lsoa_code, super_group, area_group, sub_group, votes,
       row_number() OVER (PARTITION BY lsoa_code
                          ORDER BY votes DESC, super_group, area_group, sub_group) AS rank
FROM (SELECT lsoa_code, super_group, area_group, sub_group, count(*) AS votes
      FROM ({AREA_VOTES_SQL}) AS v GROUP BY ALL) AS tally
"""

AREA_PROFILE_SQL = f"""
SELECT DISTINCT v.lsoa_code, v.lsoa_name, v.region_code, v.region_name,
       r.super_group, r.area_group, r.sub_group
FROM ({AREA_VOTES_SQL}) AS v
JOIN ({AREA_VOTE_RANKS_SQL}) AS r ON r.lsoa_code = v.lsoa_code AND r.rank = 1
"""

AREA_CLASS_VOTES_SQL = AREA_VOTE_RANKS_SQL

AREA_PROFILE_TIES_SQL = f"""
WITH ranks AS ({AREA_VOTE_RANKS_SQL}),
top AS (SELECT lsoa_code, votes AS top_votes FROM ranks WHERE rank = 1),
tied AS (SELECT r.lsoa_code, count(*) AS tied FROM ranks AS r
         JOIN top AS t ON t.lsoa_code = r.lsoa_code AND r.votes = t.top_votes
         GROUP BY r.lsoa_code)
SELECT r.lsoa_code, r.votes, tied.tied, r.super_group, r.area_group, r.sub_group
FROM ranks AS r JOIN tied ON tied.lsoa_code = r.lsoa_code
WHERE r.rank = 1 AND tied.tied >= 2
"""

AREA_NAME_CONFLICTS_SQL = f"""
SELECT lsoa_code, count(DISTINCT lsoa_name) AS names,
       count(DISTINCT region_code) AS regions
FROM ({AREA_PROFILE_SQL}) AS p GROUP BY lsoa_code
HAVING count(DISTINCT lsoa_name) > 1 OR count(DISTINCT region_code) > 1
"""

OUTPUT_AREA_LINKS_SQL = f"""
SELECT oa_code, lsoa_code, {blank('lsoa_name')} AS lsoa_name,
       count(DISTINCT pcd7) AS postcodes
FROM postcode_areas
WHERE {blank('oa_code')} <> '' AND {blank('lsoa_code')} <> ''
GROUP BY ALL
"""
