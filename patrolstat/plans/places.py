"""Stop-and-searches by place: the neighbourhoods they happened in, and the
places where they cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.text import clean_text, not_blank
from patrolstat.operators.density import dense_clusters
from patrolstat.operators.joins import prepare_small_side
from patrolstat.operators.nearby import EARTH_KM, nearest_within, with_degrees
from patrolstat.plans.areas import AREA_PROFILE_SQL, area_profile
from patrolstat.schemas import CLASS_LEVELS
from patrolstat.sources.stored_table import written
from patrolstat.sources.tables import read_table

# A search further than this from every area's centre belongs to none.
AREA_REACH_KM = 5.0
# A hotspot's searches have this many others, themselves included, this near.
HOTSPOT_KM, HOTSPOT_SEARCHES = 0.5, 10
NOTHING_FOUND = "Nothing found - no further action"


def area_centres(crimes: DataFrame, profile: DataFrame) -> DataFrame:
    """Per area with crimes: lsoa_code, its classification, the number of
    its crimes and their mean ``lat`` and ``lon`` (null if none has usable
    coordinates).

    Crimes count if the profile has their exact code and name. They are
    summed up per code and name first, so the join sees no single crimes.
    """
    located = with_degrees(crimes.where(not_blank("lsoa_code") & not_blank("lsoa_name")))
    sums = located.groupBy("lsoa_code", "lsoa_name").agg(
        F.count(F.lit(1)).alias("crimes"), F.count("lat").alias("placed"),
        F.sum("lat").alias("lat"), F.sum("lon").alias("lon"))
    # An area has one classification, whatever names and regions it has.
    names = prepare_small_side(written(profile.select("lsoa_code", "lsoa_name", *CLASS_LEVELS).distinct(), "areas"))
    total = lambda column: F.sum(column) / F.sum("placed")
    return (sums.join(names, ["lsoa_code", "lsoa_name"]).groupBy("lsoa_code", *CLASS_LEVELS)
            .agg(F.sum("crimes").alias("crimes"), F.when(F.sum("placed") > 0, total("lat")).alias("lat"),
                 F.when(F.sum("placed") > 0, total("lon")).alias("lon")))


def searches_and_crimes_by_area(searches: DataFrame, centres: DataFrame) -> DataFrame:
    """Searches, which carry no area, counted in the area whose centre is
    nearest, beside that area's crimes and classification. Searches without
    usable coordinates or an area in reach are counted under ''.

    Police round search places to a fixed set of map points, so the
    searches are counted per point before points are compared with areas.
    """
    points = with_degrees(searches).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("searches"))
    placed = nearest_within(points.where("lat IS NOT NULL"),
                            centres.where("lat IS NOT NULL").select("lsoa_code", "lat", "lon"),
                            AREA_REACH_KM, "lsoa_code")
    counts = (placed.select("lsoa_code", "searches")
              .unionByName(points.where("lat IS NULL").select(F.lit(None).alias("lsoa_code"), "searches"))
              .groupBy(F.coalesce("lsoa_code", F.lit("")).alias("lsoa_code"))
              .agg(F.sum("searches").alias("searches")))
    rows = centres.select("lsoa_code", *CLASS_LEVELS, "crimes").join(counts, "lsoa_code", "full")
    return clean_text(rows.fillna(0, ["searches", "crimes"]), ["lsoa_code", *CLASS_LEVELS]).select(
        "lsoa_code", *CLASS_LEVELS, "searches", "crimes")


def search_hotspots(searches: DataFrame) -> DataFrame:
    """Places where searches cluster, whatever the area borders: where each
    hotspot begins in the south, its dense searches, all its searches and
    how many of those found something."""
    found = not_blank("outcome") & (F.col("outcome") != NOTHING_FOUND)
    points = (with_degrees(searches).where("lat IS NOT NULL").groupBy("lat", "lon")
              .agg(F.count(F.lit(1)).alias("members"), F.count_if(found).alias("found")))
    clusters = dense_clusters(points, HOTSPOT_KM, HOTSPOT_SEARCHES).where("cluster IS NOT NULL")
    return (clusters.join(points.select("lat", "lon", "found"), ["lat", "lon"])
            .groupBy("cluster").agg(
                F.sum(F.when(F.col("is_dense"), F.col("members")).otherwise(0)).alias("dense_searches"),
                F.sum("members").alias("searches"), F.sum("found").alias("found"))
            .select(F.col("cluster.lat").alias("latitude"), F.col("cluster.lon").alias("longitude"),
                    "dense_searches", "searches", "found"))


def search_hotspots_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_hotspots(read_table(spark, tables_dir, "stop_searches"))


def searches_and_crimes_by_area_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    profile = area_profile(read_table(spark, tables_dir, "area_classes"),
                           read_table(spark, tables_dir, "postcode_areas"))
    return searches_and_crimes_by_area(
        read_table(spark, tables_dir, "stop_searches"),
        area_centres(read_table(spark, tables_dir, "street_crimes"), profile))


# Reference SQL: every search beside every area.
def degrees_sql(table: str) -> str:
    """Rows of ``table`` with lat and lon, null unless both are usable."""
    number = lambda c: rf"CASE WHEN regexp_full_match({c}, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST({c} AS DOUBLE) END"
    return (f"SELECT * EXCLUDE (a, b), CASE WHEN abs(a) <= 90 AND abs(b) <= 180 THEN a END AS lat, "
            f"CASE WHEN abs(a) <= 90 AND abs(b) <= 180 THEN b END AS lon "
            f"FROM (SELECT *, {number('latitude')} AS a, {number('longitude')} AS b FROM {table})")


def distance_sql(a: str, b: str) -> str:
    half = lambda c: f"pow(sin(radians({a}.{c} - {b}.{c}) / 2), 2)"
    return (f"2 * {EARTH_KM} * asin(sqrt(least(1, {half('lat')} + cos(radians({a}.lat)) "
            f"* cos(radians({b}.lat)) * {half('lon')})))")


SEARCHES_AND_CRIMES_BY_AREA_SQL = f"""
WITH areas AS ({AREA_PROFILE_SQL}),
centres AS (
  SELECT lsoa_code, count(*) AS crimes, avg(lat) AS lat, avg(lon) AS lon
  FROM ({degrees_sql("street_crimes")}) AS c
  SEMI JOIN areas ON areas.lsoa_code = c.lsoa_code AND areas.lsoa_name = c.lsoa_name AND c.lsoa_name <> ''
  GROUP BY lsoa_code),
points AS (SELECT lat, lon, count(*) AS n FROM ({degrees_sql("stop_searches")}) AS s GROUP BY ALL),
pairs AS (SELECT p.lat, p.lon, n, lsoa_code, {distance_sql("p", "c")} AS km FROM points AS p LEFT JOIN centres AS c ON true),
nearest AS (
  SELECT n, CASE WHEN km <= {AREA_REACH_KM} THEN lsoa_code ELSE '' END AS lsoa_code FROM pairs
  QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY km NULLS LAST, lsoa_code) = 1),
searches AS (SELECT lsoa_code, sum(n) AS n FROM nearest GROUP BY ALL)
SELECT coalesce(lsoa_code, ''), coalesce(super_group, ''), coalesce(area_group, ''), coalesce(sub_group, ''),
       CAST(coalesce(n, 0) AS BIGINT), coalesce(crimes, 0)
FROM (SELECT * FROM centres
      JOIN (SELECT DISTINCT lsoa_code, super_group, area_group, sub_group FROM areas) USING (lsoa_code))
FULL JOIN searches USING (lsoa_code)
"""
