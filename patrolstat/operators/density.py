"""Clusters of places that lie densely together on the globe.

Cells are so small that all places within one are near each other. A cell
with enough members is therefore dense as a whole, and two cells belong
together if their nearest places do. Only places in thinly filled cells are
compared one by one, so the work does not grow with the square of a crowd.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolstat.operators.components import connected_groups
from patrolstat.operators.nearby import EARTH_KM, distance_km
from patrolstat.sources.stored_table import written


class Cells:
    """Cells of which no side is longer than ``side_km``."""

    def __init__(self, side_km: float):
        self._side = side_km / EARTH_KM
        self._bands = math.ceil(math.pi / self._side)
        self._height = 180 / self._bands

    def _band(self, lat: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.floor((lat + 90) / self._height), F.lit(self._bands - 1)))

    def _columns(self, band: Column) -> tuple[Column, Column]:
        """How many cells a band has, by its longest parallel, and its
        farthest latitude from the equator."""
        low, high = band * self._height - 90, (band + 1) * self._height - 90
        nearest = F.when((low < 0) & (high > 0), F.lit(0.0)).otherwise(F.least(F.abs(low), F.abs(high)))
        columns = F.ceil(2 * math.pi * F.cos(F.radians(nearest)) / self._side) + 1
        return columns, F.greatest(F.abs(low), F.abs(high))

    @staticmethod
    def _number(band: Column, column: Column) -> Column:
        return F.shiftleft(band.cast("long"), 32) + column.cast("long")

    def cell(self, lat: Column, lon: Column) -> Column:
        band = self._band(lat)
        columns, _ = self._columns(band)
        return self._number(band, F.pmod(F.floor((lon + 180) / 360 * columns), columns))

    def cells_around(self, lat: Column, lon: Column, km: float) -> Column:
        """All cells with places that may be within ``km`` of (lat, lon)."""
        reach = km / EARTH_KM

        def row(band: Column) -> Column:
            columns, edge = self._columns(band)
            farthest = F.least(F.lit(90.0), F.greatest(F.abs(lat), edge))
            share = math.sin(reach / 2) / F.greatest(F.cos(F.radians(farthest)), F.lit(1e-12))
            turn = F.when(share < 1, F.degrees(2 * F.asin(F.least(share, F.lit(1.0))))).otherwise(180.0) * 1.001
            at = lambda degrees: F.floor((degrees + 180) / 360 * columns)
            last = F.least(at(lon + turn), at(lon - turn) + columns - 1)
            return F.transform(F.sequence(at(lon - turn), last), lambda k: self._number(band, F.pmod(k, columns)))

        up = math.degrees(reach) * 1.001
        return F.flatten(F.transform(F.sequence(self._band(lat - up), self._band(lat + up)), row))


def _outline(dense: DataFrame) -> DataFrame:
    """Of each cell's dense places the first and last of every parallel and
    of every meridian: seen from another cell, one of them is nearest."""
    ends = [dense.groupBy("cell", along).agg(F.explode(F.array(F.min(across), F.max(across))).alias(across))
            .select("cell", "lat", "lon") for along, across in (("lat", "lon"), ("lon", "lat"))]
    return ends[0].union(ends[1]).distinct()


def dense_clusters(places: DataFrame, km: float, least: int) -> DataFrame:
    """``places`` (distinct lat and lon, with how many ``members`` each has)
    with ``is_dense`` and ``cluster``, null for places in none.

    A place is dense if at least ``least`` members, its own included, lie
    within ``km``. Dense places near each other share a cluster, which is
    named by its dense place with the smallest (lat, lon). Other places join
    the cluster of the nearest dense one near them.
    """
    # The farthest corners of a cell are less than km apart.
    own = Cells(0.7 * km).cell(F.col("lat"), F.col("lon"))
    places = written(places.select("lat", "lon", "members", own.alias("cell")), "places")
    full = places.groupBy("cell").agg((F.sum("members") >= least).alias("is_full"))
    places = written(places.join(full, "cell"), "places")
    # Pairs of near places meet in wider tiles, as few of these are around a place.
    tiles = Cells(2 * km)
    tile = tiles.cell(F.col("lat"), F.col("lon")).alias("tile")
    around = F.explode(tiles.cells_around(F.col("lat"), F.col("lon"), km)).alias("tile")
    apart = distance_km(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
    # Most pairs of a tile are told apart by their latitudes.
    is_near = (F.abs(F.col("lat") - F.col("other_lat")) <= math.degrees(km / EARTH_KM) * 1.001) & (apart <= km)

    def others(rows: DataFrame, *columns: str | Column) -> DataFrame:
        return rows.select(tile, F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), *columns)

    thin = places.where(~F.col("is_full")).select("lat", "lon", around)
    reached = (thin.join(others(places, "members"), "tile").where(is_near)
               .groupBy("lat", "lon").agg((F.sum("members") >= least).alias("is_dense")))
    places = written(places.join(reached, ["lat", "lon"], "left").withColumn(
        "is_dense", F.col("is_full") | F.coalesce("is_dense", F.lit(False))).drop("is_full"), "places")
    dense = places.where("is_dense")
    outline = written(_outline(dense), "outlines")
    seen = outline.select("lat", "lon", F.col("cell").alias("node"), around)
    edges = (seen.join(others(outline, F.col("cell").alias("other")), "tile")
             .where((F.col("node") < F.col("other")) & is_near).select("node", "other"))
    groups = connected_groups(edges).withColumnRenamed("node", "cell")
    named = dense.join(groups, "cell", "left").withColumn("group", F.coalesce("group", "cell"))
    names = named.groupBy("group").agg(F.min(F.struct("lat", "lon")).alias("cluster"))
    cells = written(named.select("cell", "group").distinct().join(names, "group").select("cell", "cluster"), "clusters")
    # Thin cells have few places, so they are compared with all of those.
    near = written(outline.join(cells, "cell").union(
        dense.select("cell", "lat", "lon").join(cells, "cell").join(full.where("NOT is_full"), "cell").drop("is_full")
    ).distinct(), "dense-places")
    loose = (places.where("NOT is_dense").select("lat", "lon", around)
             .join(others(near, "cluster"), "tile").where(is_near)
             .groupBy("lat", "lon").agg(F.min(F.struct(apart.alias("km"), "cluster")).alias("best"))
             .select("lat", "lon", F.col("best.cluster").alias("joined")))
    return (places.join(cells, "cell", "left").join(loose, ["lat", "lon"], "left").select(
        "lat", "lon", "members", "is_dense", F.when(F.col("is_dense"), F.col("cluster")).otherwise(F.col("joined")).alias("cluster")))
