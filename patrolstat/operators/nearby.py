"""Joins by distance on the globe, over grid cells.

The globe is cut into bands of latitude a little higher than the distance
asked for, and each band into cells at least as wide. Whatever is within
the distance of a place then lies in its own cell or a neighbouring one, so
a distance join becomes an equi-join on cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolstat.operators.joins import prepare_small_side

EARTH_KM = 6371.0
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def coordinate(text: str, limit: float) -> Column:
    """A text column as degrees; null unless it is a decimal number within
    ``limit`` of 0."""
    degrees = F.when(F.col(text).rlike(_DECIMAL), F.col(text).try_cast("double"))
    return F.when(F.abs(degrees) <= limit, degrees)


def with_degrees(rows: DataFrame) -> DataFrame:
    """``rows`` with ``lat`` and ``lon`` from the texts ``latitude`` and
    ``longitude``: both numbers, or both null."""
    lat, lon = coordinate("latitude", 90), coordinate("longitude", 180)
    usable = lat.isNotNull() & lon.isNotNull()
    return rows.withColumns({"lat": F.when(usable, lat), "lon": F.when(usable, lon)})


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), F.lit(2.0))
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


class Grid:
    """Cells such that places within ``km`` of each other lie in the same or
    in neighbouring cells."""

    def __init__(self, km: float):
        self._angle = km / EARTH_KM * 1.001
        self._bands = max(1, math.floor(math.pi / self._angle))

    def band(self, lat: Column) -> Column:
        """The number of the band of latitude, from 0 at the south pole."""
        band = F.floor((lat + 90) / 180 * self._bands)
        return F.least(band, F.lit(self._bands - 1)).cast("int")

    def _columns(self, band: Column) -> Column:
        """How many cells a band has. Its neighbours' far edges count too,
        as cells must be wide enough for pairs across bands."""
        edge = F.greatest(F.abs((band - 1) * (180 / self._bands) - 90),
                          F.abs((band + 2) * (180 / self._bands) - 90))
        narrow = F.cos(F.radians(F.least(edge, F.lit(90.0))))
        reach = F.sin(F.lit(self._angle / 2)) / F.greatest(narrow, F.lit(1e-9))
        width = F.when(reach < 1, 2 * F.asin(F.least(reach, F.lit(1.0)))).otherwise(2 * math.pi)
        return F.greatest(F.lit(1), F.floor(2 * math.pi / width)).cast("int")

    def _column(self, band: Column, lon: Column) -> Column:
        columns = self._columns(band)
        return F.least(F.floor((lon + 180) / 360 * columns), columns - 1).cast("int")

    def cell(self, lat: Column, lon: Column) -> Column:
        """The cell of a place."""
        band = self.band(lat)
        return F.struct(band.alias("band"), self._column(band, lon).alias("column"))

    def cells_around(self, lat: Column, lon: Column) -> Column:
        """The cells that hold everything within the distance of a place."""
        def row(band: Column) -> Column:
            columns, own = self._columns(band), self._column(band, lon)
            return F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda step: F.struct(
                band.alias("band"), F.pmod(own + step, columns).cast("int").alias("column")))

        bands = F.array(*[self.band(lat) + F.lit(k) for k in (-1, 0, 1)])
        inside = F.filter(bands, lambda b: (b >= 0) & (b < self._bands))
        return F.array_distinct(F.flatten(F.transform(inside, row)))


def nearest_within(places: DataFrame, centres: DataFrame, km: float, name: str) -> DataFrame:
    """``places`` (lat, lon and more) with the ``name`` of the nearest of
    ``centres`` (name, lat, lon) and its ``distance``; both null where none
    lies within ``km``. Ties go to the smallest name.

    Places that occur often should be counted beforehand: each row is
    compared with every centre in its cell and those around. ``centres`` is
    broadcast where its measured size allows.
    """
    grid = Grid(km)
    around = centres.select(
        F.explode(grid.cells_around(F.col("lat"), F.col("lon"))).alias("_cell"),
        F.struct(name, "lat", "lon").alias("_centre"))
    distance = distance_km(F.col("lat"), F.col("lon"), F.col("_centre.lat"), F.col("_centre.lon"))
    pairs = (places.withColumn("_cell", grid.cell(F.col("lat"), F.col("lon")))
             .join(prepare_small_side(around), "_cell", "left")
             .withColumn("_distance", distance))
    near = F.when(F.col("_distance") <= km, F.struct("_distance", f"_centre.{name}"))
    best = pairs.groupBy(*places.columns).agg(F.min(near).alias("_best"))
    return best.select(*places.columns, F.col(f"_best.{name}").alias(name),
                       F.col("_best._distance").alias("distance"))
