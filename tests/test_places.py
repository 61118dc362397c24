"""Distance joins and the jobs built on them, against every pair."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from patrolstat.operators.density import Cells, dense_clusters
from patrolstat.operators.nearby import EARTH_KM, nearest_within
from patrolstat.plans import places
from patrolstat.sources.tables import read_table
from tests.oracle import assert_same, duck, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_searches_and_crimes_by_area_equal_all_pairs(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    got = places.searches_and_crimes_by_area_from_tables(spark, tables_dir)
    assert_same(got, duck(tables_dir), places.SEARCHES_AND_CRIMES_BY_AREA_SQL)


def km(a, b):
    (p, x), (q, y) = [tuple(map(math.radians, place)) for place in (a, b)]
    h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((x - y) / 2) ** 2
    return 2 * EARTH_KM * math.asin(math.sqrt(min(1, h)))


@pytest.mark.parametrize("reach", [0.5, 5.0, 700.0, 30_000.0])
def test_nearest_within_works_all_over_the_globe(spark, reach):
    step = reach / 111.2
    spots = [(0.0, 0.0), (51.5, -0.1), (89.99, 10.0), (-90.0, 0.0), (60.0, 179.999), (-45.0, -180.0)]
    shifts = [(0.0, 0.0), (0.9, 0.0), (-0.6, 0.7), (0.0, 1.9), (1.1, 0.0), (0.3, -0.9)]
    near = lambda p, x: (max(-90.0, min(90.0, p)), (x + 180) % 360 - 180)
    spread = [near(p + a * step, x + b * step / max(0.01, math.cos(math.radians(p)))) for p, x in spots for a, b in shifts]
    centres = [(f"c{k:02}", *place) for k, place in enumerate([*spots, *spots, *spread[3::7]])]
    want = []
    for place in spread:
        found = min((km(place, c[1:]), c[0]) for c in centres)
        want.append(found[1] if found[0] <= reach else None)
    rows = [(k, *place) for k, place in enumerate(spread)]
    got = nearest_within(spark.createDataFrame(rows, "k int, lat double, lon double"),
                         spark.createDataFrame(centres, "name string, lat double, lon double"), reach, "name")
    found = {r.k: r.name for r in got.collect()}
    distances = {k: min(km(place, c[1:]) for c in centres) for k, place in enumerate(spread)}
    assert {k: found[k] is None for k in found} == {k: w is None for k, w in enumerate(want)}
    places_of = {c[0]: c[1:] for c in centres}
    assert all(abs(km(spread[k], places_of[n]) - distances[k]) < 1e-6 for k, n in found.items() if n)


def test_unusable_coordinates_belong_to_no_area(spark):
    # Made up: numbers that are none, and places outside the globe.
    texts = [(None, "1"), ("", ""), ("NaN", "0"), ("1e1", "0"), ("91", "0"), ("0", "181"), (" 0", "0"), ("0.", "-.0")]
    rows = places.with_degrees(spark.createDataFrame(texts, "latitude string, longitude string"))
    assert spark_rows(rows.select("lat", "lon")) == {(None, None): 7, (0.0, 0.0): 1}


def plain_clusters(points, reach, least):
    """Every pair compared: (cluster, is_dense) per place."""
    near = {p: [q for q in points if km(p, q) <= reach] for p in points}
    dense = {p for p in points if sum(points[q] for q in near[p]) >= least}
    name = {}
    for p in sorted(dense):
        new = [] if p in name else [p]
        while new:
            q = new.pop()
            if q not in name:
                name[q] = p
                new += [r for r in near[q] if r in dense]
    for p in points.keys() - dense:
        if close := [(km(p, q), name[q]) for q in near[p] if q in dense]:
            name[p] = min(close)[1]
    return {(*p, n, p in dense, name.get(p)) for p, n in points.items()}


@pytest.mark.parametrize("reach", [0.5, 40.0])
def test_dense_clusters_equal_comparing_all_pairs(spark, reach):
    random = np.random.default_rng(4)
    step, points = reach / 111.2, {}
    for lat, lon in [(51.5, -0.1), (0.0, 0.0), (-60.0, 179.9995), (89.9, 20.0)]:
        wide = step / math.cos(math.radians(lat))
        for spread, n in ((0.2, 40), (4.0, 60), (9.0, 40)):
            for a, b in random.normal(0, spread, (n, 2)).round(2).tolist():
                place = (round(min(90.0, lat + a * step), 6), round((lon + b * wide + 180) % 360 - 180, 6))
                points[place] = int(random.integers(1, 4))
    rows = spark.createDataFrame([(*p, n) for p, n in points.items()], "lat double, lon double, members long")
    got = {(r.lat, r.lon, r.members, r.is_dense, r.cluster and tuple(r.cluster))
           for r in dense_clusters(rows, reach, 10).collect()}
    assert got == plain_clusters(points, reach, 10)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hotspots_equal_comparing_all_searches(spark, data_root, folder):
    rows = places.with_degrees(read_table(spark, f"{data_root}/{folder}", "stop_searches")).where("lat IS NOT NULL")
    searches = [(r.lat, r.lon, bool(r.outcome) and r.outcome != places.NOTHING_FOUND) for r in rows.collect()]
    found, want = Counter(s[:2] for s in searches if s[2]), {}
    for lat, lon, n, is_dense, name in plain_clusters(Counter(s[:2] for s in searches), 0.5, 10):
        if name:
            total = want.setdefault(name, [0, 0, 0])
            total[:] = total[0] + n * is_dense, total[1] + n, total[2] + found[lat, lon]
    got = places.search_hotspots_from_tables(spark, f"{data_root}/{folder}").collect()
    assert {tuple(r) for r in got} == {(*name, *total) for name, total in want.items()}


def test_few_tiles_lie_around_a_place(spark):
    tiles = Cells(1.0)
    places = spark.range(2_000).select((F.rand(1) * 160 - 80).alias("lat"), (F.rand(2) * 360 - 180).alias("lon"))
    around = places.select(tiles.cell(F.col("lat"), F.col("lon")).alias("own"),
                           tiles.cells_around(F.col("lat"), F.col("lon"), 0.5).alias("near"))
    row = around.agg(F.avg(F.size("near")).alias("n"), F.bool_and(F.array_contains("near", F.col("own"))).alias("in")).first()
    assert row["in"] and row.n < 5
