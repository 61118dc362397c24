"""Approximate distinct counts stay within 5% of the exact counts and
cover exactly the same groups."""

from __future__ import annotations

import pytest

from patrolstat.plans import quality
from tests.oracle import duck


def test_an_area_with_only_blank_locations_has_one(spark):
    rows = spark.createDataFrame([("L1", ""), ("L1", None), ("L2", "a"), ("L2", "")], "lsoa_code string, location string")
    got = {r.lsoa_code: r.locations for r in quality.approx_distinct_locations_by_area(rows).collect()}
    assert got == {"L1": pytest.approx(1, abs=0.01), "L2": pytest.approx(2, abs=0.01)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_close(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    con = duck(tables_dir)
    cases = [
        (quality.approx_distinct_crimes_by_force_month_from_tables,
         quality.EXACT_DISTINCT_CRIMES_BY_FORCE_MONTH_SQL, 2),
        (quality.approx_distinct_locations_by_area_from_tables,
         quality.EXACT_DISTINCT_LOCATIONS_BY_AREA_SQL, 1),
    ]
    for job, sql, nkeys in cases:
        got = {tuple(r[:nkeys]): r[nkeys] for r in job(spark, tables_dir).collect()}
        want = {tuple(r[:nkeys]): r[nkeys] for r in con.execute(sql).fetchall()}
        assert got.keys() == want.keys()
        for key, exact in want.items():
            assert abs(got[key] - exact) <= 0.05 * exact, key
