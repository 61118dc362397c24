"""Busiest locations: monthly summaries against exact counts."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from patrolstat.plans import busiest
from patrolstat.sources.tables import read_table


def test_estimates_stay_within_the_stated_error(spark, data_root, scratch):
    crimes = read_table(spark, f"{data_root}/sf0.01", "street_crimes")
    rows = crimes.select("falls_within", "lsoa_code", "location").collect()
    true = Counter((r.falls_within, r.lsoa_code, r.location) for r in rows
                   if r.lsoa_code and r.location and r.location != "No Location")
    totals = Counter()
    for (force, *_), n in true.items():
        totals[force] += n
    early = F.col("source_file") < "2015-06"
    for kept in (10_000, 30):
        store = busiest.summaries_store(spark, f"{scratch}/{kept}")
        busiest.add_monthly_summaries(store, crimes.where(early), kept)
        for _ in range(2):
            busiest.add_monthly_summaries(store, crimes.where(~early), kept)
        found = {tuple(r)[:3]: r.crimes for r in busiest.busiest_locations(store).collect()}
        sizes = Counter(force for force, *_ in found)
        assert sizes == {f: min(20, sum(k[0] == f for k in true)) for f in totals}
        for force, n in totals.items():
            error = n / (kept + 1)
            assert all(0 <= true[k] - c <= error for k, c in found.items() if k[0] == force)
            least = min(true[k] for k in found if k[0] == force)
            assert all(c <= least + error for k, c in true.items() if k[0] == force and k not in found)
