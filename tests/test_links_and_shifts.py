"""Area links and level shifts against plain Python versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from patrolstat.operators.similar_names import within_edits
from patrolstat.plans import area_links, shifts
from patrolstat.plans.areas import area_profile_from_tables
from patrolstat.plans.street import unmatched_crimes_audit_from_tables
from patrolstat.sources.tables import read_table


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_similar_names_equal_all_pairs(spark, most):
    # Made up: empty, short, repetitive and non-ASCII names.
    texts = ["", "a", "ab", "ba", "abc", "aaaaaaa", "aaaaa", "ŵest 001a", "west 001a", "wset 001a", "west 01a",
             "st 001a", "west 001ab", "xwest 001a", "we  st 001a", "kingsmouth 001a", "kingsmouth 010b", "kigsmouth 01a",
             "𝒳yz", "xyz"]
    names = spark.createDataFrame([(t,) for t in texts * 2], "name string")
    got = within_edits(names, names.withColumnRenamed("name", "known"), most)
    want = {(a, b, edits(a, b)) for a in texts for b in texts if edits(a, b) <= most}
    assert Counter(map(tuple, got.collect())) == Counter(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_area_links_equal_comparing_every_name(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    profile = area_profile_from_tables(spark, tables_dir).collect()
    known = {(r.lsoa_code, r.lsoa_name.strip(" ").lower()) for r in profile if r.lsoa_name}
    exact, codes = {(r.lsoa_code, r.lsoa_name) for r in profile}, {r.lsoa_code for r in profile}
    crimes = Counter((r[0], r[1]) for r in
                     read_table(spark, tables_dir, "street_crimes").select("lsoa_code", "lsoa_name").collect()
                     if r[0] and r[1] and (r[0], r[1]) not in exact)
    want = set()
    for (code, name), n in crimes.items():
        plain, far = name.strip(" ").lower(), defaultdict(lambda: 3)
        for other, text in known:
            if abs(len(text) - len(plain)) <= 2:
                far[other] = min(far[other], edits(plain, text))
        least = min(far.values(), default=3)
        near = [c for c, d in far.items() if d == least] if least < 3 else []
        linked = near[0] if len(near) == 1 else code if code in near else None
        want.add((code, name, n, linked, least if near else None, len(near)))
    got = area_links.unmatched_area_links_from_tables(spark, tables_dir).collect()
    assert Counter(map(tuple, got)) == Counter(want) and codes
    audit = {r.reason: r.crimes for r in unmatched_crimes_audit_from_tables(spark, tables_dir).collect()}
    assert sum(r.crimes for r in got) == sum(n for reason, n in audit.items() if reason != "blank_area")


def plain_shifts(x):
    def test(low, high):
        run, best = x[low:high], (0, 0, 0)
        n = len(run)
        for k in range(1, n):
            u = sum((b > a) - (b < a) for a in run[:k] for b in run[k:])
            best = max(best, (abs(u), -k, u))
        p = 2 * math.exp(-6 * best[0] ** 2 / (n ** 3 + n ** 2)) if n > 1 else 9
        if p > 0.05:
            return []
        k = -best[1]
        return [(low + k, sum(run[:k]) / k, sum(run[k:]) / (n - k), p), *test(low, low + k), *test(low + k, high)]
    return test(0, len(x))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shifts_equal_testing_every_month(spark, data_root, folder):
    crimes = read_table(spark, f"{data_root}/{folder}", "street_crimes")
    number = lambda m: int(m[:4]) * 12 + int(m[5:]) - 1
    counts = Counter((r.falls_within or "", r.crime_type or "", number(r.month)) for r in
                     crimes.select("falls_within", "crime_type", "month").collect()
                     if r.month and len(r.month) == 7 and r.month[5:].isdigit() and 1 <= int(r.month[5:]) <= 12)
    first, last = min(k[2] for k in counts), max(k[2] for k in counts)
    want = {(*key, f"{(first + k) // 12}-{(first + k) % 12 + 1:02}"): (before, after, p)
            for key in {k[:2] for k in counts}
            for k, before, after, p in plain_shifts([counts[*key, m] for m in range(first, last + 1)])}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in shifts.crime_count_shifts(crimes).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_made_up_steps_are_found():
    assert [k for k, *_ in shifts.level_shifts(np.array([5] * 12 + [9] * 12 + [2] * 12))] == [24, 12]
    assert list(shifts.level_shifts(np.array([3] * 36))) == []
