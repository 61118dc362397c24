"""Rules over search details against counting every combination."""

from __future__ import annotations

import pytest

from patrolstat.plans import search_rules
from patrolstat.sources.tables import read_table
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_rules_equal_counting_all_combinations(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    got = search_rules.search_detail_rules_from_tables(spark, tables_dir)
    assert_same(got, duck(tables_dir), search_rules.SEARCH_DETAIL_RULES_SQL)


def test_no_searches_give_no_rules(spark, data_root):
    searches = read_table(spark, f"{data_root}/sf0.001", "stop_searches").where("false")
    assert search_rules.search_detail_rules(searches).count() == 0
