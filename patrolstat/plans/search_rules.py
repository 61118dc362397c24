"""Which details of a stop-and-search go together with which outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.text import clean_text
from patrolstat.sources.stored_table import written
from patrolstat.sources.tables import read_table

DETAILS = ["gender", "age_range", "self_ethnicity", "legislation", "obj_of_search", "clothing_removal"]
# Combinations held by fewer searches than one in this many are left out.
ONE_IN = 100


def search_detail_rules(searches: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Every frequent combination of details with an outcome: its searches,
    the share of searches with these details that end so (confidence), and
    how much greater that is than among all searches (lift). A detail that is
    not part of the combination is ''.

    A combination is at most as frequent as each of its values. Searches are
    therefore counted with rare values left out, which leaves few different
    rows, and only those are summed up for all combinations.
    """
    columns = [*DETAILS, "outcome"]
    counts = written(clean_text(searches.select(*columns)).groupBy(*columns)
                     .agg(F.count(F.lit(1)).alias("n")), "search-details")
    total = counts.agg(F.sum("n")).first()[0] or 0
    values = counts.select(F.posexplode(F.array(*columns)).alias("column", "value"), "n").where("value <> ''")
    # At most one_in values of each column are frequent.
    frequent = (values.groupBy("column", "value").agg(F.sum("n").alias("n"))
                .where(F.col("n") * one_in >= total).collect())
    kept = {name: [r.value for r in frequent if r.column == k] for k, name in enumerate(columns)}
    common = counts.select(*[F.when(F.col(c).isin(kept[c]), F.col(c)).otherwise("").alias(c) for c in columns], "n")
    sums = common.groupBy(*columns).agg(F.sum("n").alias("n")).cube(*columns).agg(F.sum("n").alias("searches"))
    # In a cube, null stands for a column that is left out, '' for blank values.
    for column in columns:
        sums = sums.where(F.col(column).isNull() | (F.col(column) != ""))
    sums = written(sums.where(F.col("searches") * one_in >= total), "combinations")
    holders = sums.where("outcome IS NULL").select(*DETAILS, F.col("searches").alias("holders")).fillna("", DETAILS)
    rules = sums.where("outcome IS NOT NULL").fillna("", DETAILS)
    alone = F.concat(*DETAILS) == ""
    ends = rules.where(alone).select("outcome", F.col("searches").alias("ends"))
    confidence = F.col("searches") / F.col("holders")
    return rules.where(~alone).join(holders, DETAILS).join(ends, "outcome").select(
        *columns, "searches", confidence.alias("confidence"), (confidence / (F.col("ends") / F.lit(total))).alias("lift"))


def search_detail_rules_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_detail_rules(read_table(spark, tables_dir, "stop_searches"))


# Reference SQL: every row in every combination of its details.
_NO = "coalesce({0}, '')"
SEARCH_DETAIL_RULES_SQL = f"""
WITH s AS (SELECT {", ".join(f"{_NO.format(c)} AS {c}" for c in [*DETAILS, "outcome"])} FROM stop_searches),
picked AS (
  SELECT {", ".join(f"CASE WHEN k & {1 << i} > 0 THEN {c} ELSE '' END AS {c}" for i, c in enumerate(DETAILS))}, outcome
  FROM s, range(1, {1 << len(DETAILS)}) AS r(k)
  WHERE {" AND ".join(f"(k & {1 << i} = 0 OR {c} <> '')" for i, c in enumerate(DETAILS))}),
held AS (SELECT {", ".join(DETAILS)}, count(*) AS h FROM picked GROUP BY ALL),
ended AS (SELECT outcome, count(*) AS e FROM s GROUP BY ALL)
SELECT {", ".join(f"p.{c}" for c in DETAILS)}, p.outcome, count(*), count(*) / any_value(h),
  count(*) / any_value(h) / (any_value(e) / (SELECT count(*) FROM s))
FROM picked AS p JOIN held USING ({", ".join(DETAILS)}) JOIN ended ON ended.outcome = p.outcome
WHERE p.outcome <> '' GROUP BY ALL HAVING count(*) * {ONE_IN} >= (SELECT count(*) FROM s)
"""
