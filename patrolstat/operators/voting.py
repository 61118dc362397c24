"""Vote tallies: the most frequent candidate tuple per key.

A vote is one row carrying a key and a candidate tuple. The winner per key
is the tuple with most votes; ties go to the smallest tuple in code-point
order. The winner comes from an aggregate of ``min(struct(-votes,
tuple))``, which is partial on the map side and needs no sort or window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tally_votes(votes: DataFrame, key: str, candidate: Sequence[str],
                name: str = "votes") -> DataFrame:
    """Vote count per (key, candidate tuple)."""
    return votes.groupBy(key, *candidate).agg(F.count(F.lit(1)).alias(name))


def top_votes(tally: DataFrame, key: str, candidate: Sequence[str],
              name: str = "votes", with_ties: bool = False) -> DataFrame:
    """One row per key: the winning tuple and its vote count.

    With ``with_ties`` a column ``tied`` counts the tuples sharing the top
    count (1 when the winner is a clear majority).
    """
    best = F.min(F.struct(F.negative(F.col(name)).alias("_neg"),
                          *[F.col(c) for c in candidate])).alias("_best")
    winners = tally.groupBy(key).agg(best)
    out = winners.select(key, *[F.col("_best")[c].alias(c) for c in candidate],
                         F.negative(F.col("_best._neg")).alias(name))
    if not with_ties:
        return out
    tied = (tally.join(out.select(key, F.col(name).alias("_top")), key)
                 .where(F.col(name) == F.col("_top"))
                 .groupBy(key).agg(F.count(F.lit(1)).alias("tied")))
    return out.join(tied, key)


def rank_votes(tally: DataFrame, key: str, candidate: Sequence[str],
               name: str = "votes", rank: str = "rank") -> DataFrame:
    """Every tuple with its rank within its key: 1 + the tuples ahead of it
    (more votes, or equal votes and a smaller tuple). Ranks have no gaps.

    The window partitions the tally (one row per distinct key and tuple),
    not the raw votes, so a partition is bounded by the distinct tuples a
    key received.
    """
    order = Window.partitionBy(key).orderBy(
        F.col(name).desc(), *[F.col(c).asc() for c in candidate])
    return tally.withColumn(rank, F.row_number().over(order).cast("bigint"))
