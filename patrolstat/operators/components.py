"""Connected groups of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstat.sources.stored_table import written


def _to_least(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (node, other) the least of itself and the nodes
    beside it."""
    return edges.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))


def connected_groups(edges: DataFrame) -> DataFrame:
    """(node, group) of every node of ``edges`` (node, other): the smallest
    node it is connected with.

    In turn, every node hands its greater and its smaller neighbours on to
    the least one, until all edges lead straight to their group's smallest
    node. A chain takes about as many rounds as its length has digits in
    base two, and a node with many neighbours is only summed up.
    """
    edges = written(edges.where("node <> other").distinct(), "edges")
    nodes = edges.select("node").union(edges.select("other")).distinct()
    while True:
        both = edges.union(edges.select("other", "node"))
        greater = (both.where("other > node").join(_to_least(both), "node")
                   .select(F.col("other").alias("node"), F.col("least").alias("other")).where("node <> other").distinct())
        least = _to_least(greater)
        smaller = greater.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        after = written(smaller.union(least.select("node", F.col("least").alias("other")))
                        .where("node <> other").distinct(), "edges")
        same = after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty()
        edges = after
        if same:
            break
    return nodes.join(edges, "node", "left").select("node", F.coalesce("other", "node").alias("group"))
