"""What each quality filter removes, in every order the filters can run in.

Every document has a mask of the filters it fails. Documents with the same
mask behave alike, so only counts per mask are needed. Under an order, a
document goes at the first filter it fails: the minimum over its failed
filters of their positions. For all masks and orders at once that is a
min-plus matrix product, of a mask matrix (0 where the filter fails, else
infinite) and the positions (the inverse permutations).
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.llm.columns import let
from patrolstat.llm.storage import stored
from patrolstat.sources.tables import read_table

REPEATED = "E"
AUDIT_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long,"
                " unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> dict[str, Column]:
    """The conditions under which a text fails each filter; null texts are
    empty. Words are what ASCII white space separates."""
    text = F.coalesce(text, F.lit(""))
    # [number of words, number of different words]
    words = let(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""),
                lambda w: F.array(F.size(w), F.size(F.array_distinct(w))))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": words[0] < 50,
        "B": let(words, lambda n: 100 * n[1] < 65 * n[0]),
        "C": 100 * capitals.cast("long") > 5 * F.length(text).cast("long"),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_masks(docs: DataFrame, failures: Mapping[str, Column]) -> DataFrame:
    """(doc_id, part, mask) of every document: bit k of the mask is set
    where it fails the k-th of ``failures``, the next bit where a smaller
    doc_id has an identical text (told by SHA-256).

    The first document of each text is found from digests and joined back by
    doc_id and digest together, so a text that very many documents share
    does not gather anywhere.
    """
    bits = [F.when(fails, F.lit(1 << k)).otherwise(0) for k, fails in enumerate(failures.values())]
    rows = stored(docs.select(
        F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        sum(bits[1:], bits[0]).alias("mask")))
    first = (rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
             .withColumn("is_first", F.lit(True)))
    repeated = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return rows.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "part", (F.col("mask") + F.when(repeated, 1 << len(bits)).otherwise(0)).alias("mask"))


def removal_steps(n_filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters, and for every mask and order the step
    (from 0) at which documents with the mask go; ``n_filters``: never."""
    orders = np.array(list(permutations(range(n_filters))))
    positions = np.argsort(orders, axis=1)
    masks = np.arange(1 << n_filters)[:, None] >> np.arange(n_filters) & 1
    costs = np.where(masks == 1, 0, n_filters)
    return orders, np.minimum((costs[:, None, :] + positions).min(axis=2), n_filters)


def audit_part(part: str, counts: np.ndarray, names: str) -> pd.DataFrame:
    """The audit of one part. ``counts`` has a row per mask: documents, good
    ones and toxic ones."""
    n = len(names)
    orders, steps = removal_steps(n)
    every = np.arange(len(orders))
    removed = np.zeros((len(orders), n + 1, counts.shape[1]), np.int64)
    redundant = np.zeros((len(orders), n), np.int64)
    unique_fails, shapley = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for mask in np.flatnonzero(counts[:, 0]):
        np.add.at(removed, (every, steps[mask]), counts[mask])
        fails = mask >> orders & 1 == 1
        redundant += counts[mask, 0] * (fails & (steps[mask][:, None] < np.arange(n)))
        if mask.bit_count() == 1:
            unique_fails[int(mask).bit_length() - 1] = counts[mask, 0]
    removed = removed[:, :n]
    np.add.at(shapley, orders, removed[:, :, 0])
    kept = counts[:, 0].sum() - np.cumsum(removed[:, :, 0], axis=1)
    return pd.DataFrame({
        "part": part,
        "filter_order": np.repeat(["".join(names[k] for k in order) for order in orders], n),
        "step": np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders)),
        "kept": kept.ravel(), "removed": removed[:, :, 0].ravel(), "redundant": redundant.ravel(),
        "unique_fails": unique_fails[orders].ravel(), "good_lost": removed[:, :, 1].ravel(),
        "toxic_lost": removed[:, :, 2].ravel(), "shapley": shapley[orders].ravel()})


def filter_interactions(masks: DataFrame, labels: DataFrame, names: str) -> DataFrame:
    """Per part of ``masks`` (doc_id, part, mask), order of the filters
    ``names`` (a letter each, at most 6) and step: the documents kept after
    the step, removed by it, failing its filter but gone before, failing no
    other filter, good ones and toxic ones lost, and the filter's removals
    summed over all orders.

    ``labels`` has doc_id, quality and toxic (1: good, toxic); a document
    with several labels is good or toxic if one of them says so. Repeated
    documents count each time; an empty table gives no rows.
    """
    known = (labels.filter("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    count = lambda condition: F.count(F.when(condition, 1))
    counts = (masks.join(known, "doc_id", "left").groupBy("part", "mask")
              .agg(F.count(F.lit(1)).alias("docs"), count(F.col("good")).alias("good"),
                   count(F.col("toxic")).alias("toxic")))

    def audit(key: tuple[str], rows: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((1 << len(names), 3), np.int64)
        table[rows["mask"]] = rows[["docs", "good", "toxic"]]
        return audit_part(key[0], table, names)

    # A part has one row per mask at most.
    return counts.groupBy("part").applyInPandas(audit, AUDIT_SCHEMA)


def filter_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the filters for short, repetitive, shouting, marked-up and
    repeated documents act on each source, in all 120 orders."""
    failures = text_failures(F.col("text"))
    masks = failure_masks(read_table(spark, tables_dir, "documents"), failures)
    return filter_interactions(masks, read_table(spark, tables_dir, "labels"),
                               "".join([*failures, REPEATED]))
