"""Exact nearest vectors by inner product, in three phases.

A score is the sum of partial scores over slices of the vectors' components.
First every block of vectors lists its best entries by each slice; the k-th
best of their full scores, over all blocks, is a cutoff that no result lies
below. A sum can only reach the cutoff if one of its m slices reaches an
m-th of it, so then every block collects the entries above that uniform
threshold. The remaining slices of these are added up exactly, and what
stays below the cutoff is dropped.

Vectors with equal components have equal scores. They are scored once, and
keep only as many ids as one result can hold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.llm.storage import stored
from patrolstat.sources.tables import read_table

K = 20
SLICES = 2
_QUERIES_PER_BLOCK, _VECTORS_PER_BLOCK = 512, 8_192


def quantised(vector: Column, steps: int = 64) -> Column:
    """floor(steps * x) of every component; null where the vector or a
    component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
                      & ~F.isnan(x))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of whole numbers; missing components are zeros."""
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


def _blocks(rows: DataFrame, size: int, width: int, name: str) -> tuple[DataFrame, int]:
    """``rows`` (no, vector) packed into blocks of about ``size`` rows."""
    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({name: [frame["block"].iloc[0]],
                             f"{name}_no": [frame["no"].to_numpy(np.int64).tobytes()],
                             f"{name}_data": [_matrix(frame["vector"], width).tobytes()]})

    n = max(1, math.ceil(rows.count() / size))
    packed = rows.withColumn("block", F.pmod(F.xxhash64("no"), F.lit(n))).groupBy("block").applyInPandas(
        pack, f"{name} long, {name}_no binary, {name}_data binary")
    return stored(packed), n


def partial_scores(queries: np.ndarray, vectors: np.ndarray, slices: int = SLICES) -> list[np.ndarray]:
    """Exact inner products per slice of the components."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0))
    # Whole numbers up to 2^53 are exact as doubles, whose products are fast.
    kind = np.float64 if largest * queries.shape[1] < 2 ** 53 else np.int64
    parts = np.array_split(np.arange(queries.shape[1]), slices)
    return [queries[:, part].astype(kind) @ vectors[:, part].T.astype(kind) for part in parts]


def local_lists(partial: list[np.ndarray], k: int) -> np.ndarray:
    """Per query the ``k`` best full scores among the entries that are best
    by one slice, lowest possible where there are fewer."""
    n, total = partial[0].shape[1], sum(partial)
    if n <= k:
        best = total
    else:
        listed = np.concatenate([np.argpartition(-p, k, axis=1)[:, :k] for p in partial], axis=1)
        listed.sort(axis=1)
        repeated = np.concatenate([np.zeros((len(listed), 1), bool), listed[:, 1:] == listed[:, :-1]], axis=1)
        best = np.where(repeated, np.iinfo(np.int64).min, np.take_along_axis(total, listed, axis=1))
    return np.sort(best.astype(np.int64), axis=1)[:, ::-1][:, :k]


def entries_above(partial: list[np.ndarray], cutoffs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, score) of all entries whose score reaches the query's
    cutoff, looked for only where a slice reaches its share of it."""
    share = (cutoffs / len(partial))[:, None]
    share = share - np.abs(share) * 1e-12
    query, vector = np.nonzero(np.logical_or.reduce([p >= share for p in partial]))
    score = sum(p[query, vector] for p in partial).astype(np.int64)
    above = score >= cutoffs[query]
    return query[above], vector[above], score[above]


def top_scores(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query, no, score): for each query all vectors whose score is at least
    the k-th best. Both tables have (no, vector), each vector once."""
    width = vectors.union(queries).agg(F.max(F.size("vector"))).first()[0] or 1
    query_blocks, n_queries = _blocks(queries, _QUERIES_PER_BLOCK, width, "q")
    vector_blocks, _ = _blocks(vectors, _VECTORS_PER_BLOCK, width, "v")
    pairs = vector_blocks.select("*", F.explode(F.sequence(
        F.lit(0).cast("long"), F.lit(n_queries - 1).cast("long"))).alias("q"))

    def scored(row: tuple) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        no = [np.frombuffer(x, np.int64) for x in (row.q_no, row.v_no)]
        data = [np.frombuffer(x, np.int64).reshape(-1, width) for x in (row.q_data, row.v_data)]
        return *no, partial_scores(*data)

    def lists(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                query, _, partial = scored(row)
                best = local_lists(partial, k)
                yield pd.DataFrame({"query": np.repeat(query, best.shape[1]), "score": best.ravel()})

    def sufficient(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                query, vector, partial = scored(row)
                cutoffs = dict(zip(row.cut_no, row.cut_score))
                at, to, score = entries_above(partial, np.array([cutoffs[q] for q in query.tolist()]))
                yield pd.DataFrame({"query": query[at], "no": vector[to], "score": score})

    gathered = pairs.join(query_blocks, "q").repartition("q", "v").mapInPandas(lists, "query long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    cutoffs = (gathered.withColumn("place", place).filter(F.col("place") <= k)
               .groupBy("query").agg(F.min("score").alias("score"), F.count(F.lit(1)).alias("n"))
               .select(F.pmod(F.xxhash64("query"), F.lit(n_queries)).alias("q"), "query",
                       F.when(F.col("n") < k, F.lit(np.iinfo(np.int64).min)).otherwise(F.col("score")).alias("score"))
               .groupBy("q").agg(F.collect_list(F.struct("query", "score")).alias("cut"))
               .select("q", F.col("cut.query").alias("cut_no"), F.col("cut.score").alias("cut_score")))
    return (pairs.join(query_blocks.join(cutoffs, "q"), "q").repartition("q", "v")
            .mapInPandas(sufficient, "query long, no long, score long"))


def nearest_vectors(queries: DataFrame, candidates: DataFrame, k: int = K) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the ``k``
    rows of ``candidates`` with the largest inner products, ties to smaller
    ids, the row with the query's own id left out.

    Both tables have (vec_id, vector of whole numbers). Rows with a null id
    or vector take no part, equal rows count once, and of vectors of unequal
    length the shorter ones end in zeros. Fewer than ``k`` candidates give
    shorter lists.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    order = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    vectors = stored(candidates.filter(usable).select("vec_id", "vector", order.alias("place"))
                     .filter(F.col("place") <= k + 1)
                     .groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
                     .withColumn("no", F.monotonically_increasing_id()))
    asked = queries.filter(usable).select("vec_id", "vector").distinct()
    distinct = stored(asked.select("vector").distinct().withColumn("no", F.monotonically_increasing_id()))
    # One vector may have the query's own id alone, hence one more.
    best = top_scores(distinct.select("no", "vector"), vectors.select("no", "vector"), k + 1)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    lists = (best.join(vectors.select("no", "ids"), "no")
             .select("query", "score", F.explode("ids").alias("vec_id"))
             .withColumn("place", place).filter(F.col("place") <= k + 1)
             .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("list")))
    own = F.filter("list", lambda x: x["vec_id"] != F.col("query_id"))
    return (asked.withColumnRenamed("vec_id", "query_id")
            .join(distinct.withColumnRenamed("no", "query"), "vector").join(lists, "query")
            .select("query_id", F.posexplode(F.slice(own, 1, k)))
            .select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"))


def nearest_vectors_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding."""
    rows = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", quantised(F.col("embedding")).alias("vector"))
    return nearest_vectors(rows.filter("vec_id % 20 = 0"), rows)
