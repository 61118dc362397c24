"""Mixing sources to target weights, counted in words.

Every document has a fixed position between 0 and 2^60, a hash of its id
and text. A source's share is a threshold on that position: a larger budget
takes the same documents and more. Thresholds come from histograms of words
by source and position; only the bucket in which a budget runs out is
counted again, more finely. Documents are then taken by comparing two
numbers, without sorting or shuffling them.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.llm.storage import stored
from patrolstat.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
_WORD = r"[^\x20\x09-\x0D]+"
_POSITION_BITS = 60
_BITS_PER_ROUND = 12
# Sources up to this many are sent to all executors; more are joined.
_BROADCAST_SOURCES = 100_000


def word_count(text: F.Column) -> F.Column:
    """Words parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def position() -> F.Column:
    """The document's place in the order in which its source is taken."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _POSITION_BITS)


def source_targets(sizes: Sequence[int], weights: Sequence[int] = WEIGHTS,
                   most: int = MAX_REPEATS) -> list[Fraction]:
    """Each source's share of all words: by weight (repeating), at most
    ``most`` times its size; what is over goes to the others by weight."""
    weight = [weights[k % len(weights)] for k in range(len(sizes))]
    targets, open_, left = [Fraction(0)] * len(sizes), set(range(len(sizes))), Fraction(sum(sizes))
    while open_:
        unit = left / sum(weight[k] for k in open_)
        full = {k for k in open_ if unit * weight[k] > most * sizes[k]}
        for k in full or open_:
            targets[k] = Fraction(most * sizes[k]) if full else unit * weight[k]
        if not full:
            break
        left -= sum(targets[k] for k in full)
        open_ -= full
    return targets


def with_sources(rows: DataFrame, sources: DataFrame, n_sources: int) -> DataFrame:
    """``rows`` with their source's columns; null is a source of its own."""
    if n_sources <= _BROADCAST_SOURCES:
        sources = F.broadcast(sources)
    key = sources.withColumnRenamed("source", "_source")
    return rows.join(key, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def position_thresholds(sized: DataFrame, budgets: dict[str | None, Fraction]) -> dict[str | None, int]:
    """Per source the position below which its documents hold as nearly
    ``budgets`` words as whole documents can.

    ``sized`` has (source, position, size). Each round counts words in
    4,096 buckets of the range still open, then goes on within the one
    bucket where the budget runs out, until that holds one position.
    """
    spark = sized.sparkSession
    done: dict[str | None, int] = {s: 0 for s, words in budgets.items() if not words}
    state = {s: (0, Fraction(words)) for s, words in budgets.items() if words}
    shift = _POSITION_BITS
    while state:
        prior, shift = shift, shift - _BITS_PER_ROUND
        prefixes = spark.createDataFrame(
            [(s, low >> prior, float(words)) for s, (low, words) in state.items()],
            "source string, prefix long, budget double")
        bucket = Window.partitionBy("source").orderBy("bucket")
        upto = F.sum("words").over(bucket)
        counted = (with_sources(sized, prefixes, len(state))
                   .filter(F.shiftright("position", prior) == F.col("prefix"))
                   .groupBy("source", F.shiftright("position", shift).alias("bucket"))
                   .agg(F.sum("size").alias("words"), F.first("budget").alias("budget"),
                        F.min("position").alias("low"), F.max("position").alias("high"))
                   .withColumn("upto", upto)
                   .filter("upto >= budget")
                   .groupBy("source").agg(F.min_by(F.struct("bucket", "words", "upto", "low", "high"),
                                                   "bucket").alias("edge")))
        found = {r["source"]: r["edge"] for r in counted.collect()}
        for source, (low, words) in list(state.items()):
            edge = found.get(source)
            if edge is None:
                # Rounding left the budget just above all that there is.
                done[source] = low + (1 << prior)
                continue
            rest = words - (edge["upto"] - edge["words"])
            if edge["low"] == edge["high"]:
                done[source] = edge["low"] + (2 * rest >= edge["words"])
            else:
                state[source] = (edge["bucket"] << shift, rest)
        state = {s: v for s, v in state.items() if s not in done}
    return done


def source_shares(docs: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Every document's (doc_id, source, size, position), stored; one row
    per source with its source_size, target, the whole copies taken of each
    document and the threshold below which one more is taken; and the number
    of sources."""
    sized = stored(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), position().alias("position")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals = sorted(((r["source"], r["size"]) for r in totals),
                    key=lambda x: (x[0] is None, x[0] or ""))
    targets = dict(zip((s for s, _ in totals), source_targets([n for _, n in totals])))
    copies = {s: int(targets[s] // n) if n else 0 for s, n in totals}
    limits = position_thresholds(sized, {s: targets[s] - copies[s] * n for s, n in totals})
    shares = docs.sparkSession.createDataFrame(
        [(s, n, float(targets[s]), copies[s], limits[s]) for s, n in totals],
        "source string, source_size long, target double, copies int, below long")
    return sized, shares, len(totals)


def _taken() -> F.Column:
    return F.col("copies") + (F.col("position") < F.col("below")).cast("int")


def mix_sources(docs: DataFrame) -> DataFrame:
    """``docs`` mixed: each document as often as its source's share asks
    for, up to ``MAX_REPEATS`` times, with its columns unchanged.

    Equal rows are taken or left together. A null source is a source of its
    own, ordered last; null texts have no words. An empty table stays empty.
    """
    _, shares, n_sources = source_shares(docs)
    columns = docs.columns
    own = shares.select("source", "copies", "below")
    rows = docs.select(F.struct(*columns).alias("row"), "source", position().alias("position"))
    return (with_sources(rows, own, n_sources)
            .filter(_taken() > 0)
            .select("row", F.explode(F.sequence(F.lit(1), _taken())).alias("copy"))
            .select("row.*"))


def source_mix_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words
    that the mix takes from it."""
    sized, shares, n_sources = source_shares(read_table(spark, tables_dir, "documents"))
    return with_sources(sized, shares, n_sources).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _taken()).alias("taken"))
