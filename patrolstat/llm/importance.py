"""Importance resampling towards a target distribution of words.

Documents whose words are likelier in the target texts than in the corpus
get higher weights. Words are hashed into buckets; each bucket has a gain,
the whole-number log ratio of its shares in target and corpus. A document's
weight is the mean gain of its words, summed over bit planes: plane j marks
the buckets whose count has bit j set, and the gains, in two's complement,
have planes of their own. ANDing the two and counting bits gives exact sums
without a product per word.

Gumbel noise on top of the weights turns taking the highest scores into
sampling without replacement in proportion to exp(weight / 1000).
"""

from __future__ import annotations

import functools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.llm.storage import stored
from patrolstat.llm.text_arrays import text_parts
from patrolstat.sources.tables import read_table

BUCKETS = 10_000
SEED = 2024
MIN_WORDS = 20
DRAWN_PERCENT = 10

_CACHED_WORDS = 500_000
_DOCS_PER_STEP = 1_000
# Digits, letters and all bytes of non-ASCII characters make words; only
# ASCII letters are lower-cased. Everything else becomes a space.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


class _WordBuckets(dict[bytes, int]):
    """Buckets of words seen by this worker."""

    def __missing__(self, word: bytes) -> int:
        self[word] = bucket = zlib.crc32(word) % BUCKETS
        return bucket


@functools.cache
def _word_buckets() -> _WordBuckets:
    return _WordBuckets()


def text_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word of ``texts``, in order, and how many words
    each text has. Null texts have none."""
    known = _word_buckets()
    if len(known) > _CACHED_WORDS:
        known.clear()
    words = [(text or "").encode().translate(_WORD_BYTES).split() for text in texts.to_pylist()]
    sizes = np.array([len(own) for own in words], np.int64)
    found = np.fromiter((known[w] for own in words for w in own), np.int32, int(sizes.sum()))
    return found, sizes


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many words of the column ``text`` fall into each bucket. Every
    task sends one row per bucket at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for start, end in text_parts(batch.column(0)):
                total += np.bincount(text_buckets(batch.column(0)[start:end])[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])],
                                         ["bucket", "n"])

    rows = (texts.select("text").mapInArrow(count, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    total = np.zeros(BUCKETS, np.int64)
    total[[r["bucket"] for r in rows]] = [r["n"] for r in rows]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log ratio of its smoothed shares in target
    and corpus, rounded down."""
    corpus_size, target_size = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * corpus_size / ((s + 1.0) * target_size)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    bits = np.pad(bits, [(0, 0), (0, -bits.shape[1] % 64)])
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)


def gain_planes(gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bit planes of the gains in two's complement, and what a bit in each
    of them is worth: powers of two, the last one negative."""
    width = int(np.abs(gains).max(initial=0)).bit_length()
    planes = _packed((gains >> np.arange(width + 1)[:, None] & 1).astype(np.uint8))
    return planes, np.array([*(1 << k for k in range(width)), -(1 << width)], np.int64)


def gain_sums(buckets: np.ndarray, sizes: np.ndarray, planes: np.ndarray,
              worth: np.ndarray) -> np.ndarray:
    """The sum of the gains of each document's words, by bit planes."""
    sums = np.zeros(len(sizes), np.int64)
    ends = np.cumsum(sizes)
    for start in range(0, len(sizes), _DOCS_PER_STEP):
        own = sizes[start:start + _DOCS_PER_STEP]
        words = buckets[ends[start] - sizes[start]:ends[start + len(own) - 1]]
        cells, counts = np.unique(np.repeat(np.arange(len(own)), own) * BUCKETS + words,
                                  return_counts=True)
        docs, places = np.divmod(cells, BUCKETS)
        for j in range(int(counts.max(initial=0)).bit_length()):
            marked = counts >> j & 1 == 1
            rows, row_of = np.unique(docs[marked], return_inverse=True)
            bits = np.zeros((len(rows), BUCKETS), np.uint8)
            bits[row_of, places[marked]] = 1
            counted = _packed(bits)
            for plane, value in zip(planes, worth.tolist()):
                sums[start + rows] += (value << j) * np.bitwise_count(counted & plane).sum(
                    axis=1, dtype=np.int64)
    return sums


def importance_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_features, weight) of every document: its number of words
    and the mean gain of their buckets, rounded down; 0 without words."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes, worth = gain_planes(gains)
        for batch in batches:
            for start, end in text_parts(batch.column(1)):
                buckets, sizes = text_buckets(batch.column(1)[start:end])
                sums = gain_sums(buckets, sizes, planes, worth)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:end], pa.array(sizes), pa.array(sums // np.maximum(sizes, 1))],
                    ["doc_id", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_features long, weight long")


def gumbel_noise(key: Column, seed: int = SEED) -> Column:
    """1000 times a Gumbel-distributed number that depends on ``key`` and
    the seed alone, rounded down. A null key counts as an empty one."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def ranked_draw(scores: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """``scores`` (stored) with the ``rank`` of the ``percent`` highest
    scores among documents of ``min_words`` words or more; null for others.

    Ties go to the smaller doc_id, null last. How many documents have each
    score tells where the draw ends and at which rank each score begins, so
    that only the drawn documents are sorted, each score by itself.
    """
    able = F.col("n_features") >= min_words
    counts = stored(scores.filter(able).groupBy("score").agg(F.count(F.lit(1)).alias("n")))
    drawn = (counts.agg(F.sum("n")).first()[0] or 0) * percent // 100
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    begins = (counts.withColumn("base", F.coalesce(F.sum("n").over(higher), F.lit(0)))
              .filter(F.col("base") < drawn).select("score", "base"))
    lowest = begins.agg(F.min("score")).first()[0]
    chosen = F.lit(False) if lowest is None else able & (F.col("score") >= lowest)
    within = Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last())
    place = F.col("base") + F.row_number().over(within)
    ranked = (scores.filter(chosen).join(begins, "score")
              .withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))))
    others = scores.filter(~chosen).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*others.columns).unionByName(others)


def resampled(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT,
              min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of ``docs`` (doc_id, text) so that their words come
    near those of ``target`` (text): every document's (doc_id, n_features,
    weight, score, rank), rank null where it is not drawn.

    Null and empty texts have no words and weight 0; repeated rows count and
    are drawn each for itself; an empty target makes rare words weigh more;
    an empty table gives none. Further columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weights = importance_weights(docs, gains)
    scores = stored(weights.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)))
    return ranked_draw(scores, percent, min_words)


def resampled_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn towards the benchmark's words."""
    return resampled(read_table(spark, tables_dir, "documents"),
                     read_table(spark, tables_dir, "benchmark"))
