"""Quality classifier learned from good examples and unlabelled text.

Only trusted good documents are labelled; all else is a mixture of good and
bad. The share of good ones in the mixture is estimated first, then a small
network minimises the non-negative unbiased risk: the risk of the bad class
is that of the mixture less the good documents' part of it, and never taken
below zero. Training runs on bounded samples; every document is scored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.llm.storage import stored
from patrolstat.llm.text_arrays import shingle_hashes, text_bytes, text_parts, word_hashes
from patrolstat.sources.tables import read_table

# Documents that the model is fitted on: as many good as unlabelled ones.
TRAINING_ROWS = 10_000
ACCEPT_SCORE = 0.7
# One document in four is never learned from.
FOLDS, HELD_OUT_FOLD = 4, 2
_HIDDEN, _STEPS, _RATE = 24, 600, 0.02

_BYTES = np.arange(256)
_IS_WORD = ~np.isin(_BYTES, list(b" \t\n\x0b\x0c\r"))
_CLASSES = np.stack([
    np.isin(_BYTES, list(b"#*$%&|<>")), np.isin(_BYTES, list(b"!?")), np.isin(_BYTES, list(b".,;:'\"()-")),
    (_BYTES >= 48) & (_BYTES <= 57), (_BYTES >= 65) & (_BYTES <= 90), _BYTES == 10]).astype(np.float32)


def _distinct(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many different hashes each text has."""
    text = np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts))
    keys = np.unique((text << np.uint64(44)) | (hashes >> np.uint64(20)))
    return np.bincount((keys >> np.uint64(44)).astype(np.int64), minlength=len(starts) - 1)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features per text, from its whole length: how long it is,
    how long its words are, how often kinds of characters occur per word, and
    how many of its words, word triples and lines are different."""
    rows = []
    for a, b in text_parts(texts):
        data, starts = text_bytes(texts.slice(a, b - a))
        words, word_starts = word_hashes(data, starts, _IS_WORD)
        n = np.maximum(np.diff(word_starts), 1)
        lines = data.copy()
        lines[starts[1:] - 1] = 10
        triples, line_hashes = shingle_hashes(words, word_starts, 3), word_hashes(lines, starts, _BYTES != 10)
        different = [_distinct(*x) / np.maximum(np.diff(x[1]), 1)
                     for x in ((words, word_starts), triples, line_hashes)]
        inside = np.add.reduceat(_IS_WORD[data].astype(np.int64), starts[:-1])
        kinds = [np.log1p(20 * np.add.reduceat(kind[data], starts[:-1]) / n) for kind in _CLASSES]
        rows.append(np.column_stack([np.log(n), np.log1p(inside / n), *kinds, *different]))
    return np.concatenate(rows) if rows else np.empty((0, 5 + len(_CLASSES)))


class Network:
    """One hidden layer on standardised features; its output is the log-odds
    of a good document."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, seed: int = 7):
        random = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        self.weights = [random.normal(0, len(mean) ** -0.5, (len(mean), _HIDDEN)), np.zeros(_HIDDEN),
                        random.normal(0, _HIDDEN ** -0.5, _HIDDEN), np.zeros(1)]

    def odds(self, features: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh(np.clip((features - self.mean) / self.scale, -8, 8) @ a + b) @ c + d

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.odds(features), -30, 30)))

    def fit(self, features: np.ndarray, slope: Callable[[np.ndarray], np.ndarray]) -> Network:
        """Descend along ``slope``, the risk's derivative by the odds."""
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        first, second, decay = [0.0] * 4, [0.0] * 4, 1 / len(x)
        for step in range(1, _STEPS + 1):
            a, b, c, d = self.weights
            hidden = np.tanh(x @ a + b)
            by_odds = slope(hidden @ c + d)
            inner = by_odds[:, None] * c * (1 - hidden ** 2)
            slopes = [x.T @ inner + decay * a, inner.sum(0), hidden.T @ by_odds + decay * c,
                      by_odds.sum(keepdims=True)]
            for k, g in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                self.weights[k] = self.weights[k] - _RATE * (first[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        return self


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _network(good: np.ndarray, mixture: np.ndarray) -> Network:
    rows = np.concatenate([good, mixture])
    return Network(rows.mean(0), rows.std(0) + 0.05)


def good_share(good: np.ndarray, mixture: np.ndarray) -> float:
    """The estimated share of good documents in ``mixture``.

    A model that tells the two sets apart is fitted on one half of each. On
    the other half, the share of the mixture above any score is at least the
    good documents' share above it times the prior; the least ratio, with a
    margin for chance, is the estimate."""
    x = np.concatenate([good[::2], mixture[::2]])
    is_good = np.arange(len(x)) < len(good[::2])
    weight = np.where(is_good, 0.5 / max(is_good.sum(), 1), 0.5 / max((~is_good).sum(), 1))
    model = _network(good, mixture).fit(x, lambda odds: weight * (_sigmoid(odds) - is_good))
    good_scores, scores = np.sort(model.odds(good[1::2])), np.sort(model.odds(mixture[1::2]))
    above_good = 1 - np.arange(len(good_scores)) / len(good_scores)
    above = 1 - np.searchsorted(scores, good_scores) / len(scores)
    margin = np.sqrt(np.log(40) / 2) * (len(good_scores) ** -0.5 + len(scores) ** -0.5)
    best = np.argmin((above + margin) / above_good)
    return float(np.clip(above[best] / above_good[best], 0.01, 0.99))


def fit_positive_unlabelled(good: np.ndarray, mixture: np.ndarray) -> Network:
    """The model of least non-negative unbiased risk (logistic loss)."""
    prior, n_good = good_share(good, mixture), len(good)

    def slope(odds: np.ndarray) -> np.ndarray:
        bad_loss = np.logaddexp(0, odds)
        by_bad = _sigmoid(odds)
        bad_risk = bad_loss[n_good:].mean() - prior * bad_loss[:n_good].mean()
        of_bad = np.concatenate([-prior * by_bad[:n_good] / n_good, by_bad[n_good:] / len(mixture)])
        if bad_risk < 0:
            # Overfitted: step back until the risk is possible again.
            return -of_bad
        of_bad[:n_good] += prior * (by_bad[:n_good] - 1) / n_good
        return of_bad

    return _network(good, mixture).fit(np.concatenate([good, mixture]), slope)


def held_out() -> Column:
    """Whether labels of this doc_id are kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD,
                      F.lit(False))


def _sampled_features(docs: DataFrame, ids: DataFrame) -> np.ndarray:
    """Features of at most ``TRAINING_ROWS`` documents out of ``ids``, those
    with the smallest hashes."""
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS).distinct()
    features = F.arrow_udf(lambda texts: pa.array(list(text_features(texts))), "array<double>")
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                  .select("doc_id", features("text").alias("features")))
    found = rows.orderBy(F.xxhash64("doc_id"), "features").limit(TRAINING_ROWS).collect()
    return np.array([r["features"] for r in found])


def quality_model(docs: DataFrame, labels: DataFrame) -> Network | None:
    """The classifier for ``docs``, from the documents that ``labels``
    (doc_id, quality) marks 1 outside the held-out fold. None where there
    are no such documents or fewer than two of either set."""
    learned = docs.filter(~held_out() & F.col("doc_id").isNotNull()).select("doc_id")
    trusted = labels.filter((F.col("quality") == 1) & ~held_out()).select("doc_id")
    good, mixture = _sampled_features(docs, trusted), _sampled_features(docs, learned)
    return fit_positive_unlabelled(good, mixture) if min(len(good), len(mixture)) > 1 else None


def quality_score(model: Network | None) -> Column:
    """The score, 0 to 1, of column ``text``: higher for better documents.
    Null texts count as empty ones. Without a model every score is 1."""
    if model is None:
        return F.lit(1.0)
    return F.arrow_udf(lambda texts: pa.array(model.score(text_features(texts))), "double")("text")


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, score and predicted, 1 where
    the score is ``ACCEPT_SCORE`` or more. Equal texts have equal scores."""
    return (docs.select("doc_id", held_out().alias("held_out"),
                        quality_score(quality_model(docs, labels)).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPT_SCORE).cast("int")))


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, unchanged."""
    return docs.filter(quality_score(quality_model(docs, labels)) >= ACCEPT_SCORE)


def quality_scores_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and prediction of every document."""
    return scored_documents(read_table(spark, tables_dir, "documents"),
                            read_table(spark, tables_dir, "labels"))
