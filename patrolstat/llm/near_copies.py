"""Near copies: a similarity join on sets of five-word shingles.

Texts are linked where the Jaccard similarity of their shingle sets is 0.8
or more. Candidates come from a chosen-path join: each run splits the texts
on sampled shared shingles, splits large buckets again, and compares the
members of small ones; runs are repeated until a pair at the threshold is
found with the target probability. Candidate groups are then compared
exactly, in blocks, and only counts and one link per text leave a task, so
that a group of n near copies gives n rows and not n * n.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.llm.columns import broadcast_if_small
from patrolstat.llm.storage import stored
from patrolstat.llm.text_arrays import (
    mixed, shingle_hashes, spaced_words, text_bytes, text_parts, word_hashes)
from patrolstat.sources.tables import read_table

SIMILARITY = 0.8
TARGET_RECALL = 0.999
# Sampled shingles kept of each text, to split by and to compare roughly.
SAMPLES = 64
# Rough similarities of true links lie within 0.2 (four standard errors).
_ROUGH_SIMILARITY = SIMILARITY - 0.2
SMALL_BUCKET = 1_000
MAX_DEPTH = 4
BLOCK = 512
_SEEDS = mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def runs_needed(recall: float = TARGET_RECALL) -> int:
    """Runs until a pair at the threshold has shared a small bucket with
    probability ``recall``, even if its buckets had to be split twice.

    A text goes on to 1 / SIMILARITY sampled shingles on average, so that a
    pair at the threshold goes on to one in common on average."""
    once = 1 - math.exp(-1)
    twice = 1 - math.exp(-once)
    return math.ceil(math.log(1 - recall) / math.log(1 - twice))


def shingle_samples(docs: DataFrame) -> DataFrame:
    """(text_key, samples): of every row's text the smallest shingle under
    each of ``SAMPLES`` orders, as packed 32-bit numbers. Texts without
    words are left out."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = spaced_words(batch.column(1))
            for a, b in text_parts(texts):
                shingles, starts = shingle_hashes(*word_hashes(*text_bytes(texts.slice(a, b - a))))
                full = np.flatnonzero(np.diff(starts))
                if len(full):
                    least = np.stack([np.minimum.reduceat((shingles * seed) >> np.uint64(32), starts[full])
                                      for seed in _SEEDS], axis=1).astype("<u4")
                    keys = batch.column(0).slice(a, b - a).take(pa.array(full))
                    yield pa.RecordBatch.from_arrays(
                        [keys, pa.array([row.tobytes() for row in least], pa.binary())],
                        ["text_key", "samples"])

    return docs.select("text_key", "text").mapInArrow(sample, "text_key string, samples binary")


def _unpacked(samples: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(samples), "<u4").reshape(-1, SAMPLES)


def next_paths(paths: np.ndarray, samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that texts go to from the buckets ``paths``: the bucket
    chooses some of the sampled orders by its own hash, and texts with the
    same smallest shingle go on together. Returns row numbers and paths."""
    order = np.arange(1, SAMPLES + 1, dtype=np.uint64)
    draws = mixed(mixed(paths)[:, None] + order * np.uint64(0x9E3779B97F4A7C15))
    rows, chosen = np.nonzero(draws < np.uint64(2 ** 64 / (SIMILARITY * SAMPLES)))
    return rows, mixed(draws[rows, chosen] + samples[rows, chosen].astype(np.uint64))


def _split(rows: DataFrame) -> DataFrame:
    """(text_key, path): ``rows`` (text_key, samples, path) one level on."""
    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                at, paths = next_paths(frame["path"].to_numpy(np.int64).view(np.uint64),
                                       _unpacked(frame["samples"]))
                yield pd.DataFrame({"text_key": frame["text_key"].to_numpy()[at],
                                    "path": paths.view(np.int64)})

    return rows.mapInPandas(split, "text_key string, path long")


def rough_links(samples: np.ndarray) -> np.ndarray:
    """For each text of a bucket the first text of its group, where texts
    are linked if enough samples agree. A text that has joined a group is
    only compared with those that have not, so a bucket of near copies takes
    about one comparison each."""
    leader = np.arange(len(samples))
    open_ = np.arange(len(samples))
    need = math.ceil(_ROUGH_SIMILARITY * SAMPLES)
    while len(open_) > 1:
        first, open_ = open_[0], open_[1:]
        waiting = [first]
        while waiting and len(open_):
            near = (samples[open_] == samples[waiting.pop()]).sum(axis=1) >= need
            leader[open_[near]] = first
            waiting.extend(open_[near].tolist())
            open_ = open_[~near]
    return leader


def _whole_buckets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The frames of a partition sorted by bucket, cut between buckets."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        last = (frame[["path", "part"]] == frame[["path", "part"]].iloc[-1]).all(axis=1).to_numpy()
        end = len(frame) - int(last.sum())
        if end:
            yield frame.iloc[:end]
        rest = frame.iloc[end:]
    if rest is not None and len(rest):
        yield rest


def _links_in_buckets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in _whole_buckets(frame for frame in frames if len(frame)):
        samples, keys = _unpacked(frame["samples"]), frame["text_key"].to_numpy()
        bucket = frame[["path", "part"]].to_numpy()
        edges = np.flatnonzero((bucket[1:] != bucket[:-1]).any(axis=1)) + 1
        leader = np.concatenate([a + rough_links(samples[a:b]) for a, b in
                                 zip([0, *edges.tolist()], [*edges.tolist(), len(keys)])])
        linked = leader != np.arange(len(keys))
        yield pd.DataFrame({"a": keys[leader[linked]], "b": keys[linked]})


def _links_within(buckets: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) in each bucket (path, part) of ``buckets`` (text_key,
    path, part)."""
    return (buckets.join(texts, "text_key").select("text_key", "samples", "path", "part")
            .repartition("path", "part").sortWithinPartitions("path", "part", "text_key")
            .mapInPandas(_links_in_buckets, "a string, b string"))


def _parts_left(crowded: DataFrame, groups: DataFrame) -> DataFrame:
    """Parts (text_key, path, part) of crowded buckets (text_key, path, n) in
    which any two texts of a bucket meet that ``groups`` does not connect yet.

    At least one of the two is outside the bucket's largest group, so only the
    texts outside it are put beside all others."""
    placed = stored(crowded.join(groups, "text_key", "left").withColumn("root", F.coalesce("root", "text_key")))
    sizes = placed.groupBy("path", "root").agg(F.count(F.lit(1)).alias("size"))
    split = stored(sizes.groupBy("path").agg(
        F.max(F.struct("size", "root"))["root"].alias("largest"),
        (F.sum("size") - F.max("size")).alias("others")).filter("others > 0"))
    rows = placed.join(broadcast_if_small(split), "path")
    parts, other_parts = (F.ceil(F.col(n) / SMALL_BUCKET) for n in ("n", "others"))
    part, other_part = (F.pmod(F.xxhash64("text_key"), k) for k in (parts, other_parts))
    count = lambda k: F.sequence(F.lit(0).cast("long"), k - 1)
    every = F.transform(count(other_parts), lambda k: part * other_parts + k)
    beside = F.transform(count(parts), lambda k: k * other_parts + other_part)
    met = F.when(F.col("root") == F.col("largest"), every).otherwise(F.array_union(every, beside))
    return rows.select("text_key", "path", F.explode(met).alias("part"))


def candidate_links(texts: DataFrame) -> DataFrame:
    """Links (a, b), a before b, that connect the texts of ``texts``
    (text_key, samples; stored) that may be similar.

    Buckets that are still large after ``MAX_DEPTH`` splits, as those of very
    many near copies are, are first compared in parts, which connects most of
    their texts. Those that are still apart are then compared across parts."""
    runs = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(runs_needed()).cast("long")))
    level = _split(texts.withColumn("path", runs))
    small = None
    for depth in range(1, MAX_DEPTH + 1):
        level = stored(level)
        sizes = level.groupBy("path").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        shared = stored(level.join(sizes, "path"))
        last = depth == MAX_DEPTH
        part = F.pmod(F.xxhash64("path", "text_key"), F.ceil(F.col("n") / SMALL_BUCKET))
        ready = (shared if last else shared.filter(F.col("n") <= SMALL_BUCKET)).select(
            "text_key", "path", part.alias("part"))
        small = ready if small is None else small.union(ready)
        large = shared.filter(F.col("n") > SMALL_BUCKET)
        if large.isEmpty():
            return _links_within(small, texts)
        if not last:
            level = _split(large.join(texts, "text_key").select("text_key", "samples", "path"))
    links = stored(_links_within(small, texts))
    return links.union(_links_within(_parts_left(large, components(links)), texts))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every key of the distinct ``edges`` (a, b) is either the a of
    its edges or the b of one."""
    ends = edges.select(F.col("a").alias("key"), F.lit(0).alias("ends")).union(edges.select("b", F.lit(1)))
    return ends.groupBy("key").agg(F.sum("ends").alias("n"), F.min("ends").alias("least")).filter(
        "n > 1 OR (n = 1 AND least = 0)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(text_key, root): the smallest key that each linked key is connected
    with, over links (a, b) with a < b.

    Each round every key points its larger neighbours, then its smaller
    ones, to the smallest neighbour, until only stars are left: the groups.
    Keys with many neighbours only pass on pairs they have.
    """
    edges = stored(links.select("a", "b").filter("a <> b").distinct())
    while not _are_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .filter("a <> b").distinct())
        # Now a > b: point all smaller neighbours and the key to the least.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).filter("a <> b").distinct())
        edges = stored(small.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return edges.select(F.col("b").alias("text_key"), F.col("a").alias("root")).union(
        edges.select(F.col("a").alias("text_key"), F.col("a").alias("root")).distinct())


def _sets(texts: pd.Series) -> list[np.ndarray]:
    lower = spaced_words(pa.array(texts, pa.string()))
    sets = []
    for a, b in text_parts(lower):
        shingles, starts = shingle_hashes(*word_hashes(*text_bytes(lower.slice(a, b - a))))
        sets += [np.unique(shingles[x:y]) for x, y in zip(starts[:-1], starts[1:])]
    return sets


def similarities(sets: list[np.ndarray]) -> np.ndarray:
    """Which pairs of sets have a Jaccard similarity of ``SIMILARITY`` or
    more. Common members are counted by products of 0/1 matrices over a few
    thousand members at a time."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, member, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[member] > 1
    owner, member = owner[shared], (np.cumsum(uses > 1) - 1)[member[shared]]
    order = np.argsort(member, kind="stable")
    owner, member = owner[order], member[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for low in range(0, int(member[-1]) + 1 if len(member) else 0, width):
        a, b = np.searchsorted(member, [low, low + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], member[a:b] - low] = 1
        common += held @ held.T
    # common / (both sizes - common) >= 4 / 5, in whole numbers.
    parts = round(SIMILARITY * 1000)
    return common.astype(np.int64) * (1000 + parts) >= parts * (sizes[:, None] + sizes[None, :])


def _first_connected(near: np.ndarray) -> np.ndarray:
    """For each text the first text that it is connected with."""
    first = np.full(len(near), -1)
    for k in range(len(near)):
        new = np.array([k] if first[k] < 0 else [], int)
        while len(new):
            first[new] = k
            new = np.flatnonzero(near[new].any(axis=0) & (first < 0))
    return first


def _links_in_block(_: tuple, frame: pd.DataFrame) -> pd.DataFrame:
    """Per text how many documents it is linked with across a pair of blocks
    (within the block, for a block paired with itself), and one link to the
    first text that it is connected with."""
    frame = frame.sort_values("text_key")
    near = similarities(_sets(frame["text"]))
    np.fill_diagonal(near, False)
    keys, copies, block = (frame[c].to_numpy() for c in ("text_key", "copies", "block"))
    if frame["low"].iloc[0] != frame["high"].iloc[0]:
        near &= block[:, None] != block[None, :]
    linked = near.any(axis=1)
    return pd.DataFrame({"text_key": keys[linked], "links": (near @ copies)[linked],
                         "other": keys[_first_connected(near)[linked]]})


def exact_links(docs: DataFrame, groups: DataFrame, copies: DataFrame) -> DataFrame:
    """(text_key, links, other) of each candidate text and pair of blocks of
    its group, by exact similarity. ``docs`` has text_key and text, ``groups``
    text_key and root, ``copies`` text_key and copies."""
    sizes = groups.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    members = stored(groups.join(sizes, "root").join(copies, "text_key").withColumn(
        "block", F.pmod(F.xxhash64("text_key"), F.col("blocks"))))
    # Where the members' keys are few, texts that have no candidates stay where they are.
    keys = broadcast_if_small(members.withColumnRenamed("text_key", "key"))
    texts = (docs.join(keys, F.col("text_key") == F.col("key"))
             .drop("key").dropDuplicates(["text_key"]))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return (texts.withColumn("other", other)
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
            .drop("other").groupBy("root", "low", "high")
            .applyInPandas(_links_in_block, "text_key string, links long, other string"))


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, ``class_id``, the smallest
    doc_id among the documents that it is connected with, ``n_links``, the
    documents it is linked with itself, equal texts included, and
    ``is_first``, true for one row of each class.

    Words are runs of letters and digits in lower case, or single characters
    of scripts without spaces; texts of fewer than five words are one shingle. Texts without words, null and empty ones
    included, are linked with none and are classes of their own. Rows with
    null ids take part; a class of such rows alone has a null class_id.
    """
    keyed = docs.select("doc_id", "text", F.md5("text").alias("text_key"))
    samples = stored(shingle_samples(keyed))
    texts = stored(samples.groupBy("text_key").agg(
        F.count(F.lit(1)).alias("copies"), F.first("samples").alias("samples")))
    counts = texts.select("text_key", "copies")
    groups = stored(components(candidate_links(texts.select("text_key", "samples"))))
    found = stored(exact_links(keyed.select("text_key", "text"), groups, counts))
    ends = found.select(F.least("text_key", "other").alias("a"), F.greatest("text_key", "other").alias("b"))
    roots = components(ends)
    links = found.groupBy("text_key").agg(F.sum("links").alias("links"))
    classes = stored(counts.join(roots, "text_key", "left").join(links, "text_key", "left").select(
        F.col("text_key").alias("key"), F.coalesce("root", "text_key").alias("root"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    rows = stored(keyed.select("doc_id", "text_key", F.monotonically_increasing_id().alias("row")))
    rows = rows.join(classes, F.col("text_key") == F.col("key"), "left")
    heads = rows.filter("root IS NOT NULL").groupBy(F.col("root").alias("_root")).agg(
        F.min("doc_id").alias("first_id"),
        F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first_row"))
    return rows.join(heads, F.col("root") == F.col("_root"), "left").select(
        "doc_id", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("first_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.col("root").isNull() | (F.col("row") == F.col("first_row"))).alias("is_first"), "text_key")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near copies, the one with
    the smallest doc_id; its columns are unchanged. ``docs`` is read several
    times and should be a stored table."""
    numbered = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text")
    classes = near_copy_classes(docs.select("doc_id", "text"))
    first = classes.filter("is_first").select(
        F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key")).distinct()
    same = (F.col("doc_id").eqNullSafe(F.col("_doc_id"))
            & F.md5("text").eqNullSafe(F.col("_text_key")))
    return numbered.join(first, same).select("row.*")


def near_copies_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-copy class and number of links of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return near_copy_classes(docs).select("doc_id", "class_id", "n_links")
