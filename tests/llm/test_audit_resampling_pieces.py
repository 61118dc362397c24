"""The filter audit, importance resampling and piece encoding against plain
Python versions, on the documents of the test tables and on made-up odd
rows: nulls, empty and very long texts, repeated rows, clashing columns."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter
from itertools import permutations

import pytest
import sentencepiece
from pyspark.sql import functions as F

from patrolstat.llm import filter_audit, importance, piece_encoding
from patrolstat.sources.tables import read_table

# Made up: texts that only tests would hold.
ODD = [
    (None, None, None), (None, "", "a"), (1, "", "a"), (2, None, None), (3, "one two one", "b"),
    (3, "one two one", "b"), (4, "ONE #two\x0bthree\xa0four ", ""), (5, "one two one", "c"),
    (6, "naïve Ünï ▁x  中文 " * 9_000, "c"), (7, " \n\t ", "c"), (8, "y" * 3_000, "c"),
    (9, " ".join(f"w{k}" for k in range(60)), "b"), (10, "Œuvre\x00 1e2\r\n" * 40, "b"),
]


def tables(spark, data_root, folder):
    """Rows of (doc_id, text, source), of labels and of target texts."""
    if folder == "made-up":
        labels = [(1, 1, 0), (3, 0, 1), (3, 1, 0), (5, 1, 1), (None, 1, 1), (9, None, 1)]
        return ODD, labels, ["one w1 中文", None, ""]
    rows = lambda name, *columns: [tuple(r) for r in
                                   read_table(spark, f"{data_root}/{folder}", name).select(*columns).collect()]
    return (rows("documents", "doc_id", "text", "source"), rows("labels", "doc_id", "quality", "toxic"),
            [text for text, in rows("benchmark", "text")])


def frame(spark, docs):
    """The documents with further columns, named like those the operators make."""
    return spark.createDataFrame([(*row, 7, 7, "x") for row in docs],
                                 "doc_id long, text string, source string, mask int, score int, ids string")


def plain_audit(docs, labels):
    first = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, bad in labels if bad == 1 and i is not None}
    failed = []
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": doc_id is not None and first[text] < doc_id}
        failed.append((source or "", {f for f in fails if fails[f]}, doc_id in good, doc_id in toxic))
    kinds = Counter((part, "".join(sorted(fails)), g, t) for part, fails, g, t in failed)
    out, total = {}, Counter()
    for part in {part for part, *_ in failed}:
        own = [(set(fails), g, t, n) for (p, fails, g, t), n in kinds.items() if p == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                gone = [row for row in left if f in row[0]]
                left = [row for row in left if f not in row[0]]
                count = lambda rows: sum(row[3] for row in rows)
                total[part, f] += count(gone)
                out[part, order, step] = [
                    count(left), count(gone), count(r for r in own if f in r[0]) - count(gone),
                    count(r for r in own if r[0] == {f}), count(r for r in gone if r[1]),
                    count(r for r in gone if r[2])]
    return Counter((*key, *row, total[key[0], key[1][key[2] - 1]]) for key, row in out.items())


@pytest.mark.parametrize("folder", ["made-up", "odd"])
def test_filter_audit_equals_running_the_filters(spark, data_root, folder):
    docs, labels, _ = tables(spark, data_root, folder)
    failures = filter_audit.text_failures(F.col("text"))
    masks = filter_audit.failure_masks(frame(spark, docs), failures)
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.filter_interactions(masks, labels_df, "ABCDE")
    assert Counter(map(tuple, got.collect())) == plain_audit(docs, labels)
    empty = filter_audit.failure_masks(frame(spark, []), failures)
    assert filter_audit.filter_interactions(empty, labels_df, "ABCDE").count() == 0


def plain_resampling(docs, target, percent, min_words):
    def buckets(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return [zlib.crc32(word.encode()) % 10_000 for word in words]
    own = [buckets(text) for _, text, _ in docs]
    s, t = Counter(b for row in own for b in row), Counter(b for text in target for b in buckets(text))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
            for b in s}
    rows = []
    for (doc_id, _, _), found in zip(docs, own):
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        key = "" if doc_id is None else doc_id
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(found), weight, weight + noise))
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = able[:len(able) * percent // 100]
    left = Counter(rows)
    left.subtract(drawn)
    return Counter((*r, k) for k, r in enumerate(drawn, 1)) + Counter(
        {(*r, None): n for r, n in left.items()})


@pytest.mark.parametrize("folder, percent, min_words", [
    ("made-up", 50, 1), ("made-up", 100, 0), ("odd", 10, 20), ("sf0.01", 10, 20)])
def test_resampling_equals_plain_sums_and_a_full_sort(spark, data_root, folder, percent, min_words):
    docs, _, target = tables(spark, data_root, folder)
    target_df = spark.createDataFrame([(text,) for text in target], "text string")
    got = importance.resampled(frame(spark, docs), target_df, percent, min_words)
    assert Counter(map(tuple, got.collect())) == plain_resampling(docs, target, percent, min_words)


def test_resampling_of_nothing(spark):
    target = spark.createDataFrame([], "text string")
    assert importance.resampled(frame(spark, []), target).count() == 0


@pytest.mark.parametrize("folder", ["made-up", "odd", "sf0.01"])
def test_pieces_equal_the_library(spark, data_root, folder):
    docs, _, _ = tables(spark, data_root, folder)
    model = piece_encoding.model_file()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = piece_encoding.encoded_pieces(frame(spark, docs), model)
    want, texts, digests = Counter(), Counter(), Counter()
    for doc_id, text, _ in docs:
        ids = library.encode(text or "")
        want[doc_id, tuple(ids)] += 1
        texts[doc_id, library.decode(ids)] += 1
        digests[doc_id, len(ids), *(hashlib.sha256(x.encode()).hexdigest()
                                    for x in (",".join(map(str, ids)), library.decode(ids)))] += 1
    assert Counter((r.doc_id, tuple(r.ids)) for r in encoded.collect()) == want
    assert Counter(map(tuple, piece_encoding.decoded_pieces(encoded, model).collect())) == texts
    assert Counter(map(tuple, piece_encoding.piece_digests(frame(spark, docs), model).collect())) == digests
    assert piece_encoding.encoded_pieces(frame(spark, []), model).count() == 0


def test_short_and_long_segments_merge_alike():
    encoder = piece_encoding.piece_encoder(piece_encoding.model_file())
    assert encoder.merged("▁a") == encoder.merged_together(["▁a"])[0] != b""
    segments = ["▁the", "▁", "▁▁▁▁▁", "▁internationalisation.", "x", "12中é", "▁aaaaaaaaaaaaaaaaa", "\n\n"]
    assert encoder.merged_together(segments) == [encoder.merged(s) for s in segments]
    assert encoder.merged_together([]) == []
