"""The training-data operators on small made-up rows: ordinary ones, nulls,
empty and very long texts, repeated rows, empty tables and extra columns
whose names the operators use themselves. Results are compared with plain
Python versions."""

from __future__ import annotations

import os
import zlib
from array import array
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patrolstat.llm import (
    line_chunks, mixing, near_copies, packing, quality_rules, storage, text_quality, token_files,
    tokens, tool_calls, top_k, web_archives,
)
from patrolstat.llm.columns import split_by_key

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, path long"


def prose(seed: int, n: int) -> str:
    random = np.random.default_rng(seed)
    words = ["".join(random.choice(list("abcdefgh"), size)) for size in random.integers(2, 9, n)]
    return "\n".join(" ".join(words[k:k + 12]) for k in range(0, n, 12))


def documents(spark, rows):
    return spark.createDataFrame(
        [(i, t, "en", s, len(t or ""), "own", 5) for i, t, s in rows], SCHEMA)


ODD = [(None, None, None), (1, "", "a"), (2, None, "a"), (3, "one", "b"), (3, "one", "b"),
       (4, prose(1, 300), "b"), (5, prose(1, 300), None), (6, prose(2, 30_000), "c"), (7, " \n\t ", "c")]


@pytest.mark.parametrize("name", [packing.TOKENIZER, token_files.TOKENIZER])
def test_word_by_word_encoding_equals_whole_texts(name):
    definition = tokens.tokenizer_json(name)
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    texts = ["", " ", " a", "a ", "a  b", "a\n b", "a \nb\n\nc", "it's x", "É à́ ΣΑΣ b.", "a\t b\x1c", "İstanbul K",
             "<|endoftext|> a", "12 345\r\n7 ... !", "Wort, wort. Wort", prose(3, 500)]
    want = [array("I", plain.encode(t, add_special_tokens=False).ids).tobytes() for t in texts]
    assert tokens.text_encoder(definition).encode(texts) == want


def test_packing_places_every_token_once(spark):
    docs = documents(spark, ODD)
    rows = packing.packed_documents(spark, docs, with_ids=True).collect()
    plain = Tokenizer.from_str(tokens.tokenizer_json(packing.TOKENIZER))
    want = Counter()
    for doc_id, text, _ in ODD:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        want.update((doc_id, k, tuple(ids[k:k + 2048])) for k in range(0, len(ids), 2048))
    assert Counter((r.doc_id, r.start, tuple(r.ids)) for r in rows) == want
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048
    assert packing.packed_documents(spark, docs.limit(0)).count() == 0


def test_slots_hold_all_pieces_without_overlap():
    counts = {7: 5, 10: 3, 3: 11, 1: 2, 4: 9}
    used, rank = {}, Counter()
    for s in packing.plan_slots(counts, 10):
        assert s.first_rank == rank[s.length]
        rank[s.length] += s.n_slots
        for k in range(s.n_slots):
            start = s.offset + k % s.per_sequence * s.length
            used.setdefault(s.first_sequence + k // s.per_sequence, []).append((start, start + s.length))
    assert rank == counts
    for spans in used.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 10
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    # As many sequences as when each piece in turn goes where it fits best.
    room = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        fits = [k for k, free in enumerate(room) if free >= length]
        if not fits:
            fits = [len(room)]
            room.append(10)
        room[min(fits, key=lambda k: room[k])] -= length
    assert len(used) == len(room)


def test_slots_and_archives_are_spread_over_tasks(spark):
    plan = packing.plan_slots({7: 2_000_000, 11: 1_500_000})
    slots = packing.slot_table(spark, plan)
    tasks = [r["count"] for r in slots.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 3_500_000 and len(tasks) > 3 and max(tasks) < 2_000_000
    ranges = spark.range(3_000).selectExpr("'none' AS path", "id AS start", "array(1L) AS lengths")
    assert web_archives.read_records(ranges, "none").rdd.getNumPartitions() > 1


def test_token_files_read_back_in_order_and_in_part(spark):
    folder = storage.shared_folder(spark)
    token_files.write_token_files(documents(spark, ODD), folder, tokens.tokenizer_json(token_files.TOKENIZER))
    plain = Tokenizer.from_str(tokens.tokenizer_json(token_files.TOKENIZER))
    want = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for i, t, _ in ODD}
    rows = token_files.read_token_files(spark, folder).join(token_files.file_starts(spark, folder), "file_no")
    at = 0
    for r in sorted(rows.collect(), key=lambda r: r.base + r.file_start):
        assert (r.base + r.file_start, r.ids) == (at, want[r.doc_id])
        at += len(r.ids)
    assert {r.doc_id for r in token_files.read_token_files(spark, folder, 4, 6).collect()} == {4, 5, 6}
    sums = token_files.token_checksums(token_files.read_token_files(spark, folder)).collect()
    assert all(r.ids_crc32 == zlib.crc32(array("I", want[r.doc_id]).tobytes()) for r in sums)


def test_targets_share_out_what_capped_sources_leave():
    assert [float(t) for t in mixing.source_targets([10, 100, 100])] == [30, 120, 60]
    assert sum(mixing.source_targets([0, 3, 1, 50])) == 54


def test_mix_repeats_and_drops_to_meet_targets(spark):
    rows = [(k, "word " * (k % 7 + 1), "abc"[min(k % 10, 2)]) for k in range(600)] + ODD
    docs = documents(spark, rows)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    sizes, taken = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    for r in mixed.collect():
        taken[r.source] += len((r.text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    for source, target in zip(order, mixing.source_targets([sizes[s] for s in order])):
        largest = max(len((t or "").split()) for _, t, s in rows if s == source)
        assert abs(taken[source] - target) <= largest
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_chunks_give_the_text_back_and_repeats_go(spark):
    passage = prose(5, 240)
    rows = [(k, f"{prose(100 + k, 60)}\n{passage}\n{prose(200 + k, 60)}", "a") for k in range(10, 14)] + ODD
    docs = documents(spark, rows)
    joined = F.array_join(F.transform(line_chunks.line_chunks(F.col("text")), lambda c: c["text"]), "\n")
    assert docs.filter(~joined.eqNullSafe(F.col("text"))).count() == 0
    result = line_chunks.remove_repeated_chunks(docs)
    found = {r.row.doc_id: r for r in result.collect()}
    assert result.count() == len(rows) and result.select("row.*").columns == docs.columns
    texts = {i: t for i, t, _ in rows}
    assert found[10].row.text == texts[10] and found[6].row.text == texts[6] and found[3].chunks_removed == 0
    for k in range(11, 14):
        left = found[k].row.text
        assert left.startswith(prose(100 + k, 60)[:300]) and len(left) < 0.6 * len(texts[k])
        assert found[k].row.n_chars == len(left)
    assert found[5].row.text.count("\n") < 3 < texts[5].count("\n")
    assert line_chunks.remove_repeated_chunks(docs.limit(0)).count() == 0


def test_whole_passages_go_wherever_they_stand(spark):
    lines = prose(11, 12 * 60).split("\n")
    long_line = " ".join(prose(12, 51).split())
    a, b, c, d = lines[:4]
    own = iter(lines[10:])
    rows = [(1, "\n".join([next(own), a, b, c, d, next(own), long_line, next(own)]), "a")]
    want = {1: rows[0][1]}
    for k, passage in enumerate([[a, b], [b, c, d], [a, b, "", c, d], [long_line], [a], [long_line[:-20]]], 2):
        before, after = next(own), next(own)
        rows.append((k, "\n".join([before, *passage, after]), "a"))
        want[k] = "\n".join([before, after] if k < 6 else [before, *passage, after])
    rows += [(20, "\n".join([a, b, c]), "a"), (21, "x\nx\nx", "a"), (22, "y\ny\ny\ny\ny", "a"), (23, "\n\nz\n\n", "a")]
    want |= {20: "", 21: "x\nx\nx", 22: "y\ny", 23: "\n\nz\n\n"}
    found = line_chunks.remove_repeated_chunks(documents(spark, rows)).collect()
    assert {r.row.doc_id: r.row.text for r in found} == want
    assert {r.row.doc_id for r in found if r.chunks_removed == 1} == {2, 3, 4, 5, 20, 22}


def test_texts_without_repeats_are_not_shuffled(spark):
    passage = prose(21, 120)
    rows = [(k, prose(700 + k, 50), "a") for k in range(60, 0, -1)] + [(k, passage, "b") for k in (90, 80, 70)]
    setting = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        found = line_chunks.remove_repeated_chunks(documents(spark, rows)).collect()
    finally:
        spark.conf.set(setting, before)
    assert {r.row.doc_id: r.row.text for r in found} == {i: t for i, t, _ in rows} | {80: "", 90: ""}
    # Rows that no join moves keep the order they came in.
    in_order = [r.row.doc_id for r in found if r.row.doc_id <= 60]
    assert sum(a > b for a, b in zip(in_order, in_order[1:])) >= 50


def test_rows_are_split_by_the_keys_they_may_match(spark):
    rows = spark.range(40_000).select("id", F.xxhash64("id").alias("key"))
    keys = rows.filter("id % 10 = 3").select("key")
    matching, others = split_by_key(rows, "key", keys)
    assert matching.columns == others.columns == rows.columns
    ids, rest = ({r.id for r in part.collect()} for part in (matching, others))
    assert ids | rest == set(range(40_000)) and not ids & rest
    assert set(range(3, 40_000, 10)) <= ids and len(ids) < 8_000
    assert split_by_key(rows, "key", keys.limit(0))[1].count() == 40_000


def test_copied_documents_leave_no_fragments(spark, scratch):
    import corpus_pipeline

    texts = {k: prose(400 + k, 40 + 12 * k) for k in range(12)}
    rows = [(k, t, "a") for k, t in texts.items()]
    rows += [(100 + k, t, "b") for k, t in texts.items()] + [(200 + k, f"\n\t\n{t}\n", "b") for k, t in texts.items()]
    rows += [(300, "one short line", "a"), (301, "one short line", "b")]
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs = documents(spark, rows)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = storage.stored(stage(spark, docs, scratch))
    assert {r.doc_id: r.text for r in docs.collect()} == texts | {300: "one short line"}


def test_near_copies_match_all_pairs(spark):
    base = prose(7, 200).split()
    texts = [(20 + k, " ".join([*base[:k * 5], "changed", *base[k * 5 + 1:]]), "a") for k in range(12)]
    texts += [(40, " ".join(base[:150]), "a"), (41, " ".join(base[:90]), "a"), (42, "ONE!", "b")]
    rows = texts + ODD
    docs = documents(spark, rows)

    def shingles(text):
        words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for _, t, _ in rows]
    near = [[a is not b and bool(a) and 5 * len(a & b) >= 4 * len(a | b) for b in sets] for a in sets]
    found = near_copies.near_copy_classes(docs).collect()
    assert Counter((r.doc_id, r.n_links) for r in found) == Counter((i, sum(n)) for (i, _, _), n in zip(rows, near))
    classes = {r.doc_id: r.class_id for r in found}
    assert {classes[k] for k in range(20, 32)} == {20} and classes[5] == 4 and classes[42] == 3
    assert classes[1] == 1 and classes[2] == 2 and classes[7] == 7
    kept = near_copies.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {None, 1, 2, 3, 4, 6, 7, 20} - {5}
    assert near_copies.near_copy_classes(docs.limit(0)).count() == 0


def test_crowded_buckets_lose_no_candidates(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "SMALL_BUCKET", 4)
    monkeypatch.setattr(near_copies, "MAX_DEPTH", 1)
    monkeypatch.setattr(near_copies, "runs_needed", lambda: 3)
    rows = [(f"{k:02}", bytes(4 * near_copies.SAMPLES)) for k in range(40)]
    texts = storage.stored(spark.createDataFrame(rows, "text_key string, samples binary"))
    groups = near_copies.components(near_copies.candidate_links(texts)).collect()
    assert {tuple(r) for r in groups} == {(key, "00") for key, _ in rows}


def test_near_copies_in_other_scripts_match_all_pairs(spark):
    # Made up: curly quotes, long dashes, full-width marks, texts without spaces.
    words = prose(8, 120).split()
    han = "".join(chr(0x4E00 + k * 37 % 900) for k in range(200))
    kana = "".join(chr(0x3042 + k * 11 % 80) for k in range(150))
    rows = [(1, " ".join(words), "a"), (2, " ".join(f"“{w}”" for w in words), "a"), (3, "—".join(words), "a"),
            (4, "，".join(words[:110]), "a"), (5, han, "a"), (6, f"{han[:80]}新{han[81:]}", "a"), (7, han[:90], "a"),
            (8, kana, "a"), (9, f"{kana}。{kana[:9]}", "a"), (10, "é".join(words), "a")]

    def shingles(text):
        split = "".join(f" {c} " if c > "\u3040" and c.isalpha() else c if c.isalnum() else " " for c in text).split()
        return {tuple(split[k:k + 5]) for k in range(max(1, len(split) - 4))}

    sets = [shingles(text) for _, text, _ in rows]
    links = {i: sum(a is not b and 5 * len(a & b) >= 4 * len(a | b) for b in sets) for (i, _, _), a in zip(rows, sets)}
    assert links[1] == 3 and links[5] == 1 and links[8] == 1 and links[10] == 0
    found = near_copies.near_copy_classes(documents(spark, rows)).collect()
    assert {r.doc_id: r.n_links for r in found} == links


def test_quality_counts_and_outliers(spark):
    # Made-up junk: every word ends in symbols.
    rows = [(100 + k, prose(300 + k, 120 + k), "a") for k in range(60)]
    rows += [(900, " ".join(f"{w}$$$" for w in prose(9, 200).split()), "a"), (901, "again and again " * 60, "a")]
    found = {r.doc_id: r for r in quality_rules.quality_verdicts(documents(spark, rows + ODD), min_group=30).collect()}
    assert all(found[100 + k].kept for k in range(60))
    assert not found[900].kept and not found[900].base_failed and found[900].n_symbols == 600
    assert found[901].base_failed and found[901].n_repeat_words == 180
    assert found[2].n_words == 0 and found[7].base_failed and found[6].n_words == 30_000
    assert quality_rules.quality_verdicts(documents(spark, [])).count() == 0


def test_small_groups_are_measured_by_all_documents(spark):
    # Made-up junk: every word ends in symbols.
    junk = "\n".join(f"{w}$$$" for w in prose(9, 200).split())
    rows = [(k, prose(300 + k, 120 + k), "en", "large") for k in range(60)]
    rows += [(100, junk, "en", "tiny"), (101, prose(8, 150), "en", "small"), (102, junk, "xx", "tiny"), (103, junk, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = quality_rules.quality_verdicts(docs, min_group=30).collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if not r.kept} == {100, 102, 103}


def test_quality_model_learns_without_bad_examples(spark):
    # Made-up good and bad texts; no bad one is ever labelled.
    good = [(k, prose(k, 80 + k % 90), "a") for k in range(700)]
    bad = [(1000 + k, " ".join(f"{w}###" for w in prose(5000 + k, 90).split()), "a") for k in range(150)]
    docs = documents(spark, good + bad + ODD)
    labels = spark.createDataFrame([(k, 1) for k in range(0, 700, 2)] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    rows = text_quality.scored_documents(docs, labels).filter("held_out").collect()
    right = [r.predicted == (r.doc_id < 1000) for r in rows if r.doc_id is not None and r.doc_id > 7]
    assert len(right) > 100 and np.mean(right) > 0.95
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert text_quality.accepted_documents(docs, labels.limit(0)).count() == docs.count()


def test_features_of_no_texts():
    assert len(text_quality.text_features(pa.array([], pa.string()))) == 0


def test_nearest_vectors_match_all_scores(spark):
    random = np.random.default_rng(3)
    vectors = [(k, random.integers(-50, 50, 6).tolist()) for k in range(300)]
    vectors += [(300 + k, vectors[0][1]) for k in range(60)] + [(None, [1] * 6), (500, None), (0, vectors[0][1])]
    rows = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    found = top_k.nearest_vectors(rows.filter("vec_id % 20 = 0"), rows, 5).collect()
    known = {i: np.array(v) for i, v in vectors if i is not None and v is not None}
    want = set()
    for query in (i for i in known if i % 20 == 0):
        scores = sorted((-int(known[query] @ v), i) for i, v in known.items() if i != query)
        want |= {(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert top_k.nearest_vectors(rows.limit(0), rows, 5).count() == 0
    odd = spark.createDataFrame([([0.5, -0.01],), ([float("nan")],), ([None],), (None,)], "v array<float>")
    assert [r[0] for r in odd.select(top_k.quantised(F.col("v"))).collect()] == [[32, -1], None, None, None]


def test_archives_read_back(spark):
    # Made-up pages.
    pages = [(3, "http://a/ b\nc", "<p>x</p>"), (1, None, "<p>x</p>"), (2, "http://b", None), (4, "http://c", ""),
             (5, "u", "é" * 100_000), (None, "v", "<p>x</p>")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in web_archives.archived_pages(rows).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert found[page_id].payload_bytes == len(payload)
        assert found[page_id].payload_digest == web_archives.payload_digest(payload)
    assert {i: r.refers_to for i, r in found.items()} == {1: None, 2: None, 3: 1, 4: 2, 5: None, None: 1}
    assert found[3].record_type == "revisit" and found[1].record_type == "response"
    assert web_archives.archived_pages(rows.limit(0)).count() == 0


def test_tool_calls_link_order_and_validate(spark):
    # Made-up calls and results.
    calls = spark.createDataFrame([
        (1, "a", 5, "add", '{"y": 2, "x": 1.50}', ["b"]), (1, "b", 6, "add", '{"x": 1}', []),
        (1, "c", 7, "add", '{"x": "1", "y": 2, "z": 0}', ["d"]), (1, "d", 8, "none", "{}", ["c"]),
        (2, "a", 1, "add", "no json", None), (2, None, 2, "add", '{"x": 1, "y": 1}', None),
    ], "conv_id long, call_id string, place long, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "a", 9, "3.5"), (1, "b", 9, None), (1, "a", 10, "later"), (2, "z", 1, "lost")],
                                    "conv_id long, call_id string, place long, content string")
    schema = ('{"properties": {"x": {"type": "number"}, "y": {"type": "integer"}}, "required": ["x", "y"],'
              ' "additionalProperties": false}')
    tools = spark.createDataFrame([("add", schema)], "tool string, schema string")
    found = {(r.conv_id, r.call_id): r for r in tool_calls.linked_tool_calls(calls, results, tools).collect()}
    assert found[1, "a"].record == '{"arguments":{"x":1.5,"y":2},"id":"a","name":"add","result":"3.5"}'
    assert (found[1, "a"].level, found[1, "a"].problems) == (1, [])
    assert (found[1, "b"].level, found[1, "b"].problems) == (0, ["missing y"])
    assert found[1, "c"].problems == ["unknown z", "wrong type x", "no result", "needs itself"]
    assert found[1, "d"].problems == ["unknown tool", "no result", "needs itself"]
    assert found[2, "a"].problems == ["arguments are no JSON object", "no result"]
    assert found[2, None].problems == ["no result"] and found[2, "z"].problems == ["no call"]
    assert tool_calls.linked_tool_calls(calls.limit(0), results.limit(0), tools).count() == 0


def test_arguments_are_checked_by_the_whole_schema(spark):
    # Made-up arguments.
    schema = """{"type": "object", "properties": {
        "unit": {"enum": ["C", "F", 1]}, "day": {"type": ["string", "null"]}, "n": {"type": "integer", "minimum": 1, "maximum": 9},
        "place": {"type": "object", "properties": {"lat": {"type": "number"}}, "required": ["lat"], "additionalProperties": false},
        "tags": {"type": "array", "items": {"type": "string"}}, "code": {"type": "string", "pattern": "^a"}}}"""
    cases = {
        '{"unit": "C", "day": null, "n": 9, "place": {"lat": 1.5}, "tags": ["a"]}': [],
        '{"unit": "1", "day": 3, "n": 10}': ["not in enum unit", "out of range n", "wrong type day"],
        '{"unit": 1, "place": {"x": 1}, "tags": ["a", 2]}': ["missing place.lat", "unknown place.x", "wrong type tags[1]"],
        '{"code": "b"}': ["unsupported schema keyword code.pattern"],
    }
    rows = spark.createDataFrame([(x, schema) for x in cases], "arguments string, schema string")
    found = rows.select("arguments", tool_calls.argument_problems(F.try_parse_json("arguments"), F.try_parse_json("schema")))
    assert {r[0]: r[1] for r in found.collect()} == cases


def test_all_pipeline_stages_run_and_clean_up(spark, scratch):
    import corpus_pipeline

    rows = [(k, prose(500 + k, 60 + 40 * k), "ab"[k % 2]) for k in range(12)]
    for name, docs in (("full", documents(spark, rows)), ("empty", documents(spark, rows).limit(0))):
        docs.write.parquet(f"{scratch}/{name}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/{name}/labels.parquet")
        made = []
        with storage.noted_folders(made):
            packed = corpus_pipeline.run(spark, f"{scratch}/{name}")
        # The mix takes some documents more than once and leaves others out.
        found = {r.doc_id for r in packed.collect()}
        assert found <= {i for i, _, _ in rows} and bool(found) == (name == "full")
        # Only the stages' own results are left.
        left = [folder for folder in made if os.path.exists(folder.removeprefix("file:"))]
        assert len(left) == len(corpus_pipeline.STAGES) < len(made)
