"""SentencePiece ids of whole texts, for vocabularies of the merge (BPE) type.

Neighbouring symbols that form a piece wait in an agenda ordered by the
piece's score; the best pair merges first, and the pairs it makes with its
own neighbours join the agenda. Texts are cut where no piece of the
vocabulary can reach across, so that each segment is merged once per worker
however often it occurs. The agendas of all new short segments of an Arrow
batch advance together, as numpy arrays; a long segment has a heap of its
own. Every segment learned is checked against the sentencepiece library.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
import sys
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.llm.text_arrays import text_parts
from patrolstat.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# Segments kept per worker before the cache starts afresh.
CACHED_SEGMENTS = 300_000
# Segments are merged together with those up to the same length; longer ones
# than the last are merged one by one and not kept.
_WIDTHS = (0, 6, 9, 12, 20, 64)
_NO_PAIR = np.int32(1 << 30)
_BEYOND = np.int32(-1 << 30)


def model_file(name: str = MODEL, folder: str | None = None) -> bytes:
    """The model file ``name`` in ``folder`` (by default the one that
    TOKENIZER_DIR names), read on the driver and sent along with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _number(i: int) -> bytes:
    return i.to_bytes(4, sys.byteorder)


class PieceEncoder:
    """Encodes texts with one model; the model must be of the merge type,
    with byte fallback and no unused pieces."""

    def __init__(self, model: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain, self._bytes = {}, {}
        for i in range(lib.get_piece_size()):
            piece = lib.id_to_piece(i)
            if lib.is_byte(i):
                self._bytes[int(piece[3:5], 16)] = i
            elif lib.is_unused(i):
                raise ValueError("vocabularies with unused pieces are not supported")
            elif not (lib.is_control(i) or lib.is_unknown(i)):
                plain[piece] = i
        if len(self._bytes) < 256:
            raise ValueError("the vocabulary lacks pieces for single bytes")
        self._ids = plain
        scores = {piece: lib.get_score(i) for piece, i in plain.items() if len(piece) > 1}
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self._ranks = {piece: order[score] for piece, score in scores.items()}
        self._segments = self._segment_pattern()
        self._index_pairs()
        self._cache: dict[str, bytes] = {}

    def _segment_pattern(self) -> re.Pattern[str]:
        """Stretches of text that no piece crosses the ends of: characters
        that pieces join, directly or through others, stay together."""
        leader: dict[str, str] = {}

        def found(char: str) -> str:
            while leader.setdefault(char, char) != char:
                char = leader[char]
            return char

        for piece in self._ranks:
            inner = piece.lstrip(SPACE)
            if SPACE in inner:
                return re.compile(r"(?s).+")
            for left, right in zip(inner, inner[1:]):
                leader[found(left)] = found(right)
        groups: dict[str, list[str]] = {}
        for char in leader:
            groups.setdefault(found(char), []).append(char)
        joined = [f"[{re.escape(''.join(chars))}]+" for chars in sorted(groups.values(), key=len, reverse=True)]
        return re.compile(f"(?s){SPACE}*(?:{'|'.join([*joined, f'[^{SPACE}]'])})|{SPACE}+")

    def _index_pairs(self) -> None:
        """The same vocabulary as arrays: the id of every character (-1: none),
        the rank of every piece, and a hash table of the pairs of ids that
        form a piece, with its id (-1: none, which has the last rank)."""
        self._chars = np.full(0x110000, -1, np.int32)
        for piece, i in self._ids.items():
            if len(piece) == 1:
                self._chars[ord(piece)] = i
        self._rank_of = np.full(self.library.get_piece_size() + 1, _NO_PAIR, np.int32)
        pairs = {}
        for piece, rank in self._ranks.items():
            self._rank_of[self._ids[piece]] = rank
            for k in range(1, len(piece)):
                if piece[:k] in self._ids and piece[k:] in self._ids:
                    pairs[self._ids[piece[:k]] << 32 | self._ids[piece[k:]]] = self._ids[piece]
        self._slots = 1 << (8 * len(pairs) + 1).bit_length()
        self._keys = np.full(self._slots, -1, np.int64)
        self._joined = np.full(self._slots, -1, np.int32)
        keys = np.fromiter(pairs, np.int64, len(pairs))
        for slot, key, joined in zip(self._slot(keys).tolist(), keys.tolist(), pairs.values()):
            while self._keys[slot] != -1:
                slot = (slot + 1) % self._slots
            self._keys[slot], self._joined[slot] = key, joined

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> np.uint64(40)).astype(np.int64) & self._slots - 1

    def _pieces(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of the pieces that pairs of symbols form; -1: none."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF
        slots = self._slot(keys)
        other = np.flatnonzero((self._keys[slots] != keys) & (self._keys[slots] != -1))
        while len(other):
            slots[other] = (slots[other] + 1) % self._slots
            held = self._keys[slots[other]]
            other = other[(held != keys[other]) & (held != -1)]
        return self._joined[slots]

    def merged_together(self, segments: list[str]) -> list[bytes]:
        """The ids of segments of similar length, as 32-bit numbers. In each step every segment
        merges the first entry of its agenda, a row of ``ranks``."""
        n, width = len(segments), max(map(len, segments), default=0)
        if not width:
            return [b"" for _ in segments]
        codes = np.array(segments, f"U{width}").view(np.uint32)
        end = n * width
        # One more place stands for what lies beyond a segment's ends.
        symbols = np.append(self._chars[codes], _BEYOND)
        unknown = symbols[:-1] < 0
        symbols[:-1][unknown] = -1 - codes[unknown].astype(np.int32)
        sizes = np.array([len(s) for s in segments])
        places = np.arange(end, dtype=np.int32).reshape(n, width)
        symbols[:-1][places[np.arange(width) >= sizes[:, None]]] = _BEYOND
        after, before = np.arange(1, end + 2, dtype=np.int32), np.arange(-1, end, dtype=np.int32)
        after[places[np.arange(n), sizes - 1]], before[places[:, 0]] = end, end
        joined = np.append(self._pieces(symbols[:-1], symbols[after[:-1]]), np.int32(-1))
        ranks = self._rank_of[joined]
        live = places[:, 0]
        table = ranks[:-1].reshape(n, width)
        while len(live):
            left = live + table[live // width].argmin(axis=1).astype(np.int32)
            merging = ranks[left] < _NO_PAIR
            live, left = live[merging], left[merging]
            right = after[left]
            following, preceding = after[right], before[left]
            symbols[left], symbols[right] = joined[left], _BEYOND
            after[left], before[following], ranks[right] = following, left, _NO_PAIR
            for first, second in ((left, following), (preceding, left)):
                joined[first] = self._pieces(symbols[first], symbols[second])
                ranks[first] = self._rank_of[joined[first]]
        left_over = symbols[:-1] != _BEYOND
        ids = symbols[:-1][left_over].tobytes()
        ends = (4 * np.cumsum(left_over.reshape(n, width).sum(axis=1))).tolist()
        found = [ids[a:b] for a, b in zip([0, *ends], ends)]
        for k in np.unique(np.flatnonzero((symbols[:-1] < 0) & left_over) // width).tolist():
            found[k] = b"".join(self._char_bytes(chr(-1 - i)) if i < 0 else _number(i)
                                for i in np.frombuffer(found[k], np.int32).tolist())
        return found

    def _char_bytes(self, char: str) -> bytes:
        """A character that is no piece, as the pieces of its bytes."""
        return b"".join(_number(self._bytes[b]) for b in char.encode())

    def merged(self, segment: str) -> bytes:
        """The ids of one segment of normalised text of any length. Of equal
        scores the pair further left merges first."""
        ranks, parts, n = self._ranks, list(segment), len(segment)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # An entry is a pair's rank by score, then the place of its left side.
        agenda = [ranks[pair] << 32 | k for k, pair in enumerate(map(add, parts, parts[1:]))
                  if pair in ranks]
        heapify(agenda)
        while agenda:
            entry = heappop(agenda)
            left = entry & 0xFFFFFFFF
            if (right := after[left]) >= n:
                continue
            # Either side may have merged with another neighbour meanwhile.
            pair = parts[left] + parts[right]
            if ranks.get(pair) != entry >> 32:
                continue
            parts[left], parts[right] = pair, ""
            end = after[left] = after[right]
            after[right] = n
            if end < n:
                before[end] = left
                if (rank := ranks.get(pair + parts[end])) is not None:
                    heappush(agenda, rank << 32 | left)
            if (start := before[left]) >= 0 and (rank := ranks.get(parts[start] + pair)) is not None:
                heappush(agenda, rank << 32 | start)
        return b"".join(_number(self._ids[part]) if part in self._ids else self._char_bytes(part)
                        for part in parts if part)

    def _check(self, segments: list[str]) -> None:
        """Compare the merged segments with the library. It puts a space
        before every text, so only segments that begin with one are given
        to it as they are; others get one letterless text of their own."""
        own = [s for s in segments if s[0] == SPACE and self.library.normalize(s[1:]) == s]
        for segment, ids in zip(own, self.library.encode([s[1:] for s in own], num_threads=1)):
            if self._cache[segment] != array("i", ids).tobytes():
                raise ValueError(f"segment {segment[:50]!r} differs from the library")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit numbers, without begin and end ids."""
        if len(self._cache) > CACHED_SEGMENTS:
            self._cache.clear()
        split = [self._segments.findall(self.library.normalize(text)) for text in texts]
        new = set().union(*split).difference(self._cache)
        for low, high in zip(_WIDTHS, _WIDTHS[1:]):
            short = [segment for segment in new if low < len(segment) <= high]
            self._cache.update(zip(short, self.merged_together(short)))
        long = [segment for segment in new if len(segment) > _WIDTHS[-1]]
        self._cache.update(zip(long, map(self.merged, long)))
        self._check(list(new))
        found = [b"".join(map(self._cache.__getitem__, segments)) for segments in split]
        for segment in long:
            del self._cache[segment]
        return found


@functools.lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> PieceEncoder:
    """One encoder per worker process and model, so that later tasks find
    its segments cached."""
    return PieceEncoder(model)


def encoded_rows(batches: Iterator[pa.RecordBatch], encoder: PieceEncoder,
                 ) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """The keys of batches of (key, text), in parts that take little memory,
    with the ids of their texts; null texts are empty."""
    for batch in batches:
        for start, end in text_parts(batch.column(1)):
            texts = [text or "" for text in batch.column(1)[start:end].to_pylist()]
            yield batch.column(0)[start:end], encoder.encode(texts)


def encoded_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids) of every document of ``docs``, which needs doc_id and
    text; further columns are not read. Null and empty texts have no ids,
    repeated rows stay repeated, an empty table gives none."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, found in encoded_rows(batches, piece_encoder(model)):
            ends = np.cumsum([0, *(len(ids) // 4 for ids in found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([keys, ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decoded_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` (doc_id, ids) as (doc_id, text)."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            texts = pa.array([library.decode(ids.as_py()) for ids in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every document and decode its ids again: (doc_id, n_tokens,
    ids_sha256, decoded_sha256), the first digest of the ids in decimal,
    separated by commas. Rows are treated as by ``encoded_pieces``."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for keys, found in encoded_rows(batches, encoder):
            rows = []
            for data in found:
                ids = array("i", data).tolist()
                rows.append((len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                             hashlib.sha256(encoder.library.decode(ids).encode()).hexdigest()))
            yield pa.RecordBatch.from_arrays([keys, *map(pa.array, zip(*rows))],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def piece_digests_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many ids every document has, and digests of its ids and of the
    text they decode to."""
    return piece_digests(read_table(spark, tables_dir, "documents"), model_file())
