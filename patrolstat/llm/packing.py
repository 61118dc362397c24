"""Best-fit packing of token pieces into sequences of a fixed capacity.

The plan is made over the histogram of piece lengths, not over pieces: it
has at most ``capacity`` different lengths, so its size does not depend on
the number of documents. Pieces then take their planned slots by joining on
their rank among the pieces of the same length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.llm.storage import stored
from patrolstat.llm.tokens import END_ID, encoded_rows, tokenizer_json
from patrolstat.sources.tables import read_table

CAPACITY = 2048
TOKENIZER = "word_bpe_49k.json"

_END = np.array([END_ID], "<u4").tobytes()
_SLOTS_PER_ROW = 65_536
_SLOTS_PER_TASK = 500_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                 with_ids: bool = False) -> DataFrame:
    """The pieces of every document's token ids (with the end id), each of
    ``capacity`` ids but for a document's last.

    ``tokenizer`` is the tokenizer file's content. ``with_ids`` adds the ids
    themselves. A null text counts as empty and gives one piece.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in encoded_rows(batches, tokenizer):
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), found):
                ids += _END
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    row = (doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own))
                    rows.append((*row, np.frombuffer(own, "<i4")) if with_ids else row)
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(),
                         pa.list_(pa.int32())]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                yield pa.RecordBatch.from_arrays(columns, names[:len(columns)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, PIECE_SCHEMA + (", ids array<int>" if with_ids else ""))


class Slots(NamedTuple):
    """``n_slots`` slots for pieces of one length, from rank ``first_rank``
    on: ``per_sequence`` in each sequence from ``first_sequence`` on, the
    first of them at ``offset``."""
    length: int
    first_rank: int
    n_slots: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_slots(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[Slots]:
    """Best-fit decreasing over length counts: pieces go, longest first,
    where they leave the least room. Equal sequences are kept as ranges."""
    room: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []
    opened, plan = 0, []

    def put_back(free: int, first: int, n: int) -> None:
        if free and n:
            if free not in room:
                insort(rooms, free)
            room.setdefault(free, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                n = -(-left // (capacity // length))
                put_back(capacity, opened, n)
                opened += n
                continue
            free = rooms[at]
            first, n = room[free].pop()
            if not room[free]:
                del room[free], rooms[at]
            per = min(free // length, left)
            used = min(n, left // per)
            plan.append(Slots(length, rank, used * per, first, per, capacity - free))
            rank, left = rank + used * per, left - used * per
            put_back(free - per * length, first, used)
            put_back(free, first + used, n - used)
    return plan


def ranked_in_length(pieces: DataFrame) -> DataFrame:
    """``pieces`` (stored, with the ``part`` they were made in) with their
    ``rank`` from 0 among the pieces of the same length. Pieces are numbered
    within each part, then parts follow one another, so that a length with
    very many pieces is not gathered in one task."""
    parts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    parts = parts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    return (pieces.withColumn("rank", F.row_number().over(own) - 1)
            .join(parts, ["length", "part"])
            .withColumn("rank", F.col("rank") + F.col("base")).drop("base", "part"))


def slot_table(spark: SparkSession, plan: list[Slots]) -> DataFrame:
    """One row per planned slot: (length, rank, sequence_id, offset)."""
    fields = ", ".join(f"{name} long" for name in Slots._fields)
    ranges = spark.createDataFrame(plan, fields)
    last = F.col("n_slots") - 1
    # Without a number of its own, Spark would put these few short rows in one
    # task, which would then write out all slots.
    tasks = max(1, sum(slots.n_slots for slots in plan) // _SLOTS_PER_TASK)
    block = F.col("block") * _SLOTS_PER_ROW
    return (ranges
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.floor(last / _SLOTS_PER_ROW))))
            .repartition(tasks, "length", "first_rank", "block")
            .withColumn("k", F.explode(F.sequence(block, F.least(last, block + _SLOTS_PER_ROW - 1))))
            .select("length", (F.col("first_rank") + F.col("k")).alias("rank"),
                    (F.col("first_sequence") + F.expr("k div per_sequence")).alias("sequence_id"),
                    (F.col("offset") + F.col("k") % F.col("per_sequence") * F.col("length"))
                    .alias("offset")))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` they are packed into and their
    ``offset`` there. Every length must be from 1 to ``capacity``.

    Each sequence is filled from offset 0 without gaps. An empty table gives
    an empty result; equal pieces each take a slot of their own.
    """
    pieces = stored(pieces.withColumn("part", F.spark_partition_id()))
    counts = {r["length"]: r["n"] for r in
              pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots = slot_table(pieces.sparkSession, plan_slots(counts, capacity))
    return ranked_in_length(pieces).join(slots, ["length", "rank"]).drop("rank")


def packed_documents(spark: SparkSession, docs: DataFrame, tokenizer_folder: str | None = None,
                     with_ids: bool = False) -> DataFrame:
    """Every document of ``docs`` tokenized and packed into sequences of
    ``CAPACITY`` ids: one row per piece.

    ``docs`` needs doc_id and text; further columns are not read. Null texts
    are empty ones (a single end id); repeated doc_ids are packed like any
    other rows.
    """
    definition = tokenizer_json(TOKENIZER, tokenizer_folder)
    packed = pack_pieces(token_pieces(docs, definition, with_ids=with_ids))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id",
                         "offset", *(["ids"] if with_ids else []))


def packed_sequences_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    return packed_documents(spark, read_table(spark, tables_dir, "documents"))
