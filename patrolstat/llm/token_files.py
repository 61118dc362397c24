"""Token ids stored as Parquet list columns that can be read selectively.

Files hold ascending ranges of doc_id. Ids are dictionary-encoded (a
vocabulary fits in one dictionary), the ascending metadata columns are
delta-encoded, and row groups and pages are kept small enough that page
indexes let a reader fetch a few documents, or the metadata alone, without
reading the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.llm.storage import shared_folder
from patrolstat.llm.tokens import END_ID, encoded_rows, tokenizer_json
from patrolstat.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
FILE_SCHEMA = "doc_id long, file_no int, file_start long, n_tokens long, ids array<int>"
WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 * 1024 * 1024),
    "parquet.page.size": str(256 * 1024),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    # Ascending numbers take fewer bytes as differences.
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#file_start": "false",
}
_END = np.array([END_ID], "<u4").tobytes()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str) -> None:
    """Write the token ids of every document of ``docs``, each followed by
    the end id, to ``folder`` in ascending doc_id order (null first, equal
    ids in text order). A null text is an empty one. ``tokenizer`` is the
    tokenizer file's content."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_no, start = TaskContext.get().partitionId(), 0
        for batch, found in encoded_rows(batches, tokenizer):
            sizes = np.array([len(ids) // 4 + 1 for ids in found], np.int64)
            ends = np.cumsum(sizes)
            ids = np.frombuffer(_END.join([*found, b""]), "<i4")
            offsets = np.concatenate([[0], ends]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(found), file_no, np.int32)),
                 pa.array(start + ends - sizes), pa.array(sizes),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))],
                ["doc_id", "file_no", "file_start", "n_tokens", "ids"])
            start += int(sizes.sum())

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, FILE_SCHEMA)
     .write.options(**WRITE_OPTIONS).parquet(folder))


def read_token_files(spark: SparkSession, folder: str, first_id: int | None = None,
                     last_id: int | None = None) -> DataFrame:
    """The stored documents, or those with doc_id from ``first_id`` to
    ``last_id``: (doc_id, file_no, file_start, n_tokens, ids). Columns that
    are not selected and pages outside the range are not read."""
    rows = spark.read.schema(FILE_SCHEMA).parquet(folder)
    if first_id is not None:
        rows = rows.filter(F.col("doc_id") >= first_id)
    if last_id is not None:
        rows = rows.filter(F.col("doc_id") <= last_id)
    return rows


def file_starts(spark: SparkSession, folder: str) -> DataFrame:
    """(file_no, base): how many ids the files before each file hold. One
    row per file, from the metadata columns alone."""
    sizes = read_token_files(spark, folder).groupBy("file_no").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("file_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))


def token_checksums(rows: DataFrame) -> DataFrame:
    """``rows`` of token files with the CRC-32 of each document's ids, as
    little-endian unsigned 32-bit numbers, in place of the ids."""
    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            data = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            offsets = ids.offsets.to_numpy().tolist()
            sums = [zlib.crc32(data[a:b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sums, pa.int64())],
                [*kept, "ids_crc32"])

    kept = ["doc_id", "file_no", "file_start", "n_tokens"]
    schema = "doc_id long, file_no int, file_start long, n_tokens long, ids_crc32 long"
    return rows.select(*kept, "ids").mapInArrow(checked, schema)


def token_files_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids and read them back: where each one
    starts among all ids, its length and its checksum."""
    folder = shared_folder(spark)
    write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer_json(TOKENIZER))
    return (token_checksums(read_token_files(spark, folder))
            .join(file_starts(spark, folder), "file_no")
            .select("doc_id", (F.col("base") + F.col("file_start")).alias("start"),
                    "n_tokens", "ids_crc32"))
