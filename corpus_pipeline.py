"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the
folder of tables, and returns a DataFrame that is stored before the next
stage reads it. All but the last return the columns of ``documents``. As a
stage starts, the intermediate tables of the one before are no longer needed
and are removed.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.llm import line_chunks, mixing, near_copies, packing, text_quality
from patrolstat.llm.storage import noted_folders, remove_folders, stored
from patrolstat.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_leftovers: list[str] = []


def stage(work: Stage) -> Stage:
    """A stage that first removes what its predecessor left behind."""
    @functools.wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove_folders(spark, _leftovers)
        with noted_folders(_leftovers):
            return work(spark, docs, sf_dir)

    return run_stage


@stage
def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    return text_quality.accepted_documents(docs, read_table(spark, sf_dir, "labels"))


@stage
def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that an earlier document has too;
    documents of which nothing but white space is left go."""
    rows = line_chunks.remove_repeated_chunks(docs)
    return rows.filter((F.col("chunks_removed") == 0) | F.col("row.text").rlike(r"\S")).select("row.*")


@stage
def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.without_near_copies(docs)


@stage
def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents, as often as their source's share of the mix asks for."""
    return mixing.mix_sources(docs)


@stage
def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where the tokens of each document lie in the training sequences."""
    return packing.packed_documents(spark, docs)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_passages),
    ("n-gram jaccard join", one_of_near_copies),
    ("source mix", mixed_sources),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, work in STAGES:
        docs = stored(work(spark, docs, sf_dir))
    remove_folders(spark, _leftovers)
    return docs
