"""Document collections stored as JSON lines.

A collection is a folder of JSON-lines files, written in parallel by the
executors. Writing appends by default, so a rerun adds the documents
again; ``mode='overwrite'`` replaces the collection. A missing collection
is created on the first write and reads as empty. ``fmt`` and ``options``
pass through to the writer and reader, so a document-store connector on
the classpath can take the place of JSON files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def write_documents(documents: DataFrame, target: str, mode: str = "append",
                    fmt: str = "json", options: dict[str, str] | None = None) -> int:
    """Store one document per row and return how many were written. Blank
    text fields hold '' and are kept; list order inside a document is
    preserved. Documents are counted while they are written."""
    counts = Observation()
    (documents.observe(counts, F.count(F.lit(1)).alias("written")).write.mode(mode).format(fmt)
        .options(**(options or {})).save(target))
    return counts.get["written"]


def read_documents(spark: SparkSession, target: str, schema: StructType,
                   fmt: str = "json", options: dict[str, str] | None = None) -> DataFrame:
    """The whole collection with ``schema``; empty if it does not exist."""
    try:
        return (spark.read.format(fmt).schema(schema)
                .options(**(options or {})).load(target))
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return spark.createDataFrame([], schema)
        raise
