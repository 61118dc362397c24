"""Intermediate tables written to the cluster's shared folder.

Operators that read a result several times, or that must not see it change
when an executor is lost, write it once as Parquet and read it back.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from patrolstat.session import checkpoint_root


_noted: list[list[str]] = []


def shared_folder(spark: SparkSession) -> str:
    """A new folder name below the session's shared checkpoint folder."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/llm-{uuid.uuid4().hex}"
    for folders in _noted:
        folders.append(folder)
    return folder


@contextmanager
def noted_folders(folders: list[str]) -> Iterator[None]:
    """Add the names of all folders made within the block to ``folders``."""
    _noted.append(folders)
    try:
        yield
    finally:
        _noted.pop()


def remove_folders(spark: SparkSession, folders: list[str]) -> None:
    """Delete intermediate tables noted by ``noted_folders`` and forget
    them. Nothing that is still to be computed may read them."""
    paths = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    while folders:
        path = paths(folders.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once,
    with its lineage cut."""
    folder = shared_folder(df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
