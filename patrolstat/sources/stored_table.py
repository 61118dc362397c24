"""A stored table that is updated in place, partition by partition.

Spark replaces a partition by deleting its files and moving new ones in.
A run that stops between the two would lose rows, so new contents are first
written to a change folder of their own and logged as ready; the next run
applies what was ready but not logged as done. Applying a change twice gives
the same table. One job at a time may update a table.

Layout below the table's folder: ``rows/<partition>=.../``, ``changes/<id>/``
and ``log/``. Change folders that the log has as done can be removed by
whoever runs the jobs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from patrolstat.session import new_shared_folder

_LOG = "change string, at timestamp, done boolean"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder and read back, for results that
    a job needs several times."""
    folder = new_shared_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class StoredTable:
    """The table in ``folder`` with the given columns (a DDL text), stored
    by the text column ``partition``, which must be one of them."""

    def __init__(self, spark: SparkSession, folder: str, columns: str, partition: str):
        self._spark, self._folder = spark, folder.rstrip("/")
        self._columns, self.partition = columns, partition

    def _read(self, part: str, columns: str) -> DataFrame:
        try:
            return self._spark.read.schema(columns).parquet(f"{self._folder}/{part}")
        except AnalysisException as error:
            if "PATH_NOT_FOUND" in str(error):
                return self._spark.createDataFrame([], columns)
            raise

    def _write_log(self, change: str, done: bool) -> None:
        (self._spark.range(1).select(F.lit(change).alias("change"), F.current_timestamp().alias("at"),
                                     F.lit(done).alias("done"))
         .coalesce(1).write.mode("append").parquet(f"{self._folder}/log"))

    def _apply(self, change: str) -> None:
        (self._read(f"changes/{change}", self._columns).hint("rebalance", self.partition)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.partition).parquet(f"{self._folder}/rows"))
        self._write_log(change, True)

    def finish_changes(self) -> None:
        """Apply changes that an earlier run left ready, oldest first."""
        log = self._read("log", _LOG).groupBy("change").agg(F.min("at").alias("at"), F.max("done").alias("done"))
        for row in log.where(~F.col("done")).orderBy("at").collect():
            self._apply(row.change)

    def rows(self) -> DataFrame:
        """The stored rows; none if the table does not exist yet."""
        return self._read("rows", self._columns)

    def prepare(self, rows: DataFrame) -> str:
        """Write new contents of partitions without applying them."""
        change = uuid.uuid4().hex
        rows.write.parquet(f"{self._folder}/changes/{change}")
        self._write_log(change, False)
        return change

    def replace_partitions(self, rows: DataFrame) -> None:
        """Replace every partition that ``rows`` has rows of by those rows;
        other partitions are left untouched."""
        self._apply(self.prepare(rows))
