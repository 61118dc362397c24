"""Each force's busiest locations, from monthly summaries of limited size.

A summary keeps a force's places with most crimes in one month's files and
their exact numbers. What it leaves out is at most 1 / (kept + 1) of the
month's rows for any place, so a sum over months falls short by at most that
share of all rows. New months are summed up on their own; crimes of earlier
months are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.functions.text import clean_text, file_month, not_blank
from patrolstat.session import new_shared_folder
from patrolstat.sources.stored_table import StoredTable
from patrolstat.sources.tables import read_table

NO_LOCATION = "No Location"
KEPT_PLACES = 2_000
TOP_PLACES = 20
SUMMARY_SCHEMA = "falls_within string, lsoa_code string, location string, crimes bigint, file_month string"


def summaries_store(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, folder, SUMMARY_SCHEMA, "file_month")


def _most(counts: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The ``n`` places with most crimes per ``keys``, ties by name."""
    order = Window.partitionBy(*keys).orderBy(F.desc("crimes"), "lsoa_code", "location")
    return counts.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= n).drop("_n")


def add_monthly_summaries(store: StoredTable, crimes: DataFrame, kept: int = KEPT_PLACES) -> None:
    """Sum up the crimes of whole file months. A month that the table has
    already is replaced, so that bringing it in again changes nothing."""
    store.finish_changes()
    placed = clean_text(crimes.where(not_blank("lsoa_code") & not_blank("location")
                                     & (F.col("location") != NO_LOCATION))
                        .select("falls_within", "lsoa_code", "location", file_month("source_file").alias("file_month")))
    counts = placed.groupBy(*placed.columns).agg(F.count(F.lit(1)).alias("crimes"))
    store.replace_partitions(_most(counts, ["falls_within", "file_month"], kept).select(*placed.columns[:3], "crimes", "file_month"))


def busiest_locations(store: StoredTable, top: int = TOP_PLACES) -> DataFrame:
    """Each force's ``top`` places by crimes, as far as the summaries tell."""
    totals = (store.rows().groupBy("falls_within", "lsoa_code", "location")
              .agg(F.sum("crimes").alias("crimes")))
    return _most(totals, ["falls_within"], top)


def busiest_locations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = summaries_store(spark, new_shared_folder(spark, "location-summaries"))
    add_monthly_summaries(store, read_table(spark, tables_dir, "street_crimes"))
    return busiest_locations(store)
