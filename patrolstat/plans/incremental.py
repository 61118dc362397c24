"""Crime-by-area report maintained month by month as street files arrive.

Each file month (the folder a file was delivered in) is processed on its
own: its crimes are enriched, stored in ``enriched/file_month=M`` and
counted per (area, crime_type, outcome) into ``counts/file_month=M``.
Both folders are replaced as a whole, so rerunning a month replaces it,
also when nothing is left of it. The month's files are recorded in
``files/`` after both writes: a run stopped part way resumes with the first
month that is not complete, and a month to which a file has been added
since is processed again. The report is refreshed after each month: a run
adds up the counts of the months it leaves alone once, and then adds each
month it has processed to these totals. It also stores the crimes of its
months by month first, so that each crime is read for its own month only.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from patrolstat.functions.text import file_month
from patrolstat.operators.frequency import count_by, nest_counts
from patrolstat.plans.street import CRIME_DETAILS, enrichment_areas, street_enriched
from patrolstat.schemas import AREA_KEYS, STREET_ENRICHED_COLUMNS
from patrolstat.session import new_shared_folder
from patrolstat.sources.stored_table import written

_COUNT_SCHEMA = ", ".join(f"{c} string" for c in [*AREA_KEYS, *CRIME_DETAILS]) + ", freq bigint"
_ENRICHED_SCHEMA = ", ".join(f"{c} string" for c in STREET_ENRICHED_COLUMNS)


def delivered_files(crimes: DataFrame) -> dict[str, set[str]]:
    """The files present, by file month (a list of names, not of rows)."""
    months: dict[str, set[str]] = {}
    for r in crimes.select(file_month("source_file").alias("m"), "source_file").distinct().collect():
        months.setdefault(r.m, set()).add(r.source_file or "")
    return dict(sorted(months.items()))


def processed_files(spark: SparkSession, store: str) -> set[str]:
    try:
        return {r.source_file for r in spark.read.schema("source_file string")
                .parquet(f"{store}/files").collect()}
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return set()
        raise


def _by_month(crimes: DataFrame, months: list[str]) -> DataFrame:
    """The crimes of ``months`` stored by file month, in column ``of_month``:
    an m and the month, so that a blank one has a folder too."""
    folder = new_shared_folder(crimes.sparkSession, "crimes-by-month")
    columns = list(dict.fromkeys(["lsoa_code", "lsoa_name", *(c for c in STREET_ENRICHED_COLUMNS if c not in AREA_KEYS)]))
    month = file_month("source_file")
    # The prefixes let the scan skip parts of the table that hold other months only.
    prefixes = reduce(or_, [F.col("source_file").startswith(m) for m in months])
    (crimes.where(prefixes & month.isin(months)).select(*columns, F.concat(F.lit("m"), month).alias("of_month"))
     .hint("rebalance", "of_month").write.partitionBy("of_month").parquet(folder))
    schema = ", ".join(f"{c} string" for c in [*columns, "of_month"])
    return crimes.sparkSession.read.schema(schema).parquet(folder)


def process_month(spark: SparkSession, crimes: DataFrame, profile: DataFrame,
                  month: str, files: set[str], store: str, areas: DataFrame | None = None) -> None:
    """Enrich, store and count ``crimes``, those of one file month;
    idempotent. ``areas`` is the profile prepared once for the run
    (``street.enrichment_areas``)."""
    folder = f"{store}/enriched/file_month={month}"
    street_enriched(crimes, profile, areas).write.mode("overwrite").parquet(folder)
    enriched = spark.read.schema(_ENRICHED_SCHEMA).parquet(folder)
    (count_by(enriched, [*AREA_KEYS, *CRIME_DETAILS])
        .write.mode("overwrite").parquet(f"{store}/counts/file_month={month}"))
    (spark.createDataFrame([(name,) for name in sorted(files)], "source_file string")
        .write.mode("append").parquet(f"{store}/files"))


def _month_counts(spark: SparkSession, store: str, months: list[str]) -> DataFrame:
    return spark.read.schema(_COUNT_SCHEMA).parquet(*[f"{store}/counts/file_month={m}" for m in months])


def _counts_before(spark: SparkSession, store: str) -> DataFrame:
    """All stored counts, with their ``file_month``."""
    schema = f"{_COUNT_SCHEMA}, file_month string"
    try:
        return spark.read.schema(schema).parquet(f"{store}/counts")
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return spark.createDataFrame([], schema)
        raise


def _totals(counts: DataFrame) -> DataFrame:
    return (counts.groupBy(*AREA_KEYS, *CRIME_DETAILS)
                  .agg(F.sum("freq").cast("bigint").alias("freq")))


def run_incremental(spark: SparkSession, crimes: DataFrame, profile: DataFrame, store: str,
                    max_months: int | None = None, rerun: list[str] | None = None) -> list[str]:
    """Process the months with files not yet recorded, oldest first,
    refreshing the report after each; ``rerun`` months are processed again. At most
    ``max_months`` months are processed in this run. Returns the months
    processed."""
    done, present = processed_files(spark, store), delivered_files(crimes)
    todo = [m for m, files in present.items() if not files <= done]
    if max_months is not None:
        todo = todo[:max_months]
    todo += [m for m in (rerun or []) if m not in todo]
    if not todo:
        return todo
    areas, by_month = enrichment_areas(profile), _by_month(crimes, todo)
    before, replaced = _counts_before(spark, store), F.col("file_month").isin(todo)
    # Counts that are replaced in this run stay in the report until then.
    waiting = [r.file_month for r in before.where(replaced).select("file_month").distinct().collect()]
    totals = written(_totals(before.where(~replaced)), "totals")
    for month in todo:
        process_month(spark, by_month.where(F.col("of_month") == f"m{month}"), profile, month,
                      present.get(month, set()), store, areas)
        totals = written(_totals(totals.union(_month_counts(spark, store, [month]))), "totals")
        waiting = [m for m in waiting if m != month]
        shown = _totals(totals.union(_month_counts(spark, store, waiting))) if waiting else totals
        nest_counts(shown, AREA_KEYS, CRIME_DETAILS).write.mode("overwrite").parquet(f"{store}/report")
    return todo


def read_report(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/report")
