"""CSV trees in and out.

Delivered files are comma-separated text with double-quote quoting and,
usually, a header line in every file. All columns are read as text with a
fixed schema; nothing is inferred. Blank fields come back as ''.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from patrolstat.functions.csvline import split_csv_line
from patrolstat.functions.text import clean_text
from patrolstat.schemas import text_schema

_CORRUPT = "_corrupt_record"


def _reader(spark: SparkSession, header: bool, recursive: bool):
    return (spark.read
            .option("header", header)
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", _CORRUPT)
            .option("recursiveFileLookup", recursive)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False))


def read_csv(spark: SparkSession, path: str | list[str], columns: list[str],
             header: bool = True, recursive: bool = True,
             missing_ok: bool = False, drop_malformed: bool = True,
             needed: Sequence[str] | None = None, counts: Observation | None = None) -> DataFrame:
    """Read a file, a folder or a tree of folders of CSV files.

    ``header`` skips the first line of every file (not only the first
    file). ``recursive`` finds files at any folder depth. A missing path
    raises unless ``missing_ok``, in which case the result is empty. Blanks
    are returned as ''.

    With ``drop_malformed`` a line with a missing or an extra field is
    dropped. A job that reads some columns only names them in ``needed``:
    then a line goes only if it ends before one of those, and fields that it
    lacks are blank. ``counts`` tells, once the rows have been used, how many
    lines were ``read`` and ``dropped``.
    """
    schema = text_schema(columns)
    if drop_malformed:
        schema = text_schema([*columns, _CORRUPT])
        # With CSV column pruning the parser only tokenises the columns a
        # query reads and cannot see a missing or an extra field.
        spark.conf.set("spark.sql.csv.parser.columnPruning.enabled", "false")
    try:
        df = _reader(spark, header, recursive).schema(schema).csv(path)
    except AnalysisException as error:
        if missing_ok and "PATH_NOT_FOUND" in str(error):
            return spark.createDataFrame([], text_schema(columns))
        raise
    if drop_malformed:
        # The filter also names a data column: Spark rejects queries whose
        # only column is the corrupt-record one (e.g. a plain count).
        well_formed = df[_CORRUPT].isNull() & (df[columns[0]].isNull() | df[columns[0]].isNotNull())
        if needed is not None:
            last = max(map(columns.index, needed), default=-1)
            well_formed |= F.coalesce(F.size(split_csv_line(_CORRUPT)), F.lit(0)) > last
        if counts is not None:
            df = df.observe(counts, F.count(F.lit(1)).alias("read"), F.count_if(~well_formed).alias("dropped"))
        df = df.where(well_formed).drop(_CORRUPT)
    return clean_text(df)


def write_csv(df: DataFrame, path: str, mode: str = "error",
              single_file: bool = False, header: bool = False) -> None:
    """Write headerless (by default) CSV that reads back unchanged.

    Blanks are written as empty fields, spaces are kept, and fields holding
    commas or quotes are quoted with doubled quotes. Output is written in
    parallel, one file per partition; ``single_file`` gathers everything
    into one task and is meant for small results only.
    """
    out = df.repartition(1) if single_file else df
    (out.write.mode(mode)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path))
