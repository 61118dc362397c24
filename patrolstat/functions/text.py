"""Text column helpers.

The source data is text exactly as delivered: a missing field may be null
or ''. Both count as blank, and outputs show blanks as ''.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_empty(c: str | Column) -> Column:
    """Null becomes ''; any other text is kept as it is (untrimmed)."""
    return F.coalesce(_col(c), F.lit(""))


def is_blank(c: str | Column) -> Column:
    """True for null or ''."""
    c = _col(c)
    return c.isNull() | (c == "")


def not_blank(c: str | Column) -> Column:
    c = _col(c)
    return c.isNotNull() & (c != "")


def clean_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace null by '' in the given (default: all) columns, keeping order.

    Column pruning still reaches the scan: unused columns are dropped by
    the optimizer after this projection.
    """
    wanted = set(columns or df.columns)
    return df.select([
        blank_to_empty(name).alias(name) if name in wanted else F.col(name)
        for name in df.columns
    ])


def extract_hour(c: str | Column) -> Column:
    """Local hour as written in an ISO-8601 text: after the first 'T', up to
    the next ':' (or the end). The offset is ignored, so
    '2016-06-02T00:45:00+01:00' gives '00'. Blank or no 'T' gives ''."""
    c = blank_to_empty(c)
    pos = F.instr(c, "T")
    rest = F.substring_index(F.substr(c, pos + F.lit(1)), ":", 1)
    return F.when(pos > 0, rest).otherwise(F.lit(""))


def file_month(source_file: str | Column) -> Column:
    """The monthly folder a row was delivered in: the first 7 characters."""
    return F.substring(blank_to_empty(source_file), 1, 7)


def force_from_source_file(source_file: str | Column, suffix: str | Column) -> Column:
    """Department that filed a row: the file name without its leading
    'yyyy-MM-' and the given trailing suffix, e.g. 'northvale' from
    '2016-05/2016-05-northvale-street.csv'."""
    name = F.substring_index(blank_to_empty(source_file), "/", -1)
    name = F.regexp_replace(name, r"^[0-9]{4}-[0-9]{2}-", "")
    suffix = F.lit(suffix) if isinstance(suffix, str) else suffix
    trimmed = F.substr(name, F.lit(1), F.length(name) - F.length(suffix))
    return F.when(name.endswith(suffix), trimmed).otherwise(name)


def strip_chars(c: str | Column, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")
