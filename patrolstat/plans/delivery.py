"""Jobs over a raw delivery of CSV files (see ``sources.feed``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patrolstat.plans.areas import area_profile
from patrolstat.plans.documents import area_documents
from patrolstat.plans.searches import ETHNICITY_DETAILS, ETHNICITY_KEYS, searches_by_ethnicity
from patrolstat.plans.sqlparts import report_sql
from patrolstat.plans.street import CRIME_DETAILS, crime_by_area, enriched_sql, street_enriched
from patrolstat.schemas import AREA_KEYS
from patrolstat.sources.feed import (
    FILE_KINDS, LOOKUP_FILES, STOP_SEARCH_FILES, STREET_FILES, FileKind, load_rows,
    quarantine_all,
)
from patrolstat.sources.tables import read_table


def street_files_load(feed: DataFrame) -> DataFrame:
    """Street files: lines of exactly 12 fields as typed rows."""
    return load_rows(feed, STREET_FILES)


def stop_search_files_load(feed: DataFrame) -> DataFrame:
    """Stop-and-search files at any folder depth: lines of 15 fields."""
    return load_rows(feed, STOP_SEARCH_FILES)


def postcode_lookup_load(feed: DataFrame) -> DataFrame:
    """The quoted postcode lookup: lines of 11 fields, commas inside quotes
    kept as part of the value."""
    return load_rows(feed, LOOKUP_FILES)


def feed_line_quarantine(feed: DataFrame) -> DataFrame:
    """Every data line of a known file kind whose field count is wrong."""
    return quarantine_all(feed)


def delivery_crime_documents(feed: DataFrame, classes: DataFrame,
                             postcodes: DataFrame) -> DataFrame:
    """Load delivered street files, enrich them with the area profile,
    build the crime-by-area report and shape it as area documents."""
    crimes = street_files_load(feed)
    report = crime_by_area(street_enriched(crimes, area_profile(classes, postcodes)))
    return area_documents(report)


def delivery_searches_by_ethnicity(feed: DataFrame) -> DataFrame:
    """The ethnicity report straight from delivered stop-and-search files."""
    return searches_by_ethnicity(stop_search_files_load(feed))


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def street_files_load_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return street_files_load(_feed(spark, tables_dir))


def stop_search_files_load_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stop_search_files_load(_feed(spark, tables_dir))


def postcode_lookup_load_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return postcode_lookup_load(_feed(spark, tables_dir))


def feed_line_quarantine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_line_quarantine(_feed(spark, tables_dir))


def delivery_crime_documents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_crime_documents(_feed(spark, tables_dir),
                                    read_table(spark, tables_dir, "area_classes"),
                                    read_table(spark, tables_dir, "postcode_areas"))


def delivery_searches_by_ethnicity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_searches_by_ethnicity(_feed(spark, tables_dir))


# Reference SQL. Cleanup per line, header per file, then CSV fields: with
# one comma appended, the line is a run of (field, comma) pairs; each
# pair's comma becomes the unit separator (the quoted alternative comes
# first, so commas inside quotes stay), the last mark is dropped and the
# line is split on the marks.
_FIELD_THEN_COMMA = '("(?:[^"]|"")*"|[^,]*),'


def _data_lines_sql(kind: FileKind) -> str:
    return f"""
WITH raw AS (
  SELECT path, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l1
  FROM feed_lines WHERE contains(path, '{kind.marker}')),
c AS (
  SELECT path, line_no,
         CASE WHEN line_no = 1 AND prefix(l1, chr(65279)) THEN substr(l1, 2) ELSE l1 END AS line
  FROM raw),
h AS (SELECT path, line AS header FROM c WHERE line_no = 1)
SELECT path, line_no, line, string_split(left(m, length(m) - 1), chr(31)) AS f
FROM (SELECT c.path, c.line_no, c.line,
             regexp_replace(c.line || ',', '{_FIELD_THEN_COMMA}', '\\1' || chr(31), 'g') AS m
      FROM c LEFT JOIN h ON h.path = c.path
      WHERE c.line_no <> 1 AND c.line <> '' AND (h.header IS NULL OR c.line <> h.header)) AS d
"""


def _unquote_sql(field: str) -> str:
    return (f"CASE WHEN length({field}) >= 2 AND prefix({field}, '\"') AND suffix({field}, '\"') "
            f"THEN replace(substr({field}, 2, length({field}) - 2), '\"\"', '\"') "
            f"ELSE {field} END")


def load_rows_sql(kind: FileKind) -> str:
    fields = ", ".join(f"{_unquote_sql(f'f[{i + 1}]')} AS {name}"
                       for i, name in enumerate(kind.columns))
    return (f"SELECT path, line_no, {fields} FROM ({_data_lines_sql(kind)}) AS d "
            f"WHERE len(f) = {kind.field_count}")


def quarantine_sql(kind: FileKind) -> str:
    n = kind.field_count
    return (f"SELECT path, line_no, len(f) AS fields, CASE WHEN len(f) < {n} "
            f"THEN 'too_few_fields' ELSE 'too_many_fields' END AS reason, line "
            f"FROM ({_data_lines_sql(kind)}) AS d WHERE len(f) <> {n}")


STREET_FILES_LOAD_SQL = load_rows_sql(STREET_FILES)
STOP_SEARCH_FILES_LOAD_SQL = load_rows_sql(STOP_SEARCH_FILES)
POSTCODE_LOOKUP_LOAD_SQL = load_rows_sql(LOOKUP_FILES)
FEED_LINE_QUARANTINE_SQL = " UNION ALL ".join(f"({quarantine_sql(k)})" for k in FILE_KINDS)

DELIVERY_SEARCHES_BY_ETHNICITY_SQL = report_sql(
    STOP_SEARCH_FILES_LOAD_SQL, ETHNICITY_KEYS, ETHNICITY_DETAILS)

DELIVERY_CRIME_DOCUMENTS_SQL = f"""
SELECT lsoa_code, lsoa_name, super_group, area_group AS "group", sub_group, reports
FROM ({report_sql(enriched_sql(CRIME_DETAILS, f"({STREET_FILES_LOAD_SQL})"),
                  AREA_KEYS, CRIME_DETAILS)}) AS r
"""
