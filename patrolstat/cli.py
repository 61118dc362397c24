"""Command-line jobs: read delivered files, write results.

Run ``python -m patrolstat <job> --help`` for a job's arguments. Inputs are
CSV files or folders of them at any depth, with a header in every file,
read with fixed all-text schemas. A line that lacks a field the job reads is
dropped, and the job says how many were; raw deliveries set such lines aside.
Outputs are folders written in parallel.

Jobs:
  area-profile           classification + quoted postcode lookup -> headerless CSV
  street-enriched        street files + area profile CSV -> headerless CSV
  street-enriched-geo    same, with month and coordinates
  ml-dataset             same, with month, coordinates and location
  crime-by-area          enriched CSV (no header) -> report text
  stop-search-extract    stop-and-search files -> headerless CSV (9 fields)
  strip-header           headed CSV tree -> headerless CSV copy
  searches-by-ethnicity  stop-and-search files -> report text
  searches-by-gender-hour  stop-and-search files -> report text
  outcomes-by-legislation  stop-and-search files -> report text
  outcomes-by-force-legislation  -> one report text folder per force
  street-outcome-counts  street files -> CSV of outcome counts
  street-outcomes-by-force  street files -> one CSV folder per force
  department-outcomes    stop-and-search files + street files -> CSV of how both end
  outcome-classifier     ML dataset CSV -> summary CSV, model, rules text
  classifier-by-year     ML dataset CSV -> how each year's tree does on the next year,
                         with its rules as text
  score-crimes           ML dataset CSV + saved model -> rows with predictions
  area-documents         enriched CSV -> area collection (JSON lines)
  ethnicity-documents    stop-and-search files -> ethnicity collection
  gender-documents       stop-and-search files -> gender collection
  load-delivery          raw delivery (folder of files or feed table) -> tables
  delivery-crime-documents  raw delivery + classification + lookup -> area collection
  delivery-searches-by-ethnicity  raw delivery -> report text
  merge-latest-crimes    current crimes table + new street files -> new current table
  crime-outcome-merge    street files + outcome files -> latest outcome per crime
  update-crimes          street files and/or outcome files -> stored table of current
                         crimes, updated in place
  update-outcome-files   one delivery of outcome files -> stored outcome events, replaced
                         file by file
  current-crime-outcomes  stored table of current crimes -> latest outcome per crime
  searches-by-area       stop-and-search files + street files + profile -> CSV per area
  stream-report          landing folder of Parquet rows -> running report change log
  stream-enrich          landing street crimes + profile -> enriched sink, exactly once
  current-report         change log (+ snapshot) -> current report (Parquet)
  compact-report         change log (+ earlier snapshot) -> new snapshot folder
  stream-load-delivery   landing folder of delivered lines -> loaded table, exactly once
  incremental-crime-report  street files + profile -> month-by-month report store
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from patrolstat.plans import (
    classifier, crimes, current_state, documents, incremental, later_years, places, searches,
    street,
)
from patrolstat.plans.delivery import delivery_crime_documents, delivery_searches_by_ethnicity
from patrolstat.plans.quality import STREET_TABLE_COLUMNS
from patrolstat.plans.outcomes import department_outcome_comparison
from patrolstat.sources.feed import (
    FILE_KINDS, STOP_SEARCH_FILES, STREET_FILES, FileKind, quarantined,
)
from patrolstat.streaming import enrichment, feed_stream, running
from patrolstat.plans.areas import area_profile
from patrolstat.plans.delivery import (
    feed_line_quarantine, postcode_lookup_load, stop_search_files_load, street_files_load,
)
from patrolstat.plans.exports import read_enriched_csv, strip_header
from patrolstat.schemas import (
    AREA_CLASS_COLUMNS, AREA_PROFILE_COLUMNS, CLASS_LEVELS, ML_DATASET_COLUMNS, OUTCOME_COLUMNS,
    POSTCODE_COLUMNS, STOP_SEARCH_COLUMNS, STOP_SEARCH_EXTRACT_COLUMNS, STREET_COLUMNS,
    STREET_ENRICHED_COLUMNS, STREET_ENRICHED_GEO_COLUMNS,
)
from patrolstat.session import build_session
from patrolstat.sources.csv_files import read_csv, write_csv
from patrolstat.sources.documents import write_documents
from patrolstat.sources.report_text import format_report_lines, write_report_text
from patrolstat.sources.text_files import feed_from_text_files


AREA_CLASS_FIELDS = ["oa_code", "region_code", "region_name", *CLASS_LEVELS]
LOOKUP_FIELDS = ["oa_code", "lsoa_code", "lsoa_name"]
PLACE_FIELDS = ["lsoa_code", "lsoa_name", "latitude", "longitude"]
ETHNICITY_FIELDS = [*searches.ETHNICITY_KEYS, *searches.ETHNICITY_DETAILS]
GENDER_FIELDS = ["gender", "age_range", "search_date", *searches.GENDER_HOUR_DETAILS]
LEGISLATION_FIELDS = ["legislation", *searches.LEGISLATION_DETAILS]


def _delivered(spark: SparkSession, args, path: str, columns: list[str],
               needed: Sequence[str] | None = None) -> DataFrame:
    """Delivered files of which the job reads the ``needed`` fields (default:
    all); ``main`` reports how many lines were dropped."""
    counts = Observation()
    rows = read_csv(spark, path, columns, needed=needed or columns, counts=counts)
    args.read_files.append((path, counts))
    return rows


def _searches(spark: SparkSession, args, needed: Sequence[str] | None = None) -> DataFrame:
    if getattr(args, "missing_ok", False):
        return read_csv(spark, args.input, STOP_SEARCH_COLUMNS, missing_ok=True, needed=needed)
    return _delivered(spark, args, args.input, STOP_SEARCH_COLUMNS, needed)


def _source_file() -> F.Column:
    """The delivered file a row came from as 'yyyy-MM/<file name>': its
    monthly folder and name, the last two segments of its path."""
    return F.regexp_extract(F.input_file_name(), r"([^/]+/[^/]+)$", 1)


def _street(spark: SparkSession, args, path: str, needed: Sequence[str] | None = None) -> DataFrame:
    """Street files at any depth, with the file each row came from."""
    rows = _delivered(spark, args, path, STREET_COLUMNS, needed)
    return rows.withColumn("source_file", _source_file())


def _profile(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, AREA_PROFILE_COLUMNS, header=False)


def run_area_profile(spark, args):
    classes = _delivered(spark, args, args.classes, AREA_CLASS_COLUMNS, AREA_CLASS_FIELDS)
    lookup = _delivered(spark, args, args.lookup, POSTCODE_COLUMNS, LOOKUP_FIELDS)
    write_csv(area_profile(classes, lookup), args.output, mode=args.mode)


def _enrichment(job: Callable[[DataFrame, DataFrame], DataFrame], columns: list[str]):
    def run(spark, args):
        needed = [c for c in columns if c in STREET_COLUMNS]
        write_csv(job(_street(spark, args, args.street, needed), _profile(spark, args.profile)),
                  args.output, mode=args.mode)
    return run


def run_crime_by_area(spark, args):
    report = street.crime_by_area(read_enriched_csv(spark, args.input))
    write_report_text(report, args.output, street.AREA_KEYS, street.CRIME_DETAILS, mode=args.mode)


def run_stop_search_extract(spark, args):
    write_csv(searches.stop_search_extract(_searches(spark, args, STOP_SEARCH_EXTRACT_COLUMNS)), args.output, mode=args.mode)


def run_strip_header(spark, args):
    strip_header(spark, args.input, args.output, mode=args.mode)


def run_searches_by_ethnicity(spark, args):
    write_report_text(searches.searches_by_ethnicity(_searches(spark, args, ETHNICITY_FIELDS)), args.output,
                      searches.ETHNICITY_KEYS, searches.ETHNICITY_DETAILS, mode=args.mode,
                      strip_parentheses=args.strip_parentheses)


def run_searches_by_gender_hour(spark, args):
    write_report_text(searches.searches_by_gender_hour(_searches(spark, args, GENDER_FIELDS)), args.output,
                      searches.GENDER_HOUR_KEYS, searches.GENDER_HOUR_DETAILS, mode=args.mode)


def run_outcomes_by_legislation(spark, args):
    write_report_text(searches.outcomes_by_legislation(_searches(spark, args, LEGISLATION_FIELDS)), args.output,
                      ["legislation"], searches.LEGISLATION_DETAILS, mode=args.mode)


def _with_input_file(df: DataFrame) -> DataFrame:
    return df.withColumn("source_file", _source_file())


def run_outcomes_by_force_legislation(spark, args):
    """One report per force: text files under force=<name>/ folders."""
    report = searches.outcomes_by_force_legislation(_with_input_file(_searches(spark, args, LEGISLATION_FIELDS)))
    lines = format_report_lines(report, ["legislation"], searches.LEGISLATION_DETAILS,
                                keep=["force"])
    lines.write.mode(args.mode).partitionBy("force").text(args.output)


def run_street_outcome_counts(spark, args):
    write_csv(street.street_outcome_counts(_street(spark, args, args.input, ["outcome"])), args.output,
              mode=args.mode)


def run_street_outcomes_by_force(spark, args):
    """One result per force: CSV files under force=<name>/ folders."""
    counts = street.street_outcomes_by_force(_street(spark, args, args.input, ["outcome"]))
    (counts.write.mode(args.mode).partitionBy("force")
        .option("emptyValue", "").option("nullValue", "").csv(args.output))


def run_department_outcomes(spark, args):
    """How each force's searches and crimes end, as CSV."""
    write_csv(department_outcome_comparison(_with_input_file(_searches(spark, args, ["outcome"])),
                                            _street(spark, args, args.crimes, ["outcome"])), args.output, mode=args.mode)


def run_outcome_classifier(spark, args):
    ml = read_csv(spark, args.input, ML_DATASET_COLUMNS, header=False)
    trained = classifier.train_classifier(ml, seed=args.seed)
    write_csv(classifier.classifier_summary(trained), args.output, mode=args.mode,
              single_file=True, header=True)
    classifier.export_model(trained, args.model, args.rules)


def run_classifier_by_year(spark, args):
    ml = read_csv(spark, args.input, ML_DATASET_COLUMNS, header=False)
    summary, rules = later_years.later_year_errors(ml, seed=args.seed)
    write_csv(summary, args.output, mode=args.mode, single_file=True, header=True)
    rules.write.mode(args.mode).partitionBy("train_year").text(args.rules)


def run_score_crimes(spark, args):
    ml = read_csv(spark, args.input, ML_DATASET_COLUMNS, header=False)
    write_csv(classifier.score_crimes(args.model, ml), args.output, mode=args.mode)


def _store_documents(docs: DataFrame, args) -> None:
    print(f"{write_documents(docs, args.collection, mode=args.mode)} documents written")


def run_area_documents(spark, args):
    report = street.crime_by_area(read_enriched_csv(spark, args.input))
    _store_documents(documents.area_documents(report), args)


def run_ethnicity_documents(spark, args):
    report = searches.searches_by_ethnicity(_searches(spark, args, ETHNICITY_FIELDS))
    _store_documents(documents.ethnicity_documents(report), args)


def run_gender_documents(spark, args):
    report = searches.searches_by_gender_hour(_searches(spark, args, GENDER_FIELDS))
    _store_documents(documents.gender_documents(report), args)


def run_load_delivery(spark, args):
    """Load every file kind of a delivery into Parquet tables plus a
    quarantine table of malformed lines."""
    if args.feed_table:
        feed = spark.read.parquet(args.input)
    else:
        feed = feed_from_text_files(spark, args.input)
    out = args.output.rstrip("/")
    street_files_load(feed).write.mode(args.mode).parquet(f"{out}/street")
    stop_search_files_load(feed).write.mode(args.mode).parquet(f"{out}/stop_search")
    postcode_lookup_load(feed).write.mode(args.mode).parquet(f"{out}/postcode_lookup")
    feed_line_quarantine(feed).write.mode(args.mode).parquet(f"{out}/quarantine")


def _feed(spark: SparkSession, args) -> DataFrame:
    if args.feed_table:
        return spark.read.parquet(args.input)
    return feed_from_text_files(spark, args.input)


def _write_quarantine(feed: DataFrame, kind: FileKind, args) -> None:
    """Malformed lines go to ``--quarantine``, with the reason; by default
    to a folder beside the output."""
    target = args.quarantine or f"{(getattr(args, 'collection', None) or args.output).rstrip('/')}-quarantine"
    quarantined(feed, kind).write.mode(args.mode).parquet(target)


def run_delivery_crime_documents(spark, args):
    feed = _feed(spark, args)
    _write_quarantine(feed, STREET_FILES, args)
    classes = _delivered(spark, args, args.classes, AREA_CLASS_COLUMNS, AREA_CLASS_FIELDS)
    lookup = _delivered(spark, args, args.lookup, POSTCODE_COLUMNS, LOOKUP_FIELDS)
    docs = delivery_crime_documents(feed, classes, lookup)
    _store_documents(docs, args)


def run_delivery_searches_by_ethnicity(spark, args):
    feed = _feed(spark, args)
    _write_quarantine(feed, STOP_SEARCH_FILES, args)
    write_report_text(delivery_searches_by_ethnicity(feed), args.output,
                      searches.ETHNICITY_KEYS, searches.ETHNICITY_DETAILS, mode=args.mode)


def run_merge_latest_crimes(spark, args):
    """Upsert: a crime's row is replaced only by one from a newer file. The
    merged table is written to a new folder; rerunning with the same
    files gives the same table."""
    incoming = _street(spark, args, args.input).select(*STREET_TABLE_COLUMNS)
    if args.current:
        merged = crimes.merge_latest_crimes(spark.read.parquet(args.current), incoming)
    else:
        merged = crimes.latest_crimes(incoming)
    merged.write.mode(args.mode).parquet(args.output)


def run_crime_outcome_merge(spark, args):
    street_rows = _street(spark, args, args.input)
    outcomes = _delivered(spark, args, args.outcomes, OUTCOME_COLUMNS)
    crimes.crime_outcome_merge(street_rows, outcomes).write.mode(args.mode).parquet(args.output)


def run_update_crimes(spark, args):
    """Bring street files, outcome files or both into the stored table.
    Files may come late or again; only changed months are written."""
    store = current_state.crimes_store(spark, args.store)
    outcomes = args.outcomes and _with_input_file(_delivered(spark, args, args.outcomes, OUTCOME_COLUMNS))
    changed = current_state.update_current_crimes(
        store, args.street and _street(spark, args, args.street), outcomes or None)
    print(f"months written: {', '.join(changed) or 'none'}")


def run_update_outcome_files(spark, args):
    """Replace the stored events of every file that is newly delivered."""
    rows = _with_input_file(_delivered(spark, args, args.input, OUTCOME_COLUMNS))
    changed = current_state.update_outcome_events(
        current_state.events_store(spark, args.store),
        rows.withColumn("delivered_at", F.lit(args.delivered_at)))
    print(f"months written: {', '.join(changed) or 'none'}")


def run_current_crime_outcomes(spark, args):
    store = current_state.crimes_store(spark, args.store)
    current_state.current_crime_outcomes(store).write.mode(args.mode).parquet(args.output)


def run_searches_by_area(spark, args):
    """Searches and crimes per area, as CSV."""
    centres = places.area_centres(_street(spark, args, args.street, PLACE_FIELDS), _profile(spark, args.profile))
    write_csv(places.searches_and_crimes_by_area(_searches(spark, args, ["latitude", "longitude"]), centres), args.output, mode=args.mode)


REPORTS = {
    "ethnicity": (searches.ETHNICITY_KEYS, searches.ETHNICITY_DETAILS, None),
    "gender-hour": (searches.GENDER_HOUR_KEYS, searches.GENDER_HOUR_DETAILS, searches.with_hour),
    "legislation": (["legislation"], searches.LEGISLATION_DETAILS, None),
    "outcome-counts": (["outcome"], [], None),
    "monthly-counts": (["falls_within", "month"], [], None),
}


def _landing_stream(spark: SparkSession, path: str) -> DataFrame:
    """Parquet rows landing in ``path``, with the schema of those present."""
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(path)


def run_stream_report(spark, args):
    """Keep a report current from Parquet rows landing in a folder."""
    if args.report == "crime-by-area":
        if not args.profile:
            raise SystemExit("--profile is required for the crime-by-area report")
        keys, details = street.AREA_KEYS, street.CRIME_DETAILS
        rows = enrichment.enrich_stream(_landing_stream(spark, args.input),
                                        _profile(spark, args.profile))
    else:
        keys, details, prepare = REPORTS[args.report]
        rows = _landing_stream(spark, args.input)
        if prepare:
            rows = prepare(rows)
    query = running.start_running_counts(
        rows, [*keys, *details], args.changes, args.checkpoint,
        available_now=not args.continuous, processing_time=args.interval)
    query.awaitTermination()


def _report_columns(name: str) -> tuple[list[str], list[str]]:
    if name == "crime-by-area":
        return street.AREA_KEYS, street.CRIME_DETAILS
    keys, details, _ = REPORTS[name]
    return keys, details


def run_stream_enrich(spark, args):
    """Enrich street crimes landing as Parquet rows; the sink holds each
    input row's pairs exactly once."""
    query = enrichment.start_enrichment(_landing_stream(spark, args.input),
                                        _profile(spark, args.profile), args.output,
                                        args.checkpoint, available_now=not args.continuous)
    query.awaitTermination()


def run_current_report(spark, args):
    keys, details = _report_columns(args.report)
    if details:
        report = running.current_report(spark, args.changes, keys, details,
                                        snapshot_dir=args.snapshot)
    else:
        report = running.current_counts(spark, args.changes, keys, snapshot_dir=args.snapshot)
    report.write.mode(args.mode).parquet(args.output)


def run_compact_report(spark, args):
    keys, details = _report_columns(args.report)
    running.compact_changes(spark, args.changes, args.output, [*keys, *details],
                            previous_snapshot=args.snapshot)


def run_stream_load_delivery(spark, args):
    kind = {k.name: k for k in FILE_KINDS}[args.kind]
    query = feed_stream.start_feed_load(
        spark, args.input, kind, args.output, args.quarantine, args.checkpoint,
        max_files_per_trigger=args.max_files_per_trigger, available_now=not args.continuous)
    query.awaitTermination()


def run_incremental_crime_report(spark, args):
    street_rows = _street(spark, args, args.input)
    profile = _profile(spark, args.profile)
    incremental.run_incremental(spark, street_rows, profile, args.output,
                                max_months=args.max_months, rerun=args.rerun or None)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="patrolstat", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    sub = parser.add_subparsers(dest="job", required=True)

    def job(name, run, *inputs, output="output", mode="error"):
        p = sub.add_parser(name)
        for flag in inputs:
            p.add_argument(f"--{flag}", required=True)
        p.add_argument(f"--{output}", required=True)
        p.add_argument("--mode", default=mode, help="save mode: error, overwrite, append")
        p.set_defaults(run=run)
        return p

    job("area-profile", run_area_profile, "classes", "lookup")
    job("street-enriched", _enrichment(street.street_enriched, STREET_ENRICHED_COLUMNS), "street", "profile")
    job("street-enriched-geo", _enrichment(street.street_enriched_geo, STREET_ENRICHED_GEO_COLUMNS), "street", "profile")
    job("ml-dataset", _enrichment(street.ml_dataset, ML_DATASET_COLUMNS), "street", "profile")
    job("crime-by-area", run_crime_by_area, "input")
    job("stop-search-extract", run_stop_search_extract, "input")
    job("strip-header", run_strip_header, "input")
    p = job("searches-by-ethnicity", run_searches_by_ethnicity, "input")
    p.add_argument("--strip-parentheses", action="store_true",
                   help="remove every parenthesis, as in the legacy layout")
    p = job("searches-by-gender-hour", run_searches_by_gender_hour, "input")
    p.add_argument("--missing-ok", action="store_true",
                   help="treat a missing input path as empty instead of failing")
    job("outcomes-by-legislation", run_outcomes_by_legislation, "input")
    job("outcomes-by-force-legislation", run_outcomes_by_force_legislation, "input")
    job("street-outcome-counts", run_street_outcome_counts, "input")
    job("street-outcomes-by-force", run_street_outcomes_by_force, "input")
    p = job("outcome-classifier", run_outcome_classifier, "input", "model", "rules")
    p.add_argument("--seed", type=int, default=classifier.DEFAULT_SEED)
    p = job("classifier-by-year", run_classifier_by_year, "input", "rules")
    p.add_argument("--seed", type=int, default=classifier.DEFAULT_SEED)
    job("score-crimes", run_score_crimes, "input", "model")
    for name, run in [("area-documents", run_area_documents),
                      ("ethnicity-documents", run_ethnicity_documents),
                      ("gender-documents", run_gender_documents)]:
        job(name, run, "input", output="collection", mode="append")
    for name, run, extra, output in [
            ("load-delivery", run_load_delivery, (), "output"),
            ("delivery-crime-documents", run_delivery_crime_documents, ("classes", "lookup"),
             "collection"),
            ("delivery-searches-by-ethnicity", run_delivery_searches_by_ethnicity, (), "output")]:
        p = job(name, run, "input", *extra, output=output,
                mode="append" if output == "collection" else "error")
        p.add_argument("--feed-table", action="store_true",
                       help="input is a Parquet table of (path, line_no, line)")
        p.add_argument("--quarantine", default=None,
                       help="folder for malformed lines, with the reason (Parquet); "
                            "default: the output's name with -quarantine")
    p = job("merge-latest-crimes", run_merge_latest_crimes, "input")
    p.add_argument("--current", default=None, help="current crimes table (Parquet)")
    job("department-outcomes", run_department_outcomes, "input", "crimes")
    job("crime-outcome-merge", run_crime_outcome_merge, "input", "outcomes")
    p = job("update-crimes", run_update_crimes, output="store")
    p.add_argument("--street", default=None, help="street files")
    p.add_argument("--outcomes", default=None, help="outcome files")
    p = job("update-outcome-files", run_update_outcome_files, "input", output="store")
    p.add_argument("--delivered-at", required=True, help="time of the delivery, e.g. 2016-03-05T04:10:59Z")
    job("current-crime-outcomes", run_current_crime_outcomes, "store")
    job("searches-by-area", run_searches_by_area, "input", "street", "profile")
    report_names = sorted([*REPORTS, "crime-by-area"])
    p = job("stream-report", run_stream_report, "input", "checkpoint", output="changes")
    p.add_argument("--report", choices=report_names, required=True)
    p.add_argument("--profile", default=None, help="area profile CSV (crime-by-area)")
    p.add_argument("--continuous", action="store_true", help="keep running")
    p.add_argument("--interval", default="1 minute", help="trigger interval when continuous")
    for name, run in [("current-report", run_current_report),
                      ("compact-report", run_compact_report)]:
        p = job(name, run, "changes")
        p.add_argument("--report", choices=report_names, required=True)
        p.add_argument("--snapshot", default=None, help="earlier compacted snapshot")
    p = job("stream-enrich", run_stream_enrich, "input", "profile", "checkpoint")
    p.add_argument("--continuous", action="store_true", help="keep running")
    p = job("stream-load-delivery", run_stream_load_delivery, "input", "quarantine",
            "checkpoint")
    p.add_argument("--kind", choices=[k.name for k in FILE_KINDS], required=True)
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    p.add_argument("--continuous", action="store_true", help="keep running")
    p = job("incremental-crime-report", run_incremental_crime_report, "input", "profile")
    p.add_argument("--max-months", type=int, default=None)
    p.add_argument("--rerun", nargs="*", default=[], help="file months to process again")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"patrolstat {args.job}", master=args.master,
                          shuffle_partitions=args.shuffle_partitions)
    args.read_files = []
    args.run(spark, args)
    for path, counts in args.read_files:
        found = counts.get
        if found["dropped"]:
            print(f"{path}: dropped {found['dropped']} of {found['read']} lines that lack a field",
                  file=sys.stderr)
