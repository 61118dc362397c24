"""Document collections on disk: blank fields are written, freq is a
number, list order survives, appends add and overwrite replaces."""

from __future__ import annotations

import glob
import json

from patrolstat.plans.documents import ETHNICITY_DOCUMENT_SCHEMA, ethnicity_documents
from patrolstat.plans.searches import searches_by_ethnicity
from patrolstat.schemas import STOP_SEARCH_COLUMNS, text_schema
from patrolstat.sources.documents import read_documents, write_documents
from tests.oracle import spark_rows


def test_json_lines_keep_blanks_and_order(spark, tmp_path):
    # Made-up searches for the test: a blank group and a ranked list.
    rows = [tuple(v.get(c) for c in STOP_SEARCH_COLUMNS) for v in
            [{"outcome": "A"}] * 3 + [{"outcome": "B"}] * 5 + [{}]]
    searches = spark.createDataFrame(rows, text_schema(STOP_SEARCH_COLUMNS))
    docs = ethnicity_documents(searches_by_ethnicity(searches))
    target = str(tmp_path / "collection")
    assert write_documents(docs, target) == 1
    lines = [json.loads(line) for f in glob.glob(f"{target}/*.json") for line in open(f)]
    assert lines == [{"ethnicity": "", "age": "", "reports": [
        {"obj_of_search": "", "outcome": "B", "outcome_linked": "", "freq": 5},
        {"obj_of_search": "", "outcome": "A", "outcome_linked": "", "freq": 3},
        {"obj_of_search": "", "outcome": "", "outcome_linked": "", "freq": 1}]}]
    write_documents(docs, target)
    assert read_documents(spark, target, ETHNICITY_DOCUMENT_SCHEMA).count() == 2
    assert write_documents(docs.where("false"), target) == 0
    write_documents(docs, target, mode="overwrite")
    back = read_documents(spark, target, ETHNICITY_DOCUMENT_SCHEMA)
    assert spark_rows(back) == spark_rows(docs)
