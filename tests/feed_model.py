"""A plain-Python model of delivered-file loading, used as the expected
result for the Spark loader: the standard library CSV reader applied file
by file, line by line."""

from __future__ import annotations

import csv
from collections import defaultdict

KINDS = {"/street/": 12, "/stop-and-search/": 15, "/lookup/": 11}


def kind_of(path: str):
    for marker, count in KINDS.items():
        if marker in path:
            return marker, count
    return None, None


def model_load(rows):
    """rows: (path, line_no, line). Returns (loaded, quarantined) where
    loaded maps marker -> list of (path, line_no, *fields) and quarantined
    is a list of (path, line_no, fields, reason, line)."""
    files = defaultdict(list)
    for path, line_no, line in rows:
        files[path].append((line_no, line))
    loaded = defaultdict(list)
    quarantined = []
    for path, lines in files.items():
        marker, count = kind_of(path)
        if marker is None:
            continue
        cleaned = {}
        for line_no, line in lines:
            if line.endswith("\r"):
                line = line[:-1]
            if line_no == 1 and line.startswith("\ufeff"):
                line = line[1:]
            cleaned[line_no] = line
        header = cleaned.get(1)
        for line_no, line in sorted(cleaned.items()):
            if line_no == 1 or line == "" or line == header:
                continue
            fields = next(csv.reader([line]))
            if len(fields) == count:
                loaded[marker].append((path, line_no, *fields))
            else:
                reason = "too_few_fields" if len(fields) < count else "too_many_fields"
                quarantined.append((path, line_no, len(fields), reason, line))
    return loaded, quarantined
