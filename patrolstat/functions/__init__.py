"""Column expressions shared by the jobs; all run inside the JVM."""

from patrolstat.functions.csvline import split_csv_line
from patrolstat.functions.text import (
    blank_to_empty, clean_text, extract_hour, file_month,
    force_from_source_file, is_blank, not_blank, strip_chars,
)

__all__ = [
    "blank_to_empty", "clean_text", "extract_hour", "file_month",
    "force_from_source_file", "is_blank", "not_blank", "split_csv_line",
    "strip_chars",
]
