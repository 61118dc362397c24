"""Split one CSV text line into its fields inside the JVM.

Rules: fields are separated by commas; a field that starts with a double
quote runs to the matching closing quote, commas included, and '""' inside
it stands for one quote. A quote that is never closed takes in the rest of
the line, so that a line cut off inside a quoted field keeps its true number
of fields; a field with text after its closing quote is kept as it stands. The expression works on whole columns with
``regexp_extract_all``, so splitting stays in whole-stage generated code
instead of a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted run ("..." with "" escapes) or a run of non-commas,
# anchored just after the start of the line or a comma. The look-behind
# keeps empty fields (",,") without consuming the separator. The quoted
# run is written unrolled with possessive quantifiers ("[^"]*+ then
# (""[^"]*+)*+) so that matching a long field neither backtracks nor
# recurses once per character.
FIELD_PATTERN = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+(?:"(?=,|\z)|\z)|[^,]*+)'


def raw_csv_fields(line: str | Column) -> Column:
    """array<string> of the fields of ``line``, quotes still in place."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1)


def unquote_field(field: Column) -> Column:
    """Remove enclosing quotes and turn '""' into '"'; other text unchanged."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substr(field, F.lit(2), F.length(field) - F.lit(2))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_csv_line(line: str | Column) -> Column:
    """array<string> of unquoted field values; its size is the field count."""
    return F.transform(raw_csv_fields(line), unquote_field)
