"""Helpers that build reference SQL texts (DuckDB dialect)."""

from __future__ import annotations

from collections.abc import Sequence


def blank(column: str) -> str:
    """SQL for a text column with null shown as ''."""
    return f"coalesce({column}, '')"


def report_sql(source: str, keys: Sequence[str], details: Sequence[str],
               freq: str = "freq", reports: str = "reports") -> str:
    """Frequency report over the rows of ``source`` (a SELECT text)."""
    key_list = ", ".join(keys)
    detail_list = ", ".join(details)
    packed = ", ".join(f"{d} := {d}" for d in details)
    order = ", ".join([f"{freq} DESC", *details])
    return (
        f"SELECT {key_list}, list(struct_pack({packed}, {freq} := {freq}) "
        f"ORDER BY {order}) AS {reports} FROM (SELECT {key_list}, {detail_list}, "
        f"count(*) AS {freq} FROM ({source}) AS src GROUP BY ALL) AS counted "
        f"GROUP BY {key_list}")
