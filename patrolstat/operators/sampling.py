"""Repeatable sampling from row values.

A row's draw is the first four hex digits of md5(salt, values...), read as
a fraction of 65536. It depends only on the row's values, the salt and the
seed, so equal rows share a draw and repartitioning changes nothing, unlike
seeded ``sample``/``randomSplit``, whose draws follow partition layout.
Different salts give independent draws.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from patrolstat.functions.text import blank_to_empty

# Field separator inside the hashed text; the unit separator control
# character does not occur in the delivered text.
_SEP = "\u001f"


def _draw_hex(salt: str, seed: int, columns: Sequence[str]) -> Column:
    text = F.concat_ws(_SEP, F.lit(f"{salt}:{seed}"),
                       *[blank_to_empty(c) for c in columns])
    return F.substr(F.md5(text), F.lit(1), F.lit(4))


def hash_fraction(fraction: float) -> str:
    """The four-hex-digit threshold below which a share ``fraction`` of
    draws falls, for 0 < fraction < 1 (0.85 gives 'd99a', 0.7 'b333')."""
    return format(min(65535, max(1, round(fraction * 65536))), "04x")


def hash_pick(salt: str, seed: int, columns: Sequence[str], fraction: float) -> Column:
    """True for about ``fraction`` of distinct rows, repeatably."""
    if fraction >= 1:
        return F.lit(True)
    if fraction <= 0:
        return F.lit(False)
    return _draw_hex(salt, seed, columns) < F.lit(hash_fraction(fraction))
