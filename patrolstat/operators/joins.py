"""Equi-joins of a large table with a side that is usually small.

``join_small_side`` measures the small side before choosing a strategy:
its total text size is computed exactly, and it is broadcast only when that
size is within ``max_bytes``. Nothing stays cached, so that a later call
sees rows that have been added since. Beyond the bound
the join stays a shuffle join, where AQE splits skewed partitions of the
large side (one area or file may hold a large share of all rows). Size
estimates from file statistics are not used to broadcast (the session
turns static broadcast selection off), since compressed file sizes say
little about in-memory size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Broadcast bound for a measured side: every executor holds a copy.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Per-row and per-value overhead added to the measured text bytes.
_ROW_OVERHEAD = 32
_VALUE_OVERHEAD = 8


def measured_bytes(df: DataFrame) -> int:
    """An upper estimate of ``df``'s in-memory size: text bytes of every
    value plus fixed per-row and per-value overheads, computed exactly in
    one aggregate pass."""
    parts = []
    for field in df.schema.fields:
        value = F.col(field.name)
        if isinstance(field.dataType, StringType):
            parts.append(F.coalesce(F.octet_length(value), F.lit(0)) + F.lit(_VALUE_OVERHEAD))
        else:
            parts.append(F.lit(16))
    per_row = F.lit(_ROW_OVERHEAD)
    for p in parts:
        per_row = per_row + p
    total = df.agg(F.coalesce(F.sum(per_row), F.lit(0)).alias("b")).first()["b"]
    return int(total)


def prepare_small_side(small: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Measure ``small`` and return it ready to join: marked for broadcast
    when within ``max_bytes``, else unchanged so the join shuffles both
    sides. Reuse the result for repeated joins against the same side."""
    return F.broadcast(small) if measured_bytes(small) <= max_bytes else small


def join_small_side(large: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
                    max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``large.join(small, on, how)``, broadcasting ``small`` only when its
    measured size is within ``max_bytes``."""
    return large.join(prepare_small_side(small, max_bytes), list(on), how)
