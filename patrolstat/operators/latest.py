"""Keep one current row per key: the greatest by an ordering of columns.

``max(struct(order..., rest...))`` per key is a partial aggregate:
map-side combine keeps only one candidate per key and task, so a key with
many copies costs no more shuffle than a key with one, and merging the
result with the same rows again gives the same result (the operation is
idempotent, which makes it a safe upsert).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str, order: Sequence[Column | str],
                  columns: Sequence[str]) -> DataFrame:
    """One row per ``key``: ``columns`` of the row greatest by ``order``.

    ``order`` items are compared left to right; the other ``columns`` are
    appended as final tie-breakers so the choice is fully determined. Columns
    that ``order`` names are carried once, as part of the ordering.
    """
    rest = [c for c in columns if c != key and c not in [o for o in order if isinstance(o, str)]]
    best = F.max(F.struct(
        *[F.col(o).alias(o) if isinstance(o, str) else o.alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(c).alias(c) for c in rest])).alias("_best")
    return (df.groupBy(key).agg(best)
              .select(*[F.col(f"_best.{c}").alias(c) if c != key else F.col(key)
                        for c in columns]))
