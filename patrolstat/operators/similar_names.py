"""Names that differ by few edits, found through an index of their parts.

An edit (a character inserted, deleted or replaced) can touch one part of a
name only. Cut into one part more than there are edits, a name keeps at
least one part whole, moved by no more places than there are edits. So an
equi-join on parts finds every pair, and only those pairs are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _parts(length: Column, edits: int) -> Column:
    """Where each part of a name of ``length`` characters begins and ends."""
    n = edits + 1
    return F.array(*[F.struct(F.lit(k).alias("part"), F.floor(length * k / n).cast("int").alias("start"),
                              F.floor(length * (k + 1) / n).cast("int").alias("end")) for k in range(n)])


def _key(length: Column, part: Column, text: Column) -> Column:
    return F.struct(length.alias("length"), part.alias("part"), text.alias("text"))


def within_edits(names: DataFrame, known: DataFrame, edits: int) -> DataFrame:
    """Pairs (name, known, distance) of the distinct texts of column ``name``
    and those of column ``known`` that are at most ``edits`` apart."""
    size, moves = F.length("known"), range(-edits, edits + 1)
    index = known.select("known").distinct().select("known", F.explode(F.transform(
        _parts(size, edits), lambda p: _key(size, p["part"], F.substring("known", p["start"] + 1, p["end"] - p["start"]))
    )).alias("key"))

    def keys_of_length(length: Column) -> Column:
        """Keys of the parts that a known name of this length can share."""
        def moved(part: Column) -> Column:
            starts = F.filter(F.array(*[part["start"] + move for move in moves]), lambda at: at >= 0)
            return F.transform(starts, lambda at: _key(
                length, part["part"], F.substring("name", at + 1, part["end"] - part["start"])))
        return F.flatten(F.transform(_parts(length, edits), moved))

    lengths = F.filter(F.array(*[F.length("name") + move for move in moves]), lambda length: length >= 0)
    asked = names.select("name").distinct().select("name", F.explode(F.array_distinct(
        F.flatten(F.transform(lengths, keys_of_length)))).alias("key"))
    pairs = asked.join(index, "key").select("name", "known").distinct()
    distance = F.levenshtein("name", "known", edits)
    return pairs.withColumn("distance", distance).where(F.col("distance") >= 0)
