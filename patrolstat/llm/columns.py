"""Column helpers that the native operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A table up to this many rows of fixed width is sent to all executors.
BROADCAST_ROWS = 100_000

# Spark's bitmaps hold this many bits in 4 KB; at most 16 MB of them are sent.
_BITMAP_BITS = 32_768
_MOST_BITMAPS = 4_096


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once. Written out instead,
    an array used inside a lambda would be built anew for every element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` (stored, with narrow rows), marked for broadcast where it has
    at most ``BROADCAST_ROWS`` rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def split_by_key(df: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``key`` may be among ``keys``, and those whose
    key surely is not, so that a join has to shuffle the former only.

    ``key`` is a 64-bit hash without nulls, and ``keys`` (stored) has such
    hashes as its only column. All executors get bitmaps with 16 bits per key:
    of the rows without a match, about one in 16 is among the former, and
    more where there are over 8 million keys.
    """
    bitmaps = min(_MOST_BITMAPS, keys.count() * 16 // _BITMAP_BITS + 1)

    def slot(column: str) -> Column:
        return F.pmod(F.col(column), F.lit(bitmaps * _BITMAP_BITS))

    listed = (keys.toDF("_key").groupBy(F.bitmap_bucket_number(slot("_key")).alias("_bitmap"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot("_key"))).alias("_bits")))
    bit = F.bitmap_bit_position(slot(key)).cast("int")
    byte = F.ascii(F.decode(F.substring("_bits", F.shiftright(bit, 3) + 1, F.lit(1)), "ISO-8859-1"))
    marked = (df.join(F.broadcast(listed), F.bitmap_bucket_number(slot(key)) == F.col("_bitmap"), "left")
              .withColumn("_listed", F.coalesce(F.getbit(byte, bit.bitwiseAND(7)) == 1, F.lit(False))))
    return marked.filter("_listed").select(*df.columns), marked.filter("NOT _listed").select(*df.columns)
