"""Raw delivered text files as (path, line_no, line) rows.

Large files are split over several tasks, so no task knows how many lines
come before its own. The lines are therefore stored once, each with the
block of the file it was read in; the number of lines per block, summed up
over a file's blocks, then gives every line its number without sorting or
shuffling the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.operators.joins import join_small_side
from patrolstat.sources.stored_table import written


def numbered_lines(lines: DataFrame) -> DataFrame:
    """(path, line_no, line) of ``lines``, which has path, the ``block`` of
    the file a line was read in, its ``row`` (ascending within a block,
    without gaps) and the line. ``lines`` must be stored: reading the files
    again could cut them into other blocks."""
    blocks = lines.groupBy("path", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("path", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1)
                           .alias("shift"))
    return join_small_side(lines, starts, ["path", "block"]).select(
        "path", (F.col("row") + F.col("shift")).alias("line_no"), "line")


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of all files below ``root``, as ``numbered_lines`` needs
    them. Only line feeds end a line; a carriage return stays part of it."""
    return (spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(root)
            .select(F.input_file_name().alias("path"), F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("row"), F.col("value").alias("line")))


def feed_from_text_files(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the files below ``root`` with its number from 1. The
    empty text after a file's last line feed is no line."""
    return numbered_lines(written(read_lines(spark, root), "delivered-lines"))
