"""Removal of passages that repeat across documents.

A passage is two or more neighbouring lines, or one line of over 50 words.
The hashes of every two neighbouring lines, and of every long line, are
looked up over all documents. Matches that overlap or touch join to the whole
passage, wherever it begins and ends. Of each passage the first occurrence
stays and the others are removed; lines that share a hash are compared byte
for byte before. Blank lines count as part of the line before them.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.llm.columns import let, split_by_key
from patrolstat.llm.storage import stored
from patrolstat.sources.tables import read_table

# A line of over 50 words is a passage by itself.
_LONG_LINE = r"^\s*+(?:\S++\s++){50}\S"


def line_chunks(text: Column) -> Column:
    """``text`` as an array of (hash, is_long, text) chunks, each a line with
    the blank lines after it; joined with line breaks they give the text back.
    Blank lines at the start are a chunk without a hash. Null for null."""
    def chunk(text: Column) -> Column:
        return let(F.substring_index(text, "\n", 1), lambda line: F.struct(
            F.when(line.rlike(r"\S"), F.xxhash64(line)).alias("hash"),
            line.rlike(_LONG_LINE).alias("is_long"), text.alias("text")))

    return F.transform(F.split(text, r"\n(?=[^\S\n]*+\S)", -1), chunk)


def _passages(docs: DataFrame) -> DataFrame:
    """One row per two neighbouring lines, with both hashes, and per long
    line, whose ``next`` is null."""
    hashes = let(F.transform(line_chunks(F.col("text")), lambda chunk: chunk.dropFields("text")),
                 lambda chunks: F.transform(chunks, lambda chunk, i: F.struct(
                     chunk["hash"].alias("hash"), F.get(chunks, i + 1)["hash"].alias("next"),
                     chunk["is_long"].alias("is_long"))))
    none = F.lit(None).cast("long")
    nexts = F.when(F.col("col.is_long") & F.col("col.next").isNotNull(), F.array("col.next", none)).when(
        F.col("col.is_long") | F.col("col.next").isNotNull(), F.array("col.next"))
    return (docs.select("doc_id", "text_key", F.posexplode(hashes)).filter("col.hash IS NOT NULL")
            .select(F.struct("doc_id", "text_key", "pos").alias("place"), F.col("col.hash").alias("hash"),
                    F.explode(nexts).alias("next")))


def _positions(passages: DataFrame) -> DataFrame:
    """The positions of all lines of ``passages``, by document."""
    pos = F.col("place.pos")
    return (passages.select("place.doc_id", "place.text_key", F.explode(
                F.when(F.col("next").isNull(), F.array(pos)).otherwise(F.array(pos, pos + 1))).alias("pos"))
            .groupBy("doc_id", "text_key").agg(F.collect_set("pos").alias("positions"))
            .withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"}))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines to remove: one row (_doc_id, _text_key, positions) per
    document that has any. ``docs`` has doc_id, text and text_key."""
    passages = stored(_passages(docs))
    firsts = (passages.groupBy("hash", "next").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1").select(F.col("hash").alias("_hash"), F.col("next").alias("_next"), "first"))
    repeated = stored(passages.join(firsts, (F.col("hash") == F.col("_hash"))
                                    & F.col("next").eqNullSafe(F.col("_next"))).drop("_hash", "_next"))
    # Different lines of one hash: next to never any, and they stay. Lines whose
    # hash is not repeated need no comparison and are not shuffled.
    hashes = stored(repeated.select(F.explode(F.array("hash", "next")).alias("hash")).filter("hash IS NOT NULL")
                    .distinct())
    lines = docs.select(F.explode(F.split("text", "\n", -1)).alias("line")).select(
        F.xxhash64("line").alias("hash"), "line")
    clashes = stored(split_by_key(lines, "hash", hashes)[0].distinct().groupBy("hash")
                     .agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(F.col("hash").alias("_hash")))
    # Two neighbours that overlap their first occurrence, as in a line three
    # times in a row, are no second one.
    place, first = F.col("place"), F.col("first")
    overlaps = (place["doc_id"].eqNullSafe(first["doc_id"]) & (place["text_key"] == first["text_key"])
                & (place["pos"] < first["pos"] + F.when(F.col("next").isNull(), 1).otherwise(2)))
    again = repeated.filter(~overlaps)
    for column in ("hash", "next"):
        again = again.join(F.broadcast(clashes), F.col(column) == F.col("_hash"), "left_anti")
    return _positions(again)


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages removed from ``text``, in two columns:
    ``row`` (the document's columns, its text and n_chars brought up to date)
    and ``chunks_removed``, the number of places where lines were taken out.

    The occurrence with the smallest doc_id (null first), then the earliest,
    stays, so every line is left at least once. Equal rows count as one
    document and keep the same lines. A text may become empty; null texts
    stay null; a line of up to 50 words goes only together with a neighbour.
    """
    text_key = F.xxhash64("doc_id", "text").alias("text_key")
    removed = stored(repeated_lines(docs.select("doc_id", "text", text_key)))
    positions = F.col("positions")
    left = let(line_chunks(F.col("row.text")), lambda chunks: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(chunks) - 1), positions), lambda k: F.get(chunks, k)["text"]))
    changed = F.col("row").withField("text", F.col("new_text"))
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length("new_text").cast(docs.schema["n_chars"].dataType))
    followers = F.array_intersect(positions, F.transform(positions, lambda k: k + 1))
    rows = docs.select(F.struct(*docs.columns).alias("row"), text_key)
    # Only texts that lose lines are shuffled; the others stay where they are.
    shortened, whole = split_by_key(rows, "text_key", removed.select("_text_key"))
    same_row = F.col("row.doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_key") == F.col("_text_key"))
    return (shortened.join(removed, same_row, "left")
            .unionByName(whole, allowMissingColumns=True)
            .withColumn("new_text", F.when(positions.isNotNull(), F.array_join(left, "\n")))
            .select(F.when(positions.isNull(), F.col("row")).otherwise(changed).alias("row"),
                    F.coalesce(F.size(positions) - F.size(followers), F.lit(0)).alias("chunks_removed")))


def deduplicated_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text after repeated passages are removed, and
    in how many places it lost lines."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_chunks(docs).select("row.doc_id", "row.text", "chunks_removed")
