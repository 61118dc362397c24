"""Quality rules: fixed minimum rules, then robust multivariate outliers.

Four ratios describe a text. For each language and source the minimum
covariance determinant estimate gives the centre and spread of the most
regular three quarters of its documents; documents far from that centre by
Mahalanobis distance are rejected. Everything runs as DataFrame expressions
and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.llm.columns import broadcast_if_small, let
from patrolstat.llm.storage import stored
from patrolstat.sources.tables import read_table

_SPACE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"

# The share of documents that an estimate rests on.
CORE_SHARE = 0.75
# What makes the covariance of the core consistent at normal data: the share
# over the chi-squared(6) probability of the chi-squared(4) 0.75 quantile.
CORE_FACTOR = 1.49
# Chi-squared(4) exceeds this once in a million times.
MAX_DISTANCE2 = 33.4
# Groups with fewer documents are measured by the estimate of all documents of
# their language, and languages with fewer by that of all documents.
MIN_GROUP = 200
STEPS = 6
# The ratios, and the spread below which differences between them mean nothing.
RATIOS = {"word_length": 0.35, "symbols": 0.06, "dup_lines": 0.15, "repeats": 0.1}


def _repeat_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur more than once.

    Window hashes are sorted together with their places, packed into one
    number, so that equal windows become neighbours.
    """
    n = F.size(words)
    windows = F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(hashes: Column) -> Column:
        step = F.pow(F.lit(2), F.ceil(F.log2(F.size(hashes) + 1.0))).cast("long")
        packed = F.sort_array(F.transform(hashes, lambda h, i: h - F.pmod(h, step) + i))
        return let(step, lambda step: let(packed, lambda packed: F.aggregate(
            F.sort_array(F.transform(
                F.filter(packed, lambda x, i: let(x - F.pmod(x, step), lambda h: F.coalesce(
                    (F.get(packed, i - 1) >= h) & (i > 0), F.lit(False)) | F.coalesce(
                    F.get(packed, i + 1) < h + step, F.lit(False)))),
                lambda x: F.pmod(x, step))),
            F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("last")),
            lambda done, at: F.struct(
                (done["n"] + F.least(F.lit(3).cast("long"), at + 2 - done["last"])).alias("n"),
                (at + 2).alias("last")),
            lambda done: done["n"])))

    return F.when(n < 4, F.lit(0).cast("long")).otherwise(let(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long"))
        .otherwise(covered(hashes))))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of every text: n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words, beside doc_id, lang and source. Null texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    gone = lambda chars: F.length(F.translate(text, chars, ""))
    trimmed = F.btrim(text, F.lit(_SPACE))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    counts = let(F.split(trimmed, r"[\x20\x09-\x0D]+"), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), _repeat_words(words).alias("n_repeat_words")))
    return docs.select(
        "doc_id", "lang", "source", gone(_SPACE).cast("long").alias("word_chars"),
        (F.length(text) - gone(_SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(lines, lambda x: F.size(x)).cast("long").alias("n_lines"),
        F.when(trimmed != "", counts).alias("counts"),
    ).select("*", F.coalesce("counts.n_words", F.lit(0).cast("long")).alias("n_words"),
             F.coalesce("counts.n_repeat_words", F.lit(0).cast("long")).alias("n_repeat_words"),
             ).drop("counts")


def _ratios() -> dict[str, Column]:
    return {
        "word_length": F.col("word_chars") / F.col("n_words"),
        "symbols": F.log1p(F.col("n_symbols") / F.col("n_words")),
        "dup_lines": F.col("n_dup_lines") / F.col("n_lines"),
        "repeats": F.col("n_repeat_words") / F.col("n_words"),
    }


def _with_units(rows: DataFrame, min_group: int) -> DataFrame:
    """``rows`` once for every ``unit`` whose estimate rests on them: their
    language and source, their language, and everything, the latter two only
    where a group with few rows uses them. ``judged_by`` is the unit whose
    estimate a row is measured by."""
    sizes = stored(rows.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n")))
    by_lang = Window.partitionBy("lang")
    group, lang, everything = F.to_json(F.array("lang", "source")), F.to_json(F.array("lang")), F.lit("[]")
    units = stored(sizes.withColumns({"n_lang": F.sum("n").over(by_lang), "n_least": F.min("n").over(by_lang)}).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"),
        F.when(F.col("n") >= min_group, group).when(F.col("n_lang") >= min_group, lang)
        .otherwise(everything).alias("judged_by"),
        F.when(F.col("n") >= min_group, group).alias("group"),
        F.when((F.col("n_lang") >= min_group) & (F.col("n_least") < min_group), lang).alias("language")))
    all_used = not units.filter(F.col("judged_by") == everything).isEmpty()
    shared = F.array("group", "language", *[everything] * all_used)
    return rows.join(broadcast_if_small(units), F.col("lang").eqNullSafe(F.col("_lang"))
                     & F.col("source").eqNullSafe(F.col("_source"))).select(
        *rows.columns, "judged_by", F.explode(F.array_compact(shared)).alias("unit"))


def _estimate(rows: DataFrame, factor: float) -> DataFrame:
    """Centre and covariance of each unit's ``rows``, the latter as its
    lower triangular root."""
    names = list(RATIOS)
    aggregates = [F.avg(a).alias(f"m_{a}") for a in names] + [
        F.covar_pop(a, b).alias(f"c_{a}_{b}") for i, a in enumerate(names) for b in names[:i + 1]]
    found = rows.groupBy("unit").agg(*aggregates)
    for i, a in enumerate(names):
        for j, b in enumerate(names[:i + 1]):
            value = F.col(f"c_{a}_{b}") * factor + (RATIOS[a] ** 2 if a == b else 0.0)
            for c in names[:j]:
                value = value - F.col(f"r_{a}_{c}") * F.col(f"r_{b}_{c}")
            root = F.sqrt(value) if a == b else value / F.col(f"r_{b}_{b}")
            found = found.withColumn(f"r_{a}_{b}", root)
    return stored(found.select("unit", *[c for c in found.columns if c[:2] in ("m_", "r_")]))


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with ``distance2``, the squared Mahalanobis distance."""
    names, columns = list(RATIOS), [*rows.columns, "distance2"]
    rows = rows.drop("distance2").join(broadcast_if_small(estimates), "unit")
    for i, a in enumerate(names):
        value = F.col(a) - F.col(f"m_{a}")
        for b in names[:i]:
            value = value - F.col(f"r_{a}_{b}") * F.col(f"z_{b}")
        rows = rows.withColumn(f"z_{a}", value / F.col(f"r_{a}_{a}"))
    total = sum((F.col(f"z_{a}") * F.col(f"z_{a}") for a in names), F.lit(0.0))
    return rows.withColumn("distance2", total).select(*dict.fromkeys(columns))


def robust_distances(rows: DataFrame, steps: int = STEPS) -> DataFrame:
    """``rows`` (unit and the ratios) with their ``distance2`` from the
    unit's minimum covariance determinant estimate.

    The search starts from medians and repeats the concentration step, which
    never raises the determinant: estimate from the nearest three quarters,
    measure all distances again.
    """
    names = list(RATIOS)
    medians = stored(rows.groupBy("unit").agg(*[F.percentile_approx(a, 0.5).alias(f"m_{a}") for a in names]))
    start = medians.select("*", *[F.lit(RATIOS[a] if a == b else 0.0).alias(f"r_{a}_{b}")
                                  for i, a in enumerate(names) for b in names[:i + 1]])
    found = _with_distance(rows, start)
    for _ in range(steps):
        limits = stored(found.groupBy("unit").agg(
            F.percentile_approx("distance2", CORE_SHARE, F.lit(10_000)).alias("limit")))
        core = found.join(broadcast_if_small(limits), "unit").filter("distance2 <= limit")
        found = _with_distance(rows, _estimate(core, CORE_FACTOR))
    return found


def quality_verdicts(docs: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """Per document its counts, ``base_failed`` (under 50 words, or over
    half of its words in repeated three-word windows), ``distance2`` and
    ``kept``.

    Estimates rest on documents that pass the base rules; the others have no
    distance and are not kept. Null languages and sources form groups of
    their own, equal rows are judged alike, an empty table stays empty.
    """
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = stored(text_statistics(docs).withColumn("base_failed", base_failed))
    passed = stored(_with_units(counted.filter("NOT base_failed").withColumns(_ratios()), min_group))
    judged = robust_distances(passed).filter("unit = judged_by").withColumn("kept", F.col("distance2") <= MAX_DISTANCE2)
    failed = counted.filter("base_failed").withColumns(
        {"distance2": F.lit(None).cast("double"), "kept": F.lit(False)})
    columns = [*counted.columns, "distance2", "kept"]
    return judged.select(columns).union(failed.select(columns))


def quality_verdicts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_verdicts(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance2", "lang", "source")
