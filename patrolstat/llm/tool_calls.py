"""Linking tool calls in chat data with their results.

Calls and results meet by identifier, calls are put in an order in which
each follows those whose results it needs, their arguments are checked
against the tool's JSON schema, and each linked pair is written as canonical
JSON: keys sorted, no white space, numbers in their shortest form.
Everything runs as DataFrame expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolstat.llm.columns import let
from patrolstat.llm.storage import stored

# What is checked, and what says nothing about values. Others are reported.
_KEYWORDS = ["type", "enum", "minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum", "properties", "required",
             "additionalProperties", "items", "title", "description", "default", "examples", "$schema", "$id", "$comment"]
# How deep arguments are checked; schemas of deeper values are reported.
LEVELS = 6
# How JSON schema types appear as types of parsed values.
_TYPES = {
    "string": "STRING", "boolean": "BOOLEAN", "integer": "BIGINT|DECIMAL\\(\\d+,0\\)",
    "number": "BIGINT|DOUBLE|DECIMAL.*", "array": "ARRAY.*", "object": "OBJECT.*", "null": "VOID",
}


def dependency_levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level) of the calls that need others: one more than
    the highest level among those they need, which have 0 if they need none.
    Level is null for calls in a circle and those that need one.

    ``calls`` has conv_id, call_id and needs. Each round keeps the calls that
    need one of the round before; the number of rounds a call stays is its
    level. A round that removes none has only circles left. Needs that name
    no call of the conversation do not count.
    """
    own = calls.select("conv_id", "call_id").distinct()
    edges = stored(calls.select("conv_id", "call_id", F.explode("needs").alias("need")).distinct().join(
        own.withColumnsRenamed({"conv_id": "_conv", "call_id": "_call"}),
        F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("need") == F.col("_call"))).drop("_conv", "_call"))
    waiting = stored(edges.select("conv_id", "call_id").distinct())
    levels, left, level = None, waiting.count(), 1
    while left:
        before = waiting.withColumnsRenamed({"conv_id": "_conv", "call_id": "_call"})
        after = stored(edges.join(before, F.col("conv_id").eqNullSafe(F.col("_conv"))
                                  & (F.col("need") == F.col("_call")), "left_semi")
                       .select("conv_id", "call_id").distinct())
        n = after.count()
        circular = n == left
        done = waiting if circular else waiting.exceptAll(after)
        done = done.withColumn("level", F.lit(None if circular else level).cast("int"))
        levels = done if levels is None else levels.union(done)
        waiting, left, level = after, 0 if circular else n, level + 1
    return levels if levels is not None else waiting.withColumn("level", F.lit(None).cast("int"))


def _fields(value: Column) -> Column:
    """The fields of a variant object; none for other values."""
    return F.coalesce(F.when(F.schema_of_variant(value).startswith("OBJECT"), F.try_variant_get(
        value, "$", "map<string, variant>")), F.create_map().cast("map<string, variant>"))


def _value_problems(node: Column) -> Column:
    """What is wrong with the value of ``node`` (path, value, schema) itself."""
    path, value, schema = node["path"], node["value"], node["schema"]
    setting = lambda name, kind: F.try_variant_get(schema, f"$.{name}", kind)
    at = lambda name: F.when(path == "", name).otherwise(F.concat(path, F.lit("."), name))
    problem = lambda wrong, text: F.when(wrong, F.array(F.concat(F.lit(f"{text} "), path)))
    kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    patterns = F.create_map(*[F.lit(x) for pair in _TYPES.items() for x in pair])
    fits = lambda name: F.rlike(kind, F.concat(
        F.lit("^("), F.coalesce(F.try_element_at(patterns, name), F.lit("")), F.lit(")$")))
    types = F.coalesce(setting("type", "array<string>"), F.array(setting("type", "string")))
    number = F.when(fits(F.lit("number")), F.try_variant_get(value, "$", "double"))
    limit = lambda name: setting(name, "double")
    outside = [number < limit("minimum"), number > limit("maximum"),
               number <= limit("exclusiveMinimum"), number >= limit("exclusiveMaximum")]
    json = lambda x: F.coalesce(F.to_json(F.struct(x.alias("x"))), F.lit("{}"))
    names, is_object = F.map_keys(_fields(value)), kind.startswith("OBJECT")
    known = F.map_keys(_fields(setting("properties", "variant")))
    found = [
        problem(setting("type", "variant").isNotNull() & ~F.exists(types, fits), "wrong type"),
        problem(~F.exists(setting("enum", "array<variant>"), lambda x: json(x) == json(value)), "not in enum"),
        problem(F.exists(F.array(*outside), lambda x: F.coalesce(x, F.lit(False))), "out of range"),
        F.when(is_object, F.transform(F.filter(setting("required", "array<string>"), lambda x: ~F.array_contains(
            names, x)), lambda x: F.concat(F.lit("missing "), at(x)))),
        F.when(is_object & (F.schema_of_variant(setting("additionalProperties", "variant")) == "BOOLEAN")
               & ~setting("additionalProperties", "boolean"), F.transform(F.filter(
                   names, lambda x: ~F.array_contains(known, x)), lambda x: F.concat(F.lit("unknown "), at(x)))),
        F.transform(F.filter(F.map_entries(_fields(schema)), lambda x: ~x["key"].isin(_KEYWORDS) | (
            (x["key"] == "additionalProperties") & (F.schema_of_variant(x["value"]) != "BOOLEAN"))),
            lambda x: F.concat(F.lit("unsupported schema keyword "), at(x["key"]))),
        problem(~F.schema_of_variant(schema).startswith("OBJECT"), "unsupported schema"),
    ]
    none = F.array().cast("array<string>")
    return F.concat(*[F.coalesce(x, none) for x in found])


def _parts(node: Column) -> Column:
    """The fields and items of a node's value that its schema describes."""
    path, value, schema = node["path"], node["value"], node["schema"]
    part = lambda name, value, schema: F.struct(name.alias("path"), value.alias("value"), schema.alias("schema"))
    known = _fields(F.try_variant_get(schema, "$.properties", "variant"))
    fields = F.transform(
        F.filter(F.map_entries(_fields(value)), lambda x: F.try_element_at(known, x["key"]).isNotNull()),
        lambda x: part(F.when(path == "", x["key"]).otherwise(F.concat(path, F.lit("."), x["key"])),
                       x["value"], F.try_element_at(known, x["key"])))
    each = F.try_variant_get(schema, "$.items", "variant")
    items = F.transform(F.when(each.isNotNull() & F.schema_of_variant(value).startswith("ARRAY"), F.try_variant_get(
        value, "$", "array<variant>")), lambda x, i: part(F.concat(path, F.lit("["), i.cast("string"), F.lit("]")), x, each))
    return F.when(items.isNotNull(), items).otherwise(fields)


def argument_problems(arguments: Column, schema: Column) -> Column:
    """What is wrong with parsed ``arguments`` by the parsed ``schema``, as a
    sorted array of texts; empty if nothing is. Schema keywords that are not
    checked are problems too."""
    def below(nodes: Column, levels: int) -> Column:
        if not levels:
            return F.transform(nodes, lambda node: F.concat(F.lit("too deep to check "), node["path"]))
        return F.concat(F.flatten(F.transform(nodes, _value_problems)),
                        let(F.flatten(F.transform(nodes, _parts)), lambda parts: below(parts, levels - 1)))

    root = F.array(F.struct(F.lit("").alias("path"), arguments.alias("value"), schema.alias("schema")))
    return (F.when(arguments.isNull() | ~F.schema_of_variant(arguments).startswith("OBJECT"),
                   F.array(F.lit("arguments are no JSON object")))
            .when(schema.isNull(), F.array(F.lit("unknown tool")))
            .otherwise(F.array_sort(let(root, lambda nodes: below(nodes, LEVELS)))))


def linked_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call, and per result without a call: conv_id, call_id,
    ``place`` and ``level`` to order a conversation's calls by (level, then
    place), ``problems`` and ``record``, the canonical JSON of both.

    ``calls`` has conv_id, call_id, place, tool, arguments (JSON) and needs
    (call_ids); ``results`` conv_id, call_id, place and content; ``tools`` tool
    and schema (JSON), each tool once. Of calls or results that repeat an
    identifier the first counts, by place, then by content. Null identifiers
    link nothing. JSON that cannot be parsed is a problem of its call; results
    are text. A missing result or call, or a circle of needs, is one too.
    """
    key = ["conv_id", "call_id"]
    call = F.struct("place", "tool", "arguments", F.coalesce("needs", F.array().cast("array<string>")).alias("needs"))
    first = calls.filter("call_id IS NOT NULL").groupBy(*key).agg(F.min(call).alias("call"))
    nameless = calls.filter("call_id IS NULL").select(*key, call.alias("call"))
    first = stored(first.union(nameless).select(*key, "call.*"))
    answers = (results.filter("call_id IS NOT NULL").groupBy(*key)
               .agg(F.min(F.struct("place", "content")).alias("result"))
               .union(results.filter("call_id IS NULL").select(*key, F.struct("place", "content"))))
    levels = dependency_levels(first.filter("call_id IS NOT NULL"))
    renamed = lambda df: df.withColumnsRenamed({"conv_id": "_conv", "call_id": "_call"})
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("call_id") == F.col("_call"))
    schemas = tools.select(F.col("tool").alias("_tool"), F.try_parse_json("schema").alias("schema"))
    known = (first.withColumn("is_call", F.lit(True))
             .join(renamed(levels.withColumn("waits", F.lit(True))), same, "left").drop("_conv", "_call")
             .join(schemas, F.col("tool") == F.col("_tool"), "left")
             .withColumn("parsed", F.try_parse_json("arguments")))
    linked = known.join(renamed(answers), same, "full")
    level = F.when(F.col("waits"), F.col("level")).when(F.col("is_call"), F.lit(0))
    none = F.array().cast("array<string>")
    problems = F.when(F.col("is_call"), F.concat(
        argument_problems(F.col("parsed"), F.col("schema")),
        F.when(F.col("result").isNull(), F.array(F.lit("no result"))).otherwise(none),
        F.when(level.isNull(), F.array(F.lit("needs itself"))).otherwise(none),
    )).otherwise(F.array(F.lit("no call")))
    record = F.to_json(F.struct(
        F.col("parsed").alias("arguments"), F.coalesce("call_id", "_call").alias("id"),
        F.col("tool").alias("name"), F.col("result.content").alias("result")))
    return linked.select(
        F.coalesce("conv_id", "_conv").alias("conv_id"), F.coalesce("call_id", "_call").alias("call_id"),
        F.coalesce("place", "result.place").alias("place"), level.alias("level"),
        problems.alias("problems"), record.alias("record"))
