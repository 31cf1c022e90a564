"""Tool calls of conversations: linked to their results, ordered, checked and written as canonical JSON."""

from __future__ import annotations

import json
import math
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promocat.sources.tables import work_dir

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}
STRINGS, BRACKETS, LONE = re.compile(r'"(?:[^"\\]|\\.)*"', re.S), re.compile(r"[\[\]{}]"), re.compile("[\ud800-\udfff]")
DEEPEST = 100  # levels of nested JSON that are read; deeper arguments are reported as invalid


def has_type(value: object, kind: str) -> bool:
    if kind == "integer" and isinstance(value, float):
        return value.is_integer()
    return kind not in TYPES or isinstance(value, TYPES[kind]) and isinstance(value, bool) == (kind == "boolean")


def schema_errors(value: object, schema: object, path: str = "arguments") -> list[str]:
    """What is wrong with a JSON value under a schema: type (one or several), enum, properties, required,
    additionalProperties and items, at every level.  Other keywords are not checked; the schema ``false`` allows nothing."""
    if not isinstance(schema, dict):
        return [f"{path}: not allowed"] if schema is False else []
    kinds = schema.get("type") or []
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(has_type(value, kind) for kind in kinds):
        return [f"{path}: not {' or '.join(kinds)}"]
    errors = []
    if "enum" in schema and not any(value == e and isinstance(value, bool) == isinstance(e, bool) for e in schema["enum"]):
        errors.append(f"{path}: not allowed")
    if isinstance(value, dict):
        known, others = schema.get("properties") or {}, schema.get("additionalProperties", True)
        errors += [f"{path}.{name}: missing" for name in schema.get("required") or [] if name not in value]
        for name, inner in value.items():
            if name not in known and others is False:
                errors.append(f"{path}.{name}: unknown")
            else:
                errors += schema_errors(inner, known.get(name, others), f"{path}.{name}")
    elif isinstance(value, list):
        for i, inner in enumerate(value):
            errors += schema_errors(inner, schema.get("items"), f"{path}[{i}]")
    return sorted(errors)


def depth_of(text: str) -> int:
    """How many brackets are open at once in a JSON text, those inside strings left out."""
    deepest = level = 0
    for mark in BRACKETS.findall(STRINGS.sub("", text)):
        level += 1 if mark in "[{" else -1
        deepest = max(deepest, level)
    return deepest


def read_arguments(text: str | None) -> tuple[object, list[str]]:
    """The arguments of a call and what keeps them from being read; numbers beyond a double count as unreadable."""
    try:
        if depth_of(text or "") > DEEPEST:
            return None, ["arguments: nested too deeply"]
        value = json.loads(text or "null", parse_constant=not_json)
        canonical(value)
    except ValueError:
        return None, ["arguments: not JSON"]
    return value, [] if isinstance(value, dict) else ["arguments: not an object"]


def not_json(name: str) -> None:
    raise ValueError(name)


def writable(text: str) -> str:
    """``text`` with halves of surrogate pairs, which UTF-8 cannot hold, escaped."""
    return LONE.sub(lambda m: f"\\u{ord(m[0]):04x}", text)


def canonical(value: object) -> str:
    """JSON with sorted keys and no blanks."""
    return writable(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def call_depths(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``depth``: how many calls must be made before it; null in a circle of calls.

    Each step doubles how far every call looks back, so a chain takes a few steps however long it is.
    """
    spark, folder = calls.sparkSession, work_dir(calls.sparkSession, "call-order")
    known = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("known"))
    now = (calls.select("conv_id", "call_id", "after").join(known, ["conv_id", "after"], "left")
           .select("conv_id", "call_id", F.when(F.col("known"), F.col("after")).alias("back"), F.when(F.col("known"), 1).otherwise(0).alias("depth")))
    total = calls.count()
    for step in range(math.ceil(math.log2(total + 1)) + 1):
        now.write.parquet(f"{folder}/{step}")
        now = spark.read.parquet(f"{folder}/{step}")
        if not now.filter("back is not null").head(1):
            break
        far = now.select("conv_id", F.col("call_id").alias("back"), F.col("back").alias("far"), F.col("depth").alias("more"))
        now = now.join(far, ["conv_id", "back"], "left").select(
            "conv_id", "call_id", F.col("far").alias("back"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
    return now.select("conv_id", "call_id", F.when(F.col("back").isNull(), F.col("depth")).alias("depth"))


def link_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Every call with its result: conv_id, call_id, depth, status, errors and ``message`` (canonical JSON, keys sorted).

    ``calls`` has conv_id, call_id, name, arguments (JSON) and after (the call whose result it uses, or null);
    ``results`` has conv_id, call_id and content.  Sorting by depth, then call_id, puts every call after the one it needs.
    status is ``ok``, ``no result``, ``invalid`` (arguments or tool unknown) or ``circular``.

    Only fully identical rows count once.  Of different calls or results with the same identifier the smallest row is linked;
    the others have a row of their own with status ``duplicate id``, as have calls and results without an identifier
    (``no id``) and results without a call (``no call``).  These have no depth.
    """
    key, call, result = ["conv_id", "call_id"], ["name", "arguments", "after"], ["content"]
    calls, results = calls.select(*key, *call), results.select(*key, *result)
    first = lambda frame, names: (frame.filter("conv_id is not null and call_id is not null").groupBy(*key)
                                  .agg(F.min(F.struct(*names)).alias("r")).select(*key, "r.*"))
    known, answers = first(calls, call), first(results, result)
    # Comparing whole rows spreads an identifier that many rows share over all tasks.
    unlinked = F.when(F.col("conv_id").isNull() | F.col("call_id").isNull(), "no id").otherwise("duplicate id")
    apart = (calls.subtract(known).withColumns({"apart": unlinked, "called": F.lit(True)})
             .unionByName(results.subtract(answers).withColumn("apart", unlinked)
                          .unionByName(answers.join(known, key, "left_anti").withColumn("apart", F.lit("no call")))
                          .withColumn("called", F.lit(False)), allowMissingColumns=True))
    linked = (known.join(answers.withColumn("answered", F.lit(True)), key, "left").join(call_depths(known), key)
              .withColumn("called", F.lit(True)).unionByName(apart, allowMissingColumns=True))

    def write(call_id: pd.Series, name: pd.Series, arguments: pd.Series, content: pd.Series, called: pd.Series) -> pd.DataFrame:
        rows = []
        for i, tool, text, answer, is_call in zip(call_id, name, arguments, content, called):
            value, wrong = read_arguments(text)
            errors = [] if not is_call else wrong or (schema_errors(value, schemas[tool]) if tool in schemas else [f"{tool}: unknown tool"])
            rows.append(([*map(writable, errors)], canonical({"id": i, "name": tool, "arguments": value, "result": answer})))
        return pd.DataFrame(rows, columns=["errors", "message"])

    write.__annotations__ = dict.fromkeys(["call_id", "name", "arguments", "content", "called"], pd.Series) | {"return": pd.DataFrame}
    udf = F.pandas_udf(write, "errors array<string>, message string")
    status = (F.when(F.col("apart").isNotNull(), F.col("apart")).when(F.col("depth").isNull(), "circular")
              .when(F.size("w.errors") > 0, "invalid").when(F.col("answered").isNull(), "no result").otherwise("ok"))
    return (linked.withColumn("w", udf(F.col("call_id").cast("string"), "name", "arguments", "content", "called"))
            .select("conv_id", "call_id", "depth", status.alias("status"), "w.errors", "w.message"))
