"""Format conversations with tool calls as canonical JSON training examples.

Calls and their results are joined by identifier, calls are put in an order in which each
follows the results that its arguments refer to, arguments are validated against the tools'
schemas, and every message becomes one line of JSON with sorted keys and no blanks. A
conversation is the lines of its id in the order of ``turn``, ``depth`` and ``step``; it is never
gathered in one place, so it may have any length.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.llm.call_order import call_places
from duebook.session import bounded_broadcast, ship_package, store

# How arguments refer to the result of another call.
REFERENCE = re.compile(r"^\$result:(.+)$", re.S)
_TYPES = {"string": str, "boolean": bool, "object": dict, "array": list, "null": type(None)}


def canonical(value) -> str:
    """JSON with sorted keys, no blanks and characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _is(value, kind: str) -> bool:
    if kind in ("number", "integer"):
        number = isinstance(value, (int, float)) and not isinstance(value, bool)
        return number and (kind == "number" or isinstance(value, int) or value.is_integer())
    return isinstance(value, _TYPES[kind])


def violations(value, schema: dict, at: str = "$") -> list[str]:
    """Where ``value`` breaks a JSON schema: type, enum, required, properties, additionalProperties, items."""
    kinds = schema.get("type")
    if kinds and not any(_is(value, k) for k in ([kinds] if isinstance(kinds, str) else kinds)):
        return [f"{at}: not of type {kinds}"]
    out = [f"{at}: not one of the allowed values"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        out += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for k in sorted(value):
            if k in known:
                out += violations(value[k], known[k], f"{at}.{k}")
            elif schema.get("additionalProperties") is False:
                out.append(f"{at}.{k}: not allowed")
    if isinstance(value, list) and "items" in schema:
        out += [x for i, v in enumerate(value) for x in violations(v, schema["items"], f"{at}[{i}]")]
    return out


def _references(value) -> Iterator[str]:
    if isinstance(value, str):
        if found := REFERENCE.match(value):
            yield found[1]
    elif isinstance(value, (dict, list)):
        for v in value.values() if isinstance(value, dict) else value:
            yield from _references(v)


def read_arguments(arguments: str | None, schema: str | None) -> tuple[str, list[str], list[str]]:
    """A call's arguments in canonical form, what is wrong with them, and the calls they refer to.

    Arguments that cannot be read, are nested too deeply or hold half a surrogate pair become a
    JSON string of their text.
    """
    try:
        value = json.loads(arguments or "")
        text = canonical(value)
        text.encode()
        after = sorted(set(_references(value)))
    except (ValueError, RecursionError) as broken:
        reason = "nested too deeply" if isinstance(broken, RecursionError) else "not Unicode" if isinstance(broken, UnicodeError) else "not JSON"
        return canonical(arguments), [f"$: {reason}"], []
    if schema is None:
        return text, ["unknown tool"], after
    try:
        return text, violations(value, json.loads(schema)), after
    except (ValueError, RecursionError, TypeError, AttributeError, KeyError):
        return text, ["unusable schema"], after


def _read_calls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse and validate each call: arguments in canonical form, problems, calls referred to."""
    for batch in batches:
        out = [read_arguments(*call) for call in zip(batch.column("arguments").to_pylist(), batch.column("schema").to_pylist())]
        strings = pa.list_(pa.string())
        columns = [pa.array([row[k] for row in out], t) for k, t in enumerate((pa.string(), strings, strings))]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("conv_id", "turn", "call_id", "tool")), *columns],
                                         ["conv_id", "turn", "call_id", "tool", "arguments", "problems", "after"])


def _write_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise each message; a call's arguments are JSON already."""
    for batch in batches:
        lines = []
        for step, call_id, role, content in zip(*(batch.column(c).to_pylist() for c in ("step", "call_id", "role", "content"))):
            if step == 1:
                rest = canonical({"id": call_id, "role": "assistant", "tool": role})
                lines.append(f'{{"arguments":{content},{rest[1:]}')
            else:
                lines.append(canonical({"content": content, "role": role} | ({"id": call_id} if step else {})))
        names = ["conv_id", "turn", "depth", "step", "call_id", "problems"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(lines, pa.string())], [*names, "line"])


def format_conversations(turns: DataFrame, calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Turns, tool calls and results as lines of canonical JSON.

    * ``turns``: ``conv_id``, ``turn``, ``role``, ``text``; ``calls``: ``conv_id``, ``turn``, ``call_id``,
      ``tool``, ``arguments`` (JSON text, in which ``$result:ID`` refers to another call of the
      conversation); ``results``: ``conv_id``, ``call_id``, ``content``; ``tools``: ``tool``, ``schema`` (JSON).
    * Returns ``conv_id``, ``turn``, ``depth``, ``step`` (0 turn, 1 call, 2 result), ``call_id``,
      ``problems`` (of calls: unreadable arguments, broken or unusable schema, unknown tool, missing result, circular reference; of
      results: ``surplus result``, ``no call``) and ``line``.

    Every turn, call and result is kept, repeated ones too. A result stands behind its call. If
    there are more results than calls of an id, those with the smallest texts count and the others
    are marked as surplus. A result without its call has no turn. A null role, text or argument is
    null in the JSON; calls and results without an id, or of no conversation, are not linked. Other
    columns are ignored.
    """
    ship_package(turns.sparkSession)
    known = tools.where("tool IS NOT NULL").groupBy("tool").agg(F.min("schema").alias("schema"))
    asked = calls.select("conv_id", F.col("turn").cast("long").alias("turn"), "call_id", "tool", "arguments").join(bounded_broadcast(known), "tool", "left")
    conversation = calls.schema["conv_id"].dataType.simpleString()
    read = store(asked.mapInArrow(_read_calls, f"conv_id {conversation}, turn long, call_id string, tool string, arguments string, problems array<string>, after array<string>"), "tool-calls")
    places = call_places(read.where("call_id IS NOT NULL"))

    key = ["conv_id", "call_id"]
    results = results.select(*key, "content")
    answered = results.select(*key).distinct().withColumn("answered", F.lit(True))
    linked = (read.withColumnRenamed("turn", "own_turn").join(places, key, "left").join(answered, key, "left")
              .withColumn("turn", F.coalesce("turn", "own_turn")).withColumn("depth", F.coalesce("depth", F.lit(0))))
    more = F.array_compact(F.array(F.when(F.col("answered").isNull(), F.lit("no result")), F.when(F.col("circular"), F.lit("circular reference"))))
    nothing = F.lit(None).cast("string")
    none = F.array().cast("array<string>")
    messages = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.lit(0).alias("depth"), F.lit(0).alias("step"), nothing.alias("call_id"), none.alias("problems"), "role", F.col("text").alias("content"))
    acts = linked.select("conv_id", "turn", "depth", F.lit(1).alias("step"), "call_id", F.concat("problems", more).alias("problems"), F.col("tool").alias("role"), F.col("arguments").alias("content"))

    asking = read.groupBy(*key).agg(F.count("*").alias("calls"))
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(F.asc_nulls_last("content")))
    surplus = F.when(F.col("rank") > F.col("calls"), F.array(F.lit("surplus result"))).otherwise(none)
    answer = lambda rows, turn, depth, problems: rows.select("conv_id", turn.alias("turn"), depth.alias("depth"), F.lit(2).alias("step"), "call_id", problems.alias("problems"), F.lit("tool").alias("role"), "content")
    answers = answer(results.join(places.join(asking, key), key).withColumn("rank", rank), F.col("turn"), F.col("depth"), surplus)
    orphans = answer(results.join(places, key, "left_anti"), F.lit(None).cast("long"), F.lit(0), F.array(F.lit("no call")))
    acts = acts.unionByName(answers).unionByName(orphans)
    return messages.unionByName(acts).mapInArrow(_write_lines, f"conv_id {conversation}, turn long, depth int, step int, call_id string, problems array<string>, line string")
