"""Odd tool-call arguments and schemas, made up for the tests, never end a job."""

import json

import pytest

from duebook.llm.tool_calls import format_conversations, read_arguments

NUMBER = '{"type": "object", "properties": {"n": {"type": "integer"}}}'
DEEP = "[" * 100_000 + "]" * 100_000
CASES = [
    ('{"n": ' + "9" * 400 + "}", NUMBER, []),
    ('{"n": 1.5}', NUMBER, ["$.n: not of type integer"]),
    ('{"n": 2.0}', NUMBER, []),
    (DEEP, NUMBER, ["$: nested too deeply"]),
    ('"\\ud800"', NUMBER, ["$: not Unicode"]),
    ("NaN", NUMBER, ["$: not JSON"]),
    (None, NUMBER, ["$: not JSON"]),
    ("{}", "{", ["unusable schema"]),
    ("{}", "[1]", ["unusable schema"]),
    ("{}", '{"type": "nonsense"}', ["unusable schema"]),
    ("{}", None, ["unknown tool"]),
]


@pytest.mark.parametrize("arguments, schema, problems", CASES, ids=range(len(CASES)))
def test_read_arguments(arguments, schema, problems):
    text, found, after = read_arguments(arguments, schema)
    assert found == problems and after == []
    text.encode()


def test_odd_calls_come_through(spark):
    calls = spark.createDataFrame([(1, 0, f"c{i}", f"t{i}", a) for i, (a, _, _) in enumerate(CASES)], "conv_id long, turn long, call_id string, tool string, arguments string")
    tools = spark.createDataFrame([(f"t{i}", s) for i, (_, s, _) in enumerate(CASES)], "tool string, schema string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    results = spark.createDataFrame([(1, f"c{i}", "ok") for i in range(len(CASES))], "conv_id long, call_id string, content string")
    lines = format_conversations(turns, calls, results, tools).where("step = 1").collect()
    assert {r.call_id: r.problems for r in lines} == {f"c{i}": p for i, (_, _, p) in enumerate(CASES)}
    assert all(list(json.loads(r.line)) == ["arguments", "id", "role", "tool"] for r in lines if r.call_id != "c3")
