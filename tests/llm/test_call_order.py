"""The order of tool calls, against a plain version over whole conversations."""

import random

import pytest
from pyspark.sql import functions as F

from duebook.llm import call_order

SCHEMA = "conv_id long, call_id string, turn long, after array<string>"


def plain_order(calls):
    """Places by following all links of a conversation, without cutting it into stretches."""
    turns, needs = {}, {}
    for conv, call, turn, after in calls:
        key = (conv, call)
        turns[key] = call_order.NO_TURN if turn is None else turn
        needs.setdefault(key, set()).update((conv, a) for a in after)
    needs = {k: {n for n in v if n in turns} for k, v in needs.items()}

    def reached(key):
        seen, todo = set(), [key]
        while todo:
            new = needs[todo.pop()] - seen
            seen |= new
            todo += new
        return seen

    circular = {k for k in turns if k in reached(k)}
    places = {k: (turns[k], 0) for k in turns}
    while True:
        moved = {k: max([places[k], *((places[n][0], places[n][1] + 1) for n in needs[k])]) for k in turns if k not in circular}
        if all(places[k] == p for k, p in moved.items()):
            return {k: (None if t == call_order.NO_TURN else t, d, k in circular) for k, (t, d) in places.items()}
        places |= moved


def ordered(spark, calls):
    return {(r.conv_id, r.call_id): (r.turn, r.depth, r.circular) for r in call_order.call_places(spark.createDataFrame(calls, SCHEMA)).collect()}


def random_calls(seed, circles):
    draw = random.Random(seed)
    calls = []
    for conv, reach in ((1, 3), (2, 12), (3, 60)):
        for k in range(60):
            near = [n for n in range(max(0, k - reach), min(60, k + reach + 1)) if circles or n % 7 > k % 7]
            after = [f"c{n}" for n in draw.sample(near, min(len(near), draw.choice([0, 0, 1, 2])))]
            calls.append((conv, f"c{k}", None if k % 25 == 24 else k // 2, [*after, "unknown"]))
    return calls


@pytest.mark.parametrize("seed", range(3))
def test_places_equal_a_plain_version(spark, seed):
    calls = random_calls(seed, circles=True)
    want = plain_order(calls)
    assert ordered(spark, calls) == want
    assert any(c for *_, c in want.values()) and any(d > 1 for _, d, _ in want.values())


def test_large_stretches_equal_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(call_order, "STRETCH_LINKS", 10)
    calls = random_calls(5, circles=False)
    assert ordered(spark, calls) == plain_order(calls)


def test_long_chains_and_circles_take_no_more_jobs(spark):
    def jobs(n, circle):
        chain = [(1, f"c{k}", k, [f"c{k + 1}"] if k + 1 < n else ["c0"] * circle) for k in range(n)]
        spark.sparkContext.setJobGroup(f"chain-{n}-{circle}", "")
        places = ordered(spark, chain)
        assert places[1, "c0"] == ((0, 0, True) if circle else (n - 1, n - 1, False))
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"chain-{n}-{circle}"))

    few = jobs(10, False)
    # Adaptive plans may split a query into a few jobs more or less.
    assert all(jobs(n, circle) <= few + 5 for n, circle in ((1000, False), (10, True), (1000, True)))


def test_calls_in_order_stay(spark):
    calls = [(1, "a", 1, []), (1, "b", 2, ["a"]), (1, "b", 5, []), (2, "b", 1, ["a"])]
    assert ordered(spark, calls) == {(1, "a"): (1, 0, False), (1, "b"): (2, 0, False), (2, "b"): (1, 0, False)}
    assert call_order.call_places(spark.createDataFrame([], SCHEMA)).count() == 0
