"""Login decisions replayed batch by batch in plain Python, on rosters and edits made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from duebook.operators import access, ranking, roster, roster_history

T0 = dt.datetime(2024, 3, 1)
ROSTER = "seq bigint, email string, name string, role string, added_date date"
CHANGES = "change_id bigint, batch_id bigint, changed_at timestamp, changed_by string, action string, seq bigint, email string, name string, role string"
REQUESTS = "request_id bigint, requested_at timestamp, email_input string"


def replay(initial, changes, requests):
    state, out = {r[0]: r[1:4] for r in initial}, {}
    batches = {}
    for c in sorted(changes):
        batches.setdefault(c[1], []).append(c)
    order = sorted((max(c[2] for c in b), i) for i, b in batches.items())
    for request_id, at, typed in sorted(requests, key=lambda r: r[1]):
        while order and order[0][0] <= at:
            last = {c[5]: c for c in batches[order.pop(0)[1]]}
            for seq, c in last.items():
                if c[4] == "delete":
                    state.pop(seq, None)
                elif (c[4] == "update") == (seq in state):
                    state[seq] = c[6:9]
        email = (typed or "").strip().lower()
        rows = [(s, v) for s, v in sorted(state.items()) if v[0] is not None and v[0].strip().lower() == email]
        if not email.endswith(("example.com", "example.org")):
            out[request_id] = (email, "invalid_domain", None, None, None)
        elif not rows:
            out[request_id] = (email, "not_authorized", None, None, None)
        else:
            name, role = rows[0][1][1:]
            out[request_id] = (email, "granted", name and name.strip(), role, email == "root@example.com" or role == "Admin")
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_decisions_equal_a_replay(spark, seed):
    rnd = random.Random(seed)
    address = lambda: rnd.choice([None, " Root@Example.com ", *[f"u{i}@example.com" for i in range(6)], "x@elsewhere.net"])
    person = lambda: (address(), rnd.choice([None, " Ann ", "Bo"]), rnd.choice(["User", "Admin", None]))
    initial = [(s, *person(), None) for s in range(1, 10)]
    hours = lambda n: T0 + dt.timedelta(hours=n)
    changes = []
    for change_id in range(1, 150):
        action = rnd.choice(["insert", "update", "delete"])
        # Every third edit concerns one row, and batches overlap in time.
        seq = 3 if change_id % 3 == 0 else rnd.randint(1, 14)
        changes.append((change_id, rnd.randint(1, 40), hours(rnd.randint(1, 60)), "root@example.com", action, seq, *((None,) * 3 if action == "delete" else person())))
    requests = [(i, hours(rnd.randint(0, 62)), address()) for i in range(600)]
    frames = [spark.createDataFrame(rows, schema).repartition(3) for rows, schema in ((requests, REQUESTS), (initial, ROSTER), (changes, CHANGES))]
    got = {r.request_id: (r.email, r.outcome, r.name, r.role, r.is_admin) for r in roster_history.access_decisions_replay(*frames).collect()}
    assert got == replay(initial, changes, requests)
    if seed == 1:
        late = frames[0].withColumn("requested_at", F.lit(hours(100)))
        order = frames[2].groupBy("batch_id").agg(F.max("changed_at").alias("at")).orderBy("at", "batch_id").collect()
        renumbered = frames[2].replace({r.batch_id: 1000 + i for i, r in enumerate(order)}, subset=["batch_id"])
        final = access.access_audit(late, roster.roster_replay_changes(frames[1], renumbered))
        assert set(roster_history.access_decisions_replay(late, *frames[1:]).collect()) == set(final.collect())


def test_without_changes_nothing_differs(spark):
    requests = spark.createDataFrame([(1, T0, "a@example.com"), (2, T0, None), (3, T0, "b@example.com")], REQUESTS)
    people = spark.createDataFrame([(1, "A@example.com", "A", "Admin", None)], ROSTER)
    none = spark.createDataFrame([], CHANGES)
    assert set(roster_history.access_decisions_replay(requests, people, none).collect()) == set(access.access_audit(requests, people).collect())


def test_totals_and_latest_values_cross_tasks(spark):
    rows = [(g, i, i % 7, i if i % 50 == 3 else None) for g, n in (("a", 400), ("b", 3), ("c", 90)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, i int, v int, w int").repartition(5)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        total = {(r.g, r.i): r.t for r in ranking.running_total(df, ["g"], ["i"], "v", "t").collect()}
        latest = {(r.g, r.i): r.w for r in ranking.carry_forward(df, ["g"], ["i"], ["w"]).collect()}
        before = {(r.g, r.i): r.w for r in ranking.carry_forward(df, ["g"], ["i"], ["w"], own=False).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    last = lambda i: None if i < 3 else (i - 3) // 50 * 50 + 3
    assert total == {(g, i): sum(k % 7 for k in range(i + 1)) for g, i, _, _ in rows}
    assert latest == {(g, i): last(i) for g, i, _, _ in rows} and before == {(g, i): last(i - 1) for g, i, _, _ in rows}
