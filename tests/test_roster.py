"""Roster maintenance and login decisions on small made-up rosters."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from duebook.operators import access, roster

ROSTER = "seq bigint, email string, name string, role string, added_date date"
D0 = dt.date(2024, 1, 1)


def _roster(spark):
    # Made-up people and addresses, for the tests only.
    rows = [(1, "root@example.com", "Root", "User", D0), (2, " Ana@Example.com\t", " Ana ", "User", D0),
            (3, "ana@example.com", "Ana Two", "Admin", D0), (4, "bo@example.org", "Bo", "Admin", D0),
            (5, "cy@other.test", "Cy", "User", D0), (6, None, "Nobody", None, D0)]
    return spark.createDataFrame(rows, ROSTER)


def test_access_decisions(spark):
    reqs = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), "  ANA@example.com "), (2, dt.datetime(2024, 1, 1), "root@example.com"),
         (3, dt.datetime(2024, 1, 1), "bo@example.org"), (4, dt.datetime(2024, 1, 1), "cy@other.test"),
         (5, dt.datetime(2024, 1, 1), ""), (6, dt.datetime(2024, 1, 1), None),
         (7, dt.datetime(2024, 1, 1), "x@notexample.com")],
        "request_id bigint, requested_at timestamp, email_input string",
    )
    out = {r.request_id: (r.email, r.outcome, r.name, r.role, r.is_admin)
           for r in access.access_audit(reqs, _roster(spark)).collect()}
    assert out[1] == ("ana@example.com", "granted", "Ana", "User", False)
    assert out[2] == ("root@example.com", "granted", "Root", "User", True)
    assert out[3] == ("bo@example.org", "granted", "Bo", "Admin", True)
    assert out[4][1] == "invalid_domain" and out[5][1] == "invalid_domain" and out[6] == ("", "invalid_domain", None, None, None)
    assert out[7] == ("x@notexample.com", "not_authorized", None, None, None)


def test_insert_new(spark):
    subs = spark.createDataFrame(
        [(1, "New@Example.com", "New"), (2, "z@other.test", "Zed"), (3, "ana@example.com", "Again"),
         (4, "q@example.com", "  "), (5, "new@example.com ", "Dup"), (6, None, "X")],
        "submission_id bigint, email string, name string",
    )
    decisions = {r.submission_id: (r.outcome, r.seq) for r in roster.insert_decisions(_roster(spark), subs).collect()}
    assert decisions == {1: ("added", 7), 2: ("added", 8), 3: ("exists", None), 4: ("incomplete", None),
                         5: ("exists", None), 6: ("incomplete", None)}
    new = roster.roster_insert_new(_roster(spark), subs, dt.date(2024, 2, 2))
    added = {r.seq: (r.email, r.name, r.role, r.added_date) for r in new.where("seq > 6").collect()}
    assert added == {7: ("new@example.com", "New", "User", dt.date(2024, 2, 2)),
                     8: ("z@other.test", "Zed", "User", dt.date(2024, 2, 2))}
    again = roster.roster_insert_new(new, subs, dt.date(2024, 2, 3))
    assert again.count() == new.count()


def _fold(initial, changes):
    """Apply batches one at a time, in batch order, the plain sequential way."""
    state = {r[0]: dict(email=r[1], name=r[2], role=r[3], added_date=r[4]) for r in initial}
    for b in sorted({c[1] for c in changes}):
        last = {}
        for c in sorted((c for c in changes if c[1] == b), key=lambda c: c[0]):
            last[c[5]] = c
        for seq, c in last.items():
            action = c[4]
            if action == "delete":
                state.pop(seq, None)
            elif action == "update" and seq in state:
                state[seq].update(email=c[6], name=c[7], role=c[8])
            elif action == "insert" and seq not in state:
                state[seq] = dict(email=c[6], name=c[7], role=c[8], added_date=c[2].date())
    return {s: (v["email"].strip().lower() if v["email"] is not None else None,
                v["name"].strip() if v["name"] is not None else None, v["role"], v["added_date"])
            for s, v in state.items()}


@pytest.mark.parametrize("seed", [7, 11, 23])
def test_replay_matches_sequential_fold(spark, seed):
    rnd = random.Random(seed)
    initial = [(s, f"u{s}@example.com", f"User {s}", "User", D0) for s in range(1, 9)]
    changes = []
    for cid in range(1, 61):
        seq = rnd.randint(1, 12)
        action = rnd.choice(["insert", "update", "delete"])
        vals = (None, None, None) if action == "delete" else (f" U{seq}X{cid}@Example.com", f" N{cid} ", rnd.choice(["User", "Admin"]))
        changes.append((cid, rnd.randint(1, 6), dt.datetime(2024, 3, 1 + cid % 27, 12), "root@example.com", action, seq, *vals))
    ch = spark.createDataFrame(changes, "change_id bigint, batch_id bigint, changed_at timestamp, changed_by string, "
                                        "action string, seq bigint, email string, name string, role string")
    out = {r.seq: (r.email, r.name, r.role, r.added_date)
           for r in roster.roster_replay_changes(spark.createDataFrame(initial, ROSTER), ch).collect()}
    assert out == _fold(initial, changes)
    one = {r.seq: (r.email, r.name, r.role, r.added_date)
           for r in roster.roster_apply_edits(spark.createDataFrame(initial, ROSTER), ch, 3).collect()}
    assert one == _fold(initial, [c for c in changes if c[1] == 3])


def test_duplicates_and_admins(spark):
    dups = roster.roster_duplicate_emails(_roster(spark)).collect()
    assert [(r.email, r.entries, r.first_seq, r.shadowed_seqs) for r in dups] == [("ana@example.com", 2, 2, [3])]
    admins = {r.email: (r.seq, r.via) for r in roster.effective_admins(_roster(spark)).collect()}
    assert admins == {"root@example.com": (1, "address"), "bo@example.org": (4, "role")}
