"""Vendors behind several supplier numbers and names (all made up for the tests) against union-find in plain Python."""

from __future__ import annotations

import random

from duebook.operators import vendors
from duebook.plans import ledger_jobs


def entities(pairs):
    pairs, parent = sorted(set(pairs)), {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for supplier, name in pairs:
        keys = [("pair", supplier, name)]
        if supplier != "N/A":
            keys.append(("supplier", supplier))
        if name != "Unknown" and name.strip():
            keys.append(("name", name.strip().lower()))
        for k in keys[1:]:
            parent[root(k)] = root(keys[0])
    groups = {}
    for p in pairs:
        groups.setdefault(root(("pair", *p)), []).append(p)
    return {(*p, *members[0], len(members)) for members in groups.values() for p in members}


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_chains_and_missing_keys(spark):
    chain = [p for i in range(500) for p in ((f"{i}", f"Name {i}"), (f"{i}", f" NAME {i + 1} "))]
    odd = [("N/A", "Unknown"), ("N/A", " "), ("N/A", "Name 3"), ("N/A", "Alone"), ("x", "Unknown"), ("x", " "), ("y", "Unknown"), ("z", "unknown"), ("w", " Unknown")]
    pairs = [*chain, *odd, *odd]
    assert found(vendors.vendor_entities(spark.createDataFrame(pairs, "supplier string, vendor_name string").repartition(4))) == entities(pairs)


def test_stored_ledger(spark, small_dir):
    pairs = [tuple(r) for r in ledger_jobs.ledger_clean(spark, small_dir).select("supplier", "vendor_name").distinct().collect()]
    assert found(ledger_jobs.vendor_entities(spark, small_dir)) == entities(pairs)


def test_empty_ledger(spark):
    assert vendors.vendor_entities(spark.createDataFrame([], "supplier string, vendor_name string")).count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def typos(pairs, most):
    names = {}
    for supplier, name in pairs:
        if name.strip().lower() not in ("", "unknown"):
            names.setdefault(name.strip().lower(), set()).add(supplier)
    near = lambda a, b: abs(len(a) - len(b)) <= most and distance(a, b) <= most
    return {(a, b, distance(a, b), *(tuple(sorted(names[x])) for x in (a, b))) for a in names for b in names if a < b and near(a, b)}


def found_typos(df):
    rows = [(r.name_a, r.name_b, r.edits, tuple(r.suppliers_a), tuple(r.suppliers_b)) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_typos_equal_all_pairs_compared(spark):
    rnd = random.Random(4)
    names = ["", " ", "Unknown", "a", "b", "ab", "ba", "abc", "xyz", "漢字", "漢子", "漢", "é", "e", "x" * 300, "x" * 298 + "yz", "A " * 40]
    names += ["".join(rnd.choice("abc d") for _ in range(rnd.randint(1, 9))) for _ in range(150)]
    for name in rnd.sample(names, 60):
        at = rnd.randint(0, len(name))
        names += [name[:at] + rnd.choice(["", "q", "é"]) + name[at + rnd.randint(0, 2):]]
    pairs = [(rnd.choice(["N/A", "1", "2", "10"]), n) for n in names * 2]
    df = spark.createDataFrame(pairs, "supplier string, vendor_name string").repartition(4)
    for most in (1, 2):
        assert found_typos(vendors.vendor_name_typos(df, most)) == typos(pairs, most)


def test_typos_of_stored_ledger(spark, small_dir):
    pairs = [tuple(r) for r in ledger_jobs.ledger_clean(spark, small_dir).select("supplier", "vendor_name").distinct().collect()]
    assert found_typos(ledger_jobs.vendor_name_typos(spark, small_dir)) == typos(pairs, 2)


def test_typo_keys_are_shuffled_not_broadcast(spark):
    names = spark.createDataFrame([("1", "Northwind"), ("2", "Nortwind")], "supplier string, vendor_name string")
    found = vendors.vendor_name_typos(names)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert found_typos(found) == {("northwind", "nortwind", 1, ("1",), ("2",))}
