"""Prepayments settled against invoices, compared with a sequential loop (lines made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from duebook.operators import allocation
from duebook.plans import ledger_jobs

LINES = "ledger_id long, row_no long, supplier string, gl_account string, posting_date timestamp_ntz, amount decimal(20,4)"


def settle(lines):
    sides = {}
    for ledger, row, supplier, account, posted, amount in set(lines):
        side = 0 if account == "16740100" and amount > 0 else 1 if account == "31210100" and amount < 0 else None
        if side is not None:
            sides.setdefault((ledger, supplier), ([], []))[side].append((posted is None, posted or dt.datetime.min, row, abs(amount)))
    out = []
    for key, (paid, owed) in sides.items():
        paid, owed = ([[row, size] for *_, row, size in sorted(s)] for s in (paid, owed))
        while paid or owed:
            amount = min(s[0][1] for s in (paid, owed) if s)
            out.append((*key, paid[0][0] if paid else None, owed[0][0] if owed else None, amount))
            for s in (paid, owed):
                if s:
                    s[0][1] -= amount
                    if not s[0][1]:
                        del s[0]
    return out


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_equals_a_sequential_loop(spark):
    rnd = random.Random(3)
    lines = []
    for row in range(900):
        supplier = "hot" if row % 3 else rnd.choice(["N/A", "a", "b", "c"])
        posted = rnd.choice([None, *[dt.datetime(2024, 1, d) for d in range(1, 20)]])
        lines.append((rnd.randint(1, 2), row, supplier, rnd.choice(["16740100", "31210100", "31210100", "5", None]), posted, Decimal(rnd.choice([-300, -100, -25, 0, 50, 100, 175])) / 4))
    lines += lines[::10]
    got = rows_of(allocation.prepayment_allocation(spark.createDataFrame(lines, LINES).repartition(5)))
    assert got == sorted(settle(lines), key=str) and got


def test_stored_ledger(spark, small_dir):
    lines = [tuple(r) for r in ledger_jobs.ledger_clean(spark, small_dir).select("ledger_id", "row_no", "supplier", "gl_account", "posting_date", "amount").collect()]
    assert rows_of(ledger_jobs.prepayment_allocation(spark, small_dir)) == sorted(settle(lines), key=str)


def test_no_lines(spark):
    assert allocation.prepayment_allocation(spark.createDataFrame([], LINES)).count() == 0
