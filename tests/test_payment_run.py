"""The payment run, open items and misread amounts, rebuilt in plain Python from the cleaned lines."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from duebook.functions import cleaning
from duebook.operators import clean, history
from duebook.plans import ledger_jobs
from duebook.sources import tables

WRITTEN = {"1,234.50": 1234.5, "100.00-": -100, "(5)": -5, " 7- ": -7, "+1,000": 1000, ".5-": -0.5, "5.-": -5, "1,234,567.891234": 1234567.8912, "0.00005-": -0.0001,
           "12,50": None, "1.234,50": None, "1234,567": None, "inf": None, "(-5)": None, "-5-": None, "()": None, "-": None, "( 5 )": None, "1,234e2": None, "9" * 30: None, "٣": None}


def test_written_amounts(spark):
    df = spark.createDataFrame([(t,) for t in WRITTEN], "t string").select("t", cleaning.meant_amount("t").cast("double").alias("v"))
    assert {r.t: r.v for r in df.collect()} == WRITTEN


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    items = tables.read_table(spark, small_dir, "ap_line_items")
    return clean.ledger_clean(items, carry=("company_code", "document_number", "amount_local")).collect()


def test_zeroed_amounts(spark, small_dir, lines):
    amounts = {(r.ledger_id, r.row_no): r.amount for r in lines}
    got = ledger_jobs.zeroed_amounts(spark, small_dir).collect()
    assert got and all(amounts[r.ledger_id, r.row_no] == 0 for r in got)
    zero = Counter((r.ledger_id, r.row_no) for r in lines if r.gl_account in ("16740100", "31210100") and r.amount == 0 and r.amount_local is not None)
    assert not Counter((r.ledger_id, r.row_no) for r in got) - zero
    assert {r.amount_local for r in got if r.amount_meant is not None} & {r.amount_local for r in lines}


def test_open_item_changes(spark, small_dir, lines):
    sums, want = defaultdict(lambda: defaultdict(int)), {}
    for r in lines:
        if r.gl_account in ("16740100", "31210100"):
            sums[r.ledger_id][r.supplier, r.document_number] += r.amount
    history = ledger_jobs.aging_history(spark, small_dir).collect()
    for h in history:
        if h.previous_ledger_id is not None:
            now, before = sums[h.ledger_id], sums[h.previous_ledger_id]
            for d in {*now, *before}:
                status = "new" if d not in before else "cleared" if d not in now else "changed" if now[d] != before[d] else None
                if status:
                    a, b = (s[d] if d in s else 0 for s in (now, before))
                    want[h.ledger_id, *d] = (h.company_code, status, b, a, a - b)
    got = ledger_jobs.open_item_changes(spark, small_dir).collect()
    assert {(r.ledger_id, r.supplier, r.document_number): (r.company_code, r.status, r.previous_amount, r.amount, r.change) for r in got} == want
    moves = Counter()
    for r in got:
        moves[r.ledger_id] += r.change
    assert all(moves[h.ledger_id] == h.change_total for h in history if h.previous_ledger_id is not None)


def test_documents_are_dealt_out_before_they_are_summed(spark, monkeypatch):
    monkeypatch.setattr(history, "LINES_PER_TASK", 10)
    items = spark.range(1, 41).selectExpr("id % 2 + 1 AS ledger_id", "string(id div 20) AS supplier", "string(id div 4) AS document_number", "'31210100' AS gl_account", "CAST(id AS decimal(20,4)) AS amount")
    uploads = spark.createDataFrame([("X", 1, None), ("X", 2, 1)], "company_code string, ledger_id long, previous_ledger_id long")
    got = history.open_item_changes(items, uploads)
    plan = got._jdf.queryExecution().executedPlan().toString()
    below = plan.split("Exchange hashpartitioning(")[1:]
    assert len(below) == 1 and "HashAggregate" not in below[0]
    assert below[0].startswith("supplier") and ", 5), " in below[0].splitlines()[0]
    assert sum(r.change for r in got.collect()) == sum(range(1, 41, 2)) - sum(range(2, 41, 2))


def test_payment_proposal(spark, small_dir, lines):
    current = {r.ledger_id for r in ledger_jobs.current_company_aging(spark, small_dir).collect()}
    left = {(r.ledger_id, r.invoice_row_no): r.amount for r in ledger_jobs.prepayment_allocation(spark, small_dir).where("prepayment_row_no IS NULL").collect()}
    debit = {(r.ledger_id, r.supplier, r.vendor_name) for r in ledger_jobs.debit_balances(spark, small_dir).collect()}
    twice = {(r.company_code, r.supplier, r.amount, r.document_number) for r in ledger_jobs.duplicate_invoices(spark, small_dir).collect()}
    as_of = {r.ledger_id: r.as_of for r in ledger_jobs.as_of_date(spark, small_dir).collect()}
    want = {}
    for r in lines:
        key = r.ledger_id, r.row_no
        if r.ledger_id in current and key in left and r.payment_date is not None and r.payment_date <= as_of[r.ledger_id] + dt.timedelta(days=7):
            hold = "debit balance" if (r.ledger_id, r.supplier, r.vendor_name) in debit else "duplicate" if (r.company_code, r.supplier, r.amount, r.document_number) in twice else None
            want[key] = (r.company_code, r.supplier, r.vendor_name, r.document_number, r.payment_date, left[key], hold)
    got = ledger_jobs.payment_proposal(spark, small_dir).collect()
    assert {(r.ledger_id, r.row_no): tuple(r)[:1] + tuple(r)[3:] for r in got} == want and len(got) == len(want) > 0
