"""Audits on small made-up ledgers, including rows that differ only in where a null sits."""

from __future__ import annotations

import datetime as dt

from duebook.operators import audits
from duebook.sources import tables

T0 = dt.datetime(2024, 1, 1)


def _items(spark, rows):
    full = []
    for ledger, row_no, supplier, name, amount in rows:
        full.append((ledger, row_no, "EG10", supplier, name, "D1", "KR", "31210100", "2024-01-01",
                     "2024-01-31", amount, "EGP", None, T0))
    return spark.createDataFrame(full, tables.LINE_ITEMS)


def test_repeated_lines_compare_every_column(spark):
    items = _items(spark, [
        (1, 1, "A", "x", "10.00"), (1, 1, "A", "x", "10.00"), (1, 1, "A", "x", "10.00"),
        (1, 2, None, "x", "5"), (1, 2, "x", None, "5"),      # nulls in different places
        (1, 3, "B", "y", "bad"), (1, 3, "B", "y", "bad"),
        (2, 1, "A", "x", "10.00"),
    ])
    got = sorted((r.ledger_id, r.row_no, r.copies, float(r.amount), float(r.extra_amount))
                 for r in audits.repeated_line_audit(items).collect())
    assert got == [(1, 1, 3, 10.0, 20.0), (1, 3, 2, 0.0, 0.0)]


def test_coercion_audit_counts(spark):
    items = _items(spark, [(1, 1, None, "N/A", "1,234.50"), (1, 2, "A", "x", " 12 "), (1, 3, "A", "x", None)])
    r = audits.coercion_audit(items.select("ledger_id", "row_no", "supplier", "vendor_name", "gl_account",
                                           "posting_date", "payment_date", "amount_local")).first()
    assert (r.lines, r.supplier_defaulted, r.name_defaulted, r.amount_missing, r.amount_zeroed) == (3, 1, 1, 1, 1)
