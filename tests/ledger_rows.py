"""Builders for small raw ledgers used across tests (all values made up for the tests)."""

from __future__ import annotations

RAW_SCHEMA = (
    "ledger_id bigint, row_no bigint, supplier string, vendor_name string, gl_account string, "
    "posting_date string, payment_date string, amount_local string"
)

# A small golden ledger: one row per edge case; as-of date 2024-06-30 (set by account 40000000).
GOLDEN = [
    ("1001", "Alder", "31210100", "2024-06-01", "2024-07-01", "-1000.00"),      # day -1
    ("1001", "Alder", "31210100", "2024-06-01", "2024-06-30", "-2000.00"),      # day 0
    ("1001", "Alder", "31210100.0", "2024-05-01", "2024-05-31", "-500.00"),     # day 30, float-like account
    ("1001", "Alder", "0031210100", "2024-05-01", "2024-05-30", "-3500.00"),    # day 31, padded account
    ("1001", "Alder", "16740100", "2024-04-01", "2024-05-01", "500.00"),        # day 60, prepayment
    ("1002", "Birch", "31210100", "2024-04-01", "2024-04-30", "4000.00"),       # day 61, debit balance
    ("1002", "Birch", "31210100", "2024-03-01", "2024-04-01", "-1500.00"),      # day 90
    ("1002", "Birch", "16740100", "2024-03-01", "2024-03-31", "2500.00"),       # day 91
    ("1003", "Cedar", "31210100", "2024-06-10", None, "700.00"),                # no payment date
    ("1003", "Cedar", "31210100", "2024-01-10", "2024-02-01", "-700.00"),       # nets to zero
    (None, None, "31210100", "bad", "2024-06-15", "-105000.00"),                # default keys
    ("1001", "Alder Ltd", "31210100", "2024-06-01", "bad", "1,234.50"),         # second spelling
    ("1004", "Dogwood", "40000000", "2024-06-30", "2024-06-30", "9999.00"),     # sets the as-of date
    ("1005", "Elm", None, "2024-06-01", "2024-06-01", "-50.00"),                # no account
]


def golden_raw(spark, ledger_id: int = 1):
    rows = [(ledger_id, i + 1, *r) for i, r in enumerate(GOLDEN)]
    return spark.createDataFrame(rows, RAW_SCHEMA)
