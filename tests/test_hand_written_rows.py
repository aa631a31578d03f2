"""Analytics and audit jobs over three small made-up uploads, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from duebook.operators import access
from duebook.plans import ledger_jobs
from duebook.sources import tables

T0 = dt.datetime(2024, 4, 1)
DAY = dt.date
# ledger, row, supplier, name, account, posting date, payment date, amount, currency, hours after the first load
LINES = [
    (1, 1, "7", "Ash", "31210100", "2024-01-10", "2024-01-31", "-100", "usd ", 0),
    (1, 2, "007", "Ash Ltd", "31210100", "2024-01-31", "2024-03-15", "-40", "USD", 0),
    (2, 1, "7", "Ash", "31210100.0", "2024-01-10", "2024-01-31", "-100", "EGP", 0),
    (2, 2, "7", "ASH", "31210100", "2024-03-31", "2024-03-01", "-60", "EGP", 0),
    (2, 3, "8", "Oak", "16740100", "2024-02-15", "2024-02-20", "30", "USD", 24),
    (2, 4, "9", "Elm", "40000000", "2024-02-01", None, "999", None, 25),
    (3, 1, "7", "Ash", "31210100", "2024-01-15", None, "-5", None, 0),
]
# ledger, company, currency, rate, upload date; ledger 2 is the current one of company A
UPLOADS = [(1, "A", " usd", None, DAY(2024, 2, 1)), (2, "A", None, 4.0, DAY(2024, 4, 1)), (3, "B", "eur", -1.0, DAY(2024, 2, 1))]

EXPECTED = {
    "aging_history": ("company_code ledger_id previous_ledger_id total_balance days_90_plus change_total", [
        ("A", 1, None, -140, 0, None), ("A", 2, 1, -130, 0, 10), ("B", 3, None, -5, 0, None)]),
    "aging_backfill_month_ends": ("ledger_id month_end not_due days_1_30 days_31_60 days_61_90 days_90_plus total_balance", [
        (1, DAY(2024, 1, 31), -40, -100, 0, 0, 0, -140),
        (2, DAY(2024, 1, 31), 0, -100, 0, 0, 0, -100),
        (2, DAY(2024, 2, 29), 0, -70, 0, 0, 0, -70),
        (2, DAY(2024, 3, 31), 0, -60, -70, 0, 0, -130)]),
    "current_company_aging": ("company_code ledger_id supplier vendor_name not_due days_1_30 days_31_60 total_balance", [
        ("A", 2, "7", "ASH", 0, -60, 0, -60), ("A", 2, "7", "Ash", 0, 0, -100, -100), ("A", 2, "8", "Oak", 0, 0, 30, 30), ("B", 3, "7", "Ash", -5, 0, 0, -5)]),
    "group_vendor_exposure_eur": ("supplier ledgers days_1_30_eur days_31_60_eur total_eur", [("7", 1, -15, -25, -40), ("8", 1, 0, 7.5, 7.5)]),
    "resolve_eur_rate": ("ledger_id currency eur_rate rate_source", [(1, "USD", 3, "default"), (2, "EGP", 4, "given"), (3, "EUR", None, "invalid")]),
    "vendor_name_variants": ("supplier names lines", [("7", ["ASH", "Ash"], 4)]),
    "supplier_number_variants": ("supplier_number variants lines", [("7", ["007", "7"], 5)]),
    "account_mapping_audit": ("raw_account normalized_account scope lines", [
        ("16740100", "16740100", "prepayment", 1), ("31210100", "31210100", "payables", 4),
        ("31210100.0", "31210100", "payables", 1), ("40000000", "40000000", "none", 1)]),
    "currency_consistency_audit": ("ledger_id upload_currency line_currencies consistent", [
        (1, "USD", ["USD"], True), (2, "EGP", ["EGP", "USD"], False), (3, "EUR", [], False)]),
    "late_line_audit": ("ledger_id lines late_lines", [(1, 2, 0), (2, 4, 1), (3, 1, 0)]),
    "aging_bucket": ("ledger_id row_no aging_bucket", [
        (1, 1, "1-30 Days"), (1, 2, "Not Due"), (2, 1, "31-60 Days"), (2, 2, "1-30 Days"), (2, 3, "31-60 Days"), (2, 4, "Not Due"), (3, 1, "Not Due")]),
}


@pytest.fixture(scope="module")
def folder(spark):
    out = tempfile.mkdtemp(prefix="duebook-hand-written-")
    items = [(ledger, row, "A", supplier, name, f"D{row}", "KR", account, posted, due, amount, currency, None, T0 + dt.timedelta(hours=late))
             for ledger, row, supplier, name, account, posted, due, amount, currency, late in LINES]
    spark.createDataFrame(items, tables.LINE_ITEMS).write.parquet(f"{out}/ap_line_items.parquet")
    uploads = [(ledger, f"{ledger}.xlsx", company, currency, rate, "a@example.com", dt.datetime.combine(day, dt.time())) for ledger, company, currency, rate, day in UPLOADS]
    spark.createDataFrame(uploads, "ledger_id long, file_name string, company_code string, currency string, eur_rate double, uploaded_by string, uploaded_at timestamp").write.parquet(f"{out}/ap_uploads.parquet")
    spark.createDataFrame([("EGP", 1, 52.5), ("USD", 2, 3.0)], "currency string, list_position int, default_eur_rate double").write.parquet(f"{out}/currency_rates.parquet")
    return out


@pytest.mark.parametrize("job", EXPECTED)
def test_job(spark, folder, job):
    columns, want = EXPECTED[job]
    got = getattr(ledger_jobs, job)(spark, folder).select(*columns.split()).collect()
    by_key = lambda row: tuple(map(str, row[:4]))
    assert sorted(map(tuple, got), key=by_key) == sorted(want, key=by_key)


def test_refused_and_daily_logins(spark):
    at = lambda day, hour: dt.datetime(2024, 5, day, hour)
    rows = [(1, at(1, 0), "a@example.com", "granted"), (2, at(1, 23), "a@example.com", "granted"), (3, at(2, 0), "b@example.com", "not_authorized"),
            (4, at(1, 5), "b@example.com", "not_authorized"), (5, at(2, 1), "c@other.net", "invalid_domain"), (6, at(2, 2), "", "invalid_domain")]
    audit = spark.createDataFrame(rows, "request_id long, requested_at timestamp, email string, outcome string")
    assert [tuple(r) for r in access.denied_access_requests(audit).collect()] == [("b@example.com", 2, at(1, 5), at(2, 0))]
    assert {tuple(r) for r in access.access_outcomes_daily(audit).collect()} == {
        (DAY(2024, 5, 1), "granted", 2, 1), (DAY(2024, 5, 1), "not_authorized", 1, 1), (DAY(2024, 5, 2), "not_authorized", 1, 1), (DAY(2024, 5, 2), "invalid_domain", 2, 2)}
