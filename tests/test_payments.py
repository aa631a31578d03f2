"""Follow-up lists and the combined run on small ledgers made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from duebook.operators import payments
from duebook.plans import ledger_jobs

AGED = ("ledger_id bigint, row_no bigint, supplier string, vendor_name string, gl_account string, posting_date timestamp_ntz, "
        "payment_date timestamp_ntz, amount decimal(20,4), as_of timestamp_ntz, aging_bucket string")
AS_OF = dt.datetime(2024, 6, 30)


def aged(spark, rows):
    day = lambda n: None if n is None else AS_OF - dt.timedelta(days=n)
    return spark.createDataFrame(
        [(1, i, s, "V", account, day(posted), day(due), amount, AS_OF, bucket) for i, (s, account, posted, due, amount, bucket) in enumerate(rows)],
        AGED.replace("decimal(20,4)", "int")).withColumn("amount", F.col("amount").cast("decimal(20,4)"))


def test_stale_prepayments(spark):
    rows = [
        ("A", "16740100", 91, None, 5, "Not Due"),    # no payables at all
        ("A", "16740100", 90, None, 5, "Not Due"),    # not above the threshold
        ("B", "16740100", 100, None, 7, "Not Due"),   # payables at the same instant are not later
        ("B", "31210100", 100, None, -7, "Not Due"),
        ("C", "16740100", 100, None, 9, "Not Due"),   # payables since
        ("C", "31210100", 99, None, -9, "Not Due"),
        ("D", "16740100", None, None, 9, "Not Due"),  # no posting date
        ("E", "16740100", 200, None, 3, "Not Due"),   # undated payables are not later
        ("E", "31210100", None, None, -3, "Not Due"),
    ]
    got = payments.stale_prepayments(aged(spark, rows)).collect()
    assert {(r.row_no, r.age_days, r.last_payables_date) for r in got} == {(0, 91, None), (2, 100, AS_OF - dt.timedelta(days=100)), (7, 200, None)}


def test_cash_requirements(spark):
    rows = [("A", "31210100", 1, due, -10, bucket) for due, bucket in
            ((None, "Not Due"), (0, "1-30 Days"), (200, "90+ Days"), (-1, "Not Due"), (-7, "Not Due"), (-7.5, "Not Due"), (-14, "Not Due"), (-15, "Not Due"))]
    current = spark.createDataFrame([("X", 1)], "company_code string, ledger_id bigint")
    rates = spark.createDataFrame([(1, "EGP", 4.0)], "ledger_id bigint, currency string, eur_rate double")
    got = payments.cash_requirements(aged(spark, [*rows, ("A", "16740100", 1, 0, 99, "1-30 Days")]), current, rates).collect()
    assert {(r.period, r.lines, int(r.amount_local), r.amount_eur) for r in got} == {
        ("No date", 1, -10, -2.5), ("Overdue", 2, -20, -5.0), ("Week 1", 2, -20, -5.0), ("Week 2", 2, -20, -5.0), ("Week 3", 1, -10, -2.5)}


def test_duplicate_invoices(spark):
    rows = [("X", "A", -5, "d1", 3), ("X", "A", -5, "d1", 2), ("X", "A", -5, "d2", None), ("X", "A", -6, "d3", 1),
            ("Y", "A", -5, "d4", 1), ("X", "B", -5, "d5", 1), ("X", "A", 5, "d6", 1), ("X", "A", 5, "d7", 1)]
    clean = spark.createDataFrame([(c, s, "31210100", a, d, None if day is None else dt.datetime(2024, 1, day)) for c, s, a, d, day in rows],
                                  "company_code string, supplier string, gl_account string, amount int, document_number string, posting_date timestamp_ntz")
    got = payments.duplicate_invoices(clean).collect()
    assert {(r.company_code, r.supplier, r.amount, r.document_number, r.posting_date, r.documents) for r in got} == {
        ("X", "A", -5, "d1", dt.datetime(2024, 1, 2), 2), ("X", "A", -5, "d2", None, 2)}


def test_vendor_exposure_trend(spark):
    owed = {1: {"A": -1, "B": 0}, 2: {"A": -3}, 3: {"A": -4, "B": -2}, 4: {"A": -4, "B": -5}}
    ap = spark.createDataFrame([(ledger, s, 10, v, 0, 0, 0, 10 + v) for ledger, all_ in owed.items() for s, v in all_.items()],
                               "ledger_id bigint, supplier string, not_due int, days_1_30 int, days_31_60 int, days_61_90 int, days_90_plus int, total_balance int")
    as_of = spark.createDataFrame([(i, dt.datetime(2024, 1, i)) for i in owed], "ledger_id bigint, as_of timestamp_ntz")
    uploads = spark.createDataFrame([(i, "X") for i in owed], "ledger_id bigint, company_code string")
    got = payments.vendor_exposure_trend(ap, as_of, uploads).collect()
    whole = lambda x: None if x is None else int(x)
    assert {(r.ledger_id, r.supplier, whole(r.overdue_change), r.growing_uploads) for r in got} == {
        (1, "A", None, 0), (1, "B", None, 0), (2, "A", -2, 1), (3, "A", -1, 2), (3, "B", -2, 1), (4, "A", 0, 0), (4, "B", -3, 2)}


def test_aging_run_holds_reports_and_summaries(spark, small_dir, scratch):
    day = dt.date(2024, 7, 1)
    for _ in range(2):  # a rerun replaces the run whole
        run = ledger_jobs.aging_run(spark, small_dir, day, scratch)
    rows = lambda df: sorted(map(str, df.collect()))
    bundle = ledger_jobs.report_bundle(spark, small_dir)
    assert rows(run.where("section = 'report'").select(*bundle.columns)) == rows(bundle)
    summaries = ledger_jobs.ledger_aging_summaries(spark, small_dir).selectExpr("ledger_id", "report", "unit", "total", "days_90_plus")
    stored = run.where("section = 'summary'").selectExpr("ledger_id", "report", "unit", "CAST(total_balance AS BIGINT) AS total", "CAST(days_90_plus AS BIGINT) AS days_90_plus")
    assert rows(stored) == rows(summaries)
