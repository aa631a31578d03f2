"""Reports and summaries on the small golden ledger, plus laws that must hold on any data."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from duebook.operators import aging, clean, reports, summary
from ledger_rows import golden_raw

D = Decimal


def _aged(spark):
    return aging.attach_as_of(clean.ledger_clean(golden_raw(spark)))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


MONEY = ["not_due", "days_1_30", "days_31_60", "days_61_90", "days_90_plus", "total_balance"]


def test_golden_reports(spark):
    bundle = reports.report_bundle(_aged(spark))
    got = sorted((r.report, r.supplier, r.vendor_name, *[r[c] for c in MONEY], r.position) for r in bundle.collect())
    want = sorted([
        ("AP Aging", "N/A", "Unknown", 0, -105000, 0, 0, 0, -105000, 1),
        ("AP Aging", "1001", "Alder", -1000, -2500, -3000, 0, 0, -6500, 2),
        ("AP Aging", "1001", "Alder Ltd", 0, 0, 0, 0, 0, 0, 3),
        ("AP Aging", "1003", "Cedar", 700, 0, 0, 0, -700, 0, 4),
        ("AP Aging", "1002", "Birch", 0, 0, 0, 2500, 2500, 5000, 5),
        ("Downpayments", "1001", "Alder", 0, 0, 500, 0, 0, 500, 1),
        ("Downpayments", "1002", "Birch", 0, 0, 0, 0, 2500, 2500, 2),
        ("Debit Balances", "1002", "Birch", 0, 0, 0, 2500, 0, 2500, 1),
    ])
    as_float = [(g[0], g[1], g[2], *[float(v) for v in g[3:9]], g[9]) for g in got]
    assert as_float == [(w[0], w[1], w[2], *[float(v) for v in w[3:9]], w[9]) for w in want]


def test_golden_summaries(spark):
    rows = reports.report_rows(_aged(spark))
    out = summary.aging_summary(rows, 1, "EGP", 52.50)
    got = {(r.report, r.unit): (r.total, r.not_due, r.days_1_30, r.days_31_60, r.days_61_90, r.days_90_plus)
           for r in out.collect()}
    assert got == {
        ("AP Aging", "kEGP"): (-106, 0, -108, -3, 2, 2),
        ("AP Aging", "kEUR"): (-2, 0, -2, 0, 0, 0),
        ("Downpayments", "kEGP"): (3, 0, 0, 0, 0, 2),
        ("Downpayments", "kEUR"): (0, 0, 0, 0, 0, 0),
        ("Debit Balances", "kEGP"): (2, 0, 0, 0, 2, 0),
        ("Debit Balances", "kEUR"): (0, 0, 0, 0, 0, 0),
    }


def test_summary_rounds_after_dividing_by_rate(spark):
    df = spark.createDataFrame([(1, "AP Aging", D("131250.01"))], "ledger_id bigint, report string, t decimal(30,4)")
    rows = df.select("ledger_id", "report", *[F.col("t").alias(c) for c in MONEY])
    out = summary.aging_summary(rows, 1, "EGP", 52.50).where("basis = 'eur'").first()
    assert out.total == 3


def test_rate_must_be_positive(spark):
    import pytest

    rows = reports.report_rows(_aged(spark))
    with pytest.raises(ValueError):
        summary.aging_summary(rows, 1, "EGP", 0.0)


def test_empty_report_keeps_schema(spark):
    raw = golden_raw(spark).where("gl_account = '40000000'")
    bundle = reports.report_bundle(aging.attach_as_of(clean.ledger_clean(raw)))
    assert bundle.count() == 0
    assert bundle.columns == ["ledger_id", "report", "supplier", "vendor_name", *MONEY, "position"]


def test_laws_on_table(spark, small_dir):
    from duebook.plans import ledger_jobs

    aged = ledger_jobs.aged(spark, small_dir).cache()
    ap = reports.ap_aging(aged)
    # Buckets add up to the total.
    bad = ap.where(F.col("total_balance") != sum(F.col(c) for c in MONEY[:-1])).count()
    assert bad == 0
    # Per ledger, the AP total equals the in-scope ledger total.
    scoped = aged.where(F.col("gl_account").isin("16740100", "31210100")).groupBy("ledger_id").agg(F.sum("amount").alias("a"))
    totals = ap.groupBy("ledger_id").agg(F.sum("total_balance").alias("t"))
    assert scoped.join(totals, "ledger_id").where(F.col("a") != F.col("t")).count() == 0
    # AP aging = prepayments + unfiltered payables, per vendor line.
    pre = reports.prepayment_aging(aged)
    pay = reports.aging_report(aged, ("31210100",))
    both = pre.unionByName(pay).groupBy("ledger_id", "supplier", "vendor_name").agg(F.sum("total_balance").alias("s"))
    joined = ap.join(both, ["ledger_id", "supplier", "vendor_name"], "full")
    assert joined.where(~F.col("total_balance").eqNullSafe(F.col("s"))).count() == 0
    # Row order and partitioning do not matter.
    shuffled = ledger_jobs.raw_ledger(spark, small_dir).repartition(7, F.rand(3))
    again = reports.ap_aging(aging.attach_as_of(clean.ledger_clean(shuffled)))
    assert again.exceptAll(ap).count() == 0 and ap.exceptAll(again).count() == 0
    aged.unpersist()


def test_ledgers_are_independent(spark):
    one = golden_raw(spark, 1)
    other = golden_raw(spark, 2).withColumn("posting_date", F.lit("2025-01-31"))
    together = reports.report_bundle(aging.attach_as_of(clean.ledger_clean(one.unionByName(other))))
    alone = reports.report_bundle(aging.attach_as_of(clean.ledger_clean(one)))
    assert together.where("ledger_id = 1").exceptAll(alone).count() == 0
    assert alone.exceptAll(together.where("ledger_id = 1")).count() == 0


def test_format_amounts(spark):
    df = spark.createDataFrame(
        [(1, "AP Aging", "s", "v", D("-1234567.505"), D("-0.004"), D("500"), D("0.005"), D("0.015"), D("1234.5"))],
        "ledger_id bigint, report string, supplier string, vendor_name string, " + ", ".join(f"{c} decimal(30,4)" for c in MONEY),
    )
    r = reports.format_amounts(df).first()
    assert [r[c] for c in MONEY] == ["-1,234,567.50", "0.00", "500.00", "0.00", "0.02", "1,234.50"]


def test_debit_report_drops_exact_zero_total(spark):
    # Three payables rows in three buckets summing to exactly zero (made-up values).
    rows = [(9, 1, "2001", "Fir", "31210100", "2024-06-30", "2024-06-01", "0.10"),
            (9, 2, "2001", "Fir", "31210100", "2024-06-30", "2024-04-15", "0.20"),
            (9, 3, "2001", "Fir", "31210100", "2024-06-30", "2024-07-15", "-0.30")]
    from ledger_rows import RAW_SCHEMA

    aged = aging.attach_as_of(clean.ledger_clean(spark.createDataFrame(rows, RAW_SCHEMA)))
    assert reports.debit_balances(aged).count() == 0
    ap = reports.ap_aging(aged).first()
    assert (float(ap.not_due), float(ap.days_1_30), float(ap.days_61_90), float(ap.total_balance)) == (-0.3, 0.1, 0.2, 0.0)


def test_summary_of_empty_ledger_has_no_rows(spark):
    raw = golden_raw(spark).where("gl_account = '40000000'")
    rows = reports.report_rows(aging.attach_as_of(clean.ledger_clean(raw)))
    out = summary.aging_summary(rows, 1)
    assert out.count() == 0
    assert out.columns == ["report", "basis", "unit", "total", *MONEY[:-1]]


def test_pre_aggregated_path_gives_same_reports(spark, small_dir):
    from duebook.plans import ledger_jobs

    cleaned = ledger_jobs.cleaned(spark, small_dir)
    broadcast = reports.report_bundle(aging.aged_for_reports(cleaned))
    summed = reports.report_bundle(aging.aged_for_reports(cleaned, max_broadcast_rows=0))
    assert broadcast.exceptAll(summed).count() == 0 and summed.exceptAll(broadcast).count() == 0
    plan = aging.aged_for_reports(cleaned, max_broadcast_rows=0)._jdf.queryExecution().optimizedPlan().toString()
    # The line items are summed per payment date before they meet the as-of table.
    assert plan.index("Join") < plan.index("Aggregate [ledger_id")


def test_top_overdue_matches_plain_sort(spark):
    import random

    rnd = random.Random(5)
    # Made-up report rows: one large ledger and one small one, with ties on the amount.
    rows = [(1 if i < 900 else 2, f"S{i % 97}", f"V{i}", D(-rnd.randint(0, 50)), D(0)) for i in range(1000)]
    ap = spark.createDataFrame(rows, "ledger_id bigint, supplier string, vendor_name string, "
                                     "days_90_plus decimal(30,4), total_balance decimal(30,4)")
    got = [(r.ledger_id, r.rank, r.supplier, r.vendor_name)
           for r in reports.top_overdue_vendors(ap, k=7, salt_buckets=16).orderBy("ledger_id", "rank").collect()]
    want = []
    for ledger in (1, 2):
        owed = sorted((r for r in rows if r[0] == ledger and r[3] < 0), key=lambda r: (r[3], r[1], r[2]))[:7]
        want += [(ledger, i + 1, r[1], r[2]) for i, r in enumerate(owed)]
    assert got == want


def test_debit_lines_and_long_buckets_by_hand(spark):
    aged = aging.attach_as_of(clean.ledger_clean(golden_raw(spark)))
    lines = reports.debit_balance_lines(aged, reports.debit_balances(aged))
    assert {(r.row_no, r.vendor_name, int(r.amount), r.days, r.aging_bucket) for r in lines.collect()} == {
        (6, "Birch", 4000, 61, "61-90 Days"), (7, "Birch", -1500, 90, "61-90 Days")}
    cells = reports.dense_buckets(reports.aging_pivot(reports.filter_account(aged))).where("vendor_name = 'Cedar'")
    assert sorted((r.bucket_order, r.aging_bucket, int(r.amount)) for r in cells.collect()) == [
        (1, "Not Due", 700), (2, "1-30 Days", 0), (3, "31-60 Days", 0), (4, "61-90 Days", 0), (5, "90+ Days", -700)]
