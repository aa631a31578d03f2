"""Sources and stored outputs: declared-schema scans, run-stamp replacement, ledger upserts,
roster seeding."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from duebook.operators import aging, clean, reports
from duebook.plans import ledger_jobs, roster_jobs
from duebook.sources import sinks, tables
from duebook.sources.ledger import MissingColumnError, ledger_scan
from ledger_rows import golden_raw


def _full_items(spark, raw, loaded_at):
    return raw.select(
        "ledger_id", "row_no", F.lit("EG10").alias("company_code"), "supplier", "vendor_name",
        F.lit("D").alias("document_number"), F.lit("KR").alias("document_type"), "gl_account",
        "posting_date", "payment_date", "amount_local", F.lit("EGP").alias("local_currency"),
        F.lit(None).cast("string").alias("item_text"), F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
    )


def test_scan_reads_csv_columns_by_name(spark, scratch):
    row = {"amount_local": "-5", "gl_account": "31210100", "extra": "x", "row_no": "2", "ledger_id": "1", "supplier": "7",
           "vendor_name": "A", "payment_date": "2024-01-02", "posting_date": "2024-01-01"}
    spark.createDataFrame([tuple(row.values())], list(row)).write.option("header", "true").csv(f"{scratch}/few")
    got = ledger_scan(spark, f"{scratch}/few", fmt="csv").first().asDict()
    assert got == {c: int(v) if c in ("row_no", "ledger_id") else v for c, v in row.items() if c != "extra"}


def test_scan_requires_columns_and_reads_csv(spark, scratch):
    items = _full_items(spark, golden_raw(spark), dt.datetime(2024, 7, 1))
    items.write.option("header", "true").csv(f"{scratch}/csv")
    raw = ledger_scan(spark, f"{scratch}/csv", fmt="csv")
    assert raw.columns == ["ledger_id", "row_no", "supplier", "vendor_name", "gl_account", "posting_date",
                           "payment_date", "amount_local"]
    assert raw.count() == golden_raw(spark).count()
    items.drop("payment_date").write.parquet(f"{scratch}/missing")
    with pytest.raises(MissingColumnError, match="payment_date"):
        ledger_scan(spark, f"{scratch}/missing")


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_run_stamp_is_replaced_whole(spark, scratch, mode, request):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.sources.partitionOverwriteMode"))
    day = dt.date(2024, 7, 2)
    full = reports.report_bundle(aging.attach_as_of(clean.ledger_clean(golden_raw(spark))))
    sinks.write_reports(full, scratch, day)
    sinks.write_reports(full, scratch, dt.date(2024, 7, 3))
    # Second run of the same day: the debit report is now empty and must leave nothing behind.
    sinks.write_reports(full.where(F.col("report") != "Debit Balances"), scratch, day)
    again = sinks.read_run(spark, scratch, day)
    assert again.where("report = 'Debit Balances'").count() == 0
    assert set(r.run_stamp for r in again.collect()) == {"02072024"}
    assert sinks.read_run(spark, scratch, dt.date(2024, 7, 3)).where("report = 'Debit Balances'").count() == 1
    assert not os.path.exists(f"{sinks.run_dir(scratch, day)}/report=Debit%20Balances")


def test_upsert_equals_full_and_is_idempotent(spark, small_dir, scratch):
    items = tables.read_table(spark, small_dir, "ap_line_items")
    cutoff = items.agg(F.percentile_approx(F.unix_micros("loaded_at"), 0.5)).first()[0]
    cutoff = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=cutoff)
    table = f"{scratch}/table"
    stored = sinks.upsert_ledgers(spark, items, cutoff, table)
    want = ledger_jobs.report_bundle(spark, small_dir)
    assert stored.exceptAll(want).count() == 0 and want.exceptAll(stored).count() == 0
    changed = items.where(F.col("loaded_at") >= F.lit(cutoff)).select("ledger_id").distinct()
    sinks.update_ledgers(spark, items, changed, table)
    again = sinks.read_report_table(spark, table)
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0


def test_roster_seeded_only_when_absent(spark, scratch):
    path = f"{scratch}/roster"
    seeded = roster_jobs.load_or_seed(spark, path, run_date=dt.date(2024, 1, 1))
    assert [tuple(r) for r in seeded.collect()] == [(1, "root@example.com", "Administrator", "Admin", dt.date(2024, 1, 1))]
    kept = roster_jobs.load_or_seed(spark, path, admin_email="other@example.com", run_date=dt.date(2025, 1, 1))
    assert [r.email for r in kept.collect()] == ["root@example.com"]


def test_scan_reads_catalog_tables(spark):
    golden_raw(spark).createOrReplaceTempView("ledger_items_view")
    raw = ledger_scan(spark, "ledger_items_view", fmt="table")
    assert raw.count() == golden_raw(spark).count()
    golden_raw(spark).drop("amount_local").createOrReplaceTempView("ledger_items_short")
    with pytest.raises(MissingColumnError, match="amount_local"):
        ledger_scan(spark, "ledger_items_short", fmt="table")
