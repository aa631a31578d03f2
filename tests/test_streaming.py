"""Streaming jobs reach the batch result and survive a stop and restart without duplicates."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from duebook.operators import access
from duebook.plans import ledger_jobs, stream_jobs
from duebook.sources import tables
from duebook.streaming import access_stream, ledger_stream


def _split(spark, data_dir, name, folder, parts=4):
    df = tables.read_table(spark, data_dir, name)
    key = "ledger_id" if name == "ap_line_items" else "request_id"
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part{i}")
        df.where(F.pmod(F.hash(key, "row_no" if name == "ap_line_items" else key), F.lit(parts)) == i).write.parquet(p)
        paths.append(p)
    return paths


def _land(src, dst, i):
    os.makedirs(dst, exist_ok=True)
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, f), os.path.join(dst, f"{i}-{f}"))


def test_ingest_restart_no_loss_no_duplicates(spark, small_dir, scratch):
    parts = _split(spark, small_dir, "ap_line_items", os.path.join(scratch, "parts"))
    landing = os.path.join(scratch, "landing")
    for i in (0, 1):
        _land(parts[i], landing, i)
    stream = ledger_stream.line_item_stream(spark, landing, max_files_per_trigger=1)
    ledger_stream.start_ingest(stream, f"{scratch}/cleaned", f"{scratch}/ck").awaitTermination()
    for i in (2, 3):
        _land(parts[i], landing, i)
    stream = ledger_stream.line_item_stream(spark, landing, max_files_per_trigger=1)
    ledger_stream.start_ingest(stream, f"{scratch}/cleaned", f"{scratch}/ck").awaitTermination()
    got = ledger_stream.read_cleaned_table(spark, f"{scratch}/cleaned").drop("loaded_at")
    want = ledger_jobs.cleaned(spark, small_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_report_refresh_equals_batch(spark, small_dir, scratch):
    parts = _split(spark, small_dir, "ap_line_items", os.path.join(scratch, "parts"))
    landing = os.path.join(scratch, "landing")
    for i, p in enumerate(parts):
        _land(p, landing, i)
        stream = ledger_stream.line_item_stream(spark, landing, max_files_per_trigger=1)
        ledger_stream.start_report_refresh(stream, f"{scratch}/state", f"{scratch}/reports", f"{scratch}/ck").awaitTermination()
    got = ledger_stream.read_reports(spark, f"{scratch}/reports")
    want = ledger_jobs.report_bundle(spark, small_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_amounts_of_a_batch_are_stored_as_they_come(spark, scratch):
    line = {"ledger_id": 1, "supplier": "7", "vendor_name": "Northwind", "gl_account": "31210100", "posting_date": "2024-01-31", "payment_date": "2024-01-01", "amount_local": "-2.5"}
    spark.createDataFrame([line | {"row_no": i} for i in range(3)], tables.LINE_ITEMS).coalesce(1).write.parquet(f"{scratch}/landing")
    stream = ledger_stream.line_item_stream(spark, f"{scratch}/landing")
    ledger_stream.start_report_refresh(stream, f"{scratch}/state", f"{scratch}/reports", f"{scratch}/ck").awaitTermination()
    assert spark.read.parquet(f"{scratch}/state/sums/level=0/slot=0").count() == 3
    assert [(r.report, float(r.days_1_30)) for r in ledger_stream.read_reports(spark, f"{scratch}/reports").collect()] == [("AP Aging", -7.5)]


def test_access_stream_equals_batch(spark, small_dir, scratch):
    parts = _split(spark, small_dir, "access_requests", os.path.join(scratch, "parts"), parts=3)
    landing = os.path.join(scratch, "landing")
    roster = tables.read_table(spark, small_dir, "roster_entries")
    for i, p in enumerate(parts):
        _land(p, landing, i)
        stream = access_stream.request_stream(spark, landing)
        access_stream.start_audit(stream, roster, f"{scratch}/audit", f"{scratch}/ck").awaitTermination()
    got = access_stream.read_audit(spark, f"{scratch}/audit")
    want = access.access_audit(tables.read_table(spark, small_dir, "access_requests"), roster).drop("requested_at")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_late_line_stream_equals_batch(spark, small_dir, scratch):
    from duebook.operators import audits

    parts = _split(spark, small_dir, "ap_line_items", os.path.join(scratch, "parts"))
    landing = os.path.join(scratch, "landing")
    for i in (3, 1, 0, 2):
        _land(parts[i], landing, i)
        stream = ledger_stream.line_item_stream(spark, landing)
        ledger_stream.start_late_line_audit(stream, f"{scratch}/loads", f"{scratch}/late", f"{scratch}/ck").awaitTermination()
    got = ledger_stream.read_late_lines(spark, f"{scratch}/late")
    want = audits.late_line_audit(tables.read_table(spark, small_dir, "ap_line_items"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_streams_read_tables_of_one_or_many_files(spark, small_dir, scratch):
    jobs = {"ap_line_items": (stream_jobs.ledger_stream_ingest, 5), "access_requests": (stream_jobs.access_audit_stream, 3)}
    tables.read_table(spark, small_dir, "roster_entries").write.parquet(f"{scratch}/roster_entries.parquet")
    for name, (job, parts) in jobs.items():
        tables.read_table(spark, small_dir, name).repartition(parts).write.parquet(f"{scratch}/{name}.parquet")
        one, many = job(spark, small_dir), job(spark, scratch)
        assert one.count() == many.count() == tables.read_table(spark, small_dir, name).count()
        assert one.exceptAll(many).count() == 0


def test_report_stream_starts_without_a_report_account(spark, small_dir, scratch):
    items = tables.read_table(spark, small_dir, "ap_line_items")
    items.where("gl_account = 'none'").unionByName(items.limit(5).withColumn("gl_account", F.lit("1"))).coalesce(1).write.parquet(f"{scratch}/ap_line_items.parquet")
    assert stream_jobs.ledger_stream_aging(spark, scratch).count() == 0
