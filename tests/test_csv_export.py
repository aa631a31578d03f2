"""Exported CSV files hold every text unchanged (names with odd characters are made up for the tests)."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os

import pytest

from duebook.operators import reports
from duebook.plans import ledger_jobs
from duebook.sources import csv_export

DAY = dt.date(2024, 7, 1)
ODD = ["a,b", 'say "hi"', '"', '""', "back\\slash", '\\"', "two\nlines", "cr\r\nlf", "lone\rreturn", "  spaces\t", "007", "N/A", "null", "漢字 é", "'", "#1", "-", "a;b", "\n", " "]


def bundle(spark, rows):
    money = [f"CAST({k} * 1234.5 AS DECIMAL(30,4)) AS {c}" for k, c in enumerate(reports.MONEY_COLUMNS)]
    return spark.createDataFrame(rows, "ledger_id long, report string, supplier string, vendor_name string, position int").selectExpr("*", *money)


def test_odd_texts_survive_and_reruns_replace_a_run(spark, scratch):
    rows = [(ledger, report, name, ODD[-i - 1], i + 1) for ledger in (1, 2) for report in ("AP Aging", "Debit Balances") for i, name in enumerate(ODD)]
    csv_export.write_export(bundle(spark, rows[::-1]).repartition(4), scratch, DAY)
    csv_export.write_export(bundle(spark, rows[:3]), scratch, DAY + dt.timedelta(days=1))
    got = csv_export.read_export(spark, scratch, DAY).collect()
    assert {(r.ledger_id, r.report, r.supplier, r.vendor_name, r.position) for r in got} == set(rows) and len(got) == len(rows)
    assert {(r.not_due, r.total_balance) for r in got} == {("0.00", "6,172.50")}

    files = glob.glob(f"{scratch}/exports/run_stamp=01072024/ledger_id=*/report=*/*.csv")
    assert len(files) == 4
    with open(next(f for f in files if "ledger_id=1" in f and "AP" in f), newline="", encoding="utf-8") as f:
        records = list(csv.reader(f))
    assert records[0] == ["Supplier", "Vendor name", "Not Due", "1-30 Days", "31-60 Days", "61-90 Days", "90+ Days", "Total Balance"]
    assert [r[:2] for r in records[1:]] == [[name, ODD[-i - 1]] for i, name in enumerate(ODD)]

    csv_export.write_export(bundle(spark, rows[:2]), scratch, DAY)
    assert csv_export.read_export(spark, scratch, DAY).count() == 2
    assert csv_export.read_export(spark, scratch, DAY + dt.timedelta(days=1)).count() == 3


def test_unfinished_export_is_refused(spark, scratch):
    csv_export.write_export(bundle(spark, [(1, "AP Aging", "s", "v", 1)]), scratch, DAY)
    os.remove(f"{scratch}/exports/run_stamp=01072024/_SUCCESS")
    with pytest.raises(FileNotFoundError):
        csv_export.read_export(spark, scratch, DAY)


def test_export_equals_the_formatted_reports(spark, small_dir):
    exported = {(r.ledger_id, r.report, r.supplier, r.vendor_name): r for r in ledger_jobs.report_export(spark, small_dir).collect()}
    shown = ledger_jobs.format_amounts(spark, small_dir).collect()
    places = {(r.ledger_id, r.report, r.supplier, r.vendor_name): r.position for r in ledger_jobs.report_bundle(spark, small_dir).collect()}
    assert {k: r.position for k, r in exported.items()} == places and len(shown) == len(exported)
    for r in shown:
        mine = exported[r.ledger_id, r.report, r.supplier, r.vendor_name]
        assert [mine[c] for c in reports.MONEY_COLUMNS] == [r[c] for c in reports.MONEY_COLUMNS]
