"""Workbooks read from a folder of .xlsx files, in batch and as a restartable stream."""

from __future__ import annotations

import os

from duebook.sources import xlsx
from duebook.streaming import workbook_stream
from xlsx_builder import build

HEAD = [("s", "Supplier"), ("s", "Vendor name"), ("s", "G/L Account"), ("s", "Posting Date"),
        ("s", "Payment date"), ("s", "Amount in local currency")]


def _write(folder, name, n):
    rows = [HEAD] + [[("n", 1000 + i), ("s", f"V{i}"), ("n", 31210100), ("d", 45400 + i), ("d", 45430 + i),
                      ("n", i + 0.5)] for i in range(n)]
    with open(os.path.join(folder, name), "wb") as f:
        f.write(build(rows))


def test_batch_folder(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(os.path.join(folder, "2024"))
    _write(folder, "a.xlsx", 3)
    _write(os.path.join(folder, "2024"), "b.xlsx", 2)
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not a workbook")
    rows = xlsx.workbook_rows(xlsx.binary_files(spark, folder)).collect()
    assert sorted((os.path.basename(r.file_path), r.row_number) for r in rows) == [
        ("a.xlsx", 1), ("a.xlsx", 2), ("a.xlsx", 3), ("b.xlsx", 1), ("b.xlsx", 2)]


def test_stream_folder_restart(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    out = os.path.join(scratch, "out")
    _write(folder, "a.xlsx", 3)
    workbook_stream.start_ingest(workbook_stream.xlsx_folder_stream(spark, folder), out, f"{out}/_ck").awaitTermination()
    _write(folder, "b.xlsx", 2)
    workbook_stream.start_ingest(workbook_stream.xlsx_folder_stream(spark, folder), out, f"{out}/_ck").awaitTermination()
    workbook_stream.start_ingest(workbook_stream.xlsx_folder_stream(spark, folder), out, f"{out}/_ck").awaitTermination()
    got = sorted((os.path.basename(r.file_path), r.row_number) for r in workbook_stream.read_rows(spark, out).collect())
    assert got == [("a.xlsx", 1), ("a.xlsx", 2), ("a.xlsx", 3), ("b.xlsx", 1), ("b.xlsx", 2)]
    checks = workbook_stream.read_checks(spark, out).collect()
    assert sorted(os.path.basename(r.file_path) for r in checks) == ["a.xlsx", "b.xlsx"]
