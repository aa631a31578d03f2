"""Spreadsheet decoding and the file-to-report job, on workbooks built by the test."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from duebook.plans import workbook_jobs
from duebook.sources import xlsx
from xlsx_builder import build

HEAD = [("s", "Company Code"), ("s", "Payment date"), ("s", "Supplier"), ("s", "Vendor name"),
        ("s", "G/L Account"), ("s", "Posting Date"), ("s", "Amount in local currency")]


def _files(spark):
    good = build([
        HEAD,
        [("s", "EG10"), ("d", 45473.5), ("n", 1001.0), ("s", "Alder"), ("n", 31210100.0), ("d", 45473), ("n", -1234.5)],
        [("s", "EG10"), ("e", "#N/A"), ("i", "001001"), ("i", "Birch"), ("s", "16740100"), ("s", "2024-06-01"), ("s", "1,234.50")],
        [None, ("d", 45400), None, None, ("n", 31210100), ("d", 45400), ("n", 0.1)],
    ])
    old = build([HEAD, [("s", "X"), ("d", 0), ("n", 7), ("s", "C"), ("n", 31210100), ("d", 1), ("n", 5)]], date1904=True)
    missing = build([HEAD[:1] + HEAD[2:], [("s", "X"), ("n", 1), ("s", "C"), ("n", 31210100), ("d", 1), ("n", 5)]])
    broken = b"not a zip file"
    rows = [("good.xlsx", dt.datetime(2024, 7, 1), good), ("old.xlsx", dt.datetime(2024, 7, 1), old),
            ("missing.xlsx", dt.datetime(2024, 7, 1), missing), ("broken.xlsx", dt.datetime(2024, 7, 1), broken)]
    return spark.createDataFrame(rows, "file_path string, modified_at timestamp, content binary")


def test_decode_cells(spark):
    out = {(r.file_path, r.row_number): tuple(r)[2:] for r in xlsx.workbook_rows(_files(spark)).collect()}
    assert out[("good.xlsx", 1)] == ("1001", "Alder", "31210100", "2024-06-30 00:00:00", "2024-06-30 12:00:00", "-1234.5")
    assert out[("good.xlsx", 2)] == ("001001", "Birch", "16740100", "2024-06-01", None, "1,234.50")
    assert out[("good.xlsx", 3)] == (None, None, "31210100", "2024-04-18 00:00:00", "2024-04-18 00:00:00", "0.1")
    assert out[("old.xlsx", 1)] == ("7", "C", "31210100", "1904-01-02 00:00:00", "1904-01-01 00:00:00", "5")
    assert {k[0] for k in out} == {"good.xlsx", "old.xlsx"}


def test_validation(spark):
    out = {r.file_path: (r.sheet_name, r.data_rows, r.missing_columns, r.ok)
           for r in xlsx.workbook_checks(_files(spark)).collect()}
    assert out["good.xlsx"] == ("Data", 3, [], True)
    assert out["missing.xlsx"] == ("Data", 1, ["Payment date"], False)
    assert out["broken.xlsx"][3] is False


def test_file_reports(spark, scratch):
    out = workbook_jobs.workbook_aging_reports(spark, "", run_date=dt.date(2024, 7, 2), out_root=scratch,
                                               files=_files(spark))
    rows = {(r.file_path, r.report, r.supplier): (float(r.total_balance), r.position) for r in out.collect()}
    # good.xlsx: as-of 2024-06-30; the zero-amount row still forms a vendor line.
    assert rows[("good.xlsx", "AP Aging", "1001")] == (-1234.5, 1)
    assert rows[("good.xlsx", "AP Aging", "001001")] == (0.0, 2)
    assert rows[("good.xlsx", "Downpayments", "001001")] == (0.0, 1)
    assert ("good.xlsx", "Debit Balances", "N/A") in rows
    assert not any(k[0] == "missing.xlsx" for k in rows)


def test_damaged_sheet_leaves_other_files_alone(spark):
    files = _files(spark).where("file_path = 'good.xlsx'")
    # A workbook whose sheet breaks off in its middle, made for the test.
    whole, cut = zipfile.ZipFile(io.BytesIO(files.first().content)), io.BytesIO()
    with zipfile.ZipFile(cut, "w") as out:
        for name in whole.namelist():
            data = whole.read(name)
            out.writestr(name, data[: len(data) * 2 // 3] if "worksheets/" in name else data)
    both = files.unionByName(spark.createDataFrame([("cut.xlsx", dt.datetime(2024, 7, 1), cut.getvalue())], files.schema))
    assert {r.file_path for r in xlsx.workbook_rows(both).collect()} == {"good.xlsx"}
    assert {r.file_path: r.error is None for r in xlsx.workbook_checks(both).collect()} == {"good.xlsx": True, "cut.xlsx": False}


def locked(content):
    """The workbook with every entry marked as encrypted, as a password-protected archive has it (made for the test)."""
    data = bytearray(content)
    for mark, flags in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        at = data.find(mark)
        while at >= 0:
            data[at + flags] |= 1
            at = data.find(mark, at + 4)
    return bytes(data)


def test_unreadable_files_are_listed_and_others_read(spark):
    good = _files(spark).where("file_path = 'good.xlsx'")
    content = bytes(good.first().content)
    bad = {"locked.xlsx": locked(content), "empty.xlsx": b"", "none.xlsx": None, "cut.xlsx": content[: len(content) // 2]}
    files = good.unionByName(spark.createDataFrame([(name, None, c) for name, c in bad.items()], good.schema)).coalesce(1)
    rows, checks = xlsx.read_workbooks(files)
    assert {r.file_path for r in rows.collect()} == {"good.xlsx"} and rows.count() == 3
    found = {r.file_path: r.error for r in checks.collect()}
    assert found.pop("good.xlsx") is None and set(found) == set(bad) and all(e.startswith("unreadable workbook") for e in found.values())
    assert "password" in found["locked.xlsx"] or "encrypted" in found["locked.xlsx"]


def test_each_file_is_decoded_once(spark, scratch):
    reads = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    files = _files(spark)
    counted = files.mapInArrow(count, files.schema)
    workbook_jobs.workbook_aging_reports(spark, "", run_date=dt.date(2024, 7, 2), out_root=scratch, files=counted).collect()
    assert reads.value == 4
