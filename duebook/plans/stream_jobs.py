"""Streaming jobs over a folder of stored tables, run until the input is drained.

Each job reads its table as a file stream (only that table's files in the folder), runs
with an ``availableNow`` trigger, and returns the resulting table read back. Outputs and
checkpoints go under the shared work folder unless given; a rerun with the same
checkpoint resumes and adds nothing already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.session import scratch_path
from duebook.sources import tables
from duebook.streaming import access_stream, ledger_stream, workbook_stream


def _landing(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """The folder to watch and the files in it: a table is one file or a folder of part files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{name}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (path.toString(), "*.parquet") if files.getFileStatus(path).isDirectory() else (data_dir, path.getName())


def ledger_stream_ingest(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Clean line items as they land into an append-only cleaned table."""
    out_root = out_root or scratch_path(spark, "ledger-stream")
    items = ledger_stream.line_item_stream(spark, *_landing(spark, data_dir, "ap_line_items"))
    ledger_stream.start_ingest(items, f"{out_root}/cleaned", f"{out_root}/_checkpoint").awaitTermination()
    return ledger_stream.read_cleaned_table(spark, f"{out_root}/cleaned")


def ledger_stream_aging(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Keep every ledger's three reports current as line items arrive."""
    out_root = out_root or scratch_path(spark, "ledger-reports-stream")
    items = ledger_stream.line_item_stream(spark, *_landing(spark, data_dir, "ap_line_items"))
    q = ledger_stream.start_report_refresh(items, f"{out_root}/state", f"{out_root}/reports",
                                           f"{out_root}/_checkpoint")
    q.awaitTermination()
    return ledger_stream.read_reports(spark, f"{out_root}/reports")


def access_audit_stream(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Decide login attempts as they arrive against the roster snapshot."""
    out_root = out_root or scratch_path(spark, "access-stream")
    requests = access_stream.request_stream(spark, *_landing(spark, data_dir, "access_requests"))
    roster = tables.read_table(spark, data_dir, "roster_entries")
    access_stream.start_audit(requests, roster, f"{out_root}/audit", f"{out_root}/_checkpoint").awaitTermination()
    return access_stream.read_audit(spark, f"{out_root}/audit")


def workbook_stream_ingest(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Decode each newly landed workbook once and add its rows."""
    out_root = out_root or scratch_path(spark, "workbook-stream")
    files = workbook_stream.stored_file_stream(spark, *_landing(spark, data_dir, "ledger_workbooks"))
    workbook_stream.start_ingest(files, out_root, f"{out_root}/_checkpoint").awaitTermination()
    return workbook_stream.read_rows(spark, out_root)
