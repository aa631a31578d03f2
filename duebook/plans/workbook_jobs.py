"""Spreadsheet jobs: decode a table (or folder) of .xlsx exports, validate them, and turn
each file into its three aging reports.

Decoding is the only Python step; it runs once per file inside the tasks and its output is
stored, so the as-of scan and the report aggregation read decoded rows instead of decoding
twice. Everything after decoding is the same Spark plan as for the line-item table, with
``file_path`` as the ledger key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from duebook.operators import aging, clean, reports
from duebook.session import passing_tables, scratch_path
from duebook.sources import sinks, tables, xlsx

FILE = ("file_path",)
FILE_REPORT_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    *[f for f in sinks.REPORT_SCHEMA.fields if f.name != "ledger_id"],
])


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "ledger_workbooks")


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ledger rows of every workbook: the six source columns as text, one ledger per file."""
    return xlsx.workbook_rows(_files(spark, data_dir))


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook: first sheet name, data rows, missing required headers, and ok."""
    return xlsx.workbook_checks(_files(spark, data_dir)).drop("error")


def file_reports(decoded: DataFrame) -> DataFrame:
    """The three reports of every file, positioned within file and report."""
    cleaned = clean.ledger_clean(decoded, keys=("file_path", "row_number"))
    aged = aging.aged_for_reports(cleaned, ledger=FILE)
    return reports.report_bundle(aged, ledger=FILE)


def workbook_aging_reports(spark: SparkSession, data_dir: str, run_date: dt.date | None = None,
                           out_root: str | None = None, files: DataFrame | None = None) -> DataFrame:
    """The whole export-to-report job for a set of workbooks.

    Decodes every file once (stored), records a check row per file (with an error naming
    any missing header), builds each file's reports against its own as-of date, and writes
    them under the run stamp, one section per report. Returns the stored reports.
    """
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    out_root = out_root or scratch_path(spark, "workbook-runs")
    files = files if files is not None else _files(spark, data_dir)
    with passing_tables(spark):
        decoded, checks = xlsx.read_workbooks(files)
        checks.write.mode("overwrite").parquet(sinks.run_dir(out_root, run_date, "checks"))
        sinks.write_reports(file_reports(decoded), out_root, run_date)
    out = sinks.read_run(spark, out_root, run_date, schema=FILE_REPORT_SCHEMA)
    return out.drop("run_stamp")
