"""Reports as CSV files that a person can open, one for each ledger and report.

A run lies under ``<out>/exports/run_stamp=<ddMMyyyy>/ledger_id=<id>/report=<name>/``. Every
value is quoted, and quotes inside are doubled, so spreadsheet programs and :func:`read_export`
see each text exactly as it is: commas, line breaks, leading zeros and surrounding spaces included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duebook import config
from duebook.functions.money import format_money
from duebook.operators.reports import MONEY_COLUMNS, VENDOR
from duebook.session import bounded_broadcast, passing_tables, path_exists, store
from duebook.sources.sinks import run_dir

FILE_KEYS = ("ledger_id", "report")
HEADINGS = ("Supplier", "Vendor name", *config.BUCKETS, "Total Balance")
_COLUMNS = (*VENDOR, *MONEY_COLUMNS)
_FORMAT = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_export(bundle: DataFrame, out_root: str, run_date: dt.date) -> None:
    """Write a report bundle as one file per ledger and report, replacing the run of that date whole.

    Rows are in the order of ``position`` and amounts are text with thousands separators. All rows
    are ready before the files of an earlier run are replaced, and ``_SUCCESS`` marks a whole run.
    """
    texts = [F.col(c).alias(h) for c, h in zip(VENDOR, HEADINGS)] + [format_money(F.col(c)).alias(h) for c, h in zip(MONEY_COLUMNS, HEADINGS[len(VENDOR):])]
    with passing_tables(bundle.sparkSession):
        rows = store(bundle.select(*FILE_KEYS, "position", *texts), "export-rows")
        # All rows of a file meet in one task, which sorts them on disk if need be and streams them out.
        files = rows.repartition(*FILE_KEYS).sortWithinPartitions(*FILE_KEYS, "position").drop("position")
        (files.write.mode("overwrite").option("partitionOverwriteMode", "static").option("maxRecordsPerFile", 0)
         .partitionBy(*FILE_KEYS).options(**_FORMAT, quoteAll=True).csv(run_dir(out_root, run_date, "exports")))


def read_export(spark: SparkSession, out_root: str, run_date: dt.date) -> DataFrame:
    """A run's files read back, one row per record; ``position`` is its place in its file, from 1."""
    path = run_dir(out_root, run_date, "exports")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        raise FileNotFoundError(f"no whole export at {path}")
    schema = T.StructType([*[T.StructField(c, T.StringType()) for c in _COLUMNS], T.StructField("ledger_id", T.LongType()), T.StructField("report", T.StringType())])
    rows = spark.read.schema(schema).options(**_FORMAT, multiLine=True).csv(path)
    # A file with line breaks inside values is read by one task from its start, so ids follow its order.
    rows = store(rows.withColumn("_id", F.monotonically_increasing_id()), "export-read")
    first = rows.groupBy(*FILE_KEYS).agg(F.min("_id").alias("_first"))
    place = (F.col("_id") - F.col("_first") + 1).cast("int").alias("position")
    return rows.join(bounded_broadcast(first), list(FILE_KEYS)).select(*FILE_KEYS, place, *_COLUMNS)
