"""Stored outputs: reports and summaries under a run stamp, and a report table kept current
by replacing whole ledgers.

A run is one directory ``run_stamp=<ddMMyyyy>`` under the output root, partitioned by
report inside. Writing a run overwrites that directory only, so a report that became empty
leaves nothing behind and other runs are untouched. Stored files carry no order; readers
use ``position``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duebook import config
from duebook.operators import aging, clean, reports
from duebook.session import bounded_broadcast, passing_tables, store

REPORT_SCHEMA = T.StructType([
    T.StructField("ledger_id", T.LongType()),
    T.StructField("supplier", T.StringType()),
    T.StructField("vendor_name", T.StringType()),
    *[T.StructField(c, T.DecimalType(30, 4)) for c in reports.MONEY_COLUMNS],
    T.StructField("position", T.IntegerType()),
])


def run_stamp(run_date: dt.date) -> str:
    return run_date.strftime(config.RUN_STAMP_FORMAT)


def run_dir(out_root: str, run_date: dt.date, kind: str = "reports") -> str:
    return f"{out_root.rstrip('/')}/{kind}/run_stamp={run_stamp(run_date)}"


def write_reports(bundle: DataFrame, out_root: str, run_date: dt.date, kind: str = "reports") -> None:
    """Write a run's reports partitioned by ``report``, replacing that run's directory whole."""
    (bundle.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("report").parquet(run_dir(out_root, run_date, kind)))


def read_run(spark: SparkSession, out_root: str, run_date: dt.date, kind: str = "reports",
             schema: T.StructType = REPORT_SCHEMA) -> DataFrame:
    """A stored run read back with ``run_stamp`` and ``report`` as text columns."""
    path = run_dir(out_root, run_date, kind)
    full = T.StructType(list(schema.fields) + [
        T.StructField("report", T.StringType()), T.StructField("run_stamp", T.StringType()),
    ])
    df = spark.read.schema(full).option("basePath", f"{out_root.rstrip('/')}/{kind}").parquet(path)
    lead = ["run_stamp", *[c for c in ("ledger_id", "file_path") if c in df.columns], "report"]
    return df.select(*lead, *[c for c in df.columns if c not in lead])


def write_summaries(summaries: DataFrame, out_root: str, run_date: dt.date) -> None:
    """Write a run's summaries beside its reports, replacing that run's summaries whole."""
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("report").parquet(run_dir(out_root, run_date, "summaries"))


SUMMARY_SCHEMA = T.StructType([
    T.StructField("ledger_id", T.LongType()),
    T.StructField("basis", T.StringType()),
    T.StructField("unit", T.StringType()),
    *[T.StructField(c, T.LongType()) for c in ("total",) + config.BUCKET_COLUMNS],
])


def read_summaries(spark: SparkSession, out_root: str, run_date: dt.date) -> DataFrame:
    """A run's stored summaries read back, without the run stamp."""
    df = read_run(spark, out_root, run_date, kind="summaries", schema=SUMMARY_SCHEMA)
    return df.select("ledger_id", "report", "basis", "unit", "total", *config.BUCKET_COLUMNS)


RUN_SCHEMA = T.StructType([T.StructField("section", T.StringType()), T.StructField("unit", T.StringType()), *REPORT_SCHEMA.fields])


def read_whole_run(spark: SparkSession, out_root: str, run_date: dt.date) -> DataFrame:
    """A run's reports and summaries, stored together, read back."""
    df = read_run(spark, out_root, run_date, kind="runs", schema=RUN_SCHEMA)
    return df.select("section", "ledger_id", "report", "position", "supplier", "vendor_name", "unit", *reports.MONEY_COLUMNS)


def _bundle_of(items: DataFrame) -> DataFrame:
    raw = items.select("ledger_id", "row_no", *config.AGING_COLUMNS)
    return reports.report_bundle(aging.aged_for_reports(clean.ledger_clean(raw)))


def upsert_ledgers(spark: SparkSession, items: DataFrame, cutoff, table_path: str) -> DataFrame:
    """Keep a stored report table current by replacing whole ledgers.

    The table is partitioned by ``ledger_id``. It is first built from rows loaded before
    ``cutoff``; then every ledger with a row at or after ``cutoff`` is recomputed over all
    its rows and its partition overwritten (dynamic partition overwrite), so vanished
    vendor lines disappear and untouched ledgers keep their files. Rerunning the update
    rewrites the same partitions with the same rows.
    """
    cut = F.lit(cutoff).cast("timestamp")
    initial = _bundle_of(items.where(F.col("loaded_at") < cut))
    initial.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("ledger_id").parquet(table_path)
    changed = items.where(F.col("loaded_at") >= cut).select("ledger_id").distinct()
    update_ledgers(spark, items, changed, table_path)
    return read_report_table(spark, table_path)


def update_ledgers(spark: SparkSession, items: DataFrame, changed: DataFrame, table_path: str) -> None:
    """Recompute the reports of the ``changed`` ledgers from all their rows and overwrite
    those ledgers' partitions of the stored table."""
    with passing_tables(spark):
        affected = items.join(bounded_broadcast(store(changed, "changed-ledgers")), "ledger_id", "left_semi")
        fresh = _bundle_of(affected)
        fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ledger_id").parquet(table_path)


def read_report_table(spark: SparkSession, table_path: str) -> DataFrame:
    schema = T.StructType([
        T.StructField("report", T.StringType()),
        *[f for f in REPORT_SCHEMA.fields if f.name != "ledger_id"],
        T.StructField("ledger_id", T.LongType()),
    ])
    df = spark.read.schema(schema).parquet(table_path)
    return df.select("ledger_id", "report", "supplier", "vendor_name", *reports.MONEY_COLUMNS, "position")
