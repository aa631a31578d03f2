"""Streaming ledgers: clean line items as they land, and keep every ledger's reports current.

Progress lives in each query's checkpoint folder, so a stopped query restarts where it
left off. Outputs are written so that a replayed micro-batch replaces its own earlier
output instead of adding to it: the file sink's commit log for the cleaned table, and
state slots (overwritten on replay, see :mod:`duebook.streaming.state`) inside ``foreachBatch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from duebook import config
from duebook.operators import aging, audits, clean, reports
from duebook.session import bounded_broadcast
from duebook.sources import sinks, tables
from duebook.streaming.state import StreamState

# Sums of amounts; wide enough to be summed again whenever batches are merged.
SUM_TYPE = "decimal(38,4)"


def line_item_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Line-item files landing in ``folder`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(tables.LINE_ITEMS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def cleaned_stream(items: DataFrame) -> DataFrame:
    """Each arriving row cleaned like the batch ledger, with its ``loaded_at``."""
    raw = items.select("ledger_id", "row_no", "posting_date", "payment_date", "amount_local",
                       "supplier", "vendor_name", "gl_account", "loaded_at")
    return clean.ledger_clean(raw, carry=("loaded_at",))


def start_ingest(items: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append cleaned rows to a Parquet table; the file sink commits each batch exactly once."""
    writer = (
        cleaned_stream(items).writeStream.format("parquet").outputMode("append")
        .option("path", table_path).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _merged_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*aging.due_keys()).agg(F.sum("amount").cast(SUM_TYPE).alias("amount"))


def _merged_as_of(as_of: DataFrame) -> DataFrame:
    return as_of.groupBy("ledger_id").agg(F.max("as_of").alias("as_of"))


def _refresh_reports(batch: DataFrame, batch_id: int, state_root: str, reports_path: str) -> None:
    cleaned = cleaned_stream(batch)
    # 1. Keep this batch's state: its amounts by vendor line, account and payment date (all a
    #    report needs), and each ledger's latest posting date over all its rows. Amounts are
    #    stored as they come and summed when batches are merged, which saves a shuffle here.
    scoped = cleaned.where(F.col("gl_account").isin(*config.REPORT_ACCOUNTS))
    sums, as_of = StreamState(f"{state_root}/sums", _merged_sums), StreamState(f"{state_root}/as_of", _merged_as_of)
    new_sums = sums.add(batch_id, scoped.select(*aging.due_keys(), F.col("amount").cast(SUM_TYPE).alias("amount")))
    new_as_of = as_of.add(batch_id, aging.as_of_date(cleaned))
    # 2. Rebuild the reports of every ledger that this batch touched from the merged state; a
    #    later posting date moves the as-of date of the whole ledger.
    touched = new_as_of.select("ledger_id")
    dates = as_of.of_ledgers(batch_id, touched, new_as_of.schema)
    # The reports add the amounts up themselves, so those of several batches need no merging first.
    amounts = sums.rows_of_ledgers(batch_id, touched, new_sums.schema)
    bundle = reports.report_bundle(aging.age_amounts(amounts, bounded_broadcast(dates)))
    _dynamic_overwrite(bundle, reports_path)


def start_report_refresh(items: DataFrame, state_root: str, reports_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep a report table (partitioned by ledger) current as line items arrive.

    Each micro-batch stores its amounts, then rebuilds and replaces the reports of the ledgers
    it touched from all stored amounts. These are summed per (vendor line, account, payment
    date) whenever batches are merged, so the work per batch grows with the number of those
    keys and with the rows of the few batches that are not merged yet. No row is dropped for
    being late: a late row simply refreshes its ledger.
    """
    writer = (
        items.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, i: _refresh_reports(df, i, state_root, reports_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _dynamic_overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ledger_id").parquet(path)


def _refresh_late_lines(batch: DataFrame, batch_id: int, loads_root: str, table_path: str,
                        lateness_hours: int) -> None:
    loads = StreamState(loads_root, lambda rows: rows)
    new = loads.add(batch_id, batch.select("ledger_id", "loaded_at"))
    touched = loads.of_ledgers(batch_id, new.select("ledger_id").distinct(), new.schema)
    _dynamic_overwrite(audits.late_line_audit(touched, lateness_hours), table_path)


def start_late_line_audit(items: DataFrame, loads_root: str, table_path: str, checkpoint: str,
                          lateness_hours: int = 24, available_now: bool = True) -> StreamingQuery:
    """Keep the per-ledger late-line counts current as line items land.

    A row landing before a ledger's earliest row so far moves that ledger's first load
    time, so counts cannot be updated by addition alone: each micro-batch stores its load
    times (overwritten if replayed) and recomputes the ledgers it touched. No row is ever
    discarded for being late.
    """
    writer = items.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, i: _refresh_late_lines(df, i, loads_root, table_path, lateness_hours)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_late_lines(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select("ledger_id", "lines", "late_lines", "first_loaded_at", "last_loaded_at")


def read_cleaned_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(
        "ledger_id", "row_no", "supplier", "vendor_name", "gl_account", "posting_date",
        "payment_date", "amount", "loaded_at",
    )


def read_reports(spark: SparkSession, reports_path: str) -> DataFrame:
    return sinks.read_report_table(spark, reports_path)
