"""Declared schemas of the stored tables, and readers that infer nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINE_ITEMS = T.StructType([
    T.StructField("ledger_id", T.LongType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("company_code", T.StringType()),
    T.StructField("supplier", T.StringType()),
    T.StructField("vendor_name", T.StringType()),
    T.StructField("document_number", T.StringType()),
    T.StructField("document_type", T.StringType()),
    T.StructField("gl_account", T.StringType()),
    T.StructField("posting_date", T.StringType()),
    T.StructField("payment_date", T.StringType()),
    T.StructField("amount_local", T.StringType()),
    T.StructField("local_currency", T.StringType()),
    T.StructField("item_text", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

UPLOADS = T.StructType([
    T.StructField("ledger_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("company_code", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("eur_rate", T.DoubleType()),
    T.StructField("uploaded_by", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
])

CURRENCY_RATES = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("list_position", T.IntegerType()),
    T.StructField("default_eur_rate", T.DoubleType()),
])

WORKBOOKS = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

ROSTER = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("added_date", T.DateType()),
])

ACCESS_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("email_input", T.StringType()),
])

ROSTER_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("changed_by", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("role", T.StringType()),
])

ROSTER_REQUESTS = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("submitted_by", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("name", T.StringType()),
])

SCHEMAS = {
    "ap_line_items": LINE_ITEMS,
    "ap_uploads": UPLOADS,
    "currency_rates": CURRENCY_RATES,
    "ledger_workbooks": WORKBOOKS,
    "roster_entries": ROSTER,
    "access_requests": ACCESS_REQUESTS,
    "roster_changes": ROSTER_CHANGES,
    "roster_requests": ROSTER_REQUESTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
