"""The raw ledger: line items with the six aging columns as stored text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from duebook import config
from duebook.sources import tables


class MissingColumnError(ValueError):
    """A required ledger column is absent from the input."""


def require_columns(df: DataFrame, required: Sequence[str] = config.AGING_COLUMNS) -> None:
    """Fail, naming every missing column, unless ``df`` has all required columns."""
    require_columns_named(df.columns, required)


def raw_ledger(df: DataFrame, keys: Sequence[str] = ("ledger_id", "row_no")) -> DataFrame:
    """Check the six aging columns and keep only the keys and those columns, untouched."""
    require_columns(df, tuple(keys) + config.AGING_COLUMNS)
    return df.select(*keys, *config.AGING_COLUMNS)


def ledger_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load a line-item table with its declared schema and return the raw ledger columns.

    The stored file's own column list is checked first (a declared schema alone would turn
    a missing column into nulls), then the data is read with the declared types. Parquet
    (the default), CSV with a header row, and catalog tables (``fmt="table"``, ``path``
    being the table name) are accepted.
    """
    if fmt == "table":
        return raw_ledger(spark.read.table(path))
    if fmt == "csv":
        present = spark.read.option("header", "true").csv(path).columns
        reader = spark.read.option("header", "true").option("enforceSchema", "false")
    else:
        present = spark.read.format(fmt).load(path).columns
        reader = spark.read
    require_columns_named(present, ("ledger_id", "row_no") + config.AGING_COLUMNS)
    schema = tables.LINE_ITEMS
    if fmt == "csv":  # columns are matched by position, so the file's own header gives their order
        schema = T.StructType([schema[c] if c in schema.names else T.StructField(c, T.StringType()) for c in present])
    df = reader.schema(schema).format(fmt).load(path)
    return raw_ledger(df)


def require_columns_named(present: Sequence[str], required: Sequence[str]) -> None:
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnError("missing required ledger column(s): " + ", ".join(missing))


def line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``ap_line_items`` table of ``data_dir``, all columns."""
    return tables.read_table(spark, data_dir, "ap_line_items")
