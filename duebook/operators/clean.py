"""Cleaning steps over a raw ledger (keys plus the six aging columns as text).

Each step is a narrow projection; ``ledger_clean`` fuses them into one, so the whole
cleaning runs inside the scan's whole-stage-codegen span with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook import config
from duebook.functions import cleaning as fn

KEYS = ("ledger_id", "row_no")


def null_tokens(raw: DataFrame, keys: Sequence[str] = KEYS, tokens: Iterable[str] = config.NULL_TOKENS) -> DataFrame:
    """The six aging columns with spreadsheet null markers turned into nulls."""
    tokens = tuple(tokens)
    return raw.select(*keys, *[fn.null_tokens(c, tokens).alias(c) for c in config.AGING_COLUMNS])


def parse_dates(raw: DataFrame, keys: Sequence[str] = KEYS, formats: Iterable[str] = config.DATE_FORMATS) -> DataFrame:
    """Posting and payment dates parsed with the first matching format, else null."""
    formats = tuple(formats)
    return raw.select(
        *keys,
        fn.parse_timestamp(fn.null_tokens("posting_date"), formats).alias("posting_date"),
        fn.parse_timestamp(fn.null_tokens("payment_date"), formats).alias("payment_date"),
    )


def coerce_amount(raw: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The local amount as ``decimal(20,4)``; anything that is not a plain number is 0."""
    return raw.select(*keys, fn.coerce_amount(fn.null_tokens("amount_local")).alias("amount"))


def default_vendor_keys(raw: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Supplier ``N/A`` and vendor name ``Unknown`` where missing; other values unchanged."""
    return raw.select(
        *keys,
        fn.default_supplier(fn.null_tokens("supplier")).alias("supplier"),
        fn.default_vendor_name(fn.null_tokens("vendor_name")).alias("vendor_name"),
    )


def normalize_account(raw: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """G/L account with float-like and zero-padded numbers reduced to their digits."""
    return raw.select(*keys, fn.normalize_account(fn.null_tokens("gl_account")).alias("gl_account"))


def cleaned_columns(formats: Iterable[str] = config.DATE_FORMATS) -> list:
    """The cleaned aging columns as expressions over the raw text columns."""
    formats = tuple(formats)
    return [
        fn.default_supplier(fn.null_tokens("supplier")).alias("supplier"),
        fn.default_vendor_name(fn.null_tokens("vendor_name")).alias("vendor_name"),
        fn.normalize_account(fn.null_tokens("gl_account")).alias("gl_account"),
        fn.parse_timestamp(fn.null_tokens("posting_date"), formats).alias("posting_date"),
        fn.parse_timestamp(fn.null_tokens("payment_date"), formats).alias("payment_date"),
        fn.coerce_amount(fn.null_tokens("amount_local")).alias("amount"),
    ]


def ledger_clean(
    raw: DataFrame,
    keys: Sequence[str] = KEYS,
    formats: Iterable[str] = config.DATE_FORMATS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """The cleaned ledger, one row per input row (repeats kept).

    ``carry`` names extra input columns to pass through unchanged (such as ``loaded_at``).
    """
    return raw.select(*keys, *cleaned_columns(formats), *carry)


def in_report_scope(account_col: str = "gl_account") -> F.Column:
    """True for rows on either report account."""
    return F.col(account_col).isin(*config.REPORT_ACCOUNTS)
