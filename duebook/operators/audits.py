"""Data-quality audits of ledger exports, all single aggregations with map-side combine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook import config
from duebook.functions import cleaning as fn
from duebook.functions.cleaning import strip_space
from duebook.session import bounded_broadcast


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def coercion_audit(raw: DataFrame) -> DataFrame:
    """Per ledger, how many values cleaning defaulted, nulled or zeroed (repeats included)."""
    supplier = fn.null_tokens("supplier")
    name = fn.null_tokens("vendor_name")
    posting = fn.null_tokens("posting_date")
    payment = fn.null_tokens("payment_date")
    amount = fn.null_tokens("amount_local")
    account = fn.normalize_account(fn.null_tokens("gl_account"))
    return raw.groupBy("ledger_id").agg(
        F.count(F.lit(1)).alias("lines"),
        _count_if(supplier.isNull()).alias("supplier_defaulted"),
        _count_if(name.isNull()).alias("name_defaulted"),
        _count_if(posting.isNull()).alias("posting_missing"),
        _count_if(posting.isNotNull() & fn.parse_timestamp(posting).isNull()).alias("posting_unparsed"),
        _count_if(payment.isNull()).alias("payment_missing"),
        _count_if(payment.isNotNull() & fn.parse_timestamp(payment).isNull()).alias("payment_unparsed"),
        _count_if(amount.isNull()).alias("amount_missing"),
        _count_if(amount.isNotNull() & (fn.coerce_amount(amount) == 0) & ~fn.is_plain_number(amount)
                  ).alias("amount_zeroed"),
        _count_if(account.isNull() | ~account.isin(*config.REPORT_ACCOUNTS)).alias("account_unmatched"),
    )


def account_mapping_audit(raw: DataFrame) -> DataFrame:
    """One row per raw account text (after null markers): its normalised value and scope."""
    counted = raw.groupBy(fn.null_tokens("gl_account").alias("raw_account")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    normalized = fn.normalize_account("raw_account")
    scope = (
        F.when(normalized == config.PREPAYMENT_ACCOUNT, "prepayment")
        .when(normalized == config.PAYABLES_ACCOUNT, "payables")
        .otherwise("none")
    )
    return counted.select("raw_account", normalized.alias("normalized_account"), scope.alias("scope"), "lines")


def vendor_name_variants(clean: DataFrame) -> DataFrame:
    """Suppliers with two or more distinct vendor names, across all ledgers.

    Counted first per (supplier, name) with partial aggregation, so a supplier holding a
    large share of rows is reduced to a handful of names before it is grouped.
    """
    per_name = clean.groupBy("supplier", "vendor_name").agg(F.count(F.lit(1)).alias("_n"))
    per_supplier = per_name.groupBy("supplier").agg(
        F.sort_array(F.collect_list("vendor_name")).alias("names"),
        F.sum("_n").alias("lines"),
    )
    return per_supplier.where(F.size("names") >= 2).select("supplier", "names", "lines")


def row_fingerprint(df: DataFrame) -> list:
    """Two independent hashes (64 + 32 bits) of every column of a row.

    Each column is hashed together with a null flag, because Spark's hashes skip nulls and
    rows such as (null, 'x') and ('x', null) would otherwise hash alike.
    """
    parts = []
    for c in df.columns:
        parts.extend([F.col(c), F.col(c).isNull()])
    return [F.xxhash64(*parts).alias("_fp64"), F.hash(*parts).alias("_fp32")]


def supplier_number_variants(clean: DataFrame) -> DataFrame:
    """Numeric supplier numbers that differ only by leading zeros (``001000040`` and
    ``1000040``). Reports keep such spellings apart as different vendors, so this lists them
    for review: the number without leading zeros, its spellings in code-point order, and the
    line count over all ledgers. Counted per spelling first, so hot suppliers are combined
    map-side.
    """
    numeric = clean.where(F.col("supplier").rlike(r"\A[0-9]+\z"))
    per_spelling = numeric.groupBy("supplier").agg(F.count(F.lit(1)).alias("_n"))
    stripped = F.regexp_extract("supplier", r"\A0*([0-9]*)", 1)
    keyed = per_spelling.withColumn("supplier_number", F.when(stripped == "", F.lit("0")).otherwise(stripped))
    grouped = keyed.groupBy("supplier_number").agg(
        F.sort_array(F.collect_list("supplier")).alias("variants"), F.sum("_n").alias("lines")
    )
    return grouped.where(F.size("variants") >= 2)


def repeated_line_audit(items: DataFrame) -> DataFrame:
    """Groups of rows identical in every column, with the amount the repeats add.

    Rows are grouped by (ledger_id, row_no) and a 96-bit fingerprint of the whole row, so
    the shuffle carries a few narrow columns instead of every column of every row (partial
    aggregation cannot shrink a table whose rows are mostly unique). Identical rows always
    share a fingerprint; two different rows with the same (ledger_id, row_no) would have to
    collide on all 96 bits to be merged.
    """
    groups = items.groupBy("ledger_id", "row_no", *row_fingerprint(items)).agg(
        F.count(F.lit(1)).alias("copies"), F.first("amount_local").alias("amount_local")
    ).where(F.col("copies") >= 2)
    amount = fn.coerce_amount(fn.null_tokens("amount_local"))
    return groups.select(
        "ledger_id", "row_no", "copies", amount.alias("amount"),
        (amount * (F.col("copies") - 1)).cast(config.REPORT_MONEY_TYPE).alias("extra_amount"),
    )


def late_line_audit(items: DataFrame, lateness_hours: int = 24) -> DataFrame:
    """Per ledger: rows, rows landing more than ``lateness_hours`` after its first row, and
    the first and last load times.

    The first load time per ledger is a small table, checked for size and broadcast back.
    """
    first = items.groupBy("ledger_id").agg(F.min("loaded_at").alias("first_loaded_at")).checkpoint(eager=True)
    joined = items.select("ledger_id", "loaded_at").join(bounded_broadcast(first), "ledger_id")
    late = F.col("loaded_at") > F.col("first_loaded_at") + F.make_dt_interval(F.lit(0), F.lit(lateness_hours))
    return joined.groupBy("ledger_id").agg(
        F.count(F.lit(1)).alias("lines"),
        _count_if(late).alias("late_lines"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def currency_consistency_audit(resolved: DataFrame, items: DataFrame) -> DataFrame:
    """Per upload: its resolved currency, the distinct currencies of its line items, and
    whether the two agree."""
    code = F.upper(strip_space(F.col("local_currency")))
    distinct = items.select("ledger_id", code.alias("cur")).where(F.col("cur").isNotNull()).distinct()
    per_ledger = distinct.groupBy("ledger_id").agg(F.sort_array(F.collect_list("cur")).alias("line_currencies"))
    joined = resolved.select("ledger_id", F.col("currency").alias("upload_currency")).join(
        per_ledger, "ledger_id", "left"
    )
    lines = F.coalesce(F.col("line_currencies"), F.array().cast("array<string>"))
    return joined.select(
        "ledger_id", "upload_currency", lines.alias("line_currencies"),
        (lines == F.array(F.col("upload_currency"))).alias("consistent"),
    )


def zeroed_amounts(aged: DataFrame) -> DataFrame:
    """Lines of the report accounts that count as zero because of how their amount is written.

    ``aged`` is the aged ledger with ``amount_local`` as stored. ``amount_meant`` is the amount
    behind thousands separators, a trailing minus or parentheses, and null for other text.
    """
    text = fn.null_tokens("amount_local")
    lost = aged.where(F.col("gl_account").isin(*config.REPORT_ACCOUNTS) & text.isNotNull() & fn.plain_amount(text).isNull())
    return lost.select("ledger_id", "row_no", "supplier", "vendor_name", "gl_account", "aging_bucket", "amount_local", fn.meant_amount("amount_local").alias("amount_meant"))
