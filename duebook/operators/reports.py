"""Per-vendor aging reports over the aged ledger.

All three reports come out of one aggregation per vendor line (conditional sums per
account and bucket); partial aggregation runs before the only shuffle, so a supplier holding
a large share of the rows costs no more than a small one. Positions are ranked without
putting a whole ledger in one task (see ``ranking``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook import config
from duebook.functions.money import format_money
from duebook.operators.ranking import positions
from duebook.session import bounded_broadcast

LEDGER = ("ledger_id",)
VENDOR = ("supplier", "vendor_name")
MONEY_COLUMNS = config.BUCKET_COLUMNS + ("total_balance",)


def _bucket_sums(amount_type: str = config.REPORT_MONEY_TYPE) -> list:
    zero = F.lit(0).cast(amount_type)
    sums = [
        F.coalesce(F.sum(F.when(F.col("aging_bucket") == label, F.col("amount"))), zero)
        .cast(amount_type)
        .alias(name)
        for label, name in zip(config.BUCKETS, config.BUCKET_COLUMNS)
    ]
    return sums


def _with_total(df: DataFrame, amount_type: str = config.REPORT_MONEY_TYPE) -> DataFrame:
    total = sum((F.col(c) for c in config.BUCKET_COLUMNS[1:]), F.col(config.BUCKET_COLUMNS[0]))
    return df.withColumn("total_balance", total.cast(amount_type))


def filter_account_set(aged: DataFrame, accounts: Sequence[str] = config.REPORT_ACCOUNTS) -> DataFrame:
    """Rows on any of ``accounts`` (cleaned account text compared exactly)."""
    return aged.where(F.col("gl_account").isin(*accounts))


def filter_account(aged: DataFrame, account: str = config.PAYABLES_ACCOUNT) -> DataFrame:
    """Rows on one account."""
    return aged.where(F.col("gl_account") == account)


def aging_pivot(rows: DataFrame, ledger: Sequence[str] = LEDGER) -> DataFrame:
    """Sum of amount per (ledger, supplier, vendor name) and bucket, one column per bucket.

    Conditional sums instead of ``pivot()``: one aggregation, one shuffle, and the five
    bucket columns always present in order (0 when a line has nothing in a bucket).
    """
    return rows.groupBy(*ledger, *VENDOR).agg(*_bucket_sums())


def dense_buckets(pivot: DataFrame, ledger: Sequence[str] = LEDGER) -> DataFrame:
    """The pivot in long form: exactly five rows per vendor line, one per bucket in order,
    with 0 where the line has nothing in that bucket."""
    cells = [F.struct(F.lit(i + 1).alias("bucket_order"), F.lit(label).alias("aging_bucket"),
                      F.col(name).alias("amount"))
             for i, (label, name) in enumerate(zip(config.BUCKETS, config.BUCKET_COLUMNS))]
    return pivot.select(*ledger, *VENDOR, F.inline(F.array(*cells)))


def total_balance(pivot: DataFrame) -> DataFrame:
    """Add ``total_balance``, the sum of the five bucket columns."""
    return _with_total(pivot)


def filter_positive_total(report: DataFrame) -> DataFrame:
    """Vendor lines whose exact total is strictly positive (applied after aggregation)."""
    return report.where(F.col("total_balance") > 0)


def aging_report(aged: DataFrame, accounts: Sequence[str], ledger: Sequence[str] = LEDGER) -> DataFrame:
    """One row per (ledger, supplier, vendor name) over rows on ``accounts``, five bucket sums."""
    return total_balance(aging_pivot(filter_account_set(aged, accounts), ledger))


def ap_aging(aged: DataFrame, ledger: Sequence[str] = LEDGER) -> DataFrame:
    """Both accounts, so prepayments net against payables. Zero-total vendor lines stay."""
    return aging_report(aged, config.REPORT_ACCOUNTS, ledger)


def prepayment_aging(aged: DataFrame, ledger: Sequence[str] = LEDGER) -> DataFrame:
    """The prepayment account alone, any sign."""
    return aging_report(aged, (config.PREPAYMENT_ACCOUNT,), ledger)


def debit_balances(aged: DataFrame, ledger: Sequence[str] = LEDGER) -> DataFrame:
    """The payables account alone, vendor lines whose exact total is strictly positive."""
    return filter_positive_total(aging_report(aged, (config.PAYABLES_ACCOUNT,), ledger))


def report_rows(aged: DataFrame, ledger: Sequence[str] = LEDGER) -> DataFrame:
    """All three reports, labelled by ``report``, from one aggregation (no position).

    One ``groupBy(ledger, supplier, vendor)`` computes the five bucket sums separately for
    the prepayment and the payables account, plus each account's row count. Each vendor
    line then yields its report rows by projection: AP Aging (both accounts added),
    Downpayments (if it has prepayment rows) and Debit Balances (if it has payables rows
    and their exact total is positive). One shuffle, and each line item is aggregated once.
    """
    acct = F.col("gl_account")
    scoped = aged.where(acct.isin(*config.REPORT_ACCOUNTS))
    zero = F.lit(0).cast(config.REPORT_MONEY_TYPE)
    sums = []
    for tag, account in (("p", config.PREPAYMENT_ACCOUNT), ("q", config.PAYABLES_ACCOUNT)):
        on_account = acct == account
        sums.append(F.count(F.when(on_account, F.lit(1))).alias(f"{tag}_n"))
        for label, name in zip(config.BUCKETS, config.BUCKET_COLUMNS):
            hit = on_account & (F.col("aging_bucket") == label)
            sums.append(F.coalesce(F.sum(F.when(hit, F.col("amount"))), zero).alias(f"{tag}_{name}"))
    per_line = scoped.groupBy(*ledger, *VENDOR).agg(*sums)

    def report(name: str, values: list, keep) -> F.Column:
        cells = [v.cast(config.REPORT_MONEY_TYPE).alias(c) for v, c in zip(values, config.BUCKET_COLUMNS)]
        total = sum(values[1:], values[0]).cast(config.REPORT_MONEY_TYPE).alias("total_balance")
        return F.when(keep, F.struct(F.lit(name).alias("report"), *cells, total))

    pre = [F.col(f"p_{c}") for c in config.BUCKET_COLUMNS]
    pay = [F.col(f"q_{c}") for c in config.BUCKET_COLUMNS]
    both = [a + b for a, b in zip(pre, pay)]
    pay_total = sum(pay[1:], pay[0])
    reports_of_line = F.array_compact(F.array(
        report(config.AP_AGING, both, F.lit(True)),
        report(config.DOWNPAYMENTS, pre, F.col("p_n") > 0),
        report(config.DEBIT_BALANCES, pay, (F.col("q_n") > 0) & (pay_total > 0)),
    ))
    out = per_line.select(*ledger, *VENDOR, F.inline(reports_of_line))
    return out.select(*ledger, "report", *VENDOR, *MONEY_COLUMNS)


def sort_key() -> list:
    """Most owed first, ties broken by supplier then vendor name (code-point order)."""
    return [F.col("total_balance").asc(), F.col("supplier").asc(), F.col("vendor_name").asc()]


def with_positions(rows: DataFrame, ledger: Sequence[str] = LEDGER) -> DataFrame:
    """Add ``position``, the 1-based rank inside each ledger and report."""
    return positions(rows, [*ledger, "report"], sort_key())


def report_bundle(aged: DataFrame, ledger: Sequence[str] = LEDGER) -> DataFrame:
    """All three reports of every ledger with their ``position``."""
    ranked = with_positions(report_rows(aged, ledger), ledger)
    return ranked.select(*ledger, "report", *VENDOR, *MONEY_COLUMNS, "position")


def sort_by_balance(bundle: DataFrame, ledger: Sequence[str] = LEDGER) -> DataFrame:
    """The order of each report as a ``position`` column, with the keys and the total."""
    return bundle.select(*ledger, "report", *VENDOR, "total_balance", "position")


def report_totals(rows: DataFrame, ledger: Sequence[str] = LEDGER) -> DataFrame:
    """Exact column totals per ledger and report; an empty report has no row."""
    return rows.groupBy(*ledger, "report").agg(
        F.count(F.lit(1)).alias("vendor_lines"),
        *[F.sum(c).cast(config.TOTAL_MONEY_TYPE).alias(c) for c in MONEY_COLUMNS],
    )


def format_amounts(rows: DataFrame, ledger: Sequence[str] = LEDGER) -> DataFrame:
    """Presentation copy with money as text: ``-1,234,567.50``, ``0.00``."""
    return rows.select(*ledger, "report", *VENDOR, *[format_money(F.col(c)).alias(c) for c in MONEY_COLUMNS])


def debit_balance_lines(aged: DataFrame, debit: DataFrame, ledger: Sequence[str] = LEDGER) -> DataFrame:
    """The aged payables rows behind every debit-balance vendor line.

    A semi join on (ledger, supplier, vendor name). The report side holds one row per
    vendor line; it is broadcast after a size check, so the line items are not shuffled.
    Beyond the bound the join shuffles on the vendor key and AQE splits a hot supplier.
    """
    payables = aged.where(F.col("gl_account") == config.PAYABLES_ACCOUNT)
    keys = bounded_broadcast(debit.select(*ledger, *VENDOR))
    lines = payables.join(keys, [*ledger, *VENDOR], "left_semi")
    return lines.select(
        *ledger, "row_no", *VENDOR, "posting_date", "payment_date", "amount", "days", "aging_bucket"
    )


def top_overdue_vendors(ap: DataFrame, k: int = 10, ledger: Sequence[str] = LEDGER, salt_buckets: int = 64) -> DataFrame:
    """Per ledger, the ``k`` vendor lines owing the most in the ``90+ Days`` bucket.

    Two-step top-k: rows are first cut to the best ``k`` within (ledger, salt) sub-groups,
    where the salt is a hash of the vendor key, so no task ever holds a whole ledger; the
    second step ranks at most ``salt_buckets * k`` candidates per ledger.
    """
    from pyspark.sql import Window

    owed = ap.where(F.col("days_90_plus") < 0).withColumn(
        "_salt", F.pmod(F.xxhash64(*VENDOR), F.lit(salt_buckets))
    )
    order = [F.col("days_90_plus").asc(), F.col("supplier").asc(), F.col("vendor_name").asc()]
    first = Window.partitionBy(*ledger, "_salt").orderBy(*order)
    candidates = owed.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(*ledger).orderBy(*order)
    ranked = candidates.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
    return ranked.select(*ledger, F.col("rank").cast("int"), *VENDOR, "days_90_plus", "total_balance")
