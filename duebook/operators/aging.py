"""As-of date per ledger and the aged ledger.

The as-of date is an aggregate over all rows of a ledger, taken before any account
filter. It is one row per ledger, checkpointed, and broadcast to the line items after a
size check, so the large side is not shuffled for the lookup. Beyond the bound, per-row
outputs use a shuffle join (AQE splits a hot ledger) and the reports pre-aggregate first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook import config
from duebook.functions import aging as fn
from duebook.session import BROADCAST_MAX_ROWS, bounded_broadcast, fits_broadcast

LEDGER = ("ledger_id",)


def as_of_date(clean: DataFrame, ledger: Sequence[str] = LEDGER) -> DataFrame:
    """One row per ledger: its latest valid posting date over all rows (null if none)."""
    return clean.groupBy(*ledger).agg(F.max("posting_date").alias("as_of"))


def attach_as_of(clean: DataFrame, ledger: Sequence[str] = LEDGER, as_of: DataFrame | None = None) -> DataFrame:
    """Every cleaned row with its ledger's ``as_of``, ``days`` overdue and ``aging_bucket``.

    The per-ledger as-of table is checkpointed (computed once, lineage cut) and broadcast
    when its row count is within bound; otherwise the join shuffles on the ledger key and
    AQE splits a skewed ledger.
    """
    if as_of is None:
        as_of = as_of_date(clean, ledger).checkpoint(eager=True)
    joined = clean.join(bounded_broadcast(as_of), list(ledger), "left")
    return joined.select(
        *clean.columns,
        F.col("as_of"),
        fn.days_overdue("payment_date", "as_of").alias("days"),
    ).withColumn("aging_bucket", fn.aging_bucket("payment_date", "days", "as_of"))


def aged_for_reports(clean: DataFrame, ledger: Sequence[str] = LEDGER,
                     max_broadcast_rows: int = BROADCAST_MAX_ROWS, as_of: DataFrame | None = None) -> DataFrame:
    """The aged ledger as the reports need it: report-account rows with bucket and amount.

    When the per-ledger as-of table fits the broadcast bound this is ``attach_as_of`` on the
    report-account rows (no shuffle of line items). Otherwise the rows are first summed per
    (ledger, supplier, vendor name, account, payment date) with map-side combining, since a
    row's bucket depends only on its payment date and its ledger's as-of date; only those
    sums are shuffled to meet the as-of table. Report totals are the same either way.
    """
    if as_of is None:
        as_of = as_of_date(clean, ledger).checkpoint(eager=True)
    scoped = clean.where(F.col("gl_account").isin(*config.REPORT_ACCOUNTS))
    if fits_broadcast(as_of, max_broadcast_rows):
        return age_amounts(scoped.select(*due_keys(ledger), "amount"), F.broadcast(as_of), ledger)
    return age_amounts(sum_by_due_date(scoped, ledger), as_of, ledger)


def due_keys(ledger: Sequence[str] = LEDGER) -> list[str]:
    """The columns that fix a report row's vendor line, account and bucket."""
    return [*ledger, "supplier", "vendor_name", "gl_account", "payment_date"]


def sum_by_due_date(rows: DataFrame, ledger: Sequence[str] = LEDGER) -> DataFrame:
    """Amounts summed per (ledger, supplier, vendor name, account, payment date)."""
    return rows.groupBy(*due_keys(ledger)).agg(F.sum("amount").alias("amount"))


def age_amounts(amounts: DataFrame, as_of: DataFrame, ledger: Sequence[str] = LEDGER) -> DataFrame:
    """Attach the as-of date, days overdue and bucket to amounts keyed by ``due_keys``."""
    joined = amounts.join(as_of, list(ledger), "left")
    return joined.select(
        *due_keys(ledger), "amount", "as_of", fn.days_overdue("payment_date", "as_of").alias("days"),
    ).withColumn("aging_bucket", fn.aging_bucket("payment_date", "days", "as_of"))


def days_overdue(aged: DataFrame, keys: Sequence[str] = ("ledger_id", "row_no")) -> DataFrame:
    return aged.select(*keys, "days")


def aging_bucket(aged: DataFrame, keys: Sequence[str] = ("ledger_id", "row_no")) -> DataFrame:
    return aged.select(*keys, "aging_bucket")
