"""Which invoices a vendor's prepayments pay for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook import config
from duebook.operators.ranking import carry_forward, running_total
from duebook.session import bounded_broadcast, store

VENDOR = ("ledger_id", "supplier")


def prepayment_allocation(cleaned: DataFrame) -> DataFrame:
    """Settle each supplier's invoices with its prepayments, oldest first on both sides.

    Prepayments are positive lines of the prepayment account, invoices negative ones of the
    payables account; rows of one ledger_id and row_no are copies and count once. Returns (ledger_id,
    supplier, prepayment_row_no, invoice_row_no, amount), where one row_no is null for what stays open.

    Laid end to end, each line of a side covers a stretch of that side's running total. A
    prepayment settles an invoice where their stretches overlap. The ends of all stretches cut the
    line into pieces, and a piece belongs to the next end of either side, so there are at most
    as many pieces as lines, and a supplier with very many lines is spread over several tasks.
    """
    side = (F.when((F.col("gl_account") == config.PREPAYMENT_ACCOUNT) & (F.col("amount") > 0), "paid")
            .when((F.col("gl_account") == config.PAYABLES_ACCOUNT) & (F.col("amount") < 0), "owed"))
    lines = cleaned.select(*VENDOR, "row_no", "posting_date", F.abs("amount").alias("size"), side.alias("side")).where("side IS NOT NULL")
    ends = store(running_total(lines.dropDuplicates(["ledger_id", "row_no"]), [*VENDOR, "side"], [F.asc_nulls_last("posting_date"), "row_no"], "size", "upto"), "settled-lines")
    sides = ("paid", "owed")
    line = F.struct("row_no", (F.col("upto") - F.col("size")).alias("since"))
    cuts = ends.groupBy(*VENDOR, "upto").agg(*[F.max(F.when(F.col("side") == s, line)).alias(s) for s in sides])
    pieces = carry_forward(cuts, VENDOR, [F.desc("upto")], sides)
    totals = ends.groupBy(*VENDOR).agg(*[F.coalesce(F.max(F.when(F.col("side") == s, F.col("upto"))), F.lit(0)).alias(f"all_{s}") for s in sides])
    # Where a side is used up, the piece begins at its end or at the other side's line.
    since = F.greatest(*[F.coalesce(f"{s}.since", f"all_{s}") for s in sides])
    return pieces.join(bounded_broadcast(totals), list(VENDOR)).select(
        *VENDOR, F.col("paid.row_no").alias("prepayment_row_no"), F.col("owed.row_no").alias("invoice_row_no"), (F.col("upto") - since).cast(config.AMOUNT_TYPE).alias("amount"))
