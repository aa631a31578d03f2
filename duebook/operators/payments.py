"""Follow-up lists for payment planning and review, built on the cleaned and aged ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook import config
from duebook.functions.aging import days_overdue
from duebook.session import bounded_broadcast

MICROS_PER_WEEK = 7 * 86_400_000_000


def stale_prepayments(aged: DataFrame, threshold_days: int = 90) -> DataFrame:
    """Prepayment lines older than the threshold whose supplier has no later payables line.

    The age runs from the posting date to the ledger's as-of date. Payables are reduced to one
    date per ledger and supplier before the join, so the line items are not shuffled while
    those dates fit a broadcast.
    """
    payables = aged.where(F.col("gl_account") == config.PAYABLES_ACCOUNT)
    latest = payables.groupBy("ledger_id", "supplier").agg(F.max("posting_date").alias("last_payables_date")).checkpoint(eager=True)
    old = aged.where(F.col("gl_account") == config.PREPAYMENT_ACCOUNT).withColumn("age_days", days_overdue("posting_date", "as_of")).where(F.col("age_days") > threshold_days)
    joined = old.join(bounded_broadcast(latest), ["ledger_id", "supplier"], "left")
    quiet = joined.where(F.col("last_payables_date").isNull() | (F.col("last_payables_date") <= F.col("posting_date")))
    return quiet.select("ledger_id", "row_no", "supplier", "vendor_name", "posting_date", "amount", "age_days", "last_payables_date")


def cash_requirements(aged: DataFrame, current: DataFrame, rates: DataFrame) -> DataFrame:
    """Payables of each company's current ledger that are overdue or fall due in each coming week.

    ``current`` names one ledger per company code. ``Week 1`` ends exactly seven days after the
    as-of date. Lines are summed per ledger and period before companies and rates are attached.
    """
    ahead = F.timestamp_diff("MICROSECOND", F.col("as_of"), F.col("payment_date"))
    week = F.call_function("div", ahead + F.lit(MICROS_PER_WEEK - 1), F.lit(MICROS_PER_WEEK))
    period = (
        F.when(F.col("payment_date").isNull(), "No date")
        .when(F.col("aging_bucket") != config.BUCKETS[0], "Overdue")
        .otherwise(F.concat(F.lit("Week "), week.cast("string")))
    )
    payables = aged.where(F.col("gl_account") == config.PAYABLES_ACCOUNT)
    sums = payables.groupBy("ledger_id", period.alias("period")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(config.TOTAL_MONEY_TYPE).alias("amount_local")
    )
    joined = sums.join(current, "ledger_id").join(rates.select("ledger_id", "currency", "eur_rate"), "ledger_id", "left")
    return joined.select(
        "company_code", "period", "ledger_id", "currency", "lines", "amount_local",
        (F.col("amount_local").cast("double") / F.col("eur_rate")).alias("amount_eur"),
    )


def duplicate_invoices(clean: DataFrame) -> DataFrame:
    """Documents of one company and supplier that owe exactly the same amount.

    ``clean`` is the cleaned ledger with ``company_code`` and ``document_number``. A document
    delivered several times counts once.
    """
    group = ["company_code", "supplier", "amount"]
    owed = clean.where((F.col("gl_account") == config.PAYABLES_ACCOUNT) & (F.col("amount") < 0))
    documents = owed.groupBy(*group, "document_number").agg(F.min("posting_date").alias("posting_date")).checkpoint(eager=True)
    suspects = documents.groupBy(*group).agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") >= 2)
    return documents.join(suspects, group).select(*group, "document_number", "posting_date", "documents")


def vendor_exposure_trend(ap: DataFrame, as_of: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per supplier, the AP aging total in each of a company's successive ledgers.

    ``growing_uploads`` counts the ledgers in a row, up to this one, in which the supplier was
    owed more overdue money than in the ledger before. The windows hold one row per ledger.
    """
    money = config.TOTAL_MONEY_TYPE
    overdue = sum((F.col(c) for c in config.BUCKET_COLUMNS[2:]), F.col(config.BUCKET_COLUMNS[1]))
    sums = ap.groupBy("ledger_id", "supplier").agg(
        F.sum("total_balance").cast(money).alias("total_balance"), F.sum(overdue).cast(money).alias("overdue_balance")
    ).checkpoint(eager=True)
    dated = sums.select("ledger_id").distinct().join(as_of.where(F.col("as_of").isNotNull()), "ledger_id")
    order = Window.partitionBy("company_code").orderBy("as_of", "ledger_id")
    ledgers = dated.join(uploads.select("ledger_id", "company_code"), "ledger_id").withColumn("_nth", F.row_number().over(order)).checkpoint(eager=True)

    one = Window.partitionBy("company_code", "supplier").orderBy("_nth")
    follows = F.coalesce(F.lag("_nth").over(one) == F.col("_nth") - 1, F.lit(False))
    rows = sums.join(bounded_broadcast(ledgers), "ledger_id").withColumns({"_follows": follows, "_before": F.lag("overdue_balance").over(one)})
    before = F.when(F.col("_follows"), F.col("_before")).otherwise(F.lit(0).cast(money))
    rows = rows.withColumn("overdue_change", F.when(F.col("_nth") > 1, F.col("overdue_balance") - before).cast(money))
    rows = rows.withColumn("_grows", F.coalesce(F.col("overdue_change") < 0, F.lit(False)))
    rows = rows.withColumn("_streak", F.sum(F.when(F.col("_grows") & F.col("_follows"), 0).otherwise(1)).over(one))
    streak = Window.partitionBy("company_code", "supplier", "_streak").orderBy("_nth")
    return rows.select(
        "company_code", "ledger_id", "as_of", "supplier", "total_balance", "overdue_balance", "overdue_change",
        F.sum(F.col("_grows").cast("bigint")).over(streak).alias("growing_uploads"),
    )


def payment_proposal(aged: DataFrame, allocated: DataFrame, debit: DataFrame, duplicates: DataFrame, days_ahead: int = 7) -> DataFrame:
    """Due invoices with what prepayments leave to pay, and the reason to hold one back, if any.

    ``aged`` holds the aged lines of the ledgers to pay, with ``company_code`` and
    ``document_number``. An invoice is due if it is overdue or its payment date comes at most
    ``days_ahead`` days after the as-of date. It is held if its vendor owes the company money
    (``debit``), or if it may be booked twice (``duplicates``).
    """
    soon = F.col("payment_date") <= F.col("as_of") + F.make_dt_interval(F.lit(days_ahead))
    due = (F.col("aging_bucket") != config.BUCKETS[0]) | F.coalesce(soon, F.lit(False))
    invoices = aged.where((F.col("gl_account") == config.PAYABLES_ACCOUNT) & (F.col("amount") < 0) & due).dropDuplicates(["ledger_id", "row_no"])
    left = allocated.where("prepayment_row_no IS NULL").select("ledger_id", F.col("invoice_row_no").alias("row_no"), F.col("amount").alias("to_pay"))
    vendor, booking = ["ledger_id", "supplier", "vendor_name"], ["company_code", "supplier", "amount", "document_number"]
    marked = (invoices.join(left, ["ledger_id", "row_no"])
              .join(bounded_broadcast(debit.select(*vendor, F.lit(True).alias("_debit"))), vendor, "left")
              .join(bounded_broadcast(duplicates.select(*booking, F.lit(True).alias("_twice"))), booking, "left"))
    hold = F.when(F.col("_debit"), "debit balance").when(F.col("_twice"), "duplicate")
    return marked.select("company_code", "ledger_id", "row_no", "supplier", "vendor_name", "document_number", "payment_date", "to_pay", hold.alias("hold"))
