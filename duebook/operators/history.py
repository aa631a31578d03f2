"""Ledger analytics: distributions, approximate counts, month-end back-fill and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook import config
from duebook.session import bounded_broadcast

# Rank accuracy of the quantile sketch: error at most 1/QUANTILE_ACCURACY of the count.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Line items whose documents one task adds up.
LINES_PER_TASK = 250_000


def _ap_scope(aged: DataFrame) -> DataFrame:
    return aged.where(F.col("gl_account").isin(*config.REPORT_ACCOUNTS))


def days_overdue_quantiles(aged: DataFrame) -> DataFrame:
    """Per ledger, approximate p50, p90 and p99 of days overdue over AP-scope rows.

    ``percentile_approx`` is a mergeable sketch: each task summarises its rows and only the
    sketches are shuffled, so a large ledger is never gathered in one place.
    """
    rows = _ap_scope(aged).where(F.col("days").isNotNull())
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = rows.groupBy("ledger_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "ledger_id", "n",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def overdue_vendor_count_approx(aged: DataFrame) -> DataFrame:
    """Per ledger and bucket, an HyperLogLog++ estimate of distinct vendor lines and the exact
    line count."""
    rows = _ap_scope(aged)
    return rows.groupBy("ledger_id", "aging_bucket").agg(
        F.greatest(
            F.approx_count_distinct(F.struct("supplier", "vendor_name"), DISTINCT_RSD), F.lit(1)
        ).cast("bigint").alias("vendors"),
        F.count(F.lit(1)).alias("lines"),
    )


def _ceil_date(ts: F.Column) -> F.Column:
    """The first midnight at or after ``ts``, as a date."""
    d = F.to_date(ts)
    return F.when(ts == d.cast("timestamp_ntz"), d).otherwise(F.date_add(d, 1))


def aging_backfill_month_ends(clean: DataFrame) -> DataFrame:
    """AP aging totals per ledger at every month end up to its as-of date.

    Instead of re-aging every row at every month end (rows x months), each row emits at
    most six change events: where it starts counting (the month end of its posting date)
    and where it moves from one bucket to the next. Events are summed per (ledger, month
    end, bucket); a running sum over the month ends of each ledger gives the balances. The
    per-row work is constant whatever the history length, and the month grid is small.
    """
    dated = clean.where(F.col("posting_date").isNotNull())
    bounds = dated.groupBy("ledger_id").agg(
        F.min("posting_date").alias("_first"), F.max("posting_date").alias("_as_of")
    )
    as_of_day = F.to_date("_as_of")
    last_me = F.when(as_of_day == F.last_day(as_of_day), as_of_day).otherwise(
        F.last_day(F.add_months(as_of_day, -1))
    )
    bounds = bounds.select(
        "ledger_id", F.last_day(F.to_date("_first")).alias("first_me"), last_me.alias("last_me")
    ).where(F.col("first_me") <= F.col("last_me")).checkpoint(eager=True)

    scoped = dated.where(F.col("gl_account").isin(*config.REPORT_ACCOUNTS)).join(
        bounded_broadcast(bounds), "ledger_id"
    )
    start = F.last_day(F.to_date("posting_date"))
    pay = F.col("payment_date")

    def enter(days: int) -> F.Column:
        # First month end at which the row is at least ``days`` overdue; null without a
        # payment date (``greatest`` alone would skip the null and return ``start``).
        when = F.last_day(_ceil_date(pay + F.make_dt_interval(F.lit(days))))
        return F.when(pay.isNotNull(), F.greatest(start, when))

    none = F.lit(None).cast("date")
    # (bucket column, first month end in the bucket, first month end past it)
    spans = [
        (config.BUCKET_COLUMNS[0], start, enter(0)),
        (config.BUCKET_COLUMNS[1], enter(0), enter(31)),
        (config.BUCKET_COLUMNS[2], enter(31), enter(61)),
        (config.BUCKET_COLUMNS[3], enter(61), enter(91)),
        (config.BUCKET_COLUMNS[4], enter(91), none),
    ]
    events = []
    for name, lo, hi in spans:
        events.append(F.struct(F.lit(name).alias("b"), lo.alias("m"), F.col("amount").alias("v")))
        events.append(F.struct(F.lit(name).alias("b"), hi.alias("m"), (-F.col("amount")).alias("v")))
    exploded = scoped.select("ledger_id", "last_me", F.inline(F.array(*events)))
    live = exploded.where(F.col("m").isNotNull() & (F.col("m") <= F.col("last_me")))
    deltas = live.groupBy("ledger_id", "m").agg(
        *[F.sum(F.when(F.col("b") == c, F.col("v"))).alias(c) for c in config.BUCKET_COLUMNS]
    )

    grid = bounds.select(
        "ledger_id",
        F.explode(F.sequence(F.trunc("first_me", "month"), F.trunc("last_me", "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("_month"),
    ).select("ledger_id", F.last_day("_month").alias("month_end"))
    zero = F.lit(0).cast(config.TOTAL_MONEY_TYPE)
    merged = grid.join(deltas.withColumnRenamed("m", "month_end"), ["ledger_id", "month_end"], "left")
    running = Window.partitionBy("ledger_id").orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    cols = [
        F.coalesce(F.sum(F.coalesce(F.col(c), zero)).over(running), zero).cast(config.TOTAL_MONEY_TYPE).alias(c)
        for c in config.BUCKET_COLUMNS
    ]
    out = merged.select("ledger_id", "month_end", *cols)
    total = sum((F.col(c) for c in config.BUCKET_COLUMNS[1:]), F.col(config.BUCKET_COLUMNS[0]))
    return out.withColumn("total_balance", total.cast(config.TOTAL_MONEY_TYPE))


def aging_history(totals: DataFrame, as_of: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per company code, each ledger's AP aging total and its change from the previous one.

    Works on one row per ledger (totals of the AP Aging report), so the window over a
    company's uploads never sees line items.
    """
    ap = totals.where(F.col("report") == config.AP_AGING).select("ledger_id", "total_balance", "days_90_plus")
    dated = as_of.where(F.col("as_of").isNotNull())
    rows = ap.join(dated, "ledger_id").join(uploads.select("ledger_id", "company_code"), "ledger_id")
    w = Window.partitionBy("company_code").orderBy("as_of", "ledger_id")
    return rows.select(
        "company_code", "ledger_id", "as_of",
        F.col("total_balance").cast(config.TOTAL_MONEY_TYPE).alias("total_balance"),
        F.col("days_90_plus").cast(config.TOTAL_MONEY_TYPE).alias("days_90_plus"),
        F.lag("ledger_id").over(w).alias("previous_ledger_id"),
        (F.col("total_balance") - F.lag("total_balance").over(w)).cast(config.TOTAL_MONEY_TYPE).alias("change_total"),
    )


def current_ledgers(uploads: DataFrame) -> DataFrame:
    """Per company code, the upload with the latest ``uploaded_at`` (ties: larger ledger id)."""
    return uploads.groupBy("company_code").agg(
        F.max_by("ledger_id", F.struct("uploaded_at", "ledger_id")).alias("ledger_id")
    )


def current_company_aging(uploads: DataFrame, ap: DataFrame) -> DataFrame:
    """The AP aging rows of each company code's current ledger."""
    current = bounded_broadcast(current_ledgers(uploads))
    joined = ap.join(current, "ledger_id", "inner")
    return joined.select("company_code", "ledger_id", "supplier", "vendor_name",
                         *config.BUCKET_COLUMNS, "total_balance")


def open_item_changes(items: DataFrame, history: DataFrame) -> DataFrame:
    """Documents that are new, cleared or changed between each ledger and the company's one before.

    ``items`` is the cleaned ledger with ``document_number``, ``history`` the result of
    :func:`aging_history`. Each line counts for its own ledger and, with the opposite role, for the
    next one, so both sides meet in one aggregation and no documents are joined.

    Nearly every line is a document of its own, so adding up before the shuffle would only fill
    memory. The lines are dealt out by document first, to as many tasks as their number needs.
    """
    later = history.where(F.col("previous_ledger_id").isNotNull())
    roles = later.select("ledger_id", "company_code", F.col("ledger_id").alias("later"), F.lit(True).alias("now")).unionByName(
        later.select(F.col("previous_ledger_id").alias("ledger_id"), "company_code", F.col("ledger_id").alias("later"), F.lit(False).alias("now")))
    scoped = items.where(F.col("gl_account").isin(*config.REPORT_ACCOUNTS)).select("ledger_id", "supplier", "document_number", "amount")
    dealt = scoped.repartition(items.count() // LINES_PER_TASK + 1, "supplier", "document_number")
    lines = dealt.join(bounded_broadcast(roles), "ledger_id")
    total = lambda now: F.coalesce(F.sum(F.when(F.col("now") == now, F.col("amount"))), F.lit(0)).cast(config.TOTAL_MONEY_TYPE)
    documents = lines.groupBy("company_code", F.col("later").alias("ledger_id"), "supplier", "document_number").agg(
        total(False).alias("previous_amount"), total(True).alias("amount"), F.max("now").alias("_now"), F.min("now").alias("_only_now"))
    status = F.when(F.col("_only_now"), "new").when(~F.col("_now"), "cleared").when(F.col("amount") != F.col("previous_amount"), "changed")
    return documents.withColumn("status", status).where("status IS NOT NULL").select(
        "company_code", "ledger_id", "supplier", "document_number", "status", "previous_amount", "amount",
        (F.col("amount") - F.col("previous_amount")).cast(config.TOTAL_MONEY_TYPE).alias("change"))
