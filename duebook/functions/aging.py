"""Column expressions that age a line item against its ledger's as-of date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook import config


def days_overdue(payment_date: Column | str, as_of: Column | str) -> Column:
    """Whole days from the payment date to the as-of date, rounded toward minus infinity.

    A due time 12 hours after a midnight as-of is day -1 and one 30.5 days before it is day 30
    (``datediff`` would say 0 and 31). Both are wall-clock times, whatever the session's time
    zone: moved back by the due time of day, their calendar dates differ by the whole days.
    """
    pay = (F.col(payment_date) if isinstance(payment_date, str) else payment_date).cast("timestamp_ntz")
    ref = (F.col(as_of) if isinstance(as_of, str) else as_of).cast("timestamp_ntz")
    time_of_day = pay - pay.cast("date").cast("timestamp_ntz")
    return F.datediff(ref - time_of_day, pay).cast("bigint")


def aging_bucket(payment_date: Column | str, days: Column | str, as_of: Column | str) -> Column:
    """One of the five bucket labels.

    No payment date, or a negative day count, is ``Not Due``; a payment date without an
    as-of date is ``90+ Days``; days 0..30, 31..60 and 61..90 fill the middle buckets.
    """
    pay = F.col(payment_date) if isinstance(payment_date, str) else payment_date
    d = F.col(days) if isinstance(days, str) else days
    ref = F.col(as_of) if isinstance(as_of, str) else as_of
    not_due, b30, b60, b90, b90p = config.BUCKETS
    u30, u60, u90 = config.BUCKET_UPPER_DAYS
    return (
        F.when(pay.isNull(), F.lit(not_due))
        .when(ref.isNull(), F.lit(b90p))
        .when(d < 0, F.lit(not_due))
        .when(d <= u30, F.lit(b30))
        .when(d <= u60, F.lit(b60))
        .when(d <= u90, F.lit(b90))
        .otherwise(F.lit(b90p))
    )
