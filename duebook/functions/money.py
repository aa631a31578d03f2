"""Column expressions for summary figures and presentation of amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_thousands(value: Column) -> Column:
    """A value in thousands, as a double, rounded half to even to a whole number."""
    return F.bround(value.cast("double") / F.lit(1000.0), 0).cast("bigint")


def convert_to_eur(total: Column, eur_rate: Column) -> Column:
    """An exact local total in EUR as a double (``eur_rate`` is local units per EUR);
    null when the rate is null."""
    return F.try_divide(total.cast("double"), eur_rate.cast("double"))


def thousands(total: Column) -> Column:
    """An exact total in thousands, rounded half to even to a whole number."""
    return round_thousands(total)


def eur_thousands(total: Column, eur_rate: Column) -> Column:
    """A local total converted to EUR (divided by the rate first, in double), then in
    thousands, rounded half to even."""
    return round_thousands(convert_to_eur(total, eur_rate))


def format_money(c: Column) -> Column:
    """Text with thousands separators and two decimals, rounded half to even.

    Rounding happens before formatting so that a value rounding to zero prints ``0.00``
    without a minus sign.
    """
    return F.format_number(F.bround(c, 2), 2)
