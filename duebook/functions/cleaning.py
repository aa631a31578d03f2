"""Column expressions that clean raw ledger text. All are built-in Spark expressions.

Every function takes and returns a ``Column`` so that the whole cleaning step stays in one
whole-stage-codegen span next to the Parquet scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook import config

# Leading or trailing Unicode white space (spaces, tabs, line breaks, no-break spaces).
SURROUNDING_SPACE = r"(?U)\A\s+|\s+\z"
# A plain decimal number: optional sign, ASCII digits with an optional point, optional exponent.
PLAIN_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A number as people write it: digits, perhaps in groups of three, with at most one sign or parentheses.
_DIGITS = r"(([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]*)?|\.[0-9]+)"
WRITTEN_NUMBER = rf"\A([+-]?{_DIGITS}|{_DIGITS}-|\({_DIGITS}\))\z"
# Account text made of ASCII digits with at most one point and at least one digit.
NUMERIC_ACCOUNT = r"\A([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# The digits before the point, without leading zeros.
ACCOUNT_DIGITS = r"\A0*([0-9]*)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: Column | str, tokens: Iterable[str] = config.NULL_TOKENS) -> Column:
    """Null when the whole text equals a spreadsheet null marker, else the text unchanged."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), SURROUNDING_SPACE, "")


# Patterns made only of fixed-width numeric fields and literal separators; brackets mark optional parts.
_FIXED_WIDTH = re.compile(r"(yyyy|MM|dd|HH|mm|ss|[^A-Za-z'\[\]])+")


def parse_timestamp(c: Column | str, formats: Iterable[str] = config.DATE_FORMATS) -> Column:
    """The first format that matches the whole text as a real date and time, else null.

    ``try_to_timestamp`` matches the whole text and rejects impossible calendar dates and
    serial numbers; the result is the wall-clock time without a time zone. A fixed-width
    format is only tried on text of its exact length, which skips failing parse attempts.
    """
    c = _col(c)
    exact_cast = _session_zone_has_fixed_offset()
    parsed = []
    for fmt in formats:
        valid = F.try_to_timestamp(c, F.lit(fmt))
        # Under a zone with daylight-saving gaps the zoned parse would shift a wall-clock
        # time inside a gap; there the validated text is parsed again without a zone.
        value = valid.cast("timestamp_ntz") if exact_cast else F.when(valid.isNotNull(), F.to_timestamp_ntz(c, F.lit(fmt)))
        if _FIXED_WIDTH.fullmatch(fmt):
            value = F.when(F.length(c) == len(fmt), value)
        parsed.append(value)
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def _session_zone_has_fixed_offset() -> bool:
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    zone = spark.conf.get("spark.sql.session.timeZone") if spark is not None else "UTC"
    return zone in ("UTC", "GMT", "Z", "Etc/UTC", "Etc/GMT") or zone.startswith(("+", "-", "UTC+", "UTC-", "GMT+", "GMT-"))


def plain_amount(c: Column | str) -> Column:
    """The amount as ``decimal(20,4)``; null if the text is not a plain number or does not fit."""
    c = _col(c)
    # Fast path: most amounts are already plain numbers; only the rest pay for the strip.
    stripped = strip_space(c)
    return (
        F.when(c.rlike(PLAIN_NUMBER), c.try_cast(config.AMOUNT_TYPE))
        .when(stripped.rlike(PLAIN_NUMBER), stripped.try_cast(config.AMOUNT_TYPE))
    )


def coerce_amount(c: Column | str) -> Column:
    """The amount as ``decimal(20,4)``; text that is not a plain number, or does not fit, is 0."""
    return F.coalesce(plain_amount(c), F.lit(0).cast(config.AMOUNT_TYPE))


def meant_amount(c: Column | str) -> Column:
    """The amount of a text as people write it: with thousands separators, a trailing minus or in parentheses."""
    text = strip_space(c)
    value = F.regexp_replace(text, "[-+(),]", "").try_cast(config.AMOUNT_TYPE)
    return F.when(text.rlike(WRITTEN_NUMBER), F.when(text.rlike(r"\A[-(]|-\z"), -value).otherwise(value)).cast(config.AMOUNT_TYPE)


def is_plain_number(c: Column | str) -> Column:
    """True when the text, without surrounding white space, is a plain number."""
    return F.coalesce(strip_space(_col(c)).rlike(PLAIN_NUMBER), F.lit(False))


def default_supplier(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(config.DEFAULT_SUPPLIER))


def default_vendor_name(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(config.DEFAULT_VENDOR_NAME))


def normalize_account(c: Column | str) -> Column:
    """Float-like or zero-padded account numbers become their integer digits; other text stays."""
    c = _col(c)
    digits = F.regexp_extract(c, ACCOUNT_DIGITS, 1)
    return (
        # Fast path: accounts already in their normal form need no regular expression.
        F.when(c.isin(*config.REPORT_ACCOUNTS), c)
        .when(c.rlike(NUMERIC_ACCOUNT), F.when(digits == "", F.lit("0")).otherwise(digits))
        .otherwise(c)
    )
