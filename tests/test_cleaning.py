"""Cleaning rules on edge values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from duebook import config
from duebook.functions.cleaning import parse_timestamp
from duebook.functions import aging as aging_fn
from duebook.functions import cleaning as fn


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_null_tokens_exact_match_only(spark):
    values = list(config.NULL_TOKENS) + [" NA", "Na", "   ", "x", None]
    out = _one_col(spark, values, fn.null_tokens)
    assert out[: len(config.NULL_TOKENS)] == [None] * len(config.NULL_TOKENS)
    assert out[len(config.NULL_TOKENS):] == [" NA", "Na", "   ", "x", None]


def test_parse_dates(spark):
    values = ["2024-02-30", "45473", "bad", "31/12/2023", None, "2024-06-30", "2024-06-30 12:00:00",
              " 2024-06-30", "2024-6-3", "30.06.2024", "2024-06-30 24:00:00"]
    out = _one_col(spark, values, fn.parse_timestamp)
    assert out[:5] == [None] * 5
    assert out[5] == dt.datetime(2024, 6, 30)
    assert out[6] == dt.datetime(2024, 6, 30, 12)
    assert out[7:] == [None, None, None, None]
    dotted = _one_col(spark, ["30.06.2024"], lambda c: fn.parse_timestamp(c, config.DATE_FORMATS + ("dd.MM.yyyy",)))
    assert dotted == [dt.datetime(2024, 6, 30)]


def test_coerce_amount(spark):
    values = ["1e3", " 12 ", "1,234.50", "100.00-", "(5)", "NaN", None, "inf", "-", "+5", ".5", "5.",
              "0.00005", "-0.00005", "1e400", "12345678901234567.5"]
    out = _one_col(spark, values, fn.coerce_amount)
    assert out == [Decimal("1000"), Decimal("12"), 0, 0, 0, 0, 0, 0, 0, Decimal("5"), Decimal("0.5"),
                   Decimal("5"), Decimal("0.0001"), Decimal("-0.0001"), 0, 0]


def test_normalize_account(spark):
    values = ["0016740100", "16740100.0", "16740100.9", "16740100.", "000", ".5", "-5", ".",
              " 16740100", "1.674.0100", None, "31210100\n", "١٢٣"]
    out = _one_col(spark, values, fn.normalize_account)
    assert out == ["16740100", "16740100", "16740100", "16740100", "0", "0", "-5", ".",
                   " 16740100", "1.674.0100", None, "31210100\n", "١٢٣"]


def test_days_and_buckets(spark):
    as_of = dt.datetime(2024, 6, 30)
    pays = [dt.datetime(2024, 6, 30, 12), dt.datetime(2024, 5, 30, 12), as_of, dt.datetime(2024, 5, 31),
            dt.datetime(2024, 5, 1), dt.datetime(2024, 4, 1), dt.datetime(2024, 3, 31), None]
    rows = [(i, p, as_of) for i, p in enumerate(pays)] + [(99, dt.datetime(2024, 1, 1), None)]
    df = spark.createDataFrame(rows, "i int, pay timestamp_ntz, as_of timestamp_ntz")
    out = df.select("i", aging_fn.days_overdue("pay", "as_of").alias("d")).orderBy("i").collect()
    days = [r.d for r in out]
    assert days == [-1, 30, 0, 30, 60, 90, 91, None, None]
    buckets = [r.b for r in df.select(
        "i", aging_fn.aging_bucket("pay", aging_fn.days_overdue("pay", "as_of"), "as_of").alias("b")
    ).orderBy("i").collect()]
    assert buckets == ["Not Due", "1-30 Days", "1-30 Days", "1-30 Days", "31-60 Days", "61-90 Days",
                       "90+ Days", "Not Due", "90+ Days"]


def test_parse_dates_keeps_wall_clock_in_any_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 on this day does not exist in New York (clocks jump from 02:00 to 03:00).
        out = _one_col(spark, ["2024-03-10 02:30:00", "2024-03-10", "2024-02-30"], fn.parse_timestamp)
        assert out == [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_dates_with_an_optional_part(spark):
    texts = spark.createDataFrame([("2024-06-30",), ("2024-06-30 11:12:13",), ("2024-06-31",)], "t string")
    found = texts.select(parse_timestamp("t", ["yyyy-MM-dd[ HH:mm:ss]"]).cast("string").alias("d")).collect()
    assert [r.d for r in found] == ["2024-06-30 00:00:00", "2024-06-30 11:12:13", None]
