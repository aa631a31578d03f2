"""Cleaning expressions agree with plain-Python statements of the same rules on random text."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from duebook.functions import cleaning as fn

ALPHABET = "0123456789.-+eE ,()\tabx"
texts = st.lists(st.text(alphabet=ALPHABET, max_size=12) | st.none(), min_size=1, max_size=60)


def account_rule(s):
    if s is None:
        return None
    if re.fullmatch(r"[0-9]+\.?[0-9]*|\.[0-9]+", s) and s.count(".") <= 1:
        digits = s.split(".")[0].lstrip("0")
        return digits or "0"
    return s


def amount_rule(s):
    if s is None:
        return Decimal(0)
    t = s.strip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return Decimal(0)
    try:
        v = Decimal(t).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return Decimal(0)
    return v if abs(v) < Decimal(10) ** 16 else Decimal(0)


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr("v")).collect()]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_account_rule(spark, values):
    assert _apply(spark, values, fn.normalize_account) == [account_rule(v) for v in values]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_amount_rule(spark, values):
    got = _apply(spark, values, fn.coerce_amount)
    assert [Decimal(g) for g in got] == [amount_rule(v) for v in values]
