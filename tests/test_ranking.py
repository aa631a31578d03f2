"""Positions computed across partitions match a plain sort, even for one huge group."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from duebook.operators.ranking import positions


def test_positions_match_sorted_order(spark):
    # One group holds most rows, as a hot ledger would.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 7).alias("g"),
        ((F.col("id") * 7919) % 1000).alias("v"),
        F.col("id").cast("string").alias("k"),
    )
    got = {(r.g, r.k): r.p for r in positions(df, ["g"], ["v", "k"], out="p", partitions=13).collect()}
    rows = sorted(((r.g, r.v, r.k) for r in df.collect()))
    want, last, n = {}, None, 0
    for g, v, k in rows:
        n = n + 1 if g == last else 1
        last = g
        want[(g, k)] = n
    assert got == want


def test_positions_without_groups(spark):
    df = spark.range(0, 100).select((100 - F.col("id")).alias("x"))
    got = sorted((r.x, r.p) for r in positions(df, [], ["x"], out="p", partitions=4).collect())
    assert got == [(x, x) for x in range(1, 101)]



@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(0, 3), st.integers(-5, 5)), min_size=1, max_size=80),
       parts=st.integers(1, 9))
def test_positions_property(spark, rows, parts):
    data = [(g, v, str(i)) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g int, v int, k string")
    got = {r.k: r.p for r in positions(df, ["g"], ["v", "k"], out="p", partitions=parts).collect()}
    want = {}
    for g in {d[0] for d in data}:
        ordered = sorted((d for d in data if d[0] == g), key=lambda d: (d[1], d[2]))
        want.update({d[2]: i + 1 for i, d in enumerate(ordered)})
    assert got == want
