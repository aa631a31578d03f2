"""Approximate analytics stay within their stated error against exact brute force."""

from __future__ import annotations

import math
from collections import defaultdict

from duebook.operators import history
from duebook.plans import ledger_jobs


def test_quantile_ranks_within_one_percent(spark, medium_dir):
    aged = ledger_jobs.aged(spark, medium_dir)
    got = {r.ledger_id: r for r in history.days_overdue_quantiles(aged).collect()}
    values = defaultdict(list)
    for r in aged.where("gl_account in ('16740100', '31210100') and days is not null").select("ledger_id", "days").collect():
        values[r.ledger_id].append(r.days)
    assert set(got) == set(values)
    for ledger, days in values.items():
        days.sort()
        n = len(days)
        assert got[ledger].n == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[ledger][col]
            lo = days.index(v) + 1
            hi = n - days[::-1].index(v)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_vendor_counts(spark, medium_dir):
    aged = ledger_jobs.aged(spark, medium_dir)
    got = {(r.ledger_id, r.aging_bucket): (r.vendors, r.lines) for r in history.overdue_vendor_count_approx(aged).collect()}
    exact = defaultdict(set)
    lines = defaultdict(int)
    for r in aged.where("gl_account in ('16740100', '31210100')").select("ledger_id", "aging_bucket", "supplier", "vendor_name").collect():
        exact[(r.ledger_id, r.aging_bucket)].add((r.supplier, r.vendor_name))
        lines[(r.ledger_id, r.aging_bucket)] += 1
    assert set(got) == set(exact)
    within = sum(abs(got[k][0] - len(v)) <= 0.05 * len(v) for k, v in exact.items())
    assert within >= 0.95 * len(exact)
    assert all(got[k][1] == lines[k] and got[k][0] >= 1 for k in exact)
