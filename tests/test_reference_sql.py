"""Every job with reference SQL returns the same rows as DuckDB running that SQL over the
same stored tables: the small scale and the table copy with nulls, repeats and odd keys."""

from __future__ import annotations

import os

import pytest

import compare
from duebook.plans import ledger_jobs, reference_sql, roster_jobs, stream_jobs, workbook_jobs
from conftest import data_root

MODULES = (ledger_jobs, roster_jobs, stream_jobs, workbook_jobs)


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def _dirs():
    out = [os.path.join(data_root(), "sf0.001")]
    odd = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_root(), "odd")):
        out.append(os.path.join(data_root(), "odd"))
    elif os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("data_dir", _dirs(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(reference_sql.BY_QUERY))
def test_matches_reference_sql(spark, name, data_dir):
    problems = compare.diff(_job(name)(spark, data_dir), data_dir, reference_sql.BY_QUERY[name])
    assert not problems, "\n".join(problems)
