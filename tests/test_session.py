"""Stored intermediates go when their block ends; results and other folders stay."""

from __future__ import annotations

import os

import pytest

from duebook.session import passing_tables, store, store_result, work_dir


def _folders(spark, name: str) -> int:
    root = f"{work_dir(spark).removeprefix('file:')}/duebook"
    return sum(f.startswith(f"{name}-") for f in os.listdir(root)) if os.path.isdir(root) else 0


def test_passing_tables_are_deleted(spark):
    with passing_tables(spark):
        assert store(spark.range(5), "passing-a").count() == 5
        assert _folders(spark, "passing-a") == 1
    assert _folders(spark, "passing-a") == 0


def test_tables_are_deleted_after_an_error(spark):
    with pytest.raises(ZeroDivisionError), passing_tables(spark):
        store(spark.range(5), "passing-b")
        1 / 0
    assert _folders(spark, "passing-b") == 0


def test_result_outlives_its_intermediates(spark):
    kept = store(spark.range(2), "passing-kept")
    build = lambda: store(store(spark.range(9), "passing-c").where("id > 3"), "passing-c").union(kept)
    with passing_tables(spark):
        result = store_result(spark, build, "passing-result")
        assert _folders(spark, "passing-c") == 0 and _folders(spark, "passing-result") == 1
        assert sorted(r.id for r in result.collect()) == [0, 1, 4, 5, 6, 7, 8]
    assert _folders(spark, "passing-result") == 0
    assert kept.count() == 2
