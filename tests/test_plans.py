"""Physical plans keep the core work in the JVM and read only what they need."""

from __future__ import annotations

from duebook.plans import ledger_jobs, roster_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python(spark, small_dir):
    for df in (ledger_jobs.ap_aging(spark, small_dir), ledger_jobs.report_totals(spark, small_dir),
               roster_jobs.access_audit(spark, small_dir)):
        plan = _plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
            assert node not in plan


def test_scan_prunes_columns_and_pushes_ledger_filter(spark, small_dir):
    raw = ledger_jobs.raw_ledger(spark, small_dir).where("ledger_id = 1")
    plan = raw._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ledger_id), EqualTo(ledger_id,1)]" in plan
    assert "item_text" not in plan and "document_number" not in plan


def test_as_of_is_broadcast(spark, small_dir):
    plan = _plan(ledger_jobs.ap_aging(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_ranking_joins_run_offsets_by_broadcast(spark, small_dir):
    plan = _plan(ledger_jobs.report_bundle(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
