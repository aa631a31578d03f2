"""The command-line runner stores a job's result or a run's reports."""

from __future__ import annotations

import os

from duebook.__main__ import jobs, main


def test_cli_runs_jobs(spark, small_dir, scratch):
    assert {"ap_aging", "ledger_aging_reports", "access_audit"} <= set(jobs())
    main(["ap_aging", "--data", small_dir, "--out", f"{scratch}/ap"])
    assert spark.read.parquet(f"{scratch}/ap").count() > 0
    main(["ledger_aging_reports", "--data", small_dir, "--out", f"{scratch}/runs", "--run-date", "2024-07-01"])
    assert os.path.isdir(f"{scratch}/runs/reports/run_stamp=01072024/report=AP Aging")
