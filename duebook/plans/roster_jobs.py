"""Roster maintenance and access audits over a folder of stored tables.

Jobs that change the roster write the result as a new snapshot folder (never over the
snapshot being read) under the shared work folder unless a snapshot root is given.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from duebook import config
from duebook.operators import access, roster, roster_history
from duebook.session import path_exists, scratch_path
from duebook.sources import tables


def _roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "roster_entries")


def _today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def save_snapshot(df: DataFrame, snapshot_root: str, label: str) -> DataFrame:
    """Write a roster as a new snapshot folder (never over an existing one) and return it
    read back. The folder name carries the label, the save time and a unique suffix."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    path = f"{snapshot_root.rstrip('/')}/snapshot={label}-{stamp}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(tables.ROSTER).parquet(path)


def load_or_seed(spark: SparkSession, roster_path: str, admin_email: str = config.ADMIN_EMAIL,
                 admin_name: str = "Administrator", run_date: dt.date | None = None) -> DataFrame:
    """The normalised roster at ``roster_path``; if there is none, the one-row admin seed,
    which is also written there (only when absent, never replacing a roster)."""
    if path_exists(spark, roster_path):
        return roster.roster_snapshot(spark.read.schema(tables.ROSTER).parquet(roster_path))
    seed = roster.roster_snapshot(None, spark, admin_email, admin_name, run_date or _today())
    seed.write.mode("ignore").parquet(roster_path)
    return spark.read.schema(tables.ROSTER).parquet(roster_path)


# -- roster ---------------------------------------------------------------------------------

def roster_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster with e-mails trimmed and lower-cased and names trimmed."""
    return roster.roster_normalize(_roster(spark, data_dir))


def roster_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current normalised roster (seeded with the admin entry if the table is absent)."""
    return load_or_seed(spark, tables.table_path(data_dir, "roster_entries"))


def roster_insert_new(spark: SparkSession, data_dir: str, run_date: dt.date | None = None,
                      snapshot_root: str | None = None) -> DataFrame:
    """Apply add-user submissions and save the result as a new snapshot."""
    run_date = run_date or _today()
    snapshot_root = snapshot_root or scratch_path(spark, "roster")
    new = roster.roster_insert_new(_roster(spark, data_dir), tables.read_table(spark, data_dir, "roster_requests"), run_date)
    return save_snapshot(new, snapshot_root, f"insert-{run_date.isoformat()}")


def roster_insert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decision taken on every add-user submission."""
    return roster.insert_decisions(_roster(spark, data_dir), tables.read_table(spark, data_dir, "roster_requests"))


def roster_apply_edits(spark: SparkSession, data_dir: str, batch_id: int | None = None,
                       snapshot_root: str | None = None) -> DataFrame:
    """Apply one saved batch of edits (default: the first batch) and save a new snapshot."""
    changes = tables.read_table(spark, data_dir, "roster_changes")
    if batch_id is None:
        batch_id = changes.agg({"batch_id": "min"}).first()[0]
    snapshot_root = snapshot_root or scratch_path(spark, "roster")
    edited = roster.roster_apply_edits(_roster(spark, data_dir), changes, batch_id)
    return save_snapshot(edited, snapshot_root, f"batch-{batch_id}")


def roster_replay_changes(spark: SparkSession, data_dir: str, snapshot_root: str | None = None) -> DataFrame:
    """Apply every saved edit batch in order and save the final roster as a new snapshot."""
    snapshot_root = snapshot_root or scratch_path(spark, "roster")
    final = roster.roster_replay_changes(_roster(spark, data_dir), tables.read_table(spark, data_dir, "roster_changes"))
    return save_snapshot(final, snapshot_root, "replayed")


def roster_duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses held by more than one roster row."""
    return roster.roster_duplicate_emails(_roster(spark, data_dir))


def effective_admins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who gets the admin view on login, and why."""
    return roster.effective_admins(_roster(spark, data_dir))


# -- access ---------------------------------------------------------------------------------

def _audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.access_audit(tables.read_table(spark, data_dir, "access_requests"), _roster(spark, data_dir))


def access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed login address decided against the roster, with the admin flag."""
    return _audit(spark, data_dir).drop("requested_at")


def access_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed login address classified, with the first matching roster row."""
    return access.access_classify(_audit(spark, data_dir))


def admin_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each granted login, whether it gets the admin view."""
    return access.admin_flag(_audit(spark, data_dir))


def denied_access_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses with a valid domain refused for not being on the roster."""
    return access.denied_access_requests(_audit(spark, data_dir))


def access_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily login decisions by outcome with distinct addresses."""
    return access.access_outcomes_daily(_audit(spark, data_dir))


def access_decisions_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each login attempt was decided at the time, by the roster as edited up to that moment."""
    requests, changes = (tables.read_table(spark, data_dir, t) for t in ("access_requests", "roster_changes"))
    return roster_history.access_decisions_replay(requests, _roster(spark, data_dir), changes).drop("requested_at")
