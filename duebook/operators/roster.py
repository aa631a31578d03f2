"""The access roster as a keyed table: normalisation, inserts, edit batches and audits.

A roster row is (seq, email, name, role, added_date); ``seq`` is the key and the file
order. When several rows hold one address only the one with the smallest ``seq`` counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook import config
from duebook.functions.keys import has_allowed_suffix, normalize_email, strip_name, utc_date
from duebook.operators.ranking import positions

ROSTER_COLUMNS = ("seq", "email", "name", "role", "added_date")


def roster_normalize(roster: DataFrame) -> DataFrame:
    """E-mail trimmed and lower-cased, name trimmed; role and added_date unchanged."""
    return roster.select(
        "seq", normalize_email("email").alias("email"), strip_name("name").alias("name"), "role", "added_date"
    )


def roster_snapshot(roster: DataFrame | None, spark=None, admin_email: str = config.ADMIN_EMAIL,
                    admin_name: str = "Administrator", run_date: dt.date | None = None) -> DataFrame:
    """The normalised roster, or a one-row seed with the admin entry when none exists."""
    if roster is None:
        run_date = run_date or dt.date.today()
        seed = [(1, admin_email.strip().lower(), admin_name.strip(), config.ADMIN_ROLE, run_date)]
        return spark.createDataFrame(seed, "seq bigint, email string, name string, role string, added_date date")
    return roster_normalize(roster)


def first_entries(roster: DataFrame) -> DataFrame:
    """Per normalised e-mail, the row with the smallest seq (the one a login receives)."""
    norm = roster_normalize(roster).where(F.col("email").isNotNull())
    first = norm.groupBy("email").agg(F.min_by(F.struct("seq", "name", "role"), "seq").alias("_r"))
    return first.select("email", F.col("_r.seq").alias("seq"), F.col("_r.name").alias("name"),
                        F.col("_r.role").alias("role"))


def roster_duplicate_emails(roster: DataFrame) -> DataFrame:
    """Addresses held by two or more rows: the first seq and the shadowed ones."""
    norm = roster_normalize(roster).where(F.col("email").isNotNull())
    grouped = norm.groupBy("email").agg(
        F.count(F.lit(1)).alias("entries"),
        F.min("seq").alias("first_seq"),
        F.sort_array(F.collect_list("seq")).alias("_all"),
    ).where(F.col("entries") >= 2)
    return grouped.select("email", "entries", "first_seq", F.slice("_all", 2, F.size("_all")).alias("shadowed_seqs"))


def effective_admins(roster: DataFrame, suffixes: Iterable[str] = config.ALLOWED_SUFFIXES,
                     admin_email: str = config.ADMIN_EMAIL) -> DataFrame:
    """Who would get the admin view on login, and why (``address``, ``role`` or ``both``)."""
    first = first_entries(roster).where(has_allowed_suffix("email", tuple(suffixes)))
    by_address = F.col("email") == F.lit(admin_email.strip().lower())
    by_role = F.col("role").eqNullSafe(F.lit(config.ADMIN_ROLE))
    via = F.when(by_address & by_role, "both").when(by_address, "address").otherwise("role")
    return first.where(by_address | by_role).select("email", "seq", "name", "role", via.alias("via"))


def insert_decisions(roster: DataFrame, submissions: DataFrame) -> DataFrame:
    """Decide every add-user submission: ``incomplete``, ``exists`` or ``added`` with its seq.

    Checks, in order: blank e-mail or name; address already on the roster; address added by
    an earlier submission. The k-th accepted submission (by submission_id) gets seq = the
    largest roster seq + k; the rank is computed without gathering all submissions in one
    task.
    """
    subs = submissions.select(
        "submission_id", normalize_email("email").alias("email"), strip_name("name").alias("name")
    )
    incomplete = F.col("email").isNull() | (F.col("email") == "") | F.col("name").isNull() | (F.col("name") == "")
    known = roster_normalize(roster).where(F.col("email").isNotNull()).select("email").distinct()
    complete = subs.where(~incomplete)
    # Among complete submissions of an address not yet on the roster, the earliest wins.
    fresh = complete.join(known, "email", "left_anti")
    winners = fresh.groupBy("email").agg(F.min("submission_id").alias("submission_id"))
    # The largest roster seq is one number, read once and used as a literal.
    max_seq = roster.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    ranked = positions(winners, [], ["submission_id"], out="_k")
    added = ranked.select("submission_id", (F.lit(max_seq) + F.col("_k")).cast("bigint").alias("seq"))
    decided = subs.join(added, "submission_id", "left")
    outcome = F.when(incomplete, "incomplete").when(F.col("seq").isNotNull(), "added").otherwise("exists")
    return decided.select("submission_id", "email", "name", outcome.alias("outcome"), "seq")


def roster_insert_new(roster: DataFrame, submissions: DataFrame, run_date: dt.date) -> DataFrame:
    """The new snapshot: the normalised roster plus the accepted submissions as users."""
    added = insert_decisions(roster, submissions).where(F.col("outcome") == "added").select(
        "seq", "email", "name", F.lit(config.USER_ROLE).alias("role"),
        F.lit(run_date).cast("date").alias("added_date"),
    )
    return roster_normalize(roster).unionByName(added)


def _effective_changes(changes: DataFrame) -> DataFrame:
    """Within each batch, the last change (largest change_id) per seq."""
    last = changes.groupBy("batch_id", "seq").agg(
        F.max_by(F.struct("change_id", "action", "email", "name", "role", "changed_at"), "change_id").alias("c")
    )
    return last.select("batch_id", "seq", "c.*")


def roster_replay_changes(roster: DataFrame, changes: DataFrame) -> DataFrame:
    """The roster after applying every edit batch in ascending batch_id order.

    Per seq the outcome only depends on that seq's own changes, so the fold over batches
    reduces to three aggregates per seq: the last delete; after it, the first insert; and
    the last update. The seq exists at the end if it existed and was never deleted, or if
    an insert followed its last delete (an insert while it exists does nothing). Its values
    are those of the last update after it (re)appeared, else of that insert, else the
    original row. Updates of a missing seq are no-ops. One shuffle on seq; no ordering of
    batches across the cluster.
    """
    eff = _effective_changes(changes)
    deletes = eff.where(F.col("action") == "delete").groupBy("seq").agg(F.max("batch_id").alias("_del"))
    after = eff.join(deletes, "seq", "left").where(F.col("_del").isNull() | (F.col("batch_id") > F.col("_del")))
    values = F.struct("batch_id", "email", "name", "role", "changed_at")
    folded = after.groupBy("seq").agg(
        F.min_by(F.when(F.col("action") == "insert", values), F.when(F.col("action") == "insert", F.col("batch_id"))).alias("_ins"),
        F.max_by(F.when(F.col("action") == "update", values), F.when(F.col("action") == "update", F.col("batch_id"))).alias("_upd"),
    )
    per_seq = deletes.join(folded, "seq", "full")
    base = roster.select(*ROSTER_COLUMNS).withColumn("_orig", F.lit(True))
    merged = base.join(per_seq, "seq", "full")

    orig = F.col("_orig").isNotNull()
    deleted = F.col("_del").isNotNull()
    ins, upd = F.col("_ins"), F.col("_upd")
    # Existing from the start and never deleted: updates apply, inserts do nothing.
    kept = orig & ~deleted
    # Otherwise it lives only if an insert came after the last delete (or at all).
    revived = ~kept & ins.isNotNull()
    upd_after_ins = upd.isNotNull() & (upd["batch_id"] > ins["batch_id"])
    email = (F.when(kept, F.when(upd.isNotNull(), upd["email"]).otherwise(F.col("email")))
             .otherwise(F.when(upd_after_ins, upd["email"]).otherwise(ins["email"])))
    name = (F.when(kept, F.when(upd.isNotNull(), upd["name"]).otherwise(F.col("name")))
            .otherwise(F.when(upd_after_ins, upd["name"]).otherwise(ins["name"])))
    role = (F.when(kept, F.when(upd.isNotNull(), upd["role"]).otherwise(F.col("role")))
            .otherwise(F.when(upd_after_ins, upd["role"]).otherwise(ins["role"])))
    added = F.when(kept, F.col("added_date")).otherwise(utc_date(ins["changed_at"]))
    out = merged.where(kept | revived).select(
        "seq", email.alias("email"), name.alias("name"), role.alias("role"), added.alias("added_date")
    )
    return roster_normalize(out)


def roster_apply_edits(roster: DataFrame, changes: DataFrame, batch_id: int) -> DataFrame:
    """The roster after one saved batch of edits."""
    return roster_replay_changes(roster, changes.where(F.col("batch_id") == F.lit(batch_id)))
