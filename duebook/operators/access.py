"""Login decisions for typed addresses against the roster, and audits of those decisions.

Each request is normalised, tested against the allowed suffixes, and looked up in the
roster's first-row-per-address table. The lookup is one row per address; it is broadcast
after a size check, otherwise the requests are shuffled on the address and AQE splits the
hot key (the admin address alone is about a tenth of all requests).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook import config
from duebook.functions.keys import has_allowed_suffix, is_admin, normalize_email, utc_date
from duebook.operators.roster import first_entries
from duebook.session import bounded_broadcast


def access_audit(requests: DataFrame, roster: DataFrame, suffixes: Iterable[str] = config.ALLOWED_SUFFIXES,
                 admin_email: str = config.ADMIN_EMAIL, lookup: DataFrame | None = None) -> DataFrame:
    """One decision per request: outcome, name and role of the first roster row, admin flag."""
    email = F.coalesce(normalize_email("email_input"), F.lit(""))
    typed = requests.select("request_id", "requested_at", email.alias("email"))
    if lookup is None:
        lookup = bounded_broadcast(first_entries(roster).select("email", "name", "role").withColumn("_hit", F.lit(True)))
    return decisions(typed.join(lookup, "email", "left"), suffixes, admin_email)


def decisions(joined: DataFrame, suffixes: Iterable[str] = config.ALLOWED_SUFFIXES, admin_email: str = config.ADMIN_EMAIL) -> DataFrame:
    """Decide requests that carry the roster row of their address; ``_hit`` is null without one."""
    valid = has_allowed_suffix("email", tuple(suffixes))
    granted = valid & F.col("_hit").isNotNull()
    outcome = F.when(~valid, "invalid_domain").when(~granted, "not_authorized").otherwise("granted")
    return joined.select(
        "request_id", "requested_at", "email", outcome.alias("outcome"),
        F.when(granted, F.col("name")).alias("name"),
        F.when(granted, F.col("role")).alias("role"),
        F.when(granted, is_admin("email", "role", admin_email)).alias("is_admin"),
    )


def access_classify(audit: DataFrame) -> DataFrame:
    return audit.select("request_id", "email", "outcome", "name", "role")


def admin_flag(audit: DataFrame) -> DataFrame:
    return audit.where(F.col("outcome") == "granted").select("request_id", "is_admin")


def denied_access_requests(audit: DataFrame) -> DataFrame:
    """Per address refused for not being on the roster: attempts, first and last time."""
    denied = audit.where(F.col("outcome") == "not_authorized")
    return denied.groupBy("email").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )


def access_outcomes_daily(audit: DataFrame) -> DataFrame:
    """Requests and distinct addresses per UTC day and outcome."""
    return audit.groupBy(utc_date("requested_at").alias("day"), "outcome").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("email").alias("addresses"),
    )
