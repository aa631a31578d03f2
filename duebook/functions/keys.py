"""Column expressions for roster keys and the login rules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook import config
from duebook.functions.cleaning import strip_space


def normalize_email(c: Column | str) -> Column:
    """E-mail without surrounding Unicode white space, lower-cased; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(strip_space(c))


def strip_name(c: Column | str) -> Column:
    """Name without surrounding Unicode white space, case kept; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return strip_space(c)


def has_allowed_suffix(email: Column | str, suffixes: Iterable[str] = config.ALLOWED_SUFFIXES) -> Column:
    """Bare suffix test: true when the address ends with any allowed suffix; null fails."""
    e = F.col(email) if isinstance(email, str) else email
    e = F.coalesce(e, F.lit(""))
    test = None
    for s in suffixes:
        t = e.endswith(s)
        test = t if test is None else (test | t)
    return test if test is not None else F.lit(False)


def is_admin(email: Column | str, role: Column | str, admin_email: str = config.ADMIN_EMAIL) -> Column:
    """Admin view: the configured admin address, or a role of exactly ``Admin``."""
    e = F.col(email) if isinstance(email, str) else email
    r = F.col(role) if isinstance(role, str) else role
    return e.eqNullSafe(F.lit(admin_email.strip().lower())) | r.eqNullSafe(F.lit(config.ADMIN_ROLE))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)
