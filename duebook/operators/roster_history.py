"""The roster as it stood at any moment, and the login decisions taken at the time.

Edit batches take effect one after another, each as a step of the roster. Every row's edits give
the spans of steps in which it existed with certain values. Of the rows that hold one address, the
first counts at each step; it is looked up in spans cut into blocks of 1, 2, 4, ... steps,
so that addresses with very many rows or edits never need a comparison of all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.keys import normalize_email, strip_name
from duebook.operators import access
from duebook.operators.ranking import carry_forward, positions
from duebook.session import bounded_broadcast, store


def batch_steps(changes: DataFrame) -> DataFrame:
    """Each batch's instant (its latest change) and step: (batch_id, at, step), steps from 1."""
    batches = changes.groupBy("batch_id").agg(F.max("changed_at").alias("at"))
    return positions(batches, [], ["at", "batch_id"], out="step")


def roster_versions(roster: DataFrame, changes: DataFrame, steps: DataFrame) -> DataFrame:
    """The spans of steps in which each roster row had certain values: (seq, email, name, role, since, until).

    A span covers ``since`` and ends before ``until``, which is null for the last one. Step 0 is the
    roster before any edit. In a batch, the last change of a row counts; inserts of existing
    rows and edits of missing ones do nothing.
    """
    values = ("email", "name", "role")
    last = changes.groupBy("batch_id", "seq").agg(F.max_by(F.struct("action", *values), "change_id").alias("c"))
    edits = last.join(bounded_broadcast(steps), "batch_id").select("seq", "step", "c.*")
    first = roster.select("seq", F.lit(0).alias("step"), F.lit("insert").alias("action"), *values)
    exists = F.when(F.col("action") == "insert", True).when(F.col("action") == "delete", False)
    told = carry_forward(first.unionByName(edits).withColumn("existed", exists), ["seq"], ["step"], ["existed"], own=False)
    existed = F.coalesce("existed", F.lit(False))
    told = told.where(F.when(F.col("action") == "insert", ~existed).otherwise(existed)).withColumn("until", F.col("step"))
    spans = carry_forward(told, ["seq"], [F.desc("step")], ["until"], own=False).where("action != 'delete'")
    return spans.select("seq", normalize_email("email").alias("email"), strip_name("name").alias("name"), "role", F.col("step").alias("since"), "until")


def address_history(versions: DataFrame, steps: DataFrame) -> DataFrame:
    """For each address and each step at which one of its rows changed, the row that counts from then on.

    Returns (email, step, row), where ``row`` holds seq, name and role and is null if no row has the address.
    """
    levels = int(steps.agg(F.coalesce(F.max("step"), F.lit(0))).first()[0] + 1).bit_length()
    spans = store(versions.where("email IS NOT NULL"), "roster-versions")
    # At level k what is left of a span runs from ceil(since / 2^k) to floor(until / 2^k); an odd end is a block of its own.
    ends = F.expr(f"""inline(transform(sequence(0, {levels}), k -> named_struct('level', k,
        'low', shiftright(since + shiftleft(1L, k) - 1, k), 'high', shiftright(coalesce(until, {1 << levels}L), k))))""")
    odd = F.array_compact(F.array(F.expr("IF(low % 2 = 1, low, NULL)"), F.expr("IF(high % 2 = 1, high - 1, NULL)")))
    row = F.struct("seq", "name", "role")
    blocks = spans.select("email", row.alias("row"), ends).where("low < high").select("email", "row", "level", F.explode(odd).alias("block"))
    held = blocks.groupBy("email", "level", "block").agg(F.min("row").alias("row"))
    marks = spans.select("email", F.explode(F.array_compact(F.array("since", "until"))).alias("step")).distinct()
    asked = marks.select("email", "step", F.expr(f"inline(transform(sequence(0, {levels}), k -> named_struct('level', k, 'block', shiftright(CAST(step AS BIGINT), k))))"))
    return asked.join(held, ["email", "level", "block"], "left").groupBy("email", "step").agg(F.min("row").alias("row"))


def access_decisions_replay(requests: DataFrame, roster: DataFrame, changes: DataFrame, **options) -> DataFrame:
    """Decide each request against the roster as it stood at ``requested_at``.

    A batch that takes effect at that very instant already counts. Options and columns are those of
    :func:`duebook.operators.access.access_audit`. Requests and roster changes of an address are
    sorted by time across tasks, so an address with a large share of all requests is spread too.
    """
    steps = store(batch_steps(changes), "roster-steps")
    history = address_history(roster_versions(roster, changes, steps), steps).join(bounded_broadcast(steps.select("step", "at")), "step", "left")
    known = history.select("email", "at", "step", F.struct(F.col("row.seq").isNotNull().alias("hit"), "row.name", "row.role").alias("entry"))
    typed = requests.select("request_id", "requested_at", F.coalesce(normalize_email("email_input"), F.lit("")).alias("email"), F.col("requested_at").alias("at"))
    both = typed.withColumn("asked", F.lit(True)).unionByName(known, allowMissingColumns=True)
    told = carry_forward(both, ["email"], ["at", F.asc_nulls_last("step")], ["entry"]).where("asked")
    return access.decisions(told.select("request_id", "requested_at", "email", F.when(F.col("entry.hit"), True).alias("_hit"), "entry.name", "entry.role"), **options)
