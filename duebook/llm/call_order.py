"""Put tool calls in an order in which each follows the calls whose results it needs.

Only a call that needs one of the same or a later turn makes others move, and only calls
between the two turns of such a link. Where these ranges of turns overlap they form one
stretch. Stretches do not depend on each other, so each is ordered on its own, and a very long
conversation is spread over many tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.ranking import carry_forward, running_total
from duebook.session import store

# Links of a stretch that one task puts in order, at most; larger stretches take several rounds.
STRETCH_LINKS = 20_000
# Stands for a missing turn, which comes before all others.
NO_TURN = -(1 << 63)
_PLACE = "conv_id {}, call_id string, turn long, depth int, circular boolean"


def order_calls(links: list[dict]) -> dict[str, tuple[int, int, bool]]:
    """The (turn, depth, circular) of each call in ``links`` (call_id, turn, needs, needs_turn).

    A depth-first search closes the calls that need each other together, after all they need.
    """
    turns, needs = {}, defaultdict(list)
    for link in links:
        turns[link["call_id"]], turns[link["needs"]] = link["turn"], link["needs_turn"]
        needs[link["call_id"]].append(link["needs"])
    places, found = {}, {}
    waiting, firsts, trail = [], [], []

    def enter(call: str) -> None:
        found[call] = len(found)
        for stack in (waiting, firsts):
            stack.append(call)
        trail.append((call, iter(needs[call])))

    for start in turns:
        if start not in found:
            enter(start)
        while trail:
            call, rest = trail[-1]
            other = next(rest, None)
            if other is None:
                trail.pop()
                if firsts[-1] == call:
                    firsts.pop()
                    together = [waiting.pop()]
                    while together[-1] != call:
                        together.append(waiting.pop())
                    circular = len(together) > 1 or call in needs[call]
                    behind = [] if circular else [(places[n][0], places[n][1] + 1) for n in needs[call]]
                    places |= {c: (*max([(turns[c], 0), *behind]), circular) for c in together}
            elif other not in found:
                enter(other)
            elif other not in places:
                while found[firsts[-1]] > found[other]:
                    firsts.pop()
    return places


def _order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conversation, links in zip(batch.column("conv_id"), batch.column("links")):
            rows += [(conversation.as_py(), call, *place) for call, place in order_calls(links.as_py()).items() if place[1] or place[2]]
        types = [batch.schema.field("conv_id").type, pa.string(), pa.int64(), pa.int32(), pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], ["conv_id", "call_id", "turn", "depth", "circular"])


def _stretches(links: DataFrame) -> DataFrame:
    """The turns that lie in a stretch, with its first turn: (conv_id, turn, stretch)."""
    late = (F.col("needs_turn") >= F.col("turn")).cast("int")
    turns = links.select("conv_id", F.explode(F.array(
        F.struct("turn", late.alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("needs_turn").alias("turn"), F.lit(0).alias("opened"), late.alias("closed")))).alias("end"))
    turns = turns.groupBy("conv_id", "end.turn").agg(F.sum("end.opened").alias("opened"), F.sum("end.closed").alias("closed"))
    turns = running_total(turns.withColumn("change", F.expr("opened - closed")), ["conv_id"], ["turn"], "change", "open")
    # Ranges that hold a turn are those still open after it and those that end with it.
    inside = turns.where("open + closed > 0").withColumn("stretch", F.expr("IF(open + closed = opened, turn, NULL)"))
    return carry_forward(inside, ["conv_id"], ["turn"], ["stretch"]).select("conv_id", "turn", "stretch")


def _order_in_rounds(links: DataFrame) -> DataFrame:
    """The places of calls in large stretches: late calls move behind those they need, round by round."""
    key = ["conv_id", "call_id"]
    ends = F.explode(F.array(F.struct("call_id", "turn"), F.struct(F.col("needs").alias("call_id"), F.col("needs_turn").alias("turn"))))
    own = store(links.select("conv_id", ends.alias("end")).select("conv_id", "end.*").distinct(), "call-places")
    places = own.withColumn("depth", F.lit(0)).withColumn("circular", F.lit(False))
    while True:
        needed = places.select("conv_id", F.col("call_id").alias("needs"), F.struct("turn", (F.col("depth") + 1).alias("depth")).alias("behind"))
        least = links.select(*key, "needs").join(needed, ["conv_id", "needs"]).groupBy(*key).agg(F.max("behind").alias("behind"))
        late = least.join(places.where("NOT circular"), key).where(F.struct("turn", "depth") < F.col("behind"))
        late = store(late.select(*key, "behind"), "late-calls")
        if late.isEmpty():
            kept = places.where("depth > 0 AND NOT circular")
            return kept.unionByName(places.where("circular").select(*key, "circular").join(own, key).withColumn("depth", F.lit(0)))
        moved = places.where("depth > 0").groupBy("conv_id").agg(F.count("*").alias("moved"))
        places = store(places.join(late, key, "left").join(moved, "conv_id", "left").select(
            *key, F.coalesce("behind.turn", "turn").alias("turn"), F.coalesce("behind.depth", "depth").alias("depth"),
            (F.col("circular") | (F.col("behind").isNotNull() & (F.col("depth") > F.coalesce("moved", F.lit(0))))).alias("circular")), "call-places")


def call_places(calls: DataFrame) -> DataFrame:
    """The place of each call of a conversation: (conv_id, call_id, turn, depth, circular).

    ``calls`` has the columns ``conv_id``, ``call_id``, ``turn`` and ``after``, the ids of the calls it needs.
    A call stands at its own turn and depth 0, or one step behind the last call that it needs.
    Calls that need each other in a circle keep their own turn and are marked ``circular``. In
    stretches of more than ``STRETCH_LINKS`` links, calls behind a circle may be marked too. Of
    repeated calls the smallest turn counts; a missing turn comes first; ids that no call has are ignored.
    """
    key = ["conv_id", "call_id"]
    places = store(calls.groupBy(*key).agg(F.min("turn").alias("turn")), "call-places")
    own = places.select(*key, F.coalesce("turn", F.lit(NO_TURN)).alias("turn"))
    needed = own.select("conv_id", F.col("call_id").alias("needs"), F.col("turn").alias("needs_turn"))
    links = calls.select(*key, F.explode("after").alias("needs")).distinct()
    links = store(links.join(needed, ["conv_id", "needs"]).join(own, key), "call-links")
    if links.where("needs_turn >= turn").isEmpty():
        return places.withColumn("depth", F.lit(0)).withColumn("circular", F.lit(False))

    tied = store(links.join(_stretches(links), ["conv_id", "turn"]).where("needs_turn >= stretch"), "tied-calls")
    stretch = ["conv_id", "stretch"]
    large = store(tied.groupBy(*stretch).count().where(F.col("count") > STRETCH_LINKS), "large-stretches")
    some_large = not large.isEmpty()
    small = tied.join(large, stretch, "left_anti") if some_large else tied
    together = small.groupBy(*stretch).agg(F.collect_list(F.struct("call_id", "turn", "needs", "needs_turn")).alias("links"))
    moved = together.select("conv_id", "links").mapInArrow(_order, _PLACE.format(calls.schema["conv_id"].dataType.simpleString()))
    if some_large:
        moved = moved.unionByName(_order_in_rounds(store(tied.join(large, stretch, "left_semi"), "large-stretches")))
    moved = moved.withColumnRenamed("turn", "moved_to")
    turn = F.nullif(F.coalesce("moved_to", "turn"), F.lit(NO_TURN))
    return store(places.join(moved, key, "left").select(*key, turn.alias("turn"), F.coalesce("depth", F.lit(0)).alias("depth"), F.coalesce("circular", F.lit(False)).alias("circular")), "call-places")
