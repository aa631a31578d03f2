"""Which vendor lines belong to one real vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook import config
from duebook.functions.cleaning import strip_space
from duebook.operators.graph import components
from duebook.session import bounded_broadcast, store

PAIR = ("supplier", "vendor_name")


def comparable_name(name: str = "vendor_name") -> F.Column:
    """A vendor name without surrounding white space and in lower case."""
    return F.lower(strip_space(name))


def vendor_entities(cleaned: DataFrame) -> DataFrame:
    """Group the distinct (supplier, vendor name) pairs of a cleaned ledger by real vendor.

    Pairs with one supplier number, or with one name up to case and surrounding white space,
    belong together, and so do pairs that any chain of these connects. Missing suppliers and
    names connect nothing. Each entity is named by its first pair.

    Suppliers and names are the nodes of a graph whose links are the pairs, so a supplier with
    very many names (or the reverse) needs no comparison of its pairs with each other.
    """
    supplier = F.when(F.col("supplier") != config.DEFAULT_SUPPLIER, F.concat(F.lit("s"), "supplier"))
    name = F.when((F.col("vendor_name") != config.DEFAULT_VENDOR_NAME) & (comparable_name() != ""), F.concat(F.lit("n"), comparable_name()))
    pairs = store(cleaned.select(*PAIR).distinct().select(*PAIR, supplier.alias("a"), name.alias("b")), "vendor-pairs")
    found = components(pairs.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b"))
    # A pair without either key is an entity by itself; one with a single key may have no links.
    own = F.coalesce("a", "b", F.concat(F.lit("p"), F.to_json(F.struct(*PAIR))))
    placed = store(pairs.withColumn("node", own).join(bounded_broadcast(found), "node", "left").select(*PAIR, F.coalesce("component", "node").alias("entity")), "vendor-entities")
    about = placed.groupBy("entity").agg(F.min(F.struct(*PAIR)).alias("first"), F.count("*").alias("pairs"))
    return placed.join(bounded_broadcast(about), "entity").select(
        *PAIR, F.col("first.supplier").alias("entity_supplier"), F.col("first.vendor_name").alias("entity_name"), "pairs")


def _pieces(name: str, edits: int) -> F.Column:
    """Keys of a name cut into ``edits`` + 1 pieces: its length, each piece's place and text."""
    length = F.length(name)
    cut = lambda i: F.floor(length * i / (edits + 1))
    return F.array(*[F.xxhash64(length, F.lit(i), F.substring(name, cut(i) + 1, cut(i + 1) - cut(i))) for i in range(edits + 1)])


def _nearby_pieces(name: str, edits: int) -> F.Column:
    """The keys under which a name that is at most ``edits`` shorter, and as many edits away, has a piece in common.

    A piece moves by what is inserted less what is deleted before it; what follows it must make up the rest of
    the difference in length. Places that would take more edits than allowed need no key.
    """
    keys = []
    for less in range(edits + 1):
        length = F.length(name) - less
        cut = lambda i: F.floor(length * i / (edits + 1))
        for i in range(edits + 1):
            for shift in (s for s in range(-edits, edits + 1) if abs(s) + abs(less - s) <= edits):
                start, size = cut(i) + shift, cut(i + 1) - cut(i)
                inside = (length >= 0) & (start >= 0) & (start + size <= F.length(name))
                keys.append(F.when(inside, F.xxhash64(length, F.lit(i), F.substring(name, start + 1, size))))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def vendor_name_typos(cleaned: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of vendor names that differ by at most ``max_edits`` characters inserted, deleted or replaced.

    Names are compared without surrounding white space and in lower case; empty and missing ones
    are left out. Returns (name_a, name_b, edits, suppliers_a, suppliers_b), the smaller name first.

    So many edits leave one of ``max_edits`` + 1 pieces of the shorter name whole, at most that
    many places away. Names meet under such a piece only, whatever their length, and the exact
    distance is part of the join's condition, so no other pairs leave it. Both sides of the joins are
    shuffled: the keys of a name take many times its stored size, from which Spark would judge them small
    enough to be gathered for a broadcast.
    """
    named = cleaned.select(comparable_name().alias("name"), "supplier").where(~F.col("name").isin("", config.DEFAULT_VENDOR_NAME.lower()))
    names = store(named.distinct().groupBy("name").agg(F.sort_array(F.collect_list("supplier")).alias("suppliers")), "vendor-names")
    short = names.select(F.col("name").alias("a"), F.explode(F.array_distinct(_pieces("name", max_edits))).alias("key"))
    long = names.select(F.col("name").alias("b"), F.explode(_nearby_pieces("name", max_edits)).alias("key"))
    once = (F.length("a") < F.length("b")) | ((F.length("a") == F.length("b")) & (F.col("a") < F.col("b")))
    near = F.levenshtein("a", "b", max_edits)
    found = short.join(long.hint("merge"), (short["key"] == long["key"]) & once & (near >= 0)).select(F.least("a", "b").alias("name_a"), F.greatest("a", "b").alias("name_b"), near.alias("edits")).distinct()
    who = lambda side: names.select(F.col("name").alias(f"name_{side}"), F.col("suppliers").alias(f"suppliers_{side}")).hint("merge")
    return found.join(who("a"), "name_a").join(who("b"), "name_b").select("name_a", "name_b", "edits", "suppliers_a", "suppliers_b")
