"""Exact duplicate texts by deterministic block naming.

Every text is cut into blocks of a fixed size. The distinct blocks of the whole corpus are
sorted and numbered, so two blocks have one name exactly if their content is the same. Then
adjacent pairs of names get names in the same way, again and again, until each text is down to
a single one, which only equal texts share: contents are compared, not digests. Texts of one
block, the great majority, are done after the first step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.session import bounded_broadcast, store, store_result

BLOCK_CHARACTERS = 16_384


def normalised(text: Column) -> Column:
    """The text with each run of white space (0x20, 0x09-0x0D) as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _number(distinct: DataFrame, label: str) -> DataFrame:
    """Sort distinct rows and give each an integer name; stored, as the numbers must not change."""
    return store(distinct.sortWithinPartitions(*distinct.columns).withColumn("name", F.monotonically_increasing_id()), label)


def _first_names(blocks: DataFrame, look_up) -> DataFrame:
    """Replace the ``content`` of each block by its name.

    Occurrences find the name by a short hash of the content, so that contents travel once.
    Where different blocks share a hash, the contents themselves are compared.
    """
    blocks = blocks.withColumn("hash", look_up("content"))
    names = _number(blocks.select("hash", "content").distinct(), "block-names")
    clashes = names.groupBy("hash").count().where("count > 1").select("hash")
    if clashes.isEmpty():
        return blocks.drop("content").join(names.drop("content"), "hash").drop("hash")
    clashes = bounded_broadcast(store(clashes, "clashing-hashes"))
    alone = blocks.join(clashes, "hash", "left_anti").drop("content").join(names.drop("content"), "hash")
    return alone.unionByName(blocks.join(clashes, "hash", "left_semi").join(names, ["hash", "content"]).drop("content")).drop("hash")


def text_names(docs: DataFrame, id_col: str, text_col: str, block_characters: int = BLOCK_CHARACTERS, look_up=F.xxhash64) -> DataFrame:
    """One row per document: ``id``, ``text_sha256``, ``long`` and ``name``, of the normalised text.

    ``long`` (more than one block) and ``name`` are equal for equal texts only. ``look_up`` is
    the hash function used to find names; results do not depend on it.
    """
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_characters}}}"), F.lit(0))
    blocks = texts.select("id", _digest(F.col("text")).alias("text_sha256"), (F.length("text") > block_characters).alias("long"),
                          F.posexplode(F.when(F.length("text") > block_characters, cut).otherwise(F.array("text"))).alias("at", "content"))
    named = store(_first_names(blocks, look_up), "named-blocks")

    names = named.where("long").select("id", "text_sha256", "at", "name").distinct()
    last = names.agg(F.max("at")).first()[0]
    if last is None:
        return named.drop("at")
    while last > 0:
        side = lambda k: F.max(F.when(F.col("at") % 2 == k, F.col("name")))
        pairs = names.groupBy("id", "text_sha256", F.floor(F.col("at") / 2).alias("next")).agg(side(0).alias("left"), F.coalesce(side(1), F.lit(-1)).alias("right"))
        numbers = _number(pairs.select("left", "right").distinct(), "pair-names")
        names = store(pairs.join(numbers, ["left", "right"]).select("id", "text_sha256", F.col("next").alias("at"), "name"), "named-pairs")
        last //= 2
    one = named.where("long AND at = 0").select("id", "text_sha256", "long")
    same = one["id"].eqNullSafe(names["id"]) & (one["text_sha256"] == names["text_sha256"])
    return named.where("NOT long").drop("at").unionByName(one.join(names, same).select(one["*"], "name"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Group documents whose texts are equal up to runs of white space, and choose one to keep.

    Returns one row per document: the id, ``keep_id`` (the smallest id of the group),
    ``group_size`` (rows), ``kept`` and ``text_sha256`` (lower-case hex, of the normalised
    text). A null text counts as empty. Exactly one row of a group is kept, also among rows
    that repeat an id; rows without an id are kept only if no row of the group has one.
    Other columns are ignored.
    """
    rows = text_names(docs, id_col, text_col, **options).groupBy("id", "text_sha256", "long", "name").agg(F.count("*").alias("rows"))
    groups = rows.groupBy("long", "name").agg(F.min("id").alias("keep_id"), F.sum("rows").alias("group_size"), F.count("*").alias("ids"))
    # Only groups of several ids are looked up; most texts are alone, and a common one stays spread over its tasks.
    several = bounded_broadcast(store(groups.where("ids > 1").drop("ids"), "repeated-texts"))
    told = rows.join(several, ["long", "name"], "left")
    each = told.select("id", "text_sha256", F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
                       F.coalesce("group_size", "rows").alias("group_size"), F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("row"))
    kept = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("row") == 1)
    return each.select(F.col("id").alias(id_col), "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs``, with all of their columns, that :func:`exact_duplicates` keeps.

    Where rows repeat both id and text, any one of them stays.
    """
    rows = lambda: exact_duplicates(docs, id_col, text_col, **options).select(F.col(id_col).alias("id"), "text_sha256", "kept")
    found = store_result(docs.sparkSession, rows, "duplicates")
    decided = found.groupBy("id", "text_sha256").agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    dropped, repeated = decided.where("NOT kept"), decided.where("kept AND rows > 1")

    def among(some: DataFrame, how: str, rows: DataFrame) -> DataFrame:
        some = bounded_broadcast(some.select("id", "text_sha256"))
        return rows.join(some, rows[id_col].eqNullSafe(some["id"]) & (_digest(normalised(rows[text_col])) == some["text_sha256"]), how)

    left = among(dropped, "left_anti", docs)
    if repeated.isEmpty():
        return left
    return among(repeated, "left_anti", left).unionByName(among(repeated, "left_semi", left).dropDuplicates([id_col, text_col]))
