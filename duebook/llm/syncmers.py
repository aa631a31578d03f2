"""Document fingerprints from closed syncmers of words.

A run of five words is an anchor if the smallest hash among its inner pairs of words belongs to
its first or its last pair. That depends on the run alone, so two texts that share a passage
share its anchors, wherever it stands. A fingerprint keeps all anchors with their positions,
so it grows with its text; comparing two fingerprints estimates how much of their text is the
same, and positions tell where. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 5
# Documents that stand together while neighbours are found.
NEIGHBOURHOOD = 500
MOST_NEIGHBOURHOODS = 1 << 16
# Words; characters of scripts without blanks count as one each.
_UNSPACED = r"\x{2E80}-\x{9FFF}\x{F900}-\x{FAFF}\x{0E00}-\x{0EFF}\x{20000}-\x{3FFFF}"
WORD = rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+"


def _let(value: Column, use) -> Column:
    """Compute ``value`` once and hand it to ``use``."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column) -> Column:
    """All anchors of a text in order: an array of (hash, position), positions counted in words.

    The text is padded in front, so that each word of a short text lies in some run.
    """
    pairs = lambda words: F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1)))

    def choose(pair: Column) -> Column:
        least = lambda i: F.least(*[F.get(pair, i + k) for k in range(WORDS - 1)])
        closed = lambda i: _let(least(i), lambda m: (m == F.get(pair, i)) | (m == F.get(pair, i + WORDS - 2)))
        runs = F.filter(F.sequence(F.lit(0), F.size(pair) - WORDS), closed)
        return F.transform(runs, lambda i: F.struct(F.xxhash64(F.get(pair, i), F.get(pair, i + 2), F.get(pair, i + 3)).alias("hash"), (i - (WORDS - 1)).alias("position")))

    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    padded = F.concat(F.array_repeat(F.lit(""), WORDS - 1), words)
    found = _let(padded, lambda w: _let(pairs(w), choose))
    return F.when(text.rlike(r"\S"), found).otherwise(F.array().cast("array<struct<hash:bigint,position:int>>"))


def fingerprint_text(mark: Column) -> Column:
    """A fingerprint as text: ``hash:position`` in hexadecimal and decimal, separated by blanks."""
    return F.array_join(F.transform(mark, lambda a: F.concat(F.hex(a["hash"]), F.lit(":"), a["position"].cast("string"))), " ")


def likeness(one: Column, two: Column) -> Column:
    """The share of anchors that two texts have in common, from their fingerprints.

    Twice the number of different anchors found in both, divided by the sum of those in each.
    Two texts without anchors are alike.
    """
    hashes = lambda mark: F.array_distinct(mark["hash"])
    share = lambda h: 2 * F.size(F.array_intersect(h["one"], h["two"])) / (F.size(h["one"]) + F.size(h["two"]))
    both_empty = (F.size(one) == 0) & (F.size(two) == 0)
    return F.when(both_empty, F.lit(1.0)).otherwise(_let(F.struct(hashes(one).alias("one"), hashes(two).alias("two")), share))


def _cuts_below(cuts: list[int], value: Column) -> Column:
    """How many of the sorted ``cuts`` are smaller than ``value``, looked up in two steps."""
    step = max(1, round(len(cuts) ** 0.5))
    groups = [cuts[i : i + step] for i in range(0, len(cuts), step)]
    count = lambda values: F.size(F.filter(values, lambda c: c < value))
    longs = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
    whole = count(longs([g[-1] for g in groups]))
    return _let(whole, lambda w: w * step + F.coalesce(count(F.get(F.array(*[longs(g) for g in groups]), w)), F.lit(0)))


def with_next_document(docs: DataFrame, id_col: str, derived: dict[str, Column]) -> DataFrame:
    """Add the ``derived`` columns, and ``next``, a struct of all columns of the document with the
    next smaller id; the smallest id is followed by the largest. Ids are integers, and rows
    without one are left out. Derived columns are computed after the shuffle, which stays small.

    Ids that are quantiles cut the documents into neighbourhoods of some hundred. A document
    on a cut stands in both of its neighbourhoods, so each finds its successor within one.
    """
    docs = docs.where(F.col(id_col).isNotNull())
    rows, largest = docs.agg(F.count("*"), F.max(id_col)).first()
    parts = max(1, min(MOST_NEIGHBOURHOODS, rows // NEIGHBOURHOOD))
    cuts = docs.agg(F.percentile_approx(id_col, [k / parts for k in range(1, parts)], 10 * parts)).first()[0] if parts > 1 else []
    cuts = sorted(set(cuts or []))
    below = _cuts_below(cuts, F.col(id_col)) if cuts else F.lit(0)
    place = lambda part, kind: F.struct(part.cast("int").alias("part"), F.lit(kind).alias("kind"))
    on_cut = F.col(id_col).isin(cuts) if cuts else F.lit(False)
    places = F.array_compact(F.array(place(below, 0), F.when(on_cut, place(below + 1, 1)), F.when(F.col(id_col) == largest, place(F.lit(0), 2))))
    columns = [*docs.columns, *derived]
    spread = docs.select("*", F.explode(places).alias("place")).select(*docs.columns, "place.part", "place.kind").repartition("part").withColumns(derived)
    order = Window.partitionBy("part").orderBy(F.col("kind") == 2, F.desc(id_col), F.xxhash64(*docs.columns))
    return spread.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("kind = 0").select(*columns, "next")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and check the fingerprints against a known edit of each.

    The edit replaces the last third of a text's characters by the first as many of the next
    document, in descending order of ids. Returns one row per document: the id, ``n_chars``,
    ``edited_sha256``, ``fingerprint`` and ``edited_fingerprint`` as text, and the likeness of
    the fingerprint to the edited text's (``near_edited``) and to the next document's
    (``near_next``). Null texts count as empty; rows without an id are left out; of rows that
    repeat an id each is the next one's successor. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = with_next_document(texts, "id", {"mark": fingerprint(F.col("text"))})
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.substring("next.text", F.lit(1), third))
    rows = rows.select("id", F.length("text").cast("long").alias("n_chars"), "mark", F.col("next.mark").alias("next_mark"), edited.alias("edited"))
    rows = rows.select("id", "n_chars", "mark", "next_mark", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), fingerprint(F.col("edited")).alias("edited_mark"))
    return rows.select(F.col("id").alias(id_col), "n_chars", "edited_sha256", fingerprint_text(F.col("mark")).alias("fingerprint"), fingerprint_text(F.col("edited_mark")).alias("edited_fingerprint"),
                       likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"), likeness(F.col("mark"), F.col("next_mark")).alias("near_next"))
