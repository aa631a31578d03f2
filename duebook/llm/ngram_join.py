"""Near-duplicate texts: an exact similarity self-join on word shingles with signature trees.

Two documents are linked when the Jaccard similarity of their sets of distinct word shingles
reaches a threshold; the result names each document's group of links. The join is exact:

1. *Candidate keys.* The range of shingle hashes is cut into more parts than two linked sets
   can differ in, so two linked documents agree on a whole part. Each part is one key. Keys
   depend on the size class of a document, and documents near a class border are in both.
   Parts without a distinctive shingle are no keys; a document with too many of those is
   keyed by its most distinctive single shingles instead, as many as guarantee a meeting.
   Which shingles are widespread is fitted on a bounded sample; this list only steers the
   choice of keys, never whether two documents meet.
2. *Clusters.* Documents are tied to the smallest one under each shared key, and the connected
   components of these ties are the clusters. No pairs are listed. Passages that documents
   share can chain unrelated ones into a large cluster. There, a document with too many
   shingles that no other member has cannot have a link; the others are clustered anew.
3. *Signature trees.* Each cluster is arranged as a tree whose nodes hold the OR of their
   documents' shingle bitmaps and their range of sizes. Walking the tree against itself drops
   pairs of nodes whose largest possible overlap is too small, and those already in one
   group; at the leaves the sets themselves decide. A large cluster is spread over several
   trees that share some documents. After that it is cut into blocks of documents of similar
   size. A document is compared with those blocks whose bitmap holds enough of its shingles,
   one tree for each pair of blocks, so no tree holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.operators.graph import components
from duebook.llm.words import mix, return_memory, shingle_sets, slices
from duebook.session import bounded_broadcast, ship_package, store, store_result

# Documents (and shingles) of one signature tree.
TREE_DOCUMENTS = 1_500
TREE_SHINGLES = 1_000_000
# Documents of a split cluster that all of its trees share.
SHARED_DOCUMENTS = 32
# The sample on which widespread shingles are found, their least count there, and their number.
SAMPLE_DOCUMENTS = 60_000
SAMPLE_COUNT = 4
WIDESPREAD = 1 << 18
# Documents (and shingles) of one block; a pair of blocks makes a tree.
BLOCK_DOCUMENTS = 250
BLOCK_SHINGLES = TREE_SHINGLES // 2
# Bits of a block's bitmap at most, and of all bitmaps together (about).
BLOCK_BITS = 1 << 20
ALL_BITS = 1 << 29
# Sets keys that stand for a document apart from those of shingles.
_STAND_IN = 0x5D0C
_LEAF = 16
_FAN_OUT = 8


def _size_classes(ratio: float = 1.5, most: int = 1 << 40) -> list[int]:
    tops = [1]
    while tops[-1] < most:
        tops.append(max(tops[-1] + 1, int(tops[-1] * ratio)))
    return tops


_TOPS = _size_classes()


def candidate_keys(shingles: np.ndarray, percent: int, common: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Keys of one sorted set; any two linked, different sets share a key at least.

    ``common`` are the widespread shingles, sorted, and ``count`` how often each was seen.
    """
    n, out = len(shingles), []
    if not n:
        return np.zeros(0, dtype=np.uint64)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        seen = np.where(common[at] == shingles, count[at], 0)
    else:
        seen = np.zeros(n, dtype=np.int64)
    sums, rare = np.zeros(n + 1, dtype=np.uint64), np.zeros(n + 1, dtype=np.int64)
    np.cumsum(mix(shingles), out=sums[1:])
    np.cumsum(seen == 0, out=rare[1:])
    g = int(np.searchsorted(_TOPS, n))
    while True:
        differ = 2 * _TOPS[g] * (100 - percent) // (100 + percent)
        if differ:
            spare = (differ + 1) // 16
            parts = differ + 1 + spare
            edges = np.searchsorted((shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))
            telling = rare[edges[1:]] > rare[edges[:-1]]
            tag = mix(np.arange(parts, dtype=np.uint64) + np.uint64(g << 40))
            out.append(mix(sums[edges[1:]] - sums[edges[:-1]] + tag)[telling])
            if parts - np.count_nonzero(telling) > spare:
                prefix = n - -(-percent * n // 100) + 1
                first = shingles[np.lexsort((shingles, seen))[:prefix]]
                out.append(mix(first ^ mix(np.full(1, g + 1, dtype=np.uint64))))
        g += 1
        if 100 * n < percent * (_TOPS[g - 1] + 1):
            return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


class SignatureTree:
    """Sets ordered by size under nodes that hold OR-combined bitmaps and size ranges."""

    def __init__(self, sets: list[np.ndarray], percent: int, groups: np.ndarray | None = None):
        self.percent = percent
        self.group = np.arange(len(sets)) if groups is None else groups.copy()
        sizes = np.array([len(s) for s in sets])
        self.order = np.lexsort((sizes, self.group)) if groups is not None else np.argsort(sizes, kind="stable")
        self.group, self.sizes = self.group[self.order], sizes[self.order]
        self.first = np.concatenate([[0], np.cumsum(self.sizes)])
        distinct, self.tokens = np.unique(np.concatenate([sets[i] for i in self.order]), return_inverse=True)
        self.mark = np.zeros(len(distinct), dtype=np.int32)
        self.levels = [self._leaves()] if len(sets) > _LEAF else []
        while self.levels and len(self.levels[-1][0]) > 1:
            bits, low, high, slack = self.levels[-1]
            at = np.arange(0, len(low), _FAN_OUT)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(slack, at)))

    def _leaves(self) -> tuple[np.ndarray, ...]:
        width = 1 << int(np.clip(np.ceil(np.log2(4 * np.median(self.sizes) + 1)), 8, 16))
        bit = (mix(self.tokens.astype(np.uint64)) % np.uint64(width)).astype(np.int64)
        rows = []
        slack = np.empty(len(self.sizes), dtype=np.int64)
        for a in range(0, len(self.sizes), _LEAF):
            b = min(a + _LEAF, len(self.sizes))
            own = np.zeros((b - a, width), dtype=bool)
            own[np.repeat(np.arange(b - a), self.sizes[a:b]), bit[self.first[a] : self.first[b]]] = True
            slack[a:b] = self.sizes[a:b] - own.sum(axis=1)
            rows.append(np.packbits(own.any(axis=0)).view(np.uint64))
        at = np.arange(0, len(self.sizes), _LEAF)
        return np.stack(rows), np.minimum.reduceat(self.sizes, at), np.maximum.reduceat(self.sizes, at), np.maximum.reduceat(slack, at)

    def _may_link(self, level: int, x: int, y: int) -> bool:
        """Whether documents under nodes x and y of a level can still need a link."""
        span = _LEAF * _FAN_OUT**level
        one, two = self.group[x * span : (x + 1) * span], self.group[y * span : (y + 1) * span]
        if one[0] == two[0] and (one == one[0]).all() and (two == one[0]).all():
            return False
        if x == y:
            return True
        bits, low, high, slack = self.levels[level]
        if 100 * high[x] < self.percent * low[y] or 100 * high[y] < self.percent * low[x]:
            return False
        most = int(np.bitwise_count(bits[x] & bits[y]).sum()) + min(slack[x], slack[y])
        return most * (100 + self.percent) >= self.percent * (low[x] + low[y])

    def _compare(self, x: int, y: int) -> None:
        """Link the documents of two leaves by their sets."""
        stop = min((y + 1) * _LEAF, len(self.sizes))
        for a in range(x * _LEAF, min((x + 1) * _LEAF, len(self.sizes))):
            b = a + 1 if x == y else y * _LEAF
            if b >= stop or (self.group[b:stop] == self.group[a]).all():
                continue
            own = self.tokens[self.first[a] : self.first[a + 1]]
            self.mark[own] = 1
            both = np.add.reduceat(self.mark[self.tokens[self.first[b] : self.first[stop]]], self.first[b:stop] - self.first[b])
            self.mark[own] = 0
            linked = 100 * both >= self.percent * (self.sizes[a] + self.sizes[b:stop] - both)
            for g in np.unique(self.group[b:stop][linked]):
                self.group[self.group == g] = self.group[a]

    def groups(self) -> np.ndarray:
        """A group number for each set, equal for sets that links connect."""
        top = len(self.levels) - 1
        todo = [(top, 0, 0)]
        while todo:
            level, x, y = todo.pop()
            if level < 0:
                self._compare(x, y)
            elif self._may_link(level, x, y):
                if level == 0:
                    self._compare(x, y)
                else:
                    n = len(self.levels[level - 1][1])
                    xs, ys = (range(z * _FAN_OUT, min((z + 1) * _FAN_OUT, n)) for z in (x, y))
                    pairs = [(level - 1, i, j) for i in xs for j in ys if x != y or i <= j]
                    todo += sorted(pairs, key=lambda p: -abs(p[1] - p[2]))
        out = np.empty_like(self.group)
        out[self.order] = self.group
        return out


def may_link(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether each non-empty set shares enough of its shingles with the others for any link."""
    sizes = np.array([len(s) for s in sets])
    _, at, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.add.reduceat((count[at] > 1).astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * shared >= percent * sizes


def _set_digest(s: np.ndarray) -> bytes:
    return np.array([s.sum(dtype=np.uint64), mix(s ^ np.uint64(len(s))).sum(dtype=np.uint64)]).tobytes()


def _profiles(docs: DataFrame, words: int) -> DataFrame:
    """Per document the size of its set and a digest of it."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column(1), words)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_set_digest, sets), pa.binary())], ["id", "n", "digest"])

    return docs.mapInArrow(profile, "id long, n long, digest binary")


def _keyed(docs: DataFrame, words: int, percent: int, common) -> DataFrame:
    """The keys of each document, as rows of (id, key).

    Of documents that stand near each other and share a key, only the first passes it on; the
    others get a key that stands for that document. So a key that very many documents share
    makes few rows.
    """

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1000):
            batch = batch.filter(batch.column(0).is_valid())
            if not batch.num_rows:
                continue
            ids = batch.column(0).to_numpy()
            keys = [candidate_keys(s, percent, *common.value) for s in shingle_sets(batch.column(1), words)]
            owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            keys, first, same = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
            later = np.ones(len(owner), dtype=bool)
            later[first] = False
            pairs = np.unique(np.stack([owner, owner[first][same]])[:, later], axis=1)
            heads = np.unique(pairs[1])
            stand_in = lambda rows: mix(mix(ids[rows].astype(np.uint64)) ^ np.uint64(_STAND_IN))
            out = np.concatenate([owner[first], pairs[0], heads]), np.concatenate([keys, stand_in(pairs[1]), stand_in(heads)])
            yield pa.RecordBatch.from_arrays([pa.array(ids[out[0]]), pa.array(out[1].view(np.int64))], ["id", "key"])

    return docs.mapInArrow(keys_of, "id long, key long")


def _widespread(docs: DataFrame, words: int):
    """Shingles that many documents of a bounded sample share, broadcast with their counts."""
    spark = docs.sparkSession
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(shingle_sets(batch.column(0), words)).view(np.int64))], ["shingle"])

    seen = (sample.select("text").mapInArrow(shingles, "shingle long").groupBy("shingle").agg(F.count("*").alias("c")).where(F.col("c") >= SAMPLE_COUNT)
            .orderBy(F.desc("c"), "shingle").limit(WIDESPREAD).toPandas())
    hashes = seen["shingle"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return spark.sparkContext.broadcast((hashes[order], seen["c"].to_numpy(dtype=np.int64)[order]))


def _tree_links(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) from each member to the first document of its group within its tree."""

    def link(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        labels = np.unique(table["label"].to_numpy(), return_inverse=True)[1]
        sets = shingle_sets(table["text"], words)
        filled = np.flatnonzero([len(s) > 0 for s in sets])
        rows = filled[may_link([sets[i] for i in filled], percent)] if len(filled) else filled
        if not len(rows):
            return pa.table({"a": ids[:0], "b": ids[:0]})
        ids = ids[rows]
        group = SignatureTree([sets[i] for i in rows], percent, labels[rows]).groups()
        order = np.lexsort((ids, group))
        starts = np.concatenate([[True], np.diff(group[order]) != 0])
        first = ids[order][np.maximum.accumulate(np.where(starts, np.arange(len(ids)), 0))]
        del sets
        return_memory()
        return pa.table({"a": ids[order], "b": first})

    rows = docs.join(bounded_broadcast(members), "id")
    return rows.groupBy("cluster", "tree").applyInArrow(link, "a long, b long").where("a != b").distinct()


def _split(members: DataFrame) -> DataFrame:
    """Deal the members (cluster, id, n) of each cluster to as many trees as its size asks for."""
    size = members.groupBy("cluster").agg(F.count("*").alias("c"), F.greatest(F.ceil(F.count("*") / TREE_DOCUMENTS), F.ceil(F.sum("n") / TREE_SHINGLES)).alias("trees"))
    own = F.pmod(F.xxhash64("id"), F.col("trees"))
    shared = F.pmod(F.xxhash64("id", F.lit(1)), F.ceil(F.col("c") / SHARED_DOCUMENTS)) == 0
    return members.join(size, "cluster").withColumn("tree", own).withColumn("shared", shared & (F.col("trees") > 1))


def _clusters(keyed: DataFrame, profiles: DataFrame, copies: DataFrame) -> DataFrame:
    """Documents that shared keys connect, dealt to trees; of equal sets only the first document."""
    ties = keyed.select(F.col("id").alias("a"), F.min("id").over(Window.partitionBy("key")).alias("b")).where("a != b").distinct()
    for end in ("a", "b"):
        ties = ties.join(bounded_broadcast(copies.select(F.col("id").alias(end), "first")), end, "left").withColumn(end, F.coalesce("first", end)).drop("first")
    clusters = components(ties).select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    sizes = profiles.where("id IS NOT NULL AND n > 0").groupBy("id").agg(F.max("n").alias("n"), F.count("*").alias("rows"))
    return _split(clusters.join(sizes, "id"))


def _with_partners(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """The texts of those members that can have a link among all of them.

    Counts the shingles that a single member has. Every second shingle will do: if these alone
    are more than a link allows, there is none. Ids of several rows always stay.
    """

    def half(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [s[s % np.uint64(2) == 0] for s in shingle_sets(batch.column(1), words)]
            ids = np.repeat(batch.column(0).to_numpy(), [len(s) for s in sets])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(sets).view(np.int64))], ["id", "shingle"])

    texts = docs.join(bounded_broadcast(members.select("id")), "id").select("id", "text")
    owners = texts.mapInArrow(half, "id long, shingle long").groupBy("shingle").agg(F.min("id").alias("id"), F.max("id").alias("last")).where("id = last")
    own = owners.groupBy("id").agg(F.count("*").alias("own"))
    alone = (F.col("rows") == 1) & (100 * F.coalesce("own", F.lit(0)) > (100 - percent) * F.col("n"))
    kept = store(members.join(own, "id", "left").where(~alone).select("id"), "linkable")
    return docs.join(bounded_broadcast(kept), "id").select("id", "text")


def _linked_groups(docs: DataFrame, profiles: DataFrame, copies: DataFrame, words: int, percent: int) -> DataFrame:
    """The smallest document that links of each linked one reach: (node, component)."""
    spark, widespread = docs.sparkSession, _widespread(docs, words)
    members = store_result(spark, lambda: _clusters(_keyed(docs, words, percent, widespread), profiles, copies), "clusters")
    large = members.where("trees > 1")
    if not large.isEmpty():
        again = lambda: _clusters(_keyed(_with_partners(docs, large, words, percent), words, percent, widespread), profiles, copies)
        members = members.where("trees = 1").unionByName(store_result(spark, again, "clusters"))
    members = members.withColumn("label", F.col("id"))
    every_tree = F.explode(F.sequence(F.lit(0).cast("long"), F.col("trees") - 1))
    dealt = members.where("NOT shared").select("id", "label", "cluster", "tree").unionByName(
        members.where("shared").select("id", "label", "cluster", every_tree.alias("tree")))
    links = store(_tree_links(docs, dealt, words, percent), "links")
    split = members.where("trees > 1")
    if not split.isEmpty():
        links = _join_trees(docs, split, links, words, percent)
    return components(links) if not links.isEmpty() else links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    Words are separated by white space and compared with A-Z lower-cased; a shingle is a run
    of ``words`` of them, and a shorter text is one shingle. Returns one row per document:
    the id, ``n_shingles`` (distinct ones) and ``component_id``, the smallest id reachable by
    links. Texts that are null, empty or blank have no shingles and no links. Repeated rows
    link with each other, and so do rows that share an id. A row without an id links with
    nothing and has a null ``component_id``. Ids are integers; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    profiles = store(_profiles(docs, words), "shingle-profiles")
    sized = profiles.where("id IS NOT NULL AND n > 0")

    first = store(sized.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last"), "repeated-sets")
    copies = store(sized.select("id", "digest").join(bounded_broadcast(first), "digest").where("id != first").groupBy("id").agg(F.min("first").alias("first")), "shingle-copies")
    groups = store_result(docs.sparkSession, lambda: _linked_groups(docs, profiles, copies, words, percent), "linked-groups")

    named = profiles.select("id", "n").join(copies, "id", "left").withColumn("node", F.coalesce("first", "id"))
    return named.join(groups, "node", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "node").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs``, with all of their columns, less all but the first document of each group.

    Groups are those of :func:`near_duplicates`. Documents without words or without an id stay.
    Where rows with words repeat an id, any one of them stays.
    """
    rows = lambda: near_duplicates(docs, id_col, text_col, **options).where("n_shingles > 0 AND component_id IS NOT NULL").select(F.col(id_col).alias("id"), "component_id")
    found = store_result(docs.sparkSession, rows, "near-duplicates")
    dropped = bounded_broadcast(found.where("id != component_id").select("id").distinct())
    left = docs.join(dropped, docs[id_col] == dropped["id"], "left_anti")
    repeated = found.where("id = component_id").groupBy("id").count().where("count > 1").select("id")
    if repeated.isEmpty():
        return left
    repeated = bounded_broadcast(repeated)
    same = (left[id_col] == repeated["id"]) & left[text_col].rlike(r"[^\x20\x09-\x0D]")
    return left.join(repeated, same, "left_anti").unionByName(left.join(repeated, same, "left_semi").dropDuplicates([id_col]))


def _cut_blocks(known: DataFrame) -> DataFrame:
    """Add ``block``, a number: members of one cluster and of similar size, as many as a block may hold.

    Members of the cluster's largest group (``settled``) have blocks of their own.
    """
    kind = ["cluster", "settled", "class"]
    known = known.withColumn("class", F.floor(F.log("n") / F.log(F.lit(1.1))))
    parts = known.groupBy(*kind).agg(F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).alias("parts"))
    placed = known.join(parts, kind).withColumn("part", F.pmod(F.xxhash64("id", F.lit(2)), F.col("parts")))
    return placed.withColumn("block", F.xxhash64(*kind, "part"))


def _block_bitmaps(texts: DataFrame, words: int, width: int) -> DataFrame:
    """Per block the OR of its documents' shingle bitmaps, and its range of sizes."""

    def combine(table: pa.Table) -> pa.Table:
        bits, sizes = np.zeros(width, dtype=bool), []
        for batch in slices(table.select(["text"]).to_batches()):
            sets = [s for s in shingle_sets(batch.column(0), words) if len(s)]
            sizes += map(len, sets)
            for s in sets:
                bits[(mix(s) % np.uint64(width)).astype(np.int64)] = True
        first = {name: table[name][:1] for name in ("cluster", "settled", "block")}
        return pa.table(first | {"low": [min(sizes, default=0)], "high": [max(sizes, default=0)], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    return texts.groupBy("block").applyInArrow(combine, "cluster long, settled boolean, block long, low long, high long, bits binary")


def _side_by_side(bitmaps: list[bytes]) -> np.ndarray:
    """Bitmaps as a table with a row for each bit and a byte for each eight bitmaps."""
    eight = lambda i: np.stack([np.unpackbits(np.frombuffer(b, dtype=np.uint8)) for b in bitmaps[i : i + 8]])
    return np.stack([np.packbits(eight(i), axis=0)[0] for i in range(0, len(bitmaps), 8)], axis=1)


def _block_visits(texts: DataFrame, blocks: list, words: int, percent: int, width: int) -> DataFrame:
    """The pairs of blocks (x, y) in which each document can have a link: (id, block, x, y)."""
    of_cluster: dict[int, list] = {}
    for b in blocks:
        of_cluster.setdefault(b.cluster, []).append(b)
    columns = lambda own: [np.array([b[c] for b in own]) for c in ("block", "settled", "low", "high")]
    shared = texts.sparkSession.sparkContext.broadcast({c: (*columns(own), _side_by_side([b.bits for b in own])) for c, own in of_cluster.items()})

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = [np.zeros((4, 0), dtype=np.int64)]
            for s, *row in zip(shingle_sets(batch.column("text"), words), *(batch.column(c).to_pylist() for c in ("id", "cluster", "settled", "block"))):
                id, cluster, settled, own = row
                other, other_settled, low, high, table = shared.value[cluster]
                n, at, step = len(s), (mix(s) % np.uint64(width)).astype(np.int64), max(1, (1 << 22) // len(other))
                held = np.zeros(len(other), dtype=np.int64)
                for k in range(0, n, step):
                    held += np.unpackbits(table[at[k : k + step]], axis=1, count=len(other)).sum(axis=0, dtype=np.int64)
                fits = (n > 0) & (100 * held >= percent * n) & (100 * n >= percent * low) & (100 * high >= percent * n) & ~(settled & other_settled)
                other = other[fits]
                out.append(np.stack([np.full(len(other), id), np.full(len(other), own), np.minimum(own, other), np.maximum(own, other)]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out, axis=1)], ["id", "block", "x", "y"])

    return texts.mapInArrow(visit, "id long, block long, x long, y long").distinct()


def _join_trees(docs: DataFrame, split: DataFrame, links: DataFrame, words: int, percent: int) -> DataFrame:
    """Complete the links of clusters spread over several trees.

    Members that the first pass already put in their cluster's largest group are not compared
    with each other again. All other pairs are, unless their blocks' sizes or bitmaps rule out a link.
    """
    groups = components(links).select(F.col("node").alias("id"), F.col("component").alias("group"))
    known = store(split.join(groups, "id", "left").select("id", "cluster", "n", F.coalesce("group", "id").alias("label")), "clusters")
    largest = known.groupBy("cluster", "label").agg(F.count("*").alias("c")).groupBy("cluster").agg(F.max_by("label", F.struct("c", "label")).alias("largest"))
    known = store(_cut_blocks(known.join(largest, "cluster").withColumn("settled", F.col("label") == F.col("largest"))).select("id", "cluster", "label", "settled", "block"), "blocks")
    count = known.select("block").distinct().count()
    width = min(BLOCK_BITS, max(1 << 10, 1 << (ALL_BITS // count).bit_length() - 1))
    texts = docs.join(bounded_broadcast(known.drop("label")), "id").select("id", "text", "cluster", "settled", "block")
    blocks = store(_block_bitmaps(texts, words, width), "block-bitmaps").collect()
    visits = store(_block_visits(texts, blocks, words, percent, width), "block-visits")
    # A pair of two blocks needs documents of both.
    pairs = visits.groupBy("x", "y").agg((F.min("block") != F.max("block")).alias("both"), F.count("*").alias("c")).where("both OR (x = y AND c > 1)").select("x", "y")
    dealt = visits.join(pairs, ["x", "y"]).join(known.select("id", "label", "cluster"), "id").select("id", "label", "cluster", F.struct("x", "y").alias("tree"))
    return store(links.unionByName(_tree_links(docs, dealt, words, percent)), "links")
