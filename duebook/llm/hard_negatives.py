"""Hard negatives: rows of another label that score a little less than an anchor's positives.

The rows are stored in blocks along a Hilbert curve, label by label. A zone map holds each block's
smallest and largest value in every dimension. Interval arithmetic on it bounds the score of an anchor
with any row of the block. Only stretches of the table with a block that some anchor's window of scores
can reach are read, and within them only those blocks are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.vectors import LEAST_SCORE, Best, best_rows, exact_type, matrix, waves
from duebook.session import ship_package, store

BLOCK_ROWS = 1024
# Dimensions that the curve runs through, and bits of each.
CURVE_DIMENSIONS = 8
CURVE_BITS = 7
# Stretches of the table that a scan may choose from.
_STRETCHES = 128
_TOGETHER = 2048
_PER_PARTITION = 1 << 32


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions of grid cells (one a row, coordinates below 2**bits) along a Hilbert curve."""
    axes = [c.copy() for c in cells.astype(np.int64).T]
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            turned = axis >> bit & 1 == 1
            swap = np.where(turned, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(turned, low, swap)
            if i:
                axis ^= swap
    for one, two in zip(axes, axes[1:]):
        two ^= one
    flip = np.zeros(len(cells), dtype=np.int64)
    for bit in reversed(range(1, bits)):
        flip ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    key = np.zeros(len(cells), dtype=np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            key = key << 1 | (axis ^ flip) >> bit & 1
    return key


@dataclass
class Windows:
    """Ranges of scores in which anchors look for rows of their own label or of others."""

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool

    def reach(self, low: np.ndarray, high: np.ndarray, labels: tuple[np.ndarray, np.ndarray], floors: np.ndarray) -> np.ndarray:
        """Which windows (rows) may hold a row of which blocks (columns), by the blocks' zone maps."""
        up, down = np.maximum(self.vectors, 0).astype(np.float64), np.minimum(self.vectors, 0).astype(np.float64)
        low, high = low.astype(np.float64).T, high.astype(np.float64).T
        most, least = up @ high + down @ low, up @ low + down @ high
        slack = 1e-9 * (np.abs(most) + np.abs(least)) + 1
        own = self.labels[:, None]
        fits = (labels[0] <= own) & (own <= labels[1]) if self.same_label else (labels[0] != own) | (labels[1] != own)
        a = self.anchor
        return fits[a] & ((most + slack)[a] >= np.maximum(self.low, floors)[:, None]) & ((least - slack)[a] <= self.high[:, None])

    def part(self, a: int, b: int) -> Windows:
        """Windows a to b, with only their own anchors."""
        used, anchor = np.unique(self.anchor[a:b], return_inverse=True)
        return Windows(self.vectors[used], self.ids[used], self.labels[used], anchor, self.low[a:b], self.high[a:b], self.same_label)

    def search(self, blocks: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, first: int, best: Best) -> int:
        """Offer ``best`` the rows in the windows, which count from ``first``; how many blocks were scored."""
        starts = np.flatnonzero(np.diff(blocks, prepend=-1))
        zone = lambda of, values: of.reduceat(values, starts, axis=0)
        floors = best.floors[first : first + len(self.anchor)]
        reach = self.reach(zone(np.minimum, vectors), zone(np.maximum, vectors), (zone(np.minimum, labels), zone(np.maximum, labels)), floors)
        kind = exact_type(self.vectors, vectors)
        anchors, vectors, scored = self.vectors.astype(kind), vectors.astype(kind), 0
        for x, (a, b) in enumerate(zip(starts, [*starts[1:], len(blocks)])):
            window = np.flatnonzero(reach[:, x])
            if not len(window):
                continue
            scored += 1
            used, of = np.unique(self.anchor[window], return_inverse=True)
            scores = (anchors[used] @ vectors[a:b].T).astype(np.int64)
            fits = (ids[a:b] != self.ids[used][:, None]) & ((labels[a:b] == self.labels[used][:, None]) == self.same_label)
            scores, fits = scores[of], fits[of]
            least = np.maximum(self.low, best.floors[first : first + len(self.anchor)])[window]
            w, r = np.nonzero(fits & (scores >= least[:, None]) & (scores <= self.high[window][:, None]))
            best.add(first + window[w], scores[w, r], ids[a + r])
        return scored


def cut_blocks(rows: DataFrame, width: int) -> DataFrame:
    """Store the rows (id, label, vector) along the curve, label by label, with the number of their block."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = np.full(width, np.iinfo(np.int64).max), np.full(width, np.iinfo(np.int64).min)
        n, total, squares = 0, np.zeros(width), np.zeros(width)
        for batch in batches:
            v = matrix(batch.column(0), width)
            low, high, n = np.minimum(low, v.min(axis=0)), np.maximum(high, v.max(axis=0)), n + len(v)
            total, squares = total + v.sum(axis=0), squares + (v.astype(np.float64) ** 2).sum(axis=0)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.arange(width), low, high, np.full(width, n), total, squares)], ["d", "low", "high", "n", "total", "squares"])

    about = rows.select("vector").mapInArrow(spread, "d long, low long, high long, n long, total double, squares double").groupBy("d").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), (F.sum("squares") / F.sum("n") - (F.sum("total") / F.sum("n")) ** 2).alias("variance"))
    axes = about.orderBy(F.desc("variance"), "d").limit(CURVE_DIMENSIONS).toArrow()
    d, low, high = (axes[c].to_numpy() for c in ("d", "low", "high"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (matrix(batch.column("vector"), width)[:, d] - low) * (1 << CURVE_BITS) // (high - low + 1)
            yield batch.append_column("key", pa.array(hilbert_keys(cells, CURVE_BITS)))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() * _PER_PARTITION * BLOCK_ROWS
        for batch in batches:
            yield batch.append_column("block", pa.array((at + np.arange(batch.num_rows)) // BLOCK_ROWS))
            at += batch.num_rows

    kind = "id long, label long, vector array<long>"
    # The id splits stretches of equal vectors between partitions.
    placed = rows.mapInArrow(place, f"{kind}, key long").repartitionByRange("label", "key", F.xxhash64("id")).sortWithinPartitions("label", "key")
    return store(placed.drop("key").mapInArrow(number, f"{kind}, block long"), "blocks")


def zone_maps(blocks: DataFrame, width: int) -> DataFrame:
    """Per block the smallest and largest label and value of each dimension (a block may have several rows)."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                block, label, vectors = batch.column("block").to_numpy(), batch.column("label").to_numpy(), matrix(batch.column("vector"), width)
                starts = np.flatnonzero(np.diff(block, prepend=-1))
                columns = [block[starts], *(of.reduceat(label, starts) for of in (np.minimum, np.maximum))]
                ends = [pa.FixedSizeListArray.from_arrays(of.reduceat(vectors, starts, axis=0).ravel(), width).cast(pa.list_(pa.int64())) for of in (np.minimum, np.maximum)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *ends], ["block", "label_low", "label_high", "low", "high"])

    return store(blocks.mapInArrow(bound, "block long, label_low long, label_high long, low array<long>, high array<long>"), "zone-maps")


def _find(blocks: DataFrame, zones: DataFrame, count: int, width: int, windows: Windows, k: int) -> DataFrame:
    """The k best rows in each window."""
    shared = blocks.sparkSession.sparkContext.broadcast(windows)
    parts = lambda: ((a, shared.value.part(a, a + _TOGETHER)) for a in range(0, len(shared.value.anchor), _TOGETHER))

    def scan(batches: Iterator[pa.RecordBatch], best: Best) -> None:
        for batch in batches:
            if batch.num_rows:
                columns = [batch.column(c).to_numpy() for c in ("block", "id", "label")]
                vectors = matrix(batch.column("vector"), width)
                for first, part in parts():
                    part.search(*columns, vectors, first, best)

    partitions = zones.agg(F.max("block")).first()[0] // _PER_PARTITION + 1
    stretch = F.floor(F.col("block") / (_PER_PARTITION * -(-partitions // _STRETCHES)))

    def needed(part: DataFrame, floors: np.ndarray) -> DataFrame:
        def reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                low, high = (matrix(batch.column(c), width) for c in ("low", "high"))
                labels = batch.column("label_low").to_numpy(), batch.column("label_high").to_numpy()
                any_window = np.zeros(batch.num_rows, dtype=bool)
                for first, some in parts():
                    any_window |= some.reach(low, high, labels, floors[first : first + len(some.anchor)]).any(axis=0)
                yield batch.select(["block"]).filter(pa.array(any_window))

        ranges = zones.mapInArrow(reached, "block long").groupBy(stretch).agg(F.min("block").alias("a"), F.max("block").alias("b")).collect()
        return part.where(reduce(lambda x, y: x | y, [F.col("block").between(r.a, r.b) for r in ranges], F.lit(False)))

    return best_rows(blocks, "id", count, scan, np.full(len(windows.anchor), LEAST_SCORE), k, needed)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90),
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that are nearly as similar.

    Vectors are arrays of integers, as :func:`duebook.llm.vectors.whole` makes them, and labels are
    integers. A row's score is its inner product with the anchor; higher scores come first, ties by
    smaller id. An anchor's positives are its first other rows of the same label. Its negatives for a positive
    are the first rows of other labels whose score lies within ``percent`` of the positive's.
    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score). Rows and
    anchors with a null id, label, vector or component take no part. Missing components of shorter vectors
    count as 0. Of anchors that repeat an id, the one with the smallest label and vector counts; rows that repeat
    an id count once each. Where fewer rows fit, all are returned.
    """
    spark = rows.sparkSession
    ship_package(spark)
    named = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector")).where(
        "id IS NOT NULL AND label IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    rows, anchors = named(rows), named(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*")
    result = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    count, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = max(width, anchors.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0], 1)
    if not count:
        return result
    blocks = cut_blocks(rows, width)
    zones = zone_maps(blocks, width)
    for wave in waves(anchors, width * positives):
        ids, labels = wave["id"].to_numpy(), wave["label"].to_numpy()
        vectors, every = matrix(wave["vector"].combine_chunks(), width), np.arange(len(ids))
        any_score = Windows(vectors, ids, labels, every, np.full(len(ids), LEAST_SCORE), np.full(len(ids), -LEAST_SCORE), same_label=True)
        found = _find(blocks, zones, count, width, any_score, positives).toArrow()
        anchor, positive, score = (found[c].to_numpy() for c in ("query", "id", "score"))
        low, high = (np.array([side(p * int(s)) for s in score], dtype=np.int64) for p, side in zip(percent, (lambda x: -(-x // 100), lambda x: x // 100)))
        windows = Windows(vectors, ids, labels, anchor, low, high, same_label=False)
        if not len(anchor):
            continue
        names = spark.createDataFrame(pa.table({"query": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": positive, "positive_score": score}))
        result = result.unionByName(_find(blocks, zones, count, width, windows, negatives).join(F.broadcast(names), "query").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return result
