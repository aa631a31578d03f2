"""Whole-number vectors, and the best-scoring rows of many queries.

Queries are answered in waves of bounded size. A wave is broadcast and meets all rows where they
lie, so vectors are never shuffled. The rows are searched in parts, each many times larger than the
one before. After each part all tasks get every query's k-th score so far, which keeps the number
of rows that tasks report near k for each query, however many rows and tasks there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.session import store

# Larger components count as this, so that products of vectors fit a long.
LARGEST = 1 << 25
# Components of the queries of one wave.
WAVE_VALUES = 1 << 22
# Rows of the first part that is searched, and how many times larger each further part is.
FIRST_ROWS = 20_000
GROWTH = 64
LEAST_SCORE = -(1 << 63) + 1


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor holds null or non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def whole(vector: Column, factor: int) -> Column:
    """Each component x as the integer floor(factor * x), at most ``LARGEST`` from zero."""
    return F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * factor))).cast("long"))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as the rows of an integer matrix; missing components are 0."""
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width), dtype=np.int64)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def exact_type(*matrices: np.ndarray) -> type:
    """The number type in which products of the matrices' rows are exact: floats, if they are small enough."""
    most = math.prod(max(1, int(np.abs(m).max(initial=0))) for m in matrices)
    return np.float64 if most * max(1, matrices[0].shape[1]) < 1 << 53 else np.int64


class Best:
    """The k best rows of each query so far: higher scores first, then smaller ids.

    ``floors`` holds the score that a row must reach to matter for a query.
    """

    def __init__(self, floors: np.ndarray, k: int):
        self.k, self.floors = k, floors.copy()
        self.rows = np.zeros((3, 0), dtype=np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, id: np.ndarray) -> None:
        if not len(query):
            return
        rows = np.concatenate([self.rows, np.stack([query, -score, id])], axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, place < self.k]
        last = rows[:, place == self.k - 1]
        self.floors[last[0]] = np.maximum(self.floors[last[0]], -last[1])

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(self.rows[0]), pa.array(self.rows[2]), pa.array(-self.rows[1])], ["query", "id", "score"])


def waves(queries: DataFrame, width: int) -> Iterator[pa.Table]:
    """The queries (with a column ``id``) in parts of about ``WAVE_VALUES`` components at most."""
    queries = store(queries, "queries")
    number = max(1, math.ceil(queries.count() * max(1, width) / WAVE_VALUES))
    for wave in range(number):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(number)) == wave).toArrow()
        if part.num_rows:
            yield part


def best_rows(rows: DataFrame, key: str, count: int, scan: Callable[[Iterator[pa.RecordBatch], Best], None], floors: np.ndarray, k: int,
              narrow: Callable[[DataFrame, np.ndarray], DataFrame] = lambda part, floors: part) -> DataFrame:
    """The k best rows of each query of a wave: (query, id, score, rank), queries by number.

    ``scan`` feeds a task's rows to a :class:`Best`. Rows are dealt to parts by ``key``;
    ``narrow`` may leave out rows of a part that no query needs at the given floors.
    """
    context = rows.sparkSession.sparkContext
    chance = F.pmod(F.xxhash64(F.col(key), F.lit(7)), F.lit(1 << 40)) / float(1 << 40)
    found, done, share = None, 0.0, FIRST_ROWS / max(1, count)
    while done < 1:
        upto = share if 2 * share < 1 else 1.0
        start = context.broadcast(floors)

        def search(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            best = Best(start.value, k)
            scan(batches, best)
            yield best.batch()

        part = rows if upto - done == 1 else rows.where((chance >= done) & (chance < upto))
        new = narrow(part, floors).mapInArrow(search, "query long, id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        every = new if found is None else found.drop("rank").unionByName(new)
        found = store(every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "best-rows")
        if upto < 1:
            last = found.where(F.col("rank") == k).select("query", "score").toArrow()
            floors = floors.copy()
            at = last["query"].to_numpy()
            floors[at] = np.maximum(floors[at], last["score"].to_numpy())
        done, share = upto, share * GROWTH
    return found
