"""Exact top-k search by inner product: ball trees with branch and bound.

Each shard of rows becomes a tree of balls. No row of a ball can score more with a query than its
centre does plus the radius times the query's length. A query visits the leaves in the order of
these bounds and stops at the first one below its k-th score so far, which goes from shard to
shard and between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.vectors import LEAST_SCORE, Best, best_rows, exact_type, matrix, waves
from duebook.session import ship_package

# Rows of a shard at most, and about how many a leaf holds.
SHARD_ROWS = 8192
LEAF_ROWS = 64
# Queries that walk a tree together.
_TOGETHER = 2048


class BallTree:
    """Rows in an order in which node i of level l is the i-th of 2**l equal stretches."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        points, n = vectors.astype(np.float64), len(vectors)
        order = np.arange(n)
        depth = max(0, int(np.ceil(np.log2(max(1, n) / LEAF_ROWS))))
        self.levels = []
        for level in range(depth + 1):
            edges = n * np.arange((1 << level) + 1) >> level
            centres = np.add.reduceat(points, edges[:-1], axis=0) / np.diff(edges)[:, None]
            away = ((points - np.repeat(centres, np.diff(edges), axis=0)) ** 2).sum(axis=1)
            self.levels.append((centres, np.sqrt(np.maximum.reduceat(away, edges[:-1]))))
            if level == depth:
                break
            for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                one = points[a + away[a:b].argmax()]
                other = points[a + ((points[a:b] - one) ** 2).sum(axis=1).argmax()]
                halves = a + np.argpartition(points[a:b] @ (one - other), (n * (2 * i + 1) >> level + 1) - a)
                points[a:b], order[a:b] = points[halves], order[halves]
        self.edges, self.vectors, self.ids = edges, vectors[order], ids[order]
        self.longest = float(np.sqrt((points**2).sum(axis=1)).max())

    def bounds(self, queries: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """The most that each leaf's rows can score with each query; -inf where a ball above rules it out."""
        lengths = np.sqrt((queries**2).sum(axis=1))[:, None]
        rounding = 1e-9 * lengths * self.longest
        reached = np.ones((len(queries), 1), dtype=bool)
        for level, (centres, radii) in enumerate(self.levels):
            most = queries @ centres.T + lengths * radii + rounding
            reached = (reached.repeat(2, axis=1) if level else reached) & (most >= floors[:, None])
        return np.where(reached, most, -np.inf)

    def search(self, queries: np.ndarray, own: np.ndarray, first: int, best: Best) -> int:
        """Offer ``best`` the rows that matter to queries number ``first`` and on; how many pairs were scored."""
        kind = exact_type(queries, self.vectors)
        vectors, exact, scored = self.vectors.astype(kind), queries.astype(kind), 0
        bounds = self.bounds(queries.astype(np.float64), best.floors[first : first + len(queries)])
        leaves = np.argsort(-bounds, axis=1, kind="stable")
        bounds = np.take_along_axis(bounds, leaves, axis=1)
        at, step = 0, 1
        while at < leaves.shape[1]:
            floors = best.floors[first : first + len(queries)]
            query, place = np.nonzero((bounds[:, at : at + step] >= floors[:, None]) & (bounds[:, at : at + step] > -np.inf))
            if not len(query):
                break
            leaf = leaves[query, at + place]
            order = np.argsort(leaf, kind="stable")
            visited, starts = np.unique(leaf[order], return_index=True)
            hits = []
            for x, group in zip(visited, np.split(query[order], starts[1:])):
                a, b = self.edges[x], self.edges[x + 1]
                scores = (exact[group] @ vectors[a:b].T).astype(np.int64)
                q, r = np.nonzero((scores >= floors[group][:, None]) & (self.ids[a:b] != own[group][:, None]))
                hits.append(np.stack([first + group[q], scores[q, r], self.ids[a + r]]))
                scored += scores.size
            best.add(*np.concatenate(hits, axis=1))
            at, step = at + step, 2 * step
        return scored


def top_rows(rows: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k rows with the highest inner product for each query: (query_id, rank, id, score).

    Vectors are arrays of integers, as :func:`duebook.llm.vectors.whole` makes them. Ties go to the
    smaller id, and a query never finds rows with its own id. Missing components of shorter
    vectors count as 0. Rows and queries with a null id, vector or component take no part. Of queries that repeat an
    id, the one with the smallest vector is answered; rows that repeat an id count once each.
    With fewer than k other rows, all are returned; without rows or queries, nothing.
    """
    spark = rows.sparkSession
    ship_package(spark)
    named = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    rows, queries = named(rows), named(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    count, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = max(width, queries.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0], 1)
    result = spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score long")
    for wave in waves(queries, width):
        own = wave["id"].to_numpy()
        shared = spark.sparkContext.broadcast((own, matrix(wave["vector"].combine_chunks(), width)))

        def scan(batches: Iterator[pa.RecordBatch], best: Best, shared=shared) -> None:
            own, vectors = shared.value
            for batch in batches:
                for a in range(0, batch.num_rows, SHARD_ROWS):
                    shard = batch.slice(a, SHARD_ROWS)
                    tree = BallTree(matrix(shard.column(1), width), shard.column(0).to_numpy())
                    for q in range(0, len(own), _TOGETHER):
                        tree.search(vectors[q : q + _TOGETHER], own[q : q + _TOGETHER], q, best)

        found = best_rows(rows, "id", count, scan, np.full(len(own), LEAST_SCORE), k)
        names = spark.createDataFrame(pa.table({"query": np.arange(len(own)), "query_id": own}))
        result = result.unionByName(found.join(F.broadcast(names), "query").select("query_id", "rank", F.col("id").alias(id_col), "score"))
    return result
