"""Centroid clustering of integer vectors with a table of distances to fixed pivots.

The distances of every vector to a few pivots are stored once. By the triangle inequality, a
vector is at least as far from a centroid as their distances to any pivot differ. Each round
computes the exact distance to the centroid with the smallest such bound, and then to those
centroids only whose bound does not exceed it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.vectors import matrix
from duebook.session import ship_package, store

PIVOTS = 8


def spread_out(points: np.ndarray, number: int) -> np.ndarray:
    """Up to ``number`` of the points, each as far as possible from those before it."""
    chosen, away = [0], None
    while len(chosen) < min(number, len(points)):
        last = ((points - points[chosen[-1]]) ** 2).sum(axis=1)
        away = last if away is None else np.minimum(away, last)
        chosen.append(int(away.argmax()))
    return points[chosen]


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of each vector to each pivot."""
    return np.stack([np.sqrt(((vectors - p) ** 2).sum(axis=1)) for p in pivots], axis=1)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid (ties: the smaller number), the squared distance, and how many distances it took."""
    from_pivots, rows = distances(centroids, pivots), np.arange(len(vectors))
    bound = np.zeros((len(vectors), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, p, None] - from_pivots[None, :, p]), out=bound)
    bound -= 1e-9 * (to_pivots.max(initial=0) + from_pivots.max(initial=0))
    first = bound.argmin(axis=1)
    exact = np.full(bound.shape, np.iinfo(np.int64).max)
    exact[rows, first] = ((vectors - centroids[first]) ** 2).sum(axis=1)
    open = bound <= np.sqrt(exact[rows, first])[:, None]
    open[rows, first] = False
    for c in range(len(centroids)):
        near = np.flatnonzero(open[:, c])
        exact[near, c] = ((vectors[near] - centroids[c]) ** 2).sum(axis=1)
    return exact.argmin(axis=1), exact.min(axis=1), len(rows) + int(open.sum())


def cluster(rows: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Assign every vector to the nearest of k centroids after ``rounds`` rounds of refinement.

    Vectors are arrays of integers of one length, as :func:`duebook.llm.vectors.whole` makes them;
    rows with a null vector or component are left out. Centroids 0, 1, ... start as the k rows with
    the smallest SHA-256 of ``<seed>:<id>``; rows without an id come last, repeated ids by
    vector. With fewer than k rows there are as many centroids as rows. Each round replaces every
    non-empty centroid by the rounded-down mean of its vectors. Ties go to the smaller number.
    Returns one row per row: the id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distance summed over the cluster and over all; null beyond a long) and
    ``centroid``. Other columns are ignored.
    """
    spark = rows.sparkSession
    ship_package(spark)
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where("forall(vector, x -> x IS NOT NULL)")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    starts = rows.orderBy(draw.asc_nulls_last(), "vector").limit(k).select("vector").toArrow()
    kind = f"id {rows.schema['id'].dataType.simpleString()}"
    if not starts.num_rows:
        return spark.createDataFrame([], f"{kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>").withColumnRenamed("id", id_col)
    width = len(starts["vector"][0])
    centroids = matrix(starts["vector"].combine_chunks(), width).astype(np.int64)
    pivots = spread_out(centroids, PIVOTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = distances(matrix(batch.column(1), width), pivots)
            yield batch.append_column("pivots", pa.FixedSizeListArray.from_arrays(away.ravel(), len(pivots)).cast(pa.list_(pa.float64())))

    table = store(rows.mapInArrow(measure, f"{kind}, vector array<long>, pivots array<double>"), "pivot-table")

    def assign(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = matrix(batch.column("vector"), width)
        away = batch.column("pivots").flatten().to_numpy().reshape(-1, len(pivots))
        return vectors, *nearest(vectors, away, centroids, pivots)[:2]

    for _ in range(rounds):
        now = centroids

        def add_up(batches: Iterator[pa.RecordBatch], now=now) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros((len(now), width), dtype=np.int64), np.zeros(len(now), dtype=np.int64)
            for batch in batches:
                vectors, own, _ = assign(batch, now)
                np.add.at(sums, own, vectors)
                counts += np.bincount(own, minlength=len(now))
            place = np.arange(len(now) * width)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()), pa.array(counts.repeat(width))], ["place", "total", "n"])

        total = table.mapInArrow(add_up, "place long, total long, n long").groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").toArrow()
        centroids = centroids.copy()
        centroids.ravel()[total["place"].to_numpy()] = total["total"].to_numpy() // total["n"].to_numpy()

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, own, away = assign(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(own.astype(np.int32)), pa.array(away)], ["id", "cluster", "distance"])

    assigned = store(table.mapInArrow(label, f"{kind}, cluster int, distance long"), "clusters")
    sizes = {r.cluster: r.s for r in assigned.groupBy("cluster").agg(F.try_sum("distance").alias("s")).collect()}
    inertia = None if None in sizes.values() or sum(sizes.values()) >= 1 << 63 else sum(sizes.values())
    about = spark.createDataFrame([(c, s, inertia, centroids[c].tolist()) for c, s in sizes.items()], "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(about), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
