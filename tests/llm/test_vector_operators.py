"""Vector search, clustering and hard negatives against brute force, on small made-up vectors with odd rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from duebook.llm import ball_tree, hard_negatives, pivot_clusters, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string"


def clustered(n, seed=5, dims=6):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(9, dims)) * 3
    return (centres[rng.integers(0, 9, n)] + rng.normal(size=(n, dims)) * 0.2).astype(np.float32)


@pytest.fixture(scope="module")
def raw():
    points = clustered(700).tolist()
    rows = [(i, p, i % 4 if i % 11 else None, "x", "y") for i, p in enumerate(points)]
    odd = [None, [None] * 6, [float("nan")] * 6, [float("inf")] * 6]
    same = [(900 + i, points[10], i % 3, None, None) for i in range(60)]
    return rows + [(800 + i, v, 1, None, None) for i, v in enumerate(odd)] + same


@pytest.fixture(scope="module")
def rows(spark, raw):
    df = spark.createDataFrame(raw, SCHEMA).repartition(5)
    return df.where(vectors.usable(F.col("embedding"))).withColumn("embedding", vectors.whole(F.col("embedding"), 64))


@pytest.fixture(scope="module")
def known(raw):
    fits = lambda v: v is not None and all(x is not None and np.isfinite(x) for x in v)
    return {r[0]: ([int(np.floor(64 * float(x))) for x in r[1]], r[2]) for r in raw if fits(r[1])}


def ranked(known, query, keep):
    score = lambda i: sum(a * b for a, b in zip(known[query][0], known[i][0]))
    return sorted((-score(i), i) for i in known if i != query and keep(i))


@pytest.mark.parametrize("first", [vectors.FIRST_ROWS, 40])
def test_top_rows(rows, known, monkeypatch, first):
    monkeypatch.setattr(vectors, "FIRST_ROWS", first)
    monkeypatch.setattr(vectors, "GROWTH", 4)
    got = {}
    for r in ball_tree.top_rows(rows, rows.where("vec_id % 20 = 0"), 7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert got == {q: ranked(known, q, lambda i: True)[:7] for q in known if q % 20 == 0}


def test_ball_tree_leaves_out_far_balls():
    points = (clustered(4000) * 64).astype(np.int64)
    best = vectors.Best(np.full(50, vectors.LEAST_SCORE), 5)
    scored = ball_tree.BallTree(points, np.arange(4000)).search(points[:50], np.arange(50), 0, best)
    assert scored < 50 * 4000 / 3


@pytest.mark.parametrize("first", [vectors.FIRST_ROWS, 40])
def test_hard_negatives(rows, known, monkeypatch, first):
    monkeypatch.setattr(vectors, "FIRST_ROWS", first)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 32)
    expected = set()
    for q in known:
        label = known[q][1]
        if q % 20 or label is None:
            continue
        others = ranked(known, q, lambda i: known[i][1] not in (None, label))
        for p, positive in ranked(known, q, lambda i: known[i][1] == label)[:5]:
            fits = [(s, i) for s, i in others if 30 * -p <= 100 * -s <= 90 * -p][:10]
            expected |= {(q, positive, n + 1, i, -p, -s) for n, (s, i) in enumerate(fits)}
    got = [tuple(r) for r in hard_negatives.hard_negatives(rows, rows.where("vec_id % 20 = 0")).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and expected


def test_hilbert_curve_visits_neighbours():
    for dims, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), axis=-1).reshape(-1, dims)
        keys = hard_negatives.hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_zone_maps_leave_out_blocks():
    points = (clustered(4096) * 64).astype(np.int64)
    points = points[np.argsort(hard_negatives.hilbert_keys((points - points.min(axis=0)) * 16 // (np.ptp(points, axis=0) + 1), 4))]
    ends = np.full(10, vectors.LEAST_SCORE)
    windows = hard_negatives.Windows(points[:10], np.arange(10), np.zeros(10, int), np.arange(10), ends, -ends, True)
    blocks = np.arange(4096) // 64
    near = vectors.Best((points[:10] @ points.T).max(axis=1), 1)
    assert windows.search(blocks, np.arange(4096), np.zeros(4096, int), points, 0, near) < 32


@pytest.mark.parametrize("k", [5, 2000])
def test_clusters(rows, known, k):
    points = {i: np.array(v) for i, (v, _) in known.items()}
    starts = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centroids = [points[i] for i in starts]
    for _ in range(3):
        own = {i: min(range(len(centroids)), key=lambda c: (((p - centroids[c]) ** 2).sum(), c)) for i, p in points.items()}
        members = [[points[i] for i in own if own[i] == c] for c in range(len(centroids))]
        centroids = [np.sum(m, axis=0) // len(m) if m else c for m, c in zip(members, centroids)]
    own = {i: min((((p - c) ** 2).sum(), n) for n, c in enumerate(centroids)) for i, p in points.items()}
    spread = {}
    for away, c in own.values():
        spread[c] = spread.get(c, 0) + away
    got = pivot_clusters.cluster(rows, k).collect()
    assert {(r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, tuple(r.centroid)) for r in got} == {
        (i, c, away, spread[c], sum(spread.values()), tuple(centroids[c])) for i, (away, c) in own.items()}
    assert len(got) == len(points)


def test_pivots_save_distances():
    points = (clustered(3000) * 64).astype(np.int64)
    centroids = pivot_clusters.spread_out(points, 9)
    assert pivot_clusters.nearest(points, pivot_clusters.distances(points, centroids[:4]), centroids, centroids[:4])[2] < 3000 * 9 / 2


def test_empty_tables(rows):
    none = rows.limit(0)
    assert ball_tree.top_rows(none, none).count() == 0 and ball_tree.top_rows(rows, none).count() == 0 and ball_tree.top_rows(none, rows).count() == 0
    assert hard_negatives.hard_negatives(none, rows).count() == 0 and hard_negatives.hard_negatives(rows, none).count() == 0
    assert pivot_clusters.cluster(none).count() == 0


def test_repeated_ids_and_uneven_vectors(spark):
    rows = spark.createDataFrame([(1, [2, 1], 0), (1, [1], 0), (2, [3], 0), (2, [3], 0), (3, [], 1), (None, [9], 1), (4, [1, None], 1), (5, [2], 1)], "vec_id long, embedding array<long>, label int")
    got = [tuple(r) for r in ball_tree.top_rows(rows, rows.where("vec_id = 1"), 3).orderBy("rank").collect()]
    assert got == [(1, 1, 2, 3), (1, 2, 2, 3), (1, 3, 5, 2)]
    mined = hard_negatives.hard_negatives(rows, rows.where("vec_id = 1"), positives=1).collect()
    assert [tuple(r) for r in mined] == [(1, 2, 1, 5, 3, 2)]
