"""Clusters of vectors against plain loops, on made-up vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from parcelstar.llm.centroid_clusters import Bisectors, cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, cluster string, point int"


def plain_clusters(vectors: dict[int, list[float]], k: int, rounds: int) -> dict[int, tuple]:
    points = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    starts = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centroids = [points[i] for i in starts]
    away = lambda p, c: sum((a - b) ** 2 for a, b in zip(p, c))
    nearest = lambda p: min(range(len(centroids)), key=lambda j: (away(p, centroids[j]), j))
    for _ in range(rounds):
        own = {i: nearest(p) for i, p in points.items()}
        for j in set(own.values()):
            members = [points[i] for i in own if own[i] == j]
            centroids[j] = [sum(column) // len(members) for column in zip(*members)]
    own = {i: nearest(p) for i, p in points.items()}
    distance = {i: away(p, centroids[own[i]]) for i, p in points.items()}
    within = {j: sum(distance[i] for i in own if own[i] == j) for j in set(own.values())}
    return {i: (own[i], distance[i], within[own[i]], sum(distance.values()), centroids[own[i]]) for i in own}


def test_tournament_finds_the_first_of_the_nearest():
    rng = np.random.default_rng(4)
    points, centroids = rng.integers(-3, 4, (500, 3)), rng.integers(-3, 4, (12, 3))
    away = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (Bisectors(centroids).nearest(points) == away.argmin(axis=1)).all()


def test_clusters_match_plain_loops(spark):
    rng = np.random.default_rng(5)
    vectors = {i: v.tolist() for i, v in enumerate(np.round(rng.normal(size=(300, 4)), 1))}
    vectors |= {i: vectors[0] for i in range(300, 420)}  # many copies of one vector
    odd = [[1.0, 2.0, 3.0], None, [], [1.0, None, 2.0, 3.0], [1.0, math.nan, 2.0, 3.0], [1.0, math.inf, 2.0, 3.0], [1.0, 1e300, 2.0, 3.0]]
    rows = [(i, v, "x", 1) for i, v in (*vectors.items(), *enumerate(odd, 1000))]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = cluster_vectors(table, clusters=7, dimensions=4)
    want = plain_clusters(vectors, 7, 3)
    assert {r.vec_id: (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid) for r in got.collect()} == want


def test_few_equal_and_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.5, -0.5], "x", 1), (1, [0.5, -0.5], "x", 1), (None, [0.5, -0.5], "x", 1)], SCHEMA)
    got = cluster_vectors(two, clusters=5, dimensions=2).collect()
    assert sorted((str(r.vec_id), r.cluster, r.distance, r.inertia) for r in got) == [("1", 0, 0, 0)] * 2 + [("None", 0, 0, 0)]
    assert got[0].centroid == [32, -32]
    assert cluster_vectors(two.limit(0), dimensions=2).isEmpty()
