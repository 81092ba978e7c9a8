"""Clusters of vectors around a few centroids, in exact integer arithmetic.

The plane halfway between two centroids is known before any vector is read:
an integer normal and a threshold.  A vector finds its nearest centroid in a
tournament of such planes, where each test drops one centroid for good, so
``k`` centroids take ``k - 1`` signs and only the winner's distance is worked
out.  Sums of integers don't depend on their order, so reruns agree on any
cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.staging import staged

CLUSTERS = 16
ROUNDS = 3
SCALE = 64
# Components beyond this would take squared distances out of 64 bits.
MAX_COMPONENT = 1 << 26


class Bisectors:
    """The planes between all pairs of centroids (rows of integers)."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids ** 2).sum(axis=1)
        self.normals = 2 * (centroids[None] - centroids[:, None])
        self.thresholds = squares[None] - squares[:, None]

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """The number of each point's nearest centroid; of equally near
        ones, the smallest."""
        best = np.zeros(len(points), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("nd,nd->n", points, self.normals[best, rival]) - self.thresholds[best, rival]
            best[side > 0] = rival
        return best


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def _grid_vectors(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """``(id, point)`` of the usable vectors, rounded down to the grid."""
    vector = F.col(vector_col).cast("array<double>")
    fits = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x * scale) <= MAX_COMPONENT))  # false for infinities and NaN
    return vectors.where((F.size(vector) == dimensions) & fits).select(
        F.col(id_col).alias("id"), F.transform(vector, lambda x: F.floor(x * scale).cast("int")).alias("point"))


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the mean, rounded down, of the points nearest to it;
    where it is."""
    planes = Bisectors(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for b in batches:
            block = _matrix(b.column("point"))
            own = planes.nearest(block)
            np.add.at(sums, own, block)
            counts += np.bincount(own, minlength=len(counts))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some]), pa.array(sums[some].tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "n", "sums"])

    partial = points.select("point").mapInArrow(run, "cluster long, n long, sums array<long>")
    total = F.sum(F.col("part").cast("decimal(20,0)"))
    means = partial.select("cluster", "n", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at").agg(
        total.alias("total"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for r in means.collect():  # as many rows as the centroids have components
        moved[r.cluster, r["at"]] = int(r.total) // r.n
    return moved


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = CLUSTERS,
                    dimensions: int = 64, rounds: int = ROUNDS, scale: int = SCALE, seed: int = 1) -> DataFrame:
    """The cluster of each usable vector after ``rounds`` moves of the centroids.

    Components are multiplied by ``scale`` and rounded down.  The centroids
    start at the ``clusters`` vectors whose ``<seed>:<id>`` has the smallest
    SHA-256; with fewer vectors there are fewer.  An empty centroid stays
    where it is.  Returns ``id_col``, ``cluster``, ``distance`` (squared, to the
    centroid), ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all vectors; NULL beyond 64 bits) and ``centroid``.

    Left out are vectors that are NULL, have another length than ``dimensions``,
    hold NULL or non-finite components, or components beyond ``MAX_COMPONENT``
    once scaled.  Rows that repeat an id or a vector each count; NULL ids start
    no centroid unless others run out.  Other columns are ignored."""
    points = staged(_grid_vectors(vectors, id_col, vector_col, dimensions, scale), "grid-vectors")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    starts = points.orderBy(rank.asc_nulls_last(), "point").limit(clusters).select("point").collect()
    centroids = np.array([r.point for r in starts], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(points, centroids)
    planes = Bisectors(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            block = _matrix(b.column("point"))
            own = planes.nearest(block)
            away = ((block - centroids[own]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(own, pa.int32()), pa.array(away)], ["id", "cluster", "distance"])

    id_type = points.schema["id"].dataType.simpleString()
    placed = staged(points.mapInArrow(run, f"id {id_type}, cluster int, distance long"), "clustered-vectors")
    sums = placed.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))  # one row a centroid
    total = placed.agg(F.try_sum("distance").alias("inertia"))
    where = points.sparkSession.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    known = sums.join(F.broadcast(where), "cluster").crossJoin(F.broadcast(total))
    return placed.join(F.broadcast(known), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
