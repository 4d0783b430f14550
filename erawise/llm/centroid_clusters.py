"""Cluster vectors around centroids in exact integer arithmetic, by a tournament of bisectors.

Two centroids are parted by the plane half way between them, and the side on which a vector
lies is the sign of one dot product.  The normals and thresholds of all pairs are computed once
per round.  A vector then needs k - 1 such tests: each knocks out one centroid, and a vector on
the plane stays with the smaller number.  Only the distance to the winner is worked out.

Vectors are rounded down to integers first, so sums, centroids and distances are exact and do
not depend on how the rows are split over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erawise.llm.storage import stored, table

#: Largest integer component: with 64 of them, every dot product and distance fits 64 bits.
LARGEST = 1 << 27


def integer_vectors(embeddings: DataFrame, width: int, scale: int) -> DataFrame:
    """Usable vectors as ``vec_id, point``: each component times ``scale``, rounded down.

    Vectors of another width, or with null or non-finite components, are left out.
    """
    values = F.col("embedding").cast("array<double>")
    usable = (F.size(values) == width) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    too_large = F.raise_error(F.lit(f"a component times {scale} is beyond {LARGEST}")).cast("int")
    whole = F.transform(values, lambda x: F.when(F.abs(x * scale) < LARGEST, F.floor(x * scale).cast("int")).otherwise(too_large))
    return embeddings.where(usable).select(F.col("vec_id").cast("long"), whole.alias("point"))


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point (ties: the smaller number) and its squared distance."""
    # A point x is nearer to a than to b if 2 x (a - b) > a a - b b.
    normals = 2 * (centroids[:, None] - centroids[None, :])
    squares = (centroids ** 2).sum(1)
    thresholds = squares[:, None] - squares[None, :]
    winner = np.zeros(len(points), np.int64)
    for rival in range(1, len(centroids)):
        side = np.einsum("ij,ij->i", points, normals[winner, rival]) - thresholds[winner, rival]
        winner[side < 0] = rival
    return winner, ((points - centroids[winner]) ** 2).sum(1)


def points_of(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("point").flatten().to_numpy().astype(np.int64).reshape(-1, width)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the mean of its vectors, rounded down.

    A centroid without vectors stays.  Tasks send one sum per centroid and component.
    """
    count, width = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = points_of(batch, width)
            winner, _ = nearest(points, centroids)
            for cluster in np.unique(winner):
                own = points[winner == cluster]
                yield pa.record_batch({
                    "cluster": np.full(width, cluster), "axis": np.arange(width),
                    "total": own.sum(0), "points": np.full(width, len(own))})

    found = (vectors.select("point").mapInArrow(sums, "cluster long, axis long, total long, points long")
             .groupBy("cluster", "axis").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"),
                                             F.sum("points").alias("points")))
    after = centroids.copy()
    for row in found.collect():  # at most one row per centroid and component
        after[row.cluster, row.axis] = int(row.total) // row.points
    return after


def cluster_vectors(embeddings: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64,
                    scale: int = 1024, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Cluster the usable vectors of ``vec_id, embedding``; other columns are ignored.

    Returns ``vec_id, cluster, distance`` (squared, in integer units) with one row per usable
    vector, and the final centroids.  The first centroids are the vectors whose ids come first by
    a seeded hash.  Equal distances go to the smaller cluster number.  Rows that repeat an id or a
    vector are clustered like any others; those without an id are never first centroids.  With
    fewer vectors than ``clusters`` there are as many centroids as vectors; with none there is no
    row.  A component too large for exact 64-bit distances fails the job.
    """
    vectors = stored(integer_vectors(embeddings, width, scale), "integer-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.where("vec_id is not null").orderBy(order, "point").limit(clusters).collect()
    centroids = np.array([row.point for row in first], np.int64).reshape(-1, width)
    if not len(centroids):
        nothing = vectors.where("false").select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return nothing, centroids
    for _ in range(rounds):
        before, centroids = centroids, moved(vectors, centroids)
        if (before == centroids).all():
            break

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            winner, distance = nearest(points_of(batch, width), centroids)
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "cluster": winner.astype(np.int32),
                                   "distance": distance})

    return stored(vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clustered-vectors"), centroids


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings in 8 clusters, with each cluster's and the total inertia and a digest of
    the centroid."""
    found, centroids = cluster_vectors(table(spark, tables_dir, "embeddings"))
    digests = [(number, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
               for number, centroid in enumerate(centroids.tolist())]
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sum(row.cluster_inertia for row in inertia.collect())  # one row per cluster
    summary = inertia.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return found.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256")
