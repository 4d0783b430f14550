import hashlib
import math
import random

import numpy as np
import pytest

from erawise.llm.centroid_clusters import cluster_vectors, clustered_embeddings, nearest


def by_hand(vectors, clusters, rounds, scale=1024, seed=3):
    """Clusters and centroids in plain integers; ``vectors`` lists (id, components)."""
    points = [(i, [math.floor(scale * x) for x in vector]) for i, vector in vectors]
    first = sorted((p for p in points if p[0] is not None),
                   key=lambda p: (hashlib.sha256(f"{seed}:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [p[1] for p in first[:clusters]]

    def assigned():
        for i, p in points:
            distances = [sum((a - b) ** 2 for a, b in zip(p, c)) for c in centroids]
            yield i, p, distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        own = [[p for _, p, c, _ in assigned() if c == k] for k in range(len(centroids))]
        centroids = [[sum(axis) // len(ps) for axis in zip(*ps)] if ps else c for ps, c in zip(own, centroids)]
    return sorted(((i, c, d) for i, _, c, d in assigned()), key=str), centroids


def test_ties_go_to_the_smaller_number():
    centroids = np.array([[0, 0], [2, 0], [2, 0], [1, 1]])
    winner, distance = nearest(np.array([[1, 0], [2, 0], [1, -5], [3, 0], [1, 1]]), centroids)
    assert winner.tolist() == [0, 1, 0, 1, 3] and distance.tolist() == [1, 0, 26, 1, 0]


def test_clusters_equal_plain_integers(spark):
    draw = random.Random(4)
    vectors = [(i, [draw.choice([-1.5, -0.25, 0.0, 0.1, 7.0]) for _ in range(3)]) for i in range(150)]
    vectors += [(7, [0.5, 0.5, 0.5]), (None, [0.5, 0.5, 0.5]), (None, [0.5, 0.5, 0.5])]
    odd = [(900, None), (901, []), (902, [1.0, 2.0]), (903, [1.0, None, 2.0]), (904, [1.0, float("nan"), 0.0]),
           (905, [float("inf"), 0.0, 0.0])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in vectors + odd],
                                  "vec_id long, embedding array<double>, cluster string")
    found, centroids = cluster_vectors(frame.repartition(5), clusters=6, rounds=4, width=3)
    rows, expected = by_hand(vectors, 6, 4)
    assert sorted(map(tuple, found.collect()), key=str) == rows
    assert centroids.tolist() == expected


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    found, centroids = cluster_vectors(spark.createDataFrame([], schema), width=2)
    assert found.count() == 0 and len(centroids) == 0
    found, centroids = cluster_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0])], schema), width=2)
    assert len(centroids) == 2 and sorted(r.distance for r in found.collect()) == [0, 0]
    with pytest.raises(Exception, match="beyond"):
        cluster_vectors(spark.createDataFrame([(1, [1e9, 2.0])], schema), width=2)


def test_registered_embeddings(spark, tables):
    rows = spark.read.parquet(f"{tables('odd')}/embeddings.parquet").collect()
    vectors = [(r.vec_id, r.embedding) for r in rows if r.embedding is not None and len(r.embedding) == 64
               and all(x is not None and math.isfinite(x) for x in r.embedding)]
    expected, centroids = by_hand(vectors, 8, 10)
    found = clustered_embeddings(spark, tables("odd")).collect()
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in found), key=str) == expected
    for row in found:
        assert row.cluster_inertia == sum(d for _, c, d in expected if c == row.cluster)
        assert row.inertia == sum(d for *_, d in expected)
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[row.cluster])).encode()).hexdigest()
