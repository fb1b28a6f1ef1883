import hashlib
import math
import random

import numpy as np

from parcelwatch.llm.clusters import assign, centroid_digest, cluster_vectors, rotate

SCHEMA = "vec_id long, embedding array<float>, cluster int, vector string, distance double"


def table(spark, rows):
    """Vectors with further columns whose names the operator also uses."""
    return spark.createDataFrame([(i, v, 1, "v", 0.5) for i, v in rows], SCHEMA)


def plain(rows, clusters=16, rounds=3):
    """Lloyd's rounds over plain Python integers."""
    kept = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        for n, own in members.items():
            centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    return [(i, *reversed(nearest(v))) for i, v in kept], centroids


def test_clusters_equal_plain_lloyd(spark):
    draw = random.Random(2)
    centers = [[draw.gauss(0, 0.3) for _ in range(64)] for _ in range(9)]
    rows = [(i, [x + draw.gauss(0, 0.1) for x in draw.choice(centers)]) for i in range(400)]
    rows += [(400 + i, [0.0] * 63 + [i % 2 / 64]) for i in range(40)]  # many ties
    rows += [(500, None), (501, []), (502, [1.0] * 63), (503, [1.0] * 63 + [None]), (504, [math.nan] * 64), (505, [math.inf] * 64)]
    expected, centroids = plain(rows)
    found = cluster_vectors(table(spark, rows)).withColumn("digest", centroid_digest("centroid")).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == sorted(expected)
    inertia = sum(d for *_, d in expected)
    for r in found:
        assert r.centroid == centroids[r.cluster] and r.inertia == inertia
        assert r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster)
        assert r.digest == hashlib.sha256(",".join(map(str, r.centroid)).encode()).hexdigest()


def test_the_bound_rules_out_most_centroids():
    rng = np.random.default_rng(5)
    centroids = rng.integers(-40, 40, (16, 64))
    vectors = centroids[rng.integers(0, 16, 5000)] + rng.integers(-6, 7, (5000, 64))
    axes = np.linalg.eigh(np.cov(vectors.T))[1][:, ::-1]
    nearest, distance, compared = assign(vectors, *rotate(vectors, axes, 16), centroids, axes)
    full = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (nearest == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()
    assert compared < 0.2 * full.size


def test_odd_tables(spark):
    assert cluster_vectors(table(spark, [])).collect() == []
    assert cluster_vectors(table(spark, [(1, None)])).collect() == []
    few = cluster_vectors(table(spark, [(1, [0.5] * 64), (1, [0.5] * 64), (None, [-0.5] * 64), (2, [1e30] * 64)])).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in few) == [(0, 0), (1, 0), (1, 0)]
