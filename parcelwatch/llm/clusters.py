"""Centroid clustering of integer vectors, with distances filtered in a rotated space.

Vectors are rotated onto the principal axes of the table once, and each is stored with its
leading coordinates and the norm of all the others. For a vector and a centroid, the squared
distance of the leading coordinates plus the squared difference of those norms is never more
than their squared distance. Most centroids are ruled out by that bound; the rest are
compared in whole numbers, so that clusters, ties and distances are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwatch.llm.batches import stored

# Components beyond this leave no room for a squared distance in a long.
LARGEST = 1 << 26
LEADING = 16


def whole_numbers(vector: str, size: int, scale: int) -> Column:
    """A vector as integers floor(scale * x), or NULL if it has another size, a gap or an unusable component."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST))
    return F.when((F.size(vector) == size) & usable, scaled.cast("array<int>"))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """The rows of a list column without gaps as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def summed(rows: DataFrame, value: str = "value") -> DataFrame:
    """Exact total for each ``place``; tasks add up their own rows first."""
    return rows.groupBy("place").agg(F.sum(F.col(value)).alias(value))


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Orthonormal axes as columns, those of the largest variance first.

    Counts, sums and products of components come from every vector; the driver receives one
    number for each pair of components.
    """

    def moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            some = np.hstack([np.ones((batch.num_rows, 1)), matrix(batch.column("vector"), size)])
            total += some.T @ some
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    found = np.zeros((size + 1) ** 2)
    for row in summed(vectors.select("vector").mapInArrow(moments, "place long, value double")).collect():
        found[row["place"]] = row["value"]
    found = found.reshape(size + 1, size + 1) / max(found[0], 1.0)
    return np.linalg.eigh(found[1:, 1:] - np.outer(found[0, 1:], found[0, 1:]))[1][:, ::-1]


def rotate(vectors: np.ndarray, axes: np.ndarray, leading: int) -> tuple[np.ndarray, np.ndarray]:
    """Leading coordinates on the axes, and the norm of the others."""
    turned = vectors.astype(np.float64) @ axes
    return turned[:, :leading], np.linalg.norm(turned[:, leading:], axis=1)


def assign(vectors: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid of each vector (ties: the smaller number), its squared distance, and the number of exact distances."""
    heads, tails = rotate(centroids, axes, lead.shape[1])
    bound = (rest[:, None] - tails) ** 2
    for i in range(lead.shape[1]):
        bound += (lead[:, i, None] - heads[:, i]) ** 2
    # Far above the rounding of the rotation, far below the distance of different whole vectors.
    slack = 1e-9 * ((lead**2).sum(axis=1) + rest**2 + (centroids.astype(np.float64) ** 2).sum(axis=1).max()) + 1e-6

    def exact(rows: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        return ((vectors[rows].astype(np.int64) - centroids[chosen]) ** 2).sum(axis=1)

    everyone = np.arange(len(vectors))
    nearest = bound.argmin(axis=1)
    distance = exact(everyone, nearest)
    open_ = bound <= (distance + slack)[:, None]
    open_[everyone, nearest] = False
    for c in range(len(centroids)):
        rows = np.flatnonzero(open_[:, c])
        if len(rows):
            other = exact(rows, np.full(len(rows), c))
            better = (other < distance[rows]) | ((other == distance[rows]) & (c < nearest[rows]))
            nearest[rows[better]], distance[rows[better]] = c, other[better]
    return nearest, distance, len(vectors) + int(open_.sum())


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, id_col: str = "vec_id", vector_col: str = "embedding",
    size: int = 64, scale: int = 64, seed: int = 1, leading: int = LEADING,
) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) of every usable vector.

    A component x counts as the integer floor(scale * x). The first centroids are the vectors
    whose ids have the smallest hashes; after each round a centroid moves to the floor of its
    vectors' mean, and an empty one stays. ``distance`` is squared, ``cluster_inertia`` and ``inertia``
    add it up over the cluster and over all, ``centroid`` is the final one.

    Left out are vectors of another size, with a missing or non-finite component, or with one
    beyond 2**26 after scaling. Repeated rows count as often as they occur. With fewer vectors
    than ``clusters`` each is a centroid; an empty table gives no rows.
    """
    chosen = vectors.select(F.col(id_col).alias("vec_id"), whole_numbers(vector_col, size, scale).alias("vector")).where("vector IS NOT NULL")
    ids = chosen.schema["vec_id"].dataType.simpleString()
    leading = min(leading, size)
    axes = principal_axes(chosen, size)

    def turn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, rest = rotate(matrix(batch.column("vector"), size), axes, leading)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(lead) + 1) * leading, pa.int32()), pa.array(lead.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(rest)], ["vec_id", "vector", "lead", "rest"])

    rotated = stored(chosen.mapInArrow(turn, f"vec_id {ids}, vector array<int>, lead array<double>, rest double"), "rotated-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rotated.orderBy(order.asc_nulls_last(), "vector").select("vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], dtype=np.int64).reshape(-1, size)

    def nearest_in(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = matrix(batch.column("vector"), size)
        rest = batch.column("rest").to_numpy(zero_copy_only=False)
        return own, *assign(own, matrix(batch.column("lead"), leading), rest, centroids, axes)[:2]

    def totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), size + 1), dtype=np.int64)
        for batch in batches:
            own, cluster, _ = nearest_in(batch)
            for c in np.unique(cluster):
                members = own[cluster == c]
                total[c, 0] += len(members)
                total[c, 1:] += members.sum(axis=0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    for _ in range(rounds if len(centroids) else 0):
        moved = rotated.mapInArrow(totals, "place long, value long")
        sums = {r["place"]: int(r["value"]) for r in summed(moved.withColumn("value", F.col("value").cast("decimal(38,0)"))).collect()}
        for c in range(len(centroids)):
            own = [sums.get(c * (size + 1) + i, 0) for i in range(size + 1)]
            if own[0]:
                centroids[c] = [value // own[0] for value in own[1:]]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = nearest_in(batch)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    placed = stored(rotated.mapInArrow(place, f"vec_id {ids}, cluster int, distance long"), "vector-clusters")
    sizes = placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("own")).collect()
    inertia = sum(int(r["own"]) for r in sizes)
    summary = vectors.sparkSession.createDataFrame(
        [(r["cluster"], int(r["own"]), inertia, centroids[r["cluster"]].tolist()) for r in sizes],
        "cluster int, cluster_inertia long, inertia long, centroid array<int>",
    )
    # One row for each cluster.
    return placed.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def centroid_digest(centroid: str) -> Column:
    """SHA-256 of a centroid's components as decimal integers joined by commas."""
    return F.sha2(F.array_join(F.col(centroid).cast("array<string>"), ",").cast("binary"), 256)
