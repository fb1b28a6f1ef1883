"""Approximate nearest neighbours by inner product with a low-dimensional projected index.

Finding the largest inner product is finding the nearest point once every vector gets one more
component that brings all to the same length. Points are projected onto a few random normal
directions; the squared projected distance of a pair is its true squared distance times a
chi-square variable. Each block of vectors keeps its projections in a kd-tree. The leaf nearest
to a query gives a first bound. Cells beyond it are left out, and the points of the others are
compared one group after the other by projected distance, until the next point is so far that
it is less likely than allowed to be a nearer one.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwatch.llm.batches import stored

LEAF = 256


def chi_square_quantile(p: float, degrees: int) -> float:
    """Quantile of the chi-square distribution by Wilson and Hilferty's approximation."""
    spread = 2 / (9 * degrees)
    return degrees * (1 - spread + NormalDist().inv_cdf(p) * spread**0.5) ** 3


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Positions of the points in each leaf; cells are halved at the median of their widest side."""
    leaves, open_ = [], [np.arange(len(points))]
    while open_:
        cell = open_.pop()
        if len(cell) <= LEAF:
            leaves.append(cell)
            continue
        side = np.ptp(points[cell], axis=0).argmax()
        order = cell[np.argpartition(points[cell, side], len(cell) // 2)]
        open_ += [order[: len(cell) // 2], order[len(cell) // 2 :]]
    return leaves


def search_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, longest: float, p: float, dimensions: int):
    """Yields (query position, ids, scores, number of vectors compared) of each query's nearest vectors in a block, best first."""
    normal = np.random.default_rng(11).standard_normal((vectors.shape[1] + 1, dimensions))
    lift = np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0))
    points, asked = vectors @ normal[:-1] + lift[:, None] * normal[-1], queries @ normal[:-1]
    leaves = kd_leaves(points)
    sizes = np.array([len(leaf) for leaf in leaves])
    ends = np.cumsum(sizes)
    # Rows lie in the order of the leaves, so that a leaf is a slice.
    order = np.concatenate(leaves)
    vectors, ids, points = vectors[order], ids[order], points[order]
    low, high = (f.reduceat(points, ends - sizes, axis=0) for f in (np.minimum, np.maximum))
    points, heights = points.astype(np.float32), (points**2).sum(axis=1)
    stop = chi_square_quantile(p, dimensions)
    lengths = (queries**2).sum(axis=1)
    for i, query in enumerate(queries):
        away = (np.maximum(np.maximum(low - asked[i], asked[i] - high), 0) ** 2).sum(axis=1)
        home = away.argmin()
        places = np.arange(ends[home] - sizes[home], ends[home])
        scores, compared = vectors[places] @ query, len(places)
        scores[ids[places] == query_ids[i]] = -np.inf

        def bound() -> tuple[float, float]:
            """Score of the k-th best vector so far, and the projected distance up to which better ones are likely."""
            kth = np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf
            return kth, stop * (longest + lengths[i] - 2 * kth)

        kth, reach = bound()
        inside = np.flatnonzero(np.repeat((away <= reach) & (np.arange(len(away)) != home), sizes))
        far = heights[inside] - 2 * (points[inside] @ asked[i].astype(np.float32)) + asked[i] @ asked[i]
        # Groups grow fourfold; each holds points that are no nearer than those of the group before.
        cuts = [c for c in (LEAF * 4**n for n in range(16)) if c < len(inside)]
        nearer = np.argpartition(far, cuts) if cuts else np.arange(len(inside))
        for group in np.split(nearer, cuts):
            group = group[far[group] <= reach]
            if not len(group):
                break
            new = vectors[inside[group]] @ query
            compared += len(group)
            hit = (new >= kth - 1e-9) & (ids[inside[group]] != query_ids[i])
            scores, places = np.append(scores, new[hit]), np.append(places, inside[group][hit])
            kth, reach = bound()
        near = (scores >= kth - 1e-9) & (scores > -np.inf)
        places = places[near]
        # Summed row by row, so that equal vectors have exactly equal scores.
        exact = (vectors[places] * query).sum(axis=1)
        best = np.lexsort((ids[places], -exact))[:k]
        yield i, ids[places[best]], exact[best], compared


def usable(vector: str | Column) -> Column:
    """Whether a vector can be compared: not null, all components finite, not all zero."""
    v = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
    p: float = 0.9, dimensions: int = 32, block_rows: int = 8192, query_rows: int = 8192,
) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` vectors nearest to every row that ``queries`` selects.

    ``score`` is the inner product in double precision, ties go to the smaller id. A query
    with fewer than ``k`` candidates gets all of them; it is never its own neighbour. ``p`` is
    the least probability with which a true neighbour is found. Vectors that are null, zero
    or hold a null or non-finite component take no part, rows that repeat an id and its vector
    count once, and vectors are compared only with those of the same length.

    Vectors and queries meet block by block. Both block sizes are bounds on a task's memory.
    """
    asked = F.coalesce(queries, F.lit(False)).alias("asked")
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), asked)
    rows = stored(rows.where(usable("vector")).dropDuplicates(["vec_id", "vector"]), "vectors")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    facts = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("asked").alias("asked"), F.max(length).alias("longest")).first()
    blocks, parts = max(1, -(-facts["n"] // block_rows)), max(1, -(-facts["asked"] // query_rows))
    size, longest = F.size("vector").alias("size"), facts["longest"] or 0.0
    place = F.xxhash64("vec_id", "vector")

    def every(n: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    held = rows.select("vec_id", "vector", size, F.pmod(place, F.lit(blocks)).cast("int").alias("block"), every(parts, "part"))
    wanted = rows.where("asked").select("vec_id", "vector", size, F.pmod(place, F.lit(parts)).cast("int").alias("part"), every(blocks, "block"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        column = table.column("vector").combine_chunks()
        return column.flatten().to_numpy().reshape(len(column), -1), table.column("vec_id").to_numpy()

    def search(own: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if own.num_rows and asking.num_rows:
            (v, ids), (q, query_ids) = matrix(own), matrix(asking)
            found = [(np.full(len(near), query_ids[i]), near, scores) for i, near, scores, _ in search_block(v, ids, q, query_ids, k, longest, p, dimensions)]
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))

    keys = ["size", "block", "part"]
    found = held.groupBy(*keys).cogroup(wanted.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
