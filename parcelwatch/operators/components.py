"""Connected components of an undirected graph given as a table of links.

Each round every node picks, in an order that is random for the round, the smallest node
among itself and its neighbours, and the graph shrinks to the picked nodes. A round removes
a constant share of the nodes whatever the graph looks like, so the number of rounds grows
with the logarithm of the node count, also on a single long chain. Links and choices are
written out each round, which keeps lineage short and lets a lost executor's work be redone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(
    links: DataFrame, store: Callable[[DataFrame, str], DataFrame], a: str = "a", b: str = "b"
) -> DataFrame:
    """(node, root) for every node of a link; nodes are connected when they share a root.

    ``links`` holds pairs of nodes in columns ``a`` and ``b``; repeated pairs, pairs in both
    directions and links of a node to itself are allowed, pairs with a null are ignored.
    ``store`` writes a table under the given name and returns it read back.
    """
    pairs = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    loops = pairs.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("root"))
    edges = store(
        pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
        "links-0",
    )
    choices: list[DataFrame] = []
    while not edges.isEmpty():
        n = len(choices) + 1

        def order(node: str, n: int = n):
            return F.xxhash64(F.lit(n), F.col(node))

        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.min(F.struct(order("b").alias("o"), "b")).alias("m"))
        own = F.struct(order("node").alias("o"), F.col("node").alias("b"))
        choice = store(nearest.select("node", F.least("m", own)["b"].alias("root")), f"choice-{n}")
        choices.append(choice)
        edges = store(
            edges.join(choice.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
            .join(choice.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
            .where("ra <> rb")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
            .distinct(),
            f"links-{n}",
        )
    if not choices:
        return loops.distinct()
    roots = choices.pop()
    while choices:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = choices.pop().join(later, "root", "left").select(
            "node", F.coalesce("last", "root").alias("root")
        )
    alone = loops.distinct().join(roots, "node", "left_anti")
    return roots.union(alone)
