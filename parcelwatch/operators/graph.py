"""Orders connected through shared tracking numbers (connected components).

Every order of a shared number is linked to the number's smallest order, so a very common
number adds one link for each of its orders, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.operators.components import connected_components


def shared_number_links(raw: DataFrame) -> DataFrame:
    """Distinct (tracking_number, order_id) pairs of numbers held by two or more orders."""
    pairs = (
        raw.where(F.col("order_id").isNotNull() & F.col("tracking_number").isNotNull()
                  & (F.col("tracking_number") != ""))
        .select("tracking_number", "order_id")
        .distinct()
    )
    shared = pairs.groupBy("tracking_number").agg(F.count(F.lit(1)).alias("_orders")).where("_orders >= 2")
    return pairs.join(shared.select("tracking_number"), "tracking_number", "left_semi")


def connected_orders(links: DataFrame, materialize: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """(order_id, cluster_id, cluster_size) for every order in ``links``.

    ``cluster_id`` is the smallest order id of the connected group. ``materialize`` writes a
    table under a name and returns it read back (cutting lineage).
    """
    links = materialize(links, "number-links")
    smallest = links.groupBy("tracking_number").agg(F.min("order_id").alias("smallest"))
    pairs = links.join(smallest, "tracking_number").select("order_id", "smallest")
    roots = materialize(connected_components(pairs, materialize, "order_id", "smallest"), "order-roots")
    groups = roots.groupBy("root").agg(F.min("node").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    return roots.join(groups, "root").select(F.col("node").alias("order_id"), "cluster_id", "cluster_size")
