"""Joins on the order key: order data, the previous snapshot, per-order summaries.

All joins are left outer equi-joins on the order id. The roll-up leaves the plan hash
partitioned by ``order_id``, so joining order data and then the snapshot shuffles only
the right-hand sides. Adaptive execution turns a join into a broadcast only when the
measured size of a side is below the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch import schemas


def enrich_with_orders(rollup: DataFrame, orders: DataFrame) -> DataFrame:
    """Attach the 44 carried order columns to each roll-up row.

    A roll-up row with k order rows yields k rows; without a match it yields one row whose
    order columns are NULL. A NULL order id matches nothing.
    """
    o = orders.select(F.col("id").alias("_order_key"), *schemas.ORDER_COLUMNS_CARRIED)
    joined = rollup.join(o, rollup["order_id"] == o["_order_key"], "left")
    return joined.select(*[rollup[c] for c in schemas.ROLLUP.fieldNames()],
                         *[o[c] for c in schemas.ORDER_COLUMNS_CARRIED])


def pack_orders(orders: DataFrame) -> DataFrame:
    """Each order row as its key, the columns that alert rules read, and all carried columns together in ``order_data``.

    Most orders match no rule. Reading, moving and joining them as one column costs about a third of
    what it takes with 44 columns; ``unpack_orders`` gives the matches their columns back.
    """
    return orders.select(F.col("id").alias("order_key"), "shipping_country", "shipping_address_line1",
                         F.struct(*schemas.ORDER_COLUMNS_CARRIED).alias("order_data"))


def enrich_with_packed(rollup: DataFrame, packed: DataFrame) -> DataFrame:
    """As ``enrich_with_orders``, with the order columns still packed."""
    return rollup.join(packed, rollup["order_id"] == packed["order_key"], "left").drop("order_key")


def unpack_orders(matched: DataFrame) -> DataFrame:
    """Matches of a comparison with packed orders in the columns of the plain comparison, plus ``rule``."""
    carried = set(schemas.ORDER_COLUMNS_CARRIED)
    return matched.select(*(F.col("order_data")[c].alias(c) if c in carried else F.col(c) for c in schemas.COMPARISON_COLUMNS), "rule")


def compare_to_snapshot(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Append the snapshot's saved count, tracking list and status list as ``*_existing``.

    Orders missing from the snapshot (and a NULL order id) get NULLs; orders only in the
    snapshot are not reported.
    """
    saved = snapshot.select(
        F.col("order_id").alias("_saved_key"),
        *[F.col(c).alias(f"{c}{schemas.EXISTING_SUFFIX}")
          for c in schemas.SNAPSHOT_READ.fieldNames()[1:]],
    )
    joined = current.join(saved, current["order_id"] == saved["_saved_key"], "left")
    return joined.drop("_saved_key")


def tracking_counts(clean: DataFrame) -> DataFrame:
    """Number of tracking numbers per order, '' and repeats included."""
    return clean.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count("tracking_number").alias("order_tracking_count"))


def annotate_fulfillments(clean: DataFrame, counts: DataFrame) -> DataFrame:
    """Each clean shipment row beside its order's number of tracking numbers; 0 for a NULL order id.

    The order's lists are left to its roll-up row: repeating them on each row would make the
    result grow with the square of an order's rows. ``counts`` should be a written table, so
    that adaptive execution can split the rows of a very large order over several tasks.
    """
    c = counts.select(F.col("order_id").alias("_order_key"), "order_tracking_count")
    joined = clean.join(c, clean["order_id"] == c["_order_key"], "left")
    return joined.select(*clean.columns, F.coalesce("order_tracking_count", F.lit(0).cast("bigint")).alias("order_tracking_count"))
