"""Differences between the current roll-up and the saved snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vanished_orders(snapshot: DataFrame, rollup: DataFrame) -> DataFrame:
    """Snapshot rows whose order no longer appears in the current roll-up."""
    current = rollup.where(F.col("order_id").isNotNull()).select("order_id")
    return (
        snapshot.where(F.col("order_id").isNotNull())
        .join(current, "order_id", "left_anti")
        .select("order_id", "tracking_number_count", "external_fulfillment_status_list")
    )


def new_orders(rollup: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Roll-up rows whose order the snapshot does not hold (a NULL id included)."""
    return rollup.join(snapshot.select("order_id"), "order_id", "left_anti")


def _both(rollup: DataFrame, snapshot: DataFrame, column: str) -> DataFrame:
    saved = snapshot.where(F.col("order_id").isNotNull()).select(
        "order_id", F.col(column).alias("_saved")
    )
    return rollup.where(F.col("order_id").isNotNull()).select(
        "order_id", F.col(column).alias("_now")
    ).join(saved, "order_id")


def tracking_count_changes(rollup: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Orders in both whose tracking-number count changed, with the signed delta."""
    return (
        _both(rollup, snapshot, "tracking_number_count")
        .where(F.col("_now") != F.col("_saved"))
        .select(
            "order_id",
            F.col("_saved").alias("count_existing"),
            F.col("_now").alias("count_now"),
            (F.col("_now") - F.col("_saved")).alias("delta"),
        )
    )


def status_changes(rollup: DataFrame, snapshot: DataFrame, failure_marker: str) -> DataFrame:
    """Orders in both whose fulfilment-status list changed, compared exactly."""
    return (
        _both(rollup, snapshot, "external_fulfillment_status_list")
        .where(~F.col("_now").eqNullSafe(F.col("_saved")))
        .select(
            "order_id",
            F.col("_saved").alias("status_existing"),
            F.col("_now").alias("status_now"),
            (F.lower("_now").contains(failure_marker)
             & ~F.lower("_saved").contains(failure_marker)).alias("became_failed"),
        )
    )
