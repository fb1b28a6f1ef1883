"""Per-center and per-carrier measures over the clean shipment rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwatch.operators.percentiles import exact_percentiles

LAG_PERCENTILES = {"p50_lag_hours": 0.5, "p90_lag_hours": 0.9}


def daily_shipments(clean: DataFrame) -> DataFrame:
    """Rows, distinct orders and tracked rows per (creation day, center)."""
    return clean.groupBy(F.to_date("created_date_utc").alias("day"), "dc").agg(
        F.count(F.lit(1)).alias("shipment_rows"),
        F.count_distinct("order_id").alias("orders"),
        F.count("tracking_number").alias("tracked"),
    )


# log2 of the HLL sketch size: about 0.8% relative standard error on large groups, while
# small groups stay in the sketch's exact list mode.
SKETCH_LG_K = 14


def distinct_estimate(c: Column | str, lg_k: int = SKETCH_LG_K) -> Column:
    """Mergeable HLL sketch estimate of the distinct non-NULL values of ``c``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_daily_orders(clean: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Sketch estimate of distinct orders per (creation day, center)."""
    return (
        clean.where(F.col("order_id").isNotNull())
        .groupBy(F.to_date("created_date_utc").alias("day"), "dc")
        .agg(distinct_estimate("order_id", lg_k).alias("orders_estimate"))
    )


def normalized_carrier(c: Column | str) -> Column:
    """Carrier name trimmed of spaces and upper-cased; NULL stays NULL."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def carrier_center_mix(clean: DataFrame) -> DataFrame:
    """Share of each carrier among a center's rows; the window runs over aggregated rows."""
    counts = clean.groupBy("dc", normalized_carrier("shipping_carrier").alias("carrier")).agg(
        F.count(F.lit(1)).alias("shipment_rows")
    )
    per_center = Window.partitionBy("dc")
    return counts.withColumn(
        "share", F.col("shipment_rows") / F.sum("shipment_rows").over(per_center)
    )


def failure_rate(clean: DataFrame, failure_marker: str) -> DataFrame:
    """Rows, rows reporting a failed fulfilment and their ratio, per center."""
    failed = F.lower("external_fulfillment_status").contains(failure_marker)
    return (
        clean.groupBy("dc")
        .agg(F.count(F.lit(1)).alias("shipment_rows"), F.count_if(failed).alias("failed_rows"))
        .withColumn("failure_rate", F.col("failed_rows") / F.col("shipment_rows"))
    )


def order_times(orders: DataFrame) -> DataFrame:
    """Earliest non-NULL order time per order id."""
    return (
        orders.where(F.col("id").isNotNull() & F.col("created_date_utc").isNotNull())
        .groupBy(F.col("id").alias("_order_key"))
        .agg(F.min("created_date_utc").alias("_ordered_at"))
    )


def ship_lags(clean: DataFrame, orders: DataFrame) -> DataFrame:
    """Hours (with fractions) from order time to each tracked shipment row, per center."""
    tracked = clean.where(
        F.col("tracking_number").isNotNull() & F.col("created_date_utc").isNotNull()
    ).select("order_id", "dc", "created_date_utc")
    times = order_times(orders)
    joined = tracked.join(times, tracked["order_id"] == times["_order_key"])
    micros = F.timestamp_diff("MICROSECOND", F.col("_ordered_at"), F.col("created_date_utc"))
    return joined.select("dc", (micros / F.lit(3_600_000_000.0)).alias("lag_hours"))


def ship_lag_percentiles(
    clean: DataFrame, orders: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Exact median and 90th percentile of shipment lag per center."""
    result = exact_percentiles(ship_lags(clean, orders), "dc", "lag_hours", LAG_PERCENTILES, materialize)
    return result.select("dc", F.col("n").alias("shipments"), *LAG_PERCENTILES)


def approx_ship_lag_percentiles(clean: DataFrame, orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of shipment lag per center (one pass)."""
    lags = ship_lags(clean, orders)
    q = F.percentile_approx("lag_hours", list(LAG_PERCENTILES.values()), accuracy)
    return lags.groupBy("dc").agg(F.count(F.lit(1)).alias("shipments"), q.alias("_q")).select(
        "dc", "shipments",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(LAG_PERCENTILES)],
    )


def approx_distinct_tracking(raw: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Rows and a sketch estimate of distinct tracking numbers per carrier."""
    return raw.groupBy("shipping_carrier").agg(
        F.count(F.lit(1)).alias("shipment_rows"),
        F.coalesce(distinct_estimate(_sketch_text("tracking_number"), lg_k), F.lit(0.0))
        .alias("distinct_tracking_estimate"),
    )


def _sketch_text(c: str) -> Column:
    """The text with a fixed one-character prefix: the sketch ignores '', which is a value here."""
    return F.concat(F.lit("#"), F.col(c))


def multi_center_orders(clean: DataFrame) -> DataFrame:
    """Orders whose clean rows come from two or more distinct center names."""
    per_center = (
        clean.where(F.col("order_id").isNotNull() & F.col("dc").isNotNull())
        .groupBy("order_id", "dc")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        per_center.groupBy("order_id")
        .agg(
            F.sort_array(F.collect_list("dc")).alias("centers"),
            F.sum("_rows").alias("shipment_rows"),
        )
        .where(F.size("centers") >= 2)
    )


def heaviest_orders(clean: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` orders by clean row count (ties by order id), with their ranks."""
    counts = (
        clean.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("shipment_rows"), F.count("tracking_number").alias("tracking_number_count"))
    )
    leaders = counts.orderBy(F.col("shipment_rows").desc(), F.col("order_id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("shipment_rows").desc(), F.col("order_id").asc()))
    return leaders.select(rank.cast("int").alias("rank"), "order_id", "shipment_rows", "tracking_number_count")


def shared_tracking_numbers(raw: DataFrame) -> DataFrame:
    """Tracking numbers (not NULL, not '') recorded under two or more order ids."""
    pairs = (
        raw.where(F.col("tracking_number").isNotNull() & (F.col("tracking_number") != "")
                  & F.col("order_id").isNotNull())
        .select("tracking_number", "order_id")
        .distinct()
    )
    return (
        pairs.groupBy("tracking_number")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sort_array(F.collect_list("order_id")).alias("order_ids"))
        .where(F.col("order_count") >= 2)
    )


def late_records(clean: DataFrame, orders: DataFrame, min_days: int) -> DataFrame:
    """Clean shipment rows created ``min_days`` days or more after their order time.

    The order time is the earliest non-NULL order creation time of the id. Such rows can
    fall outside the rules' lookback window although they are new.
    """
    times = order_times(orders)
    rows = clean.where(F.col("created_date_utc").isNotNull())
    joined = rows.join(times, rows["order_id"] == times["_order_key"])
    days = F.timestamp_diff("MICROSECOND", F.col("_ordered_at"), F.col("created_date_utc")) / F.lit(86_400_000_000.0)
    return joined.where(days >= min_days).select(
        "order_id",
        F.col("_ordered_at").alias("ordered_at"),
        "created_date_utc",
        days.alias("days_after_order"),
        "dc",
        "tracking_number",
    )


def carrier_spellings(raw: DataFrame) -> DataFrame:
    """Every stored carrier text with its row count and its normalized name."""
    return raw.groupBy("shipping_carrier").agg(F.count(F.lit(1)).alias("shipment_rows")).withColumn(
        "carrier", normalized_carrier("shipping_carrier")
    )
