"""Rules evaluated over a range of run days in one plan, without a loop per day."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwatch.config import Config


def order_activity(clean: DataFrame) -> DataFrame:
    """Per order: earliest shipment day and tracking-number count (combinable aggregates)."""
    return clean.groupBy("order_id").agg(
        F.to_date(F.min("created_date_utc")).alias("created_date_utc_min"),
        F.count("tracking_number").alias("tracking_number_count"),
    )


def _grace_days(run_day: Column, cfg: Config) -> Column:
    """Total grace of the unshipped rule for each run day; NULL on days it does not run."""
    iso_weekday = ((F.dayofweek(run_day) + 5) % 7) + 1
    grace = None
    for weekday, extra in sorted(cfg.extra_grace_days.items()):
        if extra is None:
            continue
        value = F.lit(cfg.shipwarning_days + extra)
        grace = F.when(iso_weekday == weekday, value) if grace is None else grace.when(
            iso_weekday == weekday, value
        )
    return grace if grace is not None else F.lit(None).cast("int")


def unshipped_calendar(activity: DataFrame, cfg: Config, start: dt.date, days: int = 7) -> DataFrame:
    """(as_of, order_id) for each run day in ``[start, start + days)`` whose unshipped rule
    flags the order. Only untracked orders are expanded, at most ``days`` times each.
    """
    end = start + dt.timedelta(days=days - 1)
    run_day = F.col("as_of")
    expanded = activity.where(F.col("tracking_number_count") == 0).select(
        "order_id", "created_date_utc_min",
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("as_of"),
    )
    day = F.col("created_date_utc_min")
    flagged = (day >= F.date_sub(run_day, cfg.lookback_days)) & (
        day <= F.date_sub(run_day, _grace_days(run_day, cfg))
    )
    return expanded.where(flagged).select("as_of", "order_id").distinct()


def change_alert_history(clean: DataFrame, cfg: Config, start: dt.date, end: dt.date) -> DataFrame:
    """(as_of, rule, order_id) of the extra-package and new-failure rules for each run day.

    On day d the known feed is the clean rows changed before d; the snapshot is the feed
    known on d - 1. Rows are first reduced to one delta per (order, change day); a running
    window per order then gives the state after each change day, and the previous change
    day's state is the snapshot. A rule can only fire on the day after a change, so only
    those days are evaluated. A large order contributes one row per change day.
    """
    known = clean.where(F.col("order_id").isNotNull() & F.col("updated_date_utc").isNotNull())
    fails = F.coalesce(F.lower("external_fulfillment_status").contains(cfg.failure_marker), F.lit(False))
    deltas = known.groupBy("order_id", F.to_date("updated_date_utc").alias("change_day")).agg(
        F.count("tracking_number").alias("tracked"),
        F.min("created_date_utc").alias("first_created"),
        F.max(fails).alias("failed"),
    )
    so_far = Window.partitionBy("order_id").orderBy("change_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    by_day = Window.partitionBy("order_id").orderBy("change_day")
    states = deltas.select(
        "order_id",
        "change_day",
        F.sum("tracked").over(so_far).alias("count_now"),
        F.to_date(F.min("first_created").over(so_far)).alias("first_day"),
        F.max("failed").over(so_far).alias("failed_now"),
    )
    with_previous = states.select(
        "*",
        F.lag("count_now").over(by_day).alias("count_saved"),
        F.lag("failed_now").over(by_day).alias("failed_saved"),
        F.date_add("change_day", 1).alias("as_of"),
    ).where(F.col("as_of").between(F.lit(start), F.lit(end)))
    run_day = F.col("as_of")
    extra = (F.col("count_saved") >= 1) & (F.col("count_now") > F.col("count_saved")) & (
        F.col("first_day") >= F.date_sub(run_day, cfg.lookback_days)
    )
    newly_failed = F.col("failed_now") & ~F.col("failed_saved") & (
        F.col("first_day") >= F.date_sub(run_day, cfg.shipwarning_days)
    )
    names = F.array(F.when(extra, F.lit("multitracks")), F.when(newly_failed, F.lit("fail_warning")))
    return (
        with_previous.select("as_of", "order_id", F.explode(F.filter(names, lambda n: n.isNotNull())).alias("rule"))
        .select("as_of", "rule", "order_id")
        .distinct()
    )


def grace_backtest(clean: DataFrame, cfg: Config, start: Column, end: Column, most_days: int = 7) -> DataFrame:
    """What the unshipped rule would have reported from ``start`` to ``end`` with each grace period.

    Returns (shipwarning_days, warned_orders, later_shipped, median_days_to_ship) for 0 to
    ``most_days`` days. On day d the rule sees the clean rows changed before d. An order waits
    until its first tracked row is known. Its first day moves only with a new change, and the
    rule looks back ``lookback_days``, so an order is judged on few days however long the range is,
    and once for all grace periods: a warning with a long grace period is also one with a
    shorter one.
    """
    known = clean.where(F.col("order_id").isNotNull() & (F.to_date("updated_date_utc") < end))
    changes = known.groupBy("order_id", F.date_add(F.to_date("updated_date_utc"), 1).alias("known_from")).agg(
        F.count("tracking_number").alias("tracked"), F.min("created_date_utc").alias("first_created"),
    )
    by_day = Window.partitionBy("order_id").orderBy("known_from")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = changes.select(
        "order_id", "known_from",
        F.date_sub(F.lead("known_from").over(by_day), 1).alias("known_to"),
        F.to_date(F.min("first_created").over(so_far)).alias("first_day"),
        F.min(F.when(F.col("tracked") > 0, F.col("known_from"))).over(Window.partitionBy("order_id")).alias("shipped_on"),
    )
    waiting = states.where(F.col("first_day").isNotNull() & (F.col("shipped_on").isNull() | (F.col("known_from") < F.col("shipped_on"))))
    spans = waiting.withColumn("judged_from", F.greatest("known_from", "first_day", start)).withColumn(
        "judged_to", F.least("known_to", F.date_add("first_day", cfg.lookback_days), end)
    )
    days = spans.where(F.col("judged_from") <= F.col("judged_to")).select(
        "order_id", "shipped_on", "first_day", F.explode(F.sequence("judged_from", "judged_to")).alias("day")
    )
    spare = F.date_diff("day", "first_day") - _grace_days(F.col("day"), replace(cfg, shipwarning_days=0))
    warned = days.withColumn("spare", spare).groupBy("order_id", "shipped_on").agg(
        F.array(*(F.min(F.when(F.col("spare") >= n, F.col("day"))) for n in range(most_days + 1))).alias("warned_on")
    ).select("shipped_on", F.posexplode("warned_on").alias("shipwarning_days", "warned_on")).where(F.col("warned_on").isNotNull())

    # One row for each grace period and number of days is left, so the medians need no sort of orders.
    waits = warned.groupBy("shipwarning_days", F.date_diff("shipped_on", "warned_on").alias("days")).agg(F.count(F.lit(1)).alias("orders"))
    shipped = F.when(F.col("days").isNotNull(), F.col("orders"))
    each = Window.partitionBy("shipwarning_days")
    counted = waits.withColumn("shipped", F.sum(shipped).over(each)).withColumn("shipped_by_then", F.sum(shipped).over(each.orderBy("days")))
    found = counted.groupBy("shipwarning_days").agg(
        F.sum("orders").alias("warned_orders"), F.max("shipped").alias("later_shipped"),
        F.min(F.when(2 * F.col("shipped_by_then") >= F.col("shipped"), F.col("days"))).alias("median_days_to_ship"),
    )
    periods = clean.sparkSession.range(most_days + 1).select(F.col("id").cast("int").alias("shipwarning_days"))
    return periods.join(found, "shipwarning_days", "left").select(
        "shipwarning_days", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("warned_orders", "later_shipped")), "median_days_to_ship",
    )
