"""Audit, monitoring and change reports over one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch import schemas
from parcelwatch.operators import audit, centers, changes, parcels, rule_reports, rules
from parcelwatch.operators.compare import tracking_counts
from parcelwatch.operators.rollup import rollup_orders
from parcelwatch.operators.spikes import failure_spikes
from parcelwatch.plans import alerts
from parcelwatch.plans.context import FULFILLMENTS_FILE, ORDERS_FILE, JobContext
from parcelwatch.sources.feeds import delivered_files


def _ctx(spark: SparkSession, data_dir: str, job: str) -> JobContext:
    return JobContext(spark, data_dir, job=job)


# -- input audits -----------------------------------------------------------------------
def duplicate_fulfillments(spark: SparkSession, data_dir: str) -> DataFrame:
    """(order_id, tracking_number) pairs held by more than one raw shipment row."""
    return audit.duplicate_fulfillments(_ctx(spark, data_dir, "duplicate_fulfillments").fulfillments)


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids held by more than one raw order row."""
    return audit.duplicate_orders(_ctx(spark, data_dir, "duplicate_orders").orders)


def rollup_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the roll-up has exactly one row per order id."""
    return audit.rollup_grain_check(rollup_orders(_ctx(spark, data_dir, "rollup_grain_check").clean))


def distinct_dc_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct per-order center-name lists, ascending."""
    return audit.distinct_dc_lists(rollup_orders(_ctx(spark, data_dir, "distinct_dc_lists").clean))


def latest_fulfillment_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw shipment feed, newest change first."""
    return audit.latest_first(_ctx(spark, data_dir, "latest_updates").fulfillments, "updated_date_utc")


def orders_without_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that no rule can see because none of their shipment rows survives cleaning."""
    ctx = _ctx(spark, data_dir, "orders_without_shipments")
    return audit.orders_without_shipments(ctx.orders, ctx.fulfillments, ctx.clean)


def orphan_fulfillments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped orders with no order row."""
    ctx = _ctx(spark, data_dir, "orphan_fulfillments")
    return audit.orphan_fulfillments(ctx.clean, ctx.orders)


def unknown_center_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center codes that map to no center name."""
    return audit.unknown_center_ids(_ctx(spark, data_dir, "unknown_center_ids").clean)


def shipping_country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored country texts, their row counts and the international rule's verdict."""
    ctx = _ctx(spark, data_dir, "shipping_country_spellings")
    return audit.shipping_country_spellings(ctx.orders, ctx.cfg.domestic_countries)


def truncation_risk_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose lists the legacy widths would cut."""
    ctx = _ctx(spark, data_dir, "truncation_risk_orders")
    cfg = ctx.cfg
    return audit.truncation_risk(ctx.clean, cfg.list_widths, cfg.failure_marker, cfg.watched_center_marker)


def invalid_shipped_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable ship-date texts with their counts."""
    return audit.invalid_shipped_dates(_ctx(spark, data_dir, "invalid_shipped_dates").fulfillments)


def fulfillment_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipment feed with exact repeats removed."""
    return audit.exact_dedup(_ctx(spark, data_dir, "fulfillment_exact_dedup").fulfillments)


def fulfillment_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw shipment row with its reasons; valid rows and quarantined rows are published."""
    ctx = _ctx(spark, data_dir, "fulfillment_validation")
    valid, quarantined = _split_by_validity(ctx, "fulfillments", audit.validate_fulfillments(ctx.fulfillments))
    return valid.select("*", F.array().cast("array<string>").alias("reasons"), F.lit(True).alias("valid")) \
        .unionByName(quarantined.withColumn("valid", F.lit(False)))


def order_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw order row's id, reasons and verdict; valid and doubtful rows are published."""
    ctx = _ctx(spark, data_dir, "order_validation")
    valid, quarantined = _split_by_validity(ctx, "orders", audit.validate_orders(ctx.orders))
    return valid.select("id", F.array().cast("array<string>").alias("reasons"), F.lit(True).alias("valid")) \
        .unionByName(quarantined.select("id", "reasons", F.lit(False).alias("valid")))


def _split_by_validity(ctx: JobContext, name: str, checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Publish the valid and the quarantined rows in one write; return both read back.

    Both tables have a ``reasons`` column, which is empty for valid rows.
    """
    out = ctx.tables.publish_split(checked, "valid", {"true": f"validated_{name}", "false": f"quarantined_{name}"})
    return out[f"validated_{name}"].drop("reasons"), out[f"quarantined_{name}"]


# -- changes against the snapshot --------------------------------------------------------
def _rollup_and_snapshot(spark: SparkSession, data_dir: str, job: str):
    ctx = _ctx(spark, data_dir, job)
    return ctx, rollup_orders(ctx.clean), ctx.snapshot_store().read()


def vanished_snapshot_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved orders that the current feed no longer has."""
    _, rollup, snapshot = _rollup_and_snapshot(spark, data_dir, "vanished_snapshot_orders")
    return changes.vanished_orders(snapshot, rollup)


def new_orders_since_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current roll-up rows the previous run had not saved."""
    _, rollup, snapshot = _rollup_and_snapshot(spark, data_dir, "new_orders_since_snapshot")
    return changes.new_orders(rollup, snapshot)


def tracking_count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose tracking-number count changed since the snapshot."""
    _, rollup, snapshot = _rollup_and_snapshot(spark, data_dir, "tracking_count_changes")
    return changes.tracking_count_changes(rollup, snapshot)


def fulfillment_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose fulfilment-status list changed since the snapshot."""
    ctx, rollup, snapshot = _rollup_and_snapshot(spark, data_dir, "fulfillment_status_changes")
    return changes.status_changes(rollup, snapshot, ctx.cfg.failure_marker)


# -- monitoring -----------------------------------------------------------------------------
def center_daily_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily shipment rows, orders and tracked rows per center."""
    return centers.daily_shipments(_ctx(spark, data_dir, "center_daily_shipments").clean)


def carrier_center_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's share of a center's shipment rows."""
    return centers.carrier_center_mix(_ctx(spark, data_dir, "carrier_center_mix").clean)


def failure_rate_by_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of shipment rows reporting a failed fulfilment, per center."""
    ctx = _ctx(spark, data_dir, "failure_rate_by_center")
    return centers.failure_rate(ctx.clean, ctx.cfg.failure_marker)


def ship_lag_by_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile of order-to-shipment lag per center."""
    ctx = _ctx(spark, data_dir, "ship_lag_by_center")
    return centers.ship_lag_percentiles(
        ctx.clean, ctx.orders, lambda df: ctx.scratch.materialize("ranked_lags", df)
    )


def approx_ship_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of shipment lag per center, in one pass."""
    ctx = _ctx(spark, data_dir, "approx_ship_lag_quantiles")
    return centers.approx_ship_lag_percentiles(ctx.clean, ctx.orders)


def approx_distinct_tracking_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tracking numbers per carrier."""
    return centers.approx_distinct_tracking(_ctx(spark, data_dir, "approx_distinct_tracking").fulfillments)


def approx_daily_orders_by_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct orders per day and center."""
    return centers.approx_daily_orders(_ctx(spark, data_dir, "approx_daily_orders").clean)


def multi_center_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders split across two or more centers."""
    return centers.multi_center_orders(_ctx(spark, data_dir, "multi_center_orders").clean)


def heaviest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty orders with the most clean shipment rows."""
    return centers.heaviest_orders(_ctx(spark, data_dir, "heaviest_orders").clean)


def shared_tracking_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracking numbers recorded under more than one order."""
    return centers.shared_tracking_numbers(_ctx(spark, data_dir, "shared_tracking_numbers").fulfillments)


# -- alert-set summaries ------------------------------------------------------------------
def center_unshipped_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untracked rows and orders per center behind the unshipped warnings."""
    ctx = _ctx(spark, data_dir, "center_unshipped_backlog")
    return rule_reports.unshipped_backlog(ctx.clean, rollup_orders(ctx.clean), ctx.cfg)


def customer_notice_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who to tell about extra packages: order, e-mail and current tracking list."""
    ctx = _ctx(spark, data_dir, "customer_notice_recipients")
    return rule_reports.notice_recipients(rules.additional_packages(alerts.comparison(ctx), ctx.cfg))


def alert_counts_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each of the six alert sets."""
    ctx = _ctx(spark, data_dir, "alert_counts_by_rule")
    return rule_reports.alert_counts(alerts.flag_comparison(ctx), ctx.cfg)


def rule_overlap_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders caught by two or more rules."""
    ctx = _ctx(spark, data_dir, "rule_overlap_orders")
    return rule_reports.rule_overlap(alerts.flag_comparison(ctx), ctx.cfg)


def alert_value_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order value behind each alert set."""
    ctx = _ctx(spark, data_dir, "alert_value_by_rule")
    return rule_reports.alert_value(alerts.flag_comparison(ctx), ctx.cfg)


def center_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a distribution center failed far more shipments than in the four weeks before."""
    ctx = _ctx(spark, data_dir, "center_failure_spikes")
    return failure_spikes(ctx.clean, ctx.cfg.failure_marker)


def tracking_link_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders connected through shared tracking numbers, with their group's smallest id and size."""
    from parcelwatch.operators.graph import connected_orders, shared_number_links

    ctx = _ctx(spark, data_dir, "tracking_link_clusters")
    return connected_orders(
        shared_number_links(ctx.fulfillments),
        lambda df, name: ctx.scratch.materialize(name, df),
    )


def failure_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned chance of a failed fulfilment for recent orders without a failure yet."""
    from parcelwatch.operators.scoring import failure_risk

    ctx = _ctx(spark, data_dir, "failure_risk_scoring")
    return failure_risk(ctx.clean, ctx.orders, ctx.cfg)


def unshipped_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned chance that a recent untracked order is still untracked after its grace."""
    from parcelwatch.operators.scoring import unshipped_risk

    ctx = _ctx(spark, data_dir, "unshipped_risk_scoring")
    return unshipped_risk(ctx.clean, ctx.orders, ctx.cfg)


LATE_RECORD_DAYS = 20


def late_shipment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean shipment rows created 20 days or more after their order."""
    ctx = _ctx(spark, data_dir, "late_shipment_records")
    return centers.late_records(ctx.clean, ctx.orders, LATE_RECORD_DAYS)


def carrier_name_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored carrier spellings with row counts and the normalized carrier name."""
    return centers.carrier_spellings(_ctx(spark, data_dir, "carrier_name_spellings").fulfillments)


def buyer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, order rows and order value per buyer account."""
    return audit.buyer_concentration(_ctx(spark, data_dir, "buyer_concentration").orders)


def feed_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unreadable and blank values for every column of both feeds, before the alert job trusts a delivery."""
    folder = data_dir.rstrip("/")
    shipments = delivered_files(spark, f"{folder}/{FULFILLMENTS_FILE}", schemas.FULFILLMENTS)
    orders = delivered_files(spark, f"{folder}/{ORDERS_FILE}", schemas.ORDERS)
    return audit.load_report(shipments, schemas.FULFILLMENTS, "fulfillments").union(audit.load_report(orders, schemas.ORDERS, "shop_orders"))


def parcel_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every physical parcel with its orders, carriers and latest status."""
    return parcels.parcel_register(_ctx(spark, data_dir, "parcel_register").clean)


def order_status_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders shown as shipped without any tracking number, or tracked but still shown as unshipped."""
    ctx = _ctx(spark, data_dir, "order_status_reconciliation")
    return parcels.status_contradictions(ctx.orders, tracking_counts(ctx.clean))
