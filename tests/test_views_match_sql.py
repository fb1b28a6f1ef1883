"""The per-order views and the rule reports agree with their reference SQL."""

import pytest

from parcelwatch.plans import alerts, history, reference_sql, state, views
from tests.compare import assert_same_bag, duck_rows, spark_rows
from tests.conftest import duck

CASES = {
    "fulfillment_ingest": (views.fulfillment_ingest, reference_sql.FULFILLMENT_INGEST_SQL),
    "order_ingest": (views.order_ingest, reference_sql.ORDER_INGEST_SQL),
    "clean_fulfillments": (views.clean_fulfillments, reference_sql.CLEAN_FULFILLMENTS_SQL),
    "clean_orders": (views.clean_orders, reference_sql.CLEAN_ORDERS_SQL),
    "order_rollup": (views.order_rollup, reference_sql.ORDER_ROLLUP_SQL),
    "order_rollup_collapsed": (views.order_rollup_collapsed, reference_sql.ORDER_ROLLUP_COLLAPSED_SQL),
    "width_limited_rollup": (views.width_limited_rollup, reference_sql.WIDTH_LIMITED_ROLLUP_SQL),
    "tracked_rollup": (views.tracked_rollup, reference_sql.TRACKED_ROLLUP_SQL),
    "fulfillment_tracking_counts": (views.fulfillment_tracking_counts, reference_sql.FULFILLMENT_TRACKING_COUNTS_SQL),
    "enriched_order_level": (views.enriched_order_level, reference_sql.ENRICHED_ORDER_LEVEL_SQL),
    "snapshot_comparison": (views.snapshot_comparison, reference_sql.SNAPSHOT_COMPARISON_SQL),
    "additional_packages": (alerts.additional_packages, reference_sql.ADDITIONAL_PACKAGES_SQL),
    "unshipped_orders": (alerts.unshipped_orders, reference_sql.UNSHIPPED_ORDERS_SQL),
    "failed_fulfillments": (alerts.failed_fulfillments, reference_sql.FAILED_FULFILLMENTS_SQL),
    "newly_failed_fulfillments": (alerts.newly_failed_fulfillments, reference_sql.NEWLY_FAILED_FULFILLMENTS_SQL),
    "international_orders": (alerts.international_orders, reference_sql.INTERNATIONAL_ORDERS_SQL),
    "po_box_orders": (alerts.po_box_orders, reference_sql.PO_BOX_ORDERS_SQL),
    "watched_center_orders": (alerts.watched_center_orders, reference_sql.WATCHED_CENTER_ORDERS_SQL),
    "fulfillment_alert_run": (alerts.fulfillment_alert_run, reference_sql.FULFILLMENT_ALERT_RUN_SQL),
    "alert_preview_run": (alerts.alert_preview_run, reference_sql.FULFILLMENT_ALERT_RUN_SQL),
    "shipment_only_alert_run": (alerts.shipment_only_alert_run, reference_sql.SHIPMENT_ONLY_ALERT_RUN_SQL),
    "snapshot_bootstrap": (state.snapshot_bootstrap, reference_sql.SNAPSHOT_BOOTSTRAP_SQL),
    "snapshot_commit": (state.snapshot_commit, reference_sql.SNAPSHOT_COMMIT_SQL),
    "latest_snapshot": (state.latest_snapshot, reference_sql.LATEST_SNAPSHOT_SQL),
    "unshipped_week_calendar": (history.unshipped_week_calendar, reference_sql.UNSHIPPED_WEEK_CALENDAR_SQL),
    "alert_backfill_replay": (history.alert_backfill_replay, reference_sql.ALERT_BACKFILL_REPLAY_SQL),
    "unshipped_grace_backtest": (history.unshipped_grace_backtest, reference_sql.UNSHIPPED_GRACE_BACKTEST_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, dataset, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{dataset}"
    df = job(spark, data_dir)
    expected = duck_rows(duck(data_dir), sql, df.columns)
    assert_same_bag(spark_rows(df), expected)
