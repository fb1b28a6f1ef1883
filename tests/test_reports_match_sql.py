"""Audit, monitoring and change reports agree with their reference SQL."""

import pytest

from parcelwatch.plans import reference_sql as sql
from parcelwatch.plans import reports
from tests.compare import assert_same_bag, duck_rows, spark_rows
from tests.conftest import duck

CASES = {
    "duplicate_fulfillments": (reports.duplicate_fulfillments, sql.DUPLICATE_FULFILLMENTS_SQL),
    "duplicate_orders": (reports.duplicate_orders, sql.DUPLICATE_ORDERS_SQL),
    "rollup_grain_check": (reports.rollup_grain_check, sql.ROLLUP_GRAIN_CHECK_SQL),
    "distinct_dc_lists": (reports.distinct_dc_lists, sql.DISTINCT_DC_LISTS_SQL),
    "latest_fulfillment_updates": (reports.latest_fulfillment_updates, sql.LATEST_FULFILLMENT_UPDATES_SQL),
    "orders_without_shipments": (reports.orders_without_shipments, sql.ORDERS_WITHOUT_SHIPMENTS_SQL),
    "orphan_fulfillments": (reports.orphan_fulfillments, sql.ORPHAN_FULFILLMENTS_SQL),
    "unknown_center_ids": (reports.unknown_center_ids, sql.UNKNOWN_CENTER_IDS_SQL),
    "shipping_country_spellings": (reports.shipping_country_spellings, sql.SHIPPING_COUNTRY_SPELLINGS_SQL),
    "truncation_risk_orders": (reports.truncation_risk_orders, sql.TRUNCATION_RISK_ORDERS_SQL),
    "invalid_shipped_dates": (reports.invalid_shipped_dates, sql.INVALID_SHIPPED_DATES_SQL),
    "fulfillment_exact_dedup": (reports.fulfillment_exact_dedup, sql.FULFILLMENT_EXACT_DEDUP_SQL),
    "fulfillment_validation": (reports.fulfillment_validation, sql.FULFILLMENT_VALIDATION_SQL),
    "order_validation": (reports.order_validation, sql.ORDER_VALIDATION_SQL),
    "vanished_snapshot_orders": (reports.vanished_snapshot_orders, sql.VANISHED_SNAPSHOT_ORDERS_SQL),
    "new_orders_since_snapshot": (reports.new_orders_since_snapshot, sql.NEW_ORDERS_SINCE_SNAPSHOT_SQL),
    "tracking_count_changes": (reports.tracking_count_changes, sql.TRACKING_COUNT_CHANGES_SQL),
    "fulfillment_status_changes": (reports.fulfillment_status_changes, sql.FULFILLMENT_STATUS_CHANGES_SQL),
    "center_daily_shipments": (reports.center_daily_shipments, sql.CENTER_DAILY_SHIPMENTS_SQL),
    "carrier_center_mix": (reports.carrier_center_mix, sql.CARRIER_CENTER_MIX_SQL),
    "failure_rate_by_center": (reports.failure_rate_by_center, sql.FAILURE_RATE_BY_CENTER_SQL),
    "ship_lag_by_center": (reports.ship_lag_by_center, sql.SHIP_LAG_BY_CENTER_SQL),
    "multi_center_orders": (reports.multi_center_orders, sql.MULTI_CENTER_ORDERS_SQL),
    "heaviest_orders": (reports.heaviest_orders, sql.HEAVIEST_ORDERS_SQL),
    "shared_tracking_numbers": (reports.shared_tracking_numbers, sql.SHARED_TRACKING_NUMBERS_SQL),
    "center_unshipped_backlog": (reports.center_unshipped_backlog, sql.CENTER_UNSHIPPED_BACKLOG_SQL),
    "customer_notice_recipients": (reports.customer_notice_recipients, sql.CUSTOMER_NOTICE_RECIPIENTS_SQL),
    "alert_counts_by_rule": (reports.alert_counts_by_rule, sql.ALERT_COUNTS_BY_RULE_SQL),
    "rule_overlap_orders": (reports.rule_overlap_orders, sql.RULE_OVERLAP_ORDERS_SQL),
    "alert_value_by_rule": (reports.alert_value_by_rule, sql.ALERT_VALUE_BY_RULE_SQL),
    "tracking_link_clusters": (reports.tracking_link_clusters, sql.TRACKING_LINK_CLUSTERS_SQL),
    "late_shipment_records": (reports.late_shipment_records, sql.LATE_SHIPMENT_RECORDS_SQL),
    "carrier_name_spellings": (reports.carrier_name_spellings, sql.CARRIER_NAME_SPELLINGS_SQL),
    "feed_load_report": (reports.feed_load_report, sql.FEED_LOAD_REPORT_SQL),
    "parcel_register": (reports.parcel_register, sql.PARCEL_REGISTER_SQL),
    "order_status_reconciliation": (reports.order_status_reconciliation, sql.ORDER_STATUS_RECONCILIATION_SQL),
    "buyer_concentration": (reports.buyer_concentration, sql.BUYER_CONCENTRATION_SQL),
}

ORDERED = {"distinct_dc_lists", "heaviest_orders"}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, dataset, name):
    job, query = CASES[name]
    data_dir = f"{data_root}/{dataset}"
    df = job(spark, data_dir)
    actual = spark_rows(df)
    expected = duck_rows(duck(data_dir), query, df.columns)
    assert_same_bag(actual, expected)
    if name in ORDERED:
        assert actual == expected


def test_latest_updates_are_newest_first(spark, odd_dir):
    times = [r.updated_date_utc for r in reports.latest_fulfillment_updates(spark, odd_dir).collect()]
    present = [t for t in times if t is not None]
    assert present == sorted(present, reverse=True)
    assert all(t is None for t in times[len(present):])
