"""Plan shape: no Python evaluation, the expected shuffles, pushdown and pruning."""

import pytest
from pyspark.sql import functions as F

from parcelwatch.operators import rules
from parcelwatch.operators.rollup import ROW_ORDER_FIELDS, in_row_order, rollup_orders
from parcelwatch.plans import alerts, reports, views
from parcelwatch.plans.context import JobContext


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_rollup_reads_the_feed_once(spark, tiny_dir, static_plans):
    plan = _plan(views.order_rollup(spark, tiny_dir))
    assert "EvalPython" not in plan
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange rangepartitioning(order_id") == 1 and plan.count("Exchange hashpartitioning(order_id") == 1


def test_one_hour_of_one_order_is_sorted_by_several_tasks(spark):
    # A made-up order with a million shipment rows, all stamped with the same second.
    rows = spark.range(1_000_000).select(
        F.lit(5).cast("long").alias("order_id"), F.lit("2026-12-01 10:00:00").cast("timestamp_ntz").alias("created_date_utc"),
        F.format_string("1Z%07d", (F.col("id") * 7919) % 1_000_000).alias("tracking_number"),
        *(F.lit("x").alias(f) for f in ROW_ORDER_FIELDS[1:]),
    )
    shares = [r["count"] for r in in_row_order(rows).groupBy(F.spark_partition_id()).count().collect()]
    assert len(shares) >= 4 and max(shares) < 500_000
    (whole,) = rollup_orders(rows).select("tracking_number_count", F.split("tracking_number_list", ",").alias("numbers")).collect()
    assert whole["tracking_number_count"] == 1_000_000
    assert whole["numbers"] == [f"1Z{i:07d}" for i in range(1_000_000)]


def test_rule_query_prunes_and_pushes_filters(spark, tiny_dir, static_plans):
    ctx = JobContext(spark, tiny_dir, job="plan")
    df = rules.additional_packages(alerts.comparison(ctx), ctx.cfg)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(tracking_number_count,1)" in plan
    assert "shipped_date_utc" not in plan.split("FileScan parquet")[1].split("\n")[0]


def test_no_python_in_reports(spark, tiny_dir, static_plans):
    for job in (reports.alert_counts_by_rule, reports.multi_center_orders, reports.truncation_risk_orders,
                reports.invalid_shipped_dates, views.fulfillment_tracking_counts):
        plan = _plan(job(spark, tiny_dir))
        assert "EvalPython" not in plan, job.__name__


def test_newly_failed_is_within_failed(spark, odd_dir):
    newly = {tuple(r) for r in alerts.newly_failed_fulfillments(spark, odd_dir).select("order_id").collect()}
    failed = {tuple(r) for r in alerts.failed_fulfillments(spark, odd_dir).select("order_id").collect()}
    assert newly <= failed


def test_rollup_one_row_per_order(spark, odd_dir):
    row = reports.rollup_grain_check(spark, odd_dir).first()
    assert row.one_row_per_order and row.rollup_rows == row.distinct_order_ids


def test_rollup_independent_of_input_order(spark, odd_dir):
    clean = JobContext(spark, odd_dir, job="order").clean
    a = {tuple(r) for r in rollup_orders(clean).collect()}
    b = {tuple(r) for r in rollup_orders(clean.repartition(5, "tracking_number").orderBy("shipped_date_utc")).collect()}
    assert a == b
