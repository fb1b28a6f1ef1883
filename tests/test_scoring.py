"""Learned scores: held-out accuracy on made-up data with a planted signal, and shape on real data."""

import datetime as dt

from pyspark.sql import functions as F

from parcelwatch.config import Config
from parcelwatch.operators.clean import clean_fulfillments
from parcelwatch.operators.scoring import (
    failure_risk,
    held_out_auc,
    order_features,
    train_and_score,
    unshipped_risk,
    waiting_orders,
)
from parcelwatch.plans import reports
from parcelwatch.plans.context import JobContext


def test_planted_center_signal_is_learned(spark):
    # Made-up shipments: orders shipped from center -1005 fail far more often.
    n = 4000
    base = spark.range(n).select(
        (F.col("id") + 1).alias("order_id"),
        (F.lit(dt.datetime(2026, 1, 1)) + F.make_interval(hours=F.col("id").cast("int"))).alias("created_date_utc"),
        F.when(F.col("id") % 4 == 0, "-1005").otherwise("-1000").alias("distribution_center_id"),
        (F.abs(F.hash("id")) % 100).alias("roll"),
    )
    feed = base.select(
        "order_id", "created_date_utc", F.col("created_date_utc").alias("updated_date_utc"),
        F.lit("Complete").alias("delivery_status"), F.lit("1Z").alias("tracking_number"),
        F.lit("UPS").alias("shipping_carrier"), F.lit("Ground").alias("shipping_class"),
        "distribution_center_id",
        F.when((F.col("distribution_center_id") == "-1005") & (F.col("roll") < 70), "Failed")
        .when(F.col("roll") < 5, "Failed").otherwise("Accepted").alias("external_fulfillment_status"),
        F.lit(None).cast("string").alias("shipped_date_utc"),
    )
    orders = spark.createDataFrame([], "id bigint, site_name string, requested_shipping_class string, "
                                       "payment_method string, total_price decimal(10,2), "
                                       "shipping_country string, shipping_address_line1 string")
    cfg = Config(as_of=dt.date(2026, 12, 1))
    features = order_features(clean_fulfillments(feed), orders, cfg).withColumn("label", F.col("failed").cast("int"))
    assert held_out_auc(features, "label") > 0.8


def test_failure_scores_cover_open_orders_once(spark, tiny_dir):
    scores = reports.failure_risk_scoring(spark, tiny_dir)
    rows = scores.collect()
    ids = [r.order_id for r in rows]
    assert len(ids) == len(set(ids)) and ids
    assert all(0.0 <= r.failure_risk <= 1.0 for r in rows)


def test_unshipped_scores_are_probabilities(spark, tiny_dir):
    rows = reports.unshipped_risk_scoring(spark, tiny_dir).collect()
    assert all(0.0 <= r.unshipped_risk <= 1.0 for r in rows)
    assert len({r.order_id for r in rows}) == len(rows)


def test_unshipped_scores_agree_with_what_happened(spark, data_root):
    ctx = JobContext(spark, f"{data_root}/sf0.01", job="risk")
    settled = order_features(ctx.clean, ctx.orders, ctx.cfg).where(F.to_date("first_created") < F.lit(ctx.cfg.lookback_start))
    past = waiting_orders(settled, ctx.cfg)
    held_out = F.abs(F.hash("order_id")) % 3 == 0
    truth = past.where(held_out & (F.col("age") == 0))
    scored = train_and_score(past.where(~held_out), truth, "label", "risk", ["age"])
    rate, mean = truth.agg(F.avg("label")).first()[0], scored.agg(F.avg("risk")).first()[0]
    assert 0 < rate < 1 and abs(mean - rate) < 0.2 * rate


def test_a_young_shop_has_no_scores_yet(spark, tiny_dir):
    ctx = JobContext(spark, tiny_dir, job="young")
    young = ctx.clean.where(F.col("created_date_utc") >= F.lit(ctx.cfg.as_of - dt.timedelta(days=20)))
    assert failure_risk(young, ctx.orders, ctx.cfg).collect() == []
    assert all(r.unshipped_risk == 1.0 for r in unshipped_risk(young, ctx.orders, ctx.cfg).collect())
