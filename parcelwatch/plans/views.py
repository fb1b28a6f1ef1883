"""The job's intermediate views as reports: cleaned feeds, roll-ups and comparisons."""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from parcelwatch.operators import compare, rollup
from parcelwatch.operators.analysts import analyst_orders
from parcelwatch.plans import alerts
from parcelwatch.plans.context import JobContext


def fulfillment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw shipment feed in its declared ten-column schema; bad values become NULL."""
    return JobContext(spark, data_dir, job="fulfillment_ingest").fulfillments


def order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order feed in its declared 46-column schema; bad values become NULL."""
    return JobContext(spark, data_dir, job="order_ingest").orders


def clean_fulfillments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-canceled shipment rows labelled with their center name."""
    return JobContext(spark, data_dir, job="clean_fulfillments").clean


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """All order rows, NULL shown as '' in nine descriptive fields."""
    return JobContext(spark, data_dir, job="clean_orders").clean_orders


def order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order: earliest day, tracking-number count and five lists."""
    return rollup.rollup_orders(JobContext(spark, data_dir, job="order_rollup").clean)


def order_rollup_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roll-up in the earlier job's form, with runs of empty slots partly collapsed."""
    ctx = JobContext(spark, data_dir, job="order_rollup_collapsed")
    return rollup.rollup_orders(ctx.clean, collapse=True)


def width_limited_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roll-up with lists cut to the legacy column widths."""
    ctx = JobContext(spark, data_dir, job="width_limited_rollup")
    return rollup.rollup_orders(ctx.clean, widths=ctx.cfg.list_widths)


def tracked_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order summary over tracked shipments only; lists skip missing values."""
    return rollup.rollup_tracked(JobContext(spark, data_dir, job="tracked_rollup").clean)


def fulfillment_tracking_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean shipment row beside its order's number of tracking numbers."""
    ctx = JobContext(spark, data_dir, job="fulfillment_tracking_counts")
    counts = ctx.scratch.materialize("tracking_counts", compare.tracking_counts(ctx.clean))
    return compare.annotate_fulfillments(ctx.clean, counts)


def enriched_order_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll-up rows with their order data attached: the view the rules read."""
    ctx = JobContext(spark, data_dir, job="enriched_order_level")
    return compare.enrich_with_orders(rollup.rollup_orders(ctx.clean), ctx.clean_orders)


def snapshot_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current order row beside the values the previous run saved."""
    return alerts.comparison(JobContext(spark, data_dir, job="snapshot_comparison"))


@cache
def _passing_key() -> bytes:
    """A random key that lasts as long as this process."""
    return secrets.token_bytes(32)


def analyst_order_export(spark: SparkSession, data_dir: str, key: str | None = None, job_folder: str | None = None) -> DataFrame:
    """The per-order view for analysts, with a token in place of each buyer, published as ``analyst_orders``.

    Tokens depend on ``key``, by default the text in the environment variable
    ``PARCELWATCH_EXPORT_KEY``. An installation sets it once, so that a buyer keeps the same token in
    every export. Without a key, tokens can only be compared within one process. An export in the
    same ``job_folder`` replaces the last one.
    """
    given = key or os.environ.get("PARCELWATCH_EXPORT_KEY")
    ctx = JobContext(spark, data_dir, job="analyst_order_export", run_folder=job_folder)
    enriched = compare.enrich_with_orders(rollup.rollup_orders(ctx.clean), ctx.clean_orders)
    return ctx.tables.publish("analyst_orders", analyst_orders(enriched, given.encode() if given else _passing_key()))
