"""Snapshot lifecycle: first install, commit and reading the latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelwatch.operators.rollup import rollup_orders
from parcelwatch.plans.context import JobContext


def snapshot_bootstrap(spark: SparkSession, data_dir: str, job_folder: str | None = None) -> DataFrame:
    """Save the current roll-up as the first snapshot version of a new store.

    Fails, writing nothing, when the store already holds a version.
    """
    ctx = JobContext(spark, data_dir, job="snapshot_bootstrap", run_folder=job_folder)
    store = ctx.snapshot_store(seeded=False)
    version = store.bootstrap(rollup_orders(ctx.clean))
    return store.read(version)


def snapshot_commit(spark: SparkSession, data_dir: str, job_folder: str | None = None) -> DataFrame:
    """Save the current roll-up as a new version, after the job folder's latest or the data folder's snapshot."""
    ctx = JobContext(spark, data_dir, job="snapshot_commit", run_folder=job_folder)
    store = ctx.snapshot_store()
    version = store.save(rollup_orders(ctx.clean))
    return store.read(version)


def latest_snapshot(spark: SparkSession, data_dir: str, job_folder: str | None = None) -> DataFrame:
    """The four compared columns of the latest complete snapshot (empty when none exists)."""
    return JobContext(spark, data_dir, job="latest_snapshot", run_folder=job_folder).snapshot_store().read_for_comparison()
