"""The daily alert job, its earlier shipment-only shape, and the single-rule reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.config import Config
from parcelwatch.operators import rules
from parcelwatch.operators.audit import distinct_dc_lists
from parcelwatch.operators.clean import clean_fulfillments
from parcelwatch.operators.compare import compare_to_snapshot, enrich_with_orders, enrich_with_packed, pack_orders, unpack_orders
from parcelwatch.operators.rollup import dated_entries, rollup_before, rollup_flags, rollup_orders
from parcelwatch.operators.rule_reports import matched_rules
from parcelwatch.plans.context import JobContext
from parcelwatch.sources import SnapshotStore, TableSink


# Customers' notices are worked through by ascending order id.
SORTED_TABLES = {rules.OUTPUT_TABLE_PREFIX + "multitracks": "order_id"}


def run_alerts(
    clean: DataFrame,
    orders: DataFrame | None,
    store: SnapshotStore,
    tables: TableSink,
    scratch: TableSink,
    cfg: Config,
    rule_set: Mapping[str, Callable[[Config], Column]] = rules.DAILY_RULES,
    collapse: bool = False,
    save_snapshot: bool = True,
    before_commit: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Run the whole job and return one row per distinct (rule, order_id) match.

    Steps: roll the clean shipments up (written once, as the uncommitted next snapshot
    version or to ``scratch``, so that the alerts and the next snapshot come from one view
    of the input), attach order data unless
    ``orders`` is None, compare with the latest complete snapshot, publish one table per
    rule in a single write, call ``before_commit`` with the roll-up for further tables, and only
    then commit the next snapshot version. A stop before the save leaves the old snapshot in place, so a retry repeats alerts instead of losing
    them.
    """
    packed = None if orders is None else pack_orders(orders)
    return alert_on_rollup(rollup_orders(clean, collapse=collapse), packed, store, tables, scratch, cfg, rule_set, save_snapshot, before_commit)


def alert_on_rollup(
    rollup: DataFrame,
    orders: DataFrame | None,
    store: SnapshotStore,
    tables: TableSink,
    scratch: TableSink,
    cfg: Config,
    rule_set: Mapping[str, Callable[[Config], Column]] = rules.DAILY_RULES,
    save_snapshot: bool = True,
    before_commit: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """The steps of ``run_alerts`` that follow the roll-up; ``orders`` are packed."""
    if save_snapshot:
        # The roll-up is written straight into the next snapshot version, committed last.
        version = store.next_version()
        staged, current = store.stage(rollup, version)
    else:
        current = scratch.materialize("current_rollup", rollup)
    base = current if orders is None else enrich_with_packed(current, orders)
    matched = matched_rules(compare_to_snapshot(base, store.read_for_comparison()), cfg, rule_set)
    if orders is not None:
        matched = unpack_orders(matched)
    published = tables.publish_split(
        matched, "rule", {name: rules.OUTPUT_TABLE_PREFIX + name for name in rule_set}, SORTED_TABLES
    )
    if before_commit is not None:
        before_commit(current)
    matches = [
        published[rules.OUTPUT_TABLE_PREFIX + name].select(F.lit(name).alias("rule"), "order_id")
        for name in rule_set
    ]
    if save_snapshot:
        store.commit(version, staged)
    return reduce(DataFrame.unionByName, matches).distinct()


def comparison(ctx: JobContext) -> DataFrame:
    """The 55-column comparison of the current per-order view with the saved snapshot."""
    current = enrich_with_orders(rollup_orders(ctx.clean), ctx.clean_orders)
    return compare_to_snapshot(current, ctx.snapshot_store().read_for_comparison())


def flag_comparison(ctx: JobContext) -> DataFrame:
    """As ``comparison`` for summaries of the alert sets: orders carry flags instead of lists."""
    current = enrich_with_orders(rollup_flags(ctx.clean, ctx.cfg), ctx.clean_orders)
    return compare_to_snapshot(current, ctx.snapshot_store().read_for_comparison())


def _publish_rule(spark: SparkSession, data_dir: str, table: str, rule) -> DataFrame:
    ctx = JobContext(spark, data_dir, job=table)
    name = rules.OUTPUT_TABLE_PREFIX + table
    return ctx.tables.publish(name, rule(comparison(ctx), ctx.cfg), SORTED_TABLES.get(name))


# -- single-rule reports -------------------------------------------------------------
def additional_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that gained a tracking number since the snapshot (published as multitracks)."""
    return _publish_rule(spark, data_dir, "multitracks", rules.additional_packages)


def unshipped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders still untracked after the weekday grace (published as unshipped_warning)."""
    return _publish_rule(spark, data_dir, "unshipped_warning", rules.unshipped_orders)


def failed_fulfillments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent orders with a failed fulfilment (published as fail_warning)."""
    return _publish_rule(spark, data_dir, "fail_warning", rules.failed_fulfillments)


def newly_failed_fulfillments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent orders that turned failed since the snapshot."""
    ctx = JobContext(spark, data_dir, job="newly_failed")
    return rules.newly_failed_fulfillments(comparison(ctx), ctx.cfg)


def international_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders shipping abroad (published as international_warning)."""
    return _publish_rule(spark, data_dir, "international_warning", rules.international_orders)


def po_box_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders addressed to a post office box (published as po_box_warning)."""
    return _publish_rule(spark, data_dir, "po_box_warning", rules.po_box_orders)


def watched_center_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders shipped from the watched center (published as sossinflow_order)."""
    return _publish_rule(spark, data_dir, "sossinflow_order", rules.watched_center_orders)


# -- whole runs -----------------------------------------------------------------------
def daily_run(ctx: JobContext, save_snapshot: bool = True) -> DataFrame:
    """The daily job in the run folder of ``ctx``; rerunning it in the same folder resumes
    from the latest complete snapshot and republishes every rule table. Values that could not
    be read as their declared type are counted on the way and published as ``feed_load_losses``."""
    matches = run_alerts(ctx.clean, ctx.clean_orders, ctx.snapshot_store(), ctx.tables,
                         ctx.scratch, ctx.cfg, save_snapshot=save_snapshot)
    if any(ctx.losses.values()):
        ctx.tables.publish("feed_load_losses", ctx.load_losses())
    return matches


def fulfillment_alert_run(spark: SparkSession, data_dir: str, job_folder: str | None = None) -> DataFrame:
    """The daily job: six published rule tables, then the next snapshot version.

    ``job_folder`` is where an installation keeps its snapshots and rule tables. A run compares
    with what the run before it saved there, and with the data folder's snapshot if there is
    none yet. By default a run gets a new folder.
    """
    return daily_run(JobContext(spark, data_dir, job="fulfillment_alert_run", run_folder=job_folder))


def consecutive_alert_runs(
    spark: SparkSession, data_dir: str, job_folder: str | None = None, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """The daily job for each day from ``start`` to ``end`` in one job folder: (as_of, rule, order_id).

    The run of a day sees the shipment rows that changed before it, and compares with the
    snapshot of the run before, or with nothing in a new folder. The last day is by default the feed's run
    day, the first one six days earlier.
    """
    whole = JobContext(spark, data_dir, job="consecutive_alert_runs", run_folder=job_folder)
    last = end or whole.cfg.as_of
    first = start or last - dt.timedelta(days=6)
    base = Config(as_of=last)
    # Both feeds are written once in buckets of the order id, so that no day sorts or moves their rows again.
    known = clean_fulfillments(whole.fulfillments, base.center_names, base.canceled_status).where(F.col("updated_date_utc") < F.lit(last).cast("timestamp_ntz"))
    dated = whole.scratch.materialize_buckets("dated_entries", dated_entries(known), "order_id")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    orders = whole.scratch.materialize_buckets("packed_orders", pack_orders(whole.clean_orders).repartition(buckets, "order_key"), "order_key")
    found = []
    for day in (first + dt.timedelta(days=n) for n in range((last - first).days + 1)):
        matches = alert_on_rollup(rollup_before(dated, day), orders, whole.snapshot_store(seeded=False), whole.tables, whole.scratch, base.on(day))
        found.append(matches.select(F.lit(day).alias("as_of"), "rule", "order_id"))
    if not found:
        return spark.createDataFrame([], "as_of date, rule string, order_id long")
    return reduce(DataFrame.unionByName, found)


def first_alert_run(spark: SparkSession, data_dir: str, job_folder: str | None = None) -> DataFrame:
    """The first daily run of an installation: no saved snapshot is read, the first one is saved.

    Later runs in the same ``job_folder`` compare with it.
    """
    ctx = JobContext(spark, data_dir, job="first_alert_run", run_folder=job_folder)
    return run_alerts(ctx.clean, ctx.clean_orders, ctx.snapshot_store(seeded=False), ctx.tables, ctx.scratch, ctx.cfg)


def alert_preview_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job without saving a snapshot, so reruns repeat the same alerts."""
    return daily_run(JobContext(spark, data_dir, job="alert_preview_run"), save_snapshot=False)


def shipment_only_alert_run(spark: SparkSession, data_dir: str, job_folder: str | None = None) -> DataFrame:
    """The earlier job: collapsed roll-up, no order data, three rules, then the snapshot."""
    ctx = JobContext(spark, data_dir, job="shipment_only_alert_run", run_folder=job_folder)
    matches = run_alerts(ctx.clean, None, ctx.snapshot_store(), ctx.tables, ctx.scratch, ctx.cfg,
                         rule_set=rules.SHIPMENT_ONLY_RULES, collapse=True,
                         before_commit=lambda rollup: ctx.tables.publish("distinct_dc_lists", distinct_dc_lists(rollup)))
    return matches
