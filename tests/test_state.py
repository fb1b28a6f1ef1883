"""Snapshot versions across runs: first install, repeated runs and a retry after a stop."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from parcelwatch import schemas
from parcelwatch.operators import rules
from parcelwatch.operators.clean import clean_fulfillments, clean_orders
from parcelwatch.operators.compare import compare_to_snapshot, enrich_with_orders
from parcelwatch.operators.rollup import dated_entries, rollup_before, rollup_orders
from parcelwatch.plans import alerts, history, state
from parcelwatch.plans.context import JobContext, shared_folder
from parcelwatch.sources import SnapshotExistsError, SnapshotStore, TableSink, VersionedTable
from tests import golden


def pairs(df):
    return sorted((r.rule, r.order_id) for r in df.collect())


def test_empty_store_reads_as_empty_table(spark, tmp_folder):
    store = SnapshotStore(spark, os.path.join(tmp_folder, "snapshots"))
    df = store.read_for_comparison()
    assert df.count() == 0
    assert df.schema == schemas.SNAPSHOT_READ


def test_bootstrap_silences_change_rules_and_refuses_twice(spark, tmp_folder):
    fulfillments, _, _ = golden.frames(spark)
    rollup = rollup_orders(clean_fulfillments(fulfillments))
    store = SnapshotStore(spark, os.path.join(tmp_folder, "snapshots"))
    store.bootstrap(rollup)
    cmp = compare_to_snapshot(rollup, store.read_for_comparison())
    assert rules.additional_packages(cmp, golden.CFG).count() == 0
    assert rules.newly_failed_fulfillments(cmp, golden.CFG).count() == 0
    with pytest.raises(SnapshotExistsError):
        store.bootstrap(rollup)
    assert store.committed_versions() == [1]


def _run(spark, folder, fulfillments, save=True):
    _, orders, _ = golden.frames(spark)
    store = SnapshotStore(spark, os.path.join(folder, "snapshots"), seed=os.path.join(folder, "seed"))
    return alerts.run_alerts(
        clean_fulfillments(fulfillments), clean_orders(orders), store,
        TableSink(spark, os.path.join(folder, "tables")), TableSink(spark, os.path.join(folder, "scratch")),
        golden.CFG, save_snapshot=save,
    ), store


@pytest.fixture
def seeded(spark, tmp_folder):
    _, _, snapshot = golden.frames(spark)
    snapshot.write.parquet(os.path.join(tmp_folder, "seed"))
    return tmp_folder


def test_second_run_repeats_only_unshipped_and_static_rules(spark, seeded):
    fulfillments, _, _ = golden.frames(spark)
    first, store = _run(spark, seeded, fulfillments)
    first = pairs(first)
    assert ("multitracks", 1) in first and ("fail_warning", 5) in first
    assert store.committed_versions() == [0, 1]
    second, store = _run(spark, seeded, fulfillments)
    second = pairs(second)
    assert not [p for p in second if p[0] == "multitracks"]
    assert [p for p in second if p[0] == "unshipped_warning"] == [p for p in first if p[0] == "unshipped_warning"]
    assert store.committed_versions() == [0, 1, 2]
    seed_rows = spark.read.parquet(os.path.join(seeded, "seed")).count()
    assert seed_rows == len(golden.SNAPSHOT_ROWS)


def test_preview_leaves_snapshot_untouched(spark, seeded):
    fulfillments, _, _ = golden.frames(spark)
    first, _ = _run(spark, seeded, fulfillments, save=False)
    a = pairs(first)
    second, store = _run(spark, seeded, fulfillments, save=False)
    assert a == pairs(second)
    assert store.committed_versions() == [0]


def test_retry_ignores_uncommitted_version(spark, seeded):
    fulfillments, _, _ = golden.frames(spark)
    expected, _ = _run(spark, seeded, fulfillments, save=False)
    expected = pairs(expected)
    store = SnapshotStore(spark, os.path.join(seeded, "snapshots"), seed=os.path.join(seeded, "seed"))
    # A stopped attempt left the data of version 1 without its commit record.
    store.stage(rollup_orders(clean_fulfillments(fulfillments)), 1)
    assert store.latest_version() == 0
    retried, store = _run(spark, seeded, fulfillments)
    assert pairs(retried) == expected
    assert store.committed_versions() == [0, 1]


def test_commit_forgets_vanished_orders(spark, seeded):
    fulfillments, _, _ = golden.frames(spark)
    store = SnapshotStore(spark, os.path.join(seeded, "snapshots"), seed=os.path.join(seeded, "seed"))
    version = store.save(rollup_orders(clean_fulfillments(fulfillments)))
    saved = sorted(r.order_id for r in store.read(version).collect())
    assert 12 not in saved and saved == [1, 2, 3, 4, 5, 6, 7, 9, 10]
    assert store.read(version).columns == schemas.ROLLUP.fieldNames()


def test_job_context_uses_shared_folder(spark, tmp_folder):
    folder = golden.write_data_dir(spark, tmp_folder)
    ctx = JobContext(spark, folder, job="unit", cfg=golden.CFG)
    assert ctx.run_folder.startswith(shared_folder(spark))
    out = alerts.daily_run(ctx)
    assert ("multitracks", 1) in pairs(out)
    published = ctx.tables.read("fulf_detector_output_multitracks")
    assert published.columns == list(schemas.COMPARISON_COLUMNS)
    empty = ctx.tables.read("fulf_detector_output_sossinflow_order")
    assert empty.where(F.col("order_id") == 4).count() == 1


def test_missing_snapshot_reads_as_empty(spark, tmp_folder, tiny_dir):
    for name in ("fulfillments", "shop_orders"):
        spark.read.parquet(os.path.join(tiny_dir, f"{name}.parquet")).write.parquet(f"{tmp_folder}/{name}.parquet")
    assert state.latest_snapshot(spark, tmp_folder).count() == 0
    found = {r["rule"] for r in alerts.fulfillment_alert_run(spark, tmp_folder).collect()}
    assert found and "multitracks" not in found
    assert alerts.shipment_only_alert_run(spark, tmp_folder).where("rule = 'multitracks'").count() == 0


def test_comparison_moves_only_order_rows(spark, tmp_folder):
    fulfillments, orders, _ = golden.frames(spark)
    store = SnapshotStore(spark, os.path.join(tmp_folder, "snapshots"))
    rollup = rollup_orders(clean_fulfillments(fulfillments))
    store.save(rollup)
    # Another session has no table for the saved version yet.
    spark.sql(f"DROP TABLE {SnapshotStore._bucketed(store.version_path(1))[0]}")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _, current = store.stage(rollup, 2)
        cmp = compare_to_snapshot(enrich_with_orders(current, clean_orders(orders)), store.read_for_comparison())
        found = sorted(map(repr, cmp.collect()))
        plan = cmp._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        # Both the roll-up and the saved rows are read in buckets; the order rows are the only ones shuffled.
        assert plan.count("Exchange hashpartitioning") == 1 and plan.count("SelectedBucketsCount") == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found == sorted(map(repr, compare_to_snapshot(
        enrich_with_orders(rollup, clean_orders(orders)), rollup.select(*schemas.SNAPSHOT_READ.fieldNames())).collect()))


def test_runs_in_one_job_folder_remember(spark, tmp_folder):
    data_dir = golden.write_data_dir(spark, os.path.join(tmp_folder, "data"))
    folder = os.path.join(tmp_folder, "job")
    first = pairs(alerts.first_alert_run(spark, data_dir, folder))
    assert first and not [p for p in first if p[0] == "multitracks"]
    # The data folder's snapshot would give extra packages; the run's own memory does not.
    assert "multitracks" in {rule for rule, _ in pairs(alerts.fulfillment_alert_run(spark, data_dir))}
    assert pairs(alerts.fulfillment_alert_run(spark, data_dir, folder)) == first
    assert state.latest_snapshot(spark, data_dir, folder).count() == state.snapshot_commit(spark, data_dir, folder).count()


def test_consecutive_runs_continue_and_equal_the_replay(spark, odd_dir, tmp_folder):
    def rows(df):
        return sorted(((r.as_of, r.rule, r.order_id) for r in df.collect()), key=repr)

    end = JobContext(spark, odd_dir, job="days").cfg.as_of
    start = end - dt.timedelta(days=3)
    together = rows(alerts.consecutive_alert_runs(spark, odd_dir, start=start))
    split = end - dt.timedelta(days=2)
    parts = rows(alerts.consecutive_alert_runs(spark, odd_dir, tmp_folder, start, split))
    parts += rows(alerts.consecutive_alert_runs(spark, odd_dir, tmp_folder, split + dt.timedelta(days=1), end))
    assert sorted(parts, key=repr) == together
    replay = history.alert_backfill_replay(spark, odd_dir).where((F.col("rule") == "multitracks") & (F.col("as_of") > start))
    assert rows(replay) == [r for r in together if r[1] == "multitracks"]
    assert "multitracks" not in {rule for day, rule, _ in together if day == start}


def test_days_after_the_first_move_no_rows_to_compare(spark, tmp_folder, monkeypatch):
    data_dir = golden.write_data_dir(spark, tmp_folder)
    plans, publish = [], TableSink.publish_split

    def watched(self, df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return publish(self, df, *args)

    monkeypatch.setattr(TableSink, "publish_split", watched)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        end = JobContext(spark, data_dir, job="days").cfg.as_of
        alerts.consecutive_alert_runs(spark, data_dir, start=end - dt.timedelta(days=2), end=end)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(plans) == 3 and not [p for p in plans[1:] if "Exchange" in p]


def test_rollup_before_a_day_equals_that_of_the_rows_known_then(spark, odd_dir):
    clean = clean_fulfillments(spark.read.parquet(os.path.join(odd_dir, "fulfillments.parquet")))
    newest = clean.agg(F.max("updated_date_utc")).first()[0].date()
    for day in (newest + dt.timedelta(days=1), newest - dt.timedelta(days=20)):
        expected = rollup_orders(clean.where(F.col("updated_date_utc") < F.lit(day).cast("timestamp_ntz")))
        found = rollup_before(dated_entries(clean), day)
        assert found.columns == expected.columns and expected.count()
        assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))


NUMBERS = StructType([StructField("key", LongType()), StructField("n", LongType())])


def totals(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_folding_a_table_of_many_versions(spark, tmp_folder):
    table = VersionedTable(spark, tmp_folder, NUMBERS)
    assert not table.fold(totals)
    for version in range(1, 101):
        table.save(spark.range(2).select(F.col("id").alias("key"), F.lit(version).alias("n").cast("long")), version)

    def read():
        return sorted(tuple(r) for r in totals(table.read_all()).collect())

    expected = [(0, 5050), (1, 5050)]
    before = table.read_all()
    # A stop between writing and committing leaves the table as it was.
    table.stage(totals(table.read_all()), 100, check=False)
    assert read() == expected and len(table.current_attempts()) == 100
    assert table.fold(totals)
    assert read() == expected and len(table.current_attempts()) == 1 and table.read_all().count() == 2
    assert sorted(tuple(r) for r in totals(before).collect()) == expected, "readers that started earlier go on"
    assert not table.fold(totals) and table.replaced_attempts().count() == 100
    assert table.is_committed(7) and table.next_version() == 101
    table.save(spark.createDataFrame([(0, 1)], NUMBERS), 101)
    assert read() == [(0, 5051), (1, 5050)]
    assert table.fold(totals) and read() == [(0, 5051), (1, 5050)]
