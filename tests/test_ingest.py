"""Declared schemas: unreadable values become NULL and no row is dropped."""

import datetime as dt
import decimal
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from parcelwatch import schemas
from parcelwatch.functions import is_readable_ship_date
from parcelwatch.operators import audit
from parcelwatch.plans import alerts
from parcelwatch.plans.context import JobContext
from parcelwatch.sources import LoadLosses, conform, read_fulfillments
from parcelwatch.sources.feeds import delivered_files
from tests import golden


def test_conform_reads_by_name_and_nulls_bad_values(spark):
    # Made-up raw rows typed as text, with one extra column and one missing column.
    raw = spark.createDataFrame(
        [("17", "2026-12-01 10:00:00", "Complete", "x"), ("abc", "not a time", " Pending ", "y")],
        "ORDER_ID string, created_date_utc string, delivery_status string, extra string",
    )
    rows = conform(raw, schemas.FULFILLMENTS).collect()
    assert [f.name for f in schemas.FULFILLMENTS.fields] == list(rows[0].asDict())
    assert rows[0].order_id == 17 and rows[0].created_date_utc == dt.datetime(2026, 12, 1, 10)
    assert rows[1].order_id is None and rows[1].created_date_utc is None
    assert rows[1].delivery_status == " Pending "
    assert all(r.tracking_number is None for r in rows)


def test_money_outside_declared_precision_becomes_null(spark):
    raw = spark.createDataFrame([(1, "12.345"), (2, "123456789.00"), (3, "-5.10")], "id long, total_price string")
    got = {r.id: r.total_price for r in conform(raw, schemas.ORDERS).collect()}
    assert got[1] == decimal.Decimal("12.35")  # rounded half up to two places
    assert got[2] is None
    assert got[3] == decimal.Decimal("-5.10")


def test_ship_date_shapes(spark):
    cases = {
        "2026-12-16 02:59:31": True,
        "2026-12-16T02:59:31Z": True,
        "2026-12-16T02:59:31": True,
        "11/26/2026": True,
        "2026-02-30 10:00:00": False,
        "1/2/2026": False,
        "0000-00-00 00:00:00": False,
        "N/A": False,
        "": False,
        "2026-12-16 02:59:31Z": False,
        "2026-12-16  02:59:31": False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.ok for r in df.select("s", is_readable_ship_date("s").alias("ok")).collect()}
    assert got == cases


def test_files_of_a_feed_may_differ(spark, tmp_folder, tiny_dir):
    feed = read_fulfillments(spark, os.path.join(tiny_dir, "fulfillments.parquet"))
    half = feed.where("order_id % 2 = 0")
    half.drop("external_fulfillment_status").coalesce(1).write.parquet(f"{tmp_folder}/a")
    feed.where("order_id % 2 = 1").coalesce(1).write.mode("append").parquet(f"{tmp_folder}/a")
    lacking = read_fulfillments(spark, f"{tmp_folder}/a")
    assert lacking.where("external_fulfillment_status IS NOT NULL").count() == feed.where(
        "order_id % 2 = 1 AND external_fulfillment_status IS NOT NULL").count() > 0
    half.withColumn("order_id", half.order_id.cast("string")).coalesce(1).write.mode("append").parquet(f"{tmp_folder}/a")
    typed = read_fulfillments(spark, f"{tmp_folder}/a")
    assert typed.schema == feed.schema
    assert typed.where("order_id IS NOT NULL").count() == lacking.count() + half.count()


def test_layouts_of_many_files_are_found_by_tasks(spark, tmp_folder, monkeypatch):
    # Made-up feed of 1,000 small files; every other one stores the order id as text.
    folder = f"{tmp_folder}/a feed"
    os.makedirs(folder)
    for i in range(1000):
        order_id = pa.array([i]) if i % 2 else pa.array([str(i)])
        pq.write_table(pa.table({"order_id": order_id, "tracking_number": ["x"]}), f"{folder}/{i:04d}.parquet")
    calls = []
    plain = DataFrameReader.parquet
    monkeypatch.setattr(DataFrameReader, "parquet", lambda self, *paths, **options: calls.append(paths) or plain(self, *paths, **options))
    feed = read_fulfillments(spark, folder)
    assert len(calls) <= 4
    assert sorted(r.order_id for r in feed.select("order_id").collect()) == list(range(1000))


def test_losses_are_counted_by_the_job_that_reads(spark, tmp_folder):
    # Made-up delivery in which two columns arrive as text, some of it unreadable.
    columns = "order_id string, created_date_utc string, tracking_number string"
    spark.createDataFrame([("1", "soon", "x"), ("one", None, None), ("3", "2026-12-01", "N/A")], columns).write.parquet(f"{tmp_folder}/f")
    losses = LoadLosses()
    feed = read_fulfillments(spark, f"{tmp_folder}/f", losses)
    assert feed.where("order_id = 1").count() == 1
    assert losses.counts() == {"order_id": 1, "created_date_utc": 1}
    report = {r.column_name: tuple(r)[2:] for r in audit.load_report(
        delivered_files(spark, f"{tmp_folder}/f", schemas.FULFILLMENTS), schemas.FULFILLMENTS, "fulfillments").collect()}
    assert len(report) == 10 and report["order_id"] == (3, 0, 1, 0) and report["created_date_utc"] == (3, 1, 1, 0)
    assert report["tracking_number"] == (3, 1, 0, 0) and report["shipping_class"] == (3, 3, 0, 0)


def test_daily_run_publishes_losses(spark, tmp_folder):
    data_dir = golden.write_data_dir(spark, f"{tmp_folder}/whole")
    feed = spark.read.parquet(f"{data_dir}/fulfillments.parquet")
    os.makedirs(f"{tmp_folder}/typed")
    for name in ("shop_orders", "order_snapshot"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").write.parquet(f"{tmp_folder}/typed/{name}.parquet")
    # Made-up damage: order 5's id can't be read as a number.
    damaged = feed.withColumn("order_id", F.when(F.col("order_id") == 5, "five").otherwise(F.col("order_id").cast("string")))
    damaged.write.parquet(f"{tmp_folder}/typed/fulfillments.parquet")
    ctx = JobContext(spark, f"{tmp_folder}/typed", job="losses", cfg=golden.CFG)
    alerts.daily_run(ctx)
    lost = feed.where("order_id = 5").count()
    assert [tuple(r) for r in ctx.tables.read("feed_load_losses").collect()] == [("fulfillments", "order_id", lost)] and lost > 0
