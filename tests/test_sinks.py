"""Published tables: replacement by commit, empty results keep their schema, nothing deleted."""

import os

from pyspark.sql import functions as F

from parcelwatch.sources import TableSink


def test_publish_replaces_and_keeps_old_files(spark, tmp_folder):
    sink = TableSink(spark, os.path.join(tmp_folder, "tables"))
    first = spark.createDataFrame([(1, "a"), (2, "b")], "order_id bigint, note string")
    sink.publish("alerts", first)
    sink.publish_all({"alerts": first.where("order_id = 2"), "other": first.where("order_id < 0")})
    assert [r.order_id for r in sink.read("alerts").collect()] == [2]
    empty = sink.read("other")
    assert empty.count() == 0 and empty.columns == ["order_id", "note"]
    attempts = [d for d in os.listdir(os.path.join(tmp_folder, "tables", "alerts")) if d.startswith("attempt=")]
    assert len(attempts) == 2


def test_materialize_is_not_published(spark, tmp_folder):
    sink = TableSink(spark, os.path.join(tmp_folder, "scratch"))
    df = sink.materialize("step", spark.range(3))
    assert df.count() == 3
    try:
        sink.read("step")
    except FileNotFoundError:
        pass
    else:
        raise AssertionError("an intermediate result must not be readable as a published table")


def test_sorted_table_reads_back_in_order_file_by_file(spark, tmp_folder):
    sink = TableSink(spark, os.path.join(tmp_folder, "tables"))
    rows = spark.range(50_000).select(((F.col("id") * 7919) % 50_000).alias("order_id"), F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("rule"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with a table too large for one file
    split = sink.publish_split(rows.repartition(6), "rule", {"a": "first", "b": "second"}, {"first": "order_id"})
    third = sink.publish("third", rows.repartition(6), "order_id")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for table in (split["first"], third):
        files = sorted(table.inputFiles())
        order = [r.order_id for file in files for r in spark.read.parquet(file).collect()]
        assert len(files) > 1 and order == sorted(order) and len(order) == table.count() > 0
