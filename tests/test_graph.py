"""Connected groups of orders on a made-up chain of shared tracking numbers."""

import os

from parcelwatch.operators.graph import connected_orders, shared_number_links
from parcelwatch.sources import TableSink


def test_long_chain_and_separate_groups(spark, tmp_folder):
    # Orders 1-2-3-4-5 are chained by numbers shared between neighbours; 10 and 11 share
    # one number; 20 has a number nobody else has; '' and NULL never link.
    rows = [(i, f"T{i}") for i in range(1, 5)] + [(i + 1, f"T{i}") for i in range(1, 5)]
    rows += [(10, "X"), (11, "X"), (20, "Y"), (30, ""), (31, ""), (40, None), (41, None), (None, "X")]
    raw = spark.createDataFrame(rows, "order_id bigint, tracking_number string")
    sink = TableSink(spark, os.path.join(tmp_folder, "rounds"))
    got = connected_orders(shared_number_links(raw), lambda df, name: sink.materialize(name, df))
    result = sorted(tuple(r) for r in got.collect())
    assert result == [(1, 1, 5), (2, 1, 5), (3, 1, 5), (4, 1, 5), (5, 1, 5), (10, 10, 2), (11, 10, 2)]


def test_rounds_grow_slowly_with_a_chain(spark, tmp_folder):
    n = 1000
    raw = spark.range(n).selectExpr("id AS order_id", "concat('T', id) AS tracking_number").union(
        spark.range(n).selectExpr("id + 1 AS order_id", "concat('T', id) AS tracking_number"))
    sink, written = TableSink(spark, os.path.join(tmp_folder, "chain")), []

    def materialize(df, name):
        written.append(name)
        return sink.materialize(name, df)

    groups = connected_orders(shared_number_links(raw), materialize)
    assert [tuple(r) for r in groups.select("cluster_id", "cluster_size").distinct().collect()] == [(0, n + 1)]
    assert sum(name.startswith("choice-") for name in written) <= 20
