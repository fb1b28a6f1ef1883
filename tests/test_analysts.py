"""The analyst export: tokens instead of buyers, and nothing else about them."""

import hashlib
import hmac

import pytest

from parcelwatch.operators.analysts import ANALYST_COLUMNS, keyed_token
from parcelwatch.plans import reference_sql, views
from parcelwatch.sources import TableSink
from tests.compare import assert_same_bag, duck_rows, spark_rows
from tests.conftest import duck


@pytest.mark.parametrize("key", ["made-up key", "a made-up key of more than one block " * 3])
def test_tokens_are_keyed_hashes(spark, key):
    # Made-up user ids; case, spaces and empty text make different buyers.
    users = ["Buyer", "buyer", "buyer ", "", "käufer", None, "buyer"]
    df = spark.createDataFrame([(u,) for u in users], "buyer string").select("buyer", keyed_token(spark, "buyer", key.encode()).alias("token"))
    for row in df.collect():
        assert row.token == (None if row.buyer is None else hmac.new(key.encode(), row.buyer.encode(), hashlib.sha256).hexdigest())
    plan = df._jdf.queryExecution().toString()
    assert key[:8] not in plan and bytes(b ^ 0x36 for b in key.encode()[:8]).hex().upper() not in plan.upper()


def test_a_key_is_needed(spark):
    with pytest.raises(ValueError):
        keyed_token(spark, "buyer", b"")


def test_export_keeps_rows_and_buyers(spark, odd_dir, tmp_folder):
    first = views.analyst_order_export(spark, odd_dir, key="one", job_folder=tmp_folder)
    assert_same_bag(spark_rows(first.drop("buyer_token")), duck_rows(duck(odd_dir), reference_sql.ENRICHED_ORDER_LEVEL_SQL, ANALYST_COLUMNS))
    tokens = {r.buyer_token for r in first.select("buyer_token").distinct().collect()}
    buyers = duck_rows(duck(odd_dir), reference_sql.ENRICHED_ORDER_LEVEL_SQL, ["buyer_user_id"])
    assert tokens == {None if b is None else hmac.new(b"one", b.encode(), hashlib.sha256).hexdigest() for b, in buyers}
    second = views.analyst_order_export(spark, odd_dir, key="two", job_folder=tmp_folder)
    assert tokens & {r.buyer_token for r in second.select("buyer_token").distinct().collect()} <= {None}
    assert_same_bag(spark_rows(TableSink(spark, f"{tmp_folder}/tables").read("analyst_orders")), spark_rows(second))
