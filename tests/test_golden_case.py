"""Hand-made rows on each boundary of cleaning, roll-up and the alert rules."""

import datetime as dt

import pytest

from parcelwatch.operators import rules
from parcelwatch.operators.audit import duplicate_fulfillments
from parcelwatch.operators.clean import clean_fulfillments, clean_orders
from parcelwatch.operators.compare import compare_to_snapshot, enrich_with_orders
from parcelwatch.operators.rollup import rollup_orders
from tests import golden


@pytest.fixture(scope="module")
def case(spark):
    fulfillments, orders, snapshot = golden.frames(spark)
    clean = clean_fulfillments(fulfillments)
    rollup = rollup_orders(clean)
    enriched = enrich_with_orders(rollup, clean_orders(orders))
    cmp = compare_to_snapshot(enriched, snapshot.select(
        "order_id", "tracking_number_count", "tracking_number_list", "external_fulfillment_status_list"))
    return {"fulfillments": fulfillments, "clean": clean, "rollup": rollup, "cmp": cmp}


def ids(df):
    return sorted(r.order_id for r in df.select("order_id").collect())


def test_rollup_values(case):
    got = {r.order_id: r for r in case["rollup"].collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7, 9, 10]
    assert got[1].tracking_number_list == "A1,A2"
    assert got[1].dc_list == "Transamerican,Turn14"
    assert got[2].created_date_utc_min == dt.date(2024, 1, 14)
    assert got[3].tracking_number_list == "C1,C1" and got[3].tracking_number_count == 2
    assert got[4].tracking_number_list == "," and got[4].tracking_number_count == 0
    assert got[4].dc_list == "SOSS inFlow,,"
    assert got[5].tracking_number_list == ""
    assert got[9].tracking_number_count == 1 and got[9].tracking_number_list == ""
    assert got[10].tracking_number_list == ",J1,"
    assert got[10].dc_list == ",".join(["Transamerican"] * 4)


def test_collapsed_tracking_list(case):
    got = {r.order_id: r.tracking_number_list for r in rollup_orders(case["clean"], collapse=True).collect()}
    assert got[4] == "" and got[10] == "J1," and got[1] == "A1,A2"


def test_enrichment_keeps_flag_text(case):
    got = {r.order_id: r.flag_description for r in case["cmp"].collect()}
    assert got[1] == "Review" and got[2] == "" and got[10] is None


@pytest.mark.parametrize("rule, expected", [
    (rules.additional_packages, [1]),
    (rules.unshipped_orders, [4]),
    (rules.failed_fulfillments, [5, 6, 7]),
    (rules.newly_failed_fulfillments, [6]),
    (rules.international_orders, [3, 5, 6]),
    (rules.po_box_orders, [2, 5, 6, 7]),
    (rules.watched_center_orders, [4]),
])
def test_rule_matches(case, rule, expected):
    assert ids(rule(case["cmp"], golden.CFG)) == expected


def test_duplicate_pairs(case):
    assert ids(duplicate_fulfillments(case["fulfillments"])) == [3, 4, 10]


EXTRA_UNTRACKED = [
    golden._shipment(20, "2024-02-15 09:00:00", "Pending", None, None, "-1000", None),
    golden._shipment(21, "2024-02-16 09:00:00", "Pending", None, None, "-1000", None),
]


@pytest.mark.parametrize("as_of, expected", [
    ("2024-02-14", [4]),
    ("2024-02-15", [4, 5]),
    ("2024-02-16", [4, 5]),
    ("2024-02-17", []),
    ("2024-02-18", []),
    ("2024-02-19", [4, 5, 20]),
    ("2024-02-20", [4, 5, 20]),
])
def test_unshipped_by_weekday(spark, as_of, expected):
    fulfillments, _, snapshot = golden.frames(spark, EXTRA_UNTRACKED)
    rollup = rollup_orders(clean_fulfillments(fulfillments))
    cmp = compare_to_snapshot(rollup, snapshot)
    cfg = golden.CFG.on(dt.date.fromisoformat(as_of))
    assert ids(rules.unshipped_orders(cmp, cfg)) == expected


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_rollup_ignores_partitioning(case):
    clean = case["clean"]
    plain = _rows(rollup_orders(clean))
    assert plain == _rows(rollup_orders(clean.repartition(7).sortWithinPartitions("order_id")))


def test_counts_sum_to_tracked_rows(case):
    total = case["rollup"].agg({"tracking_number_count": "sum"}).first()[0]
    assert total == case["clean"].where("tracking_number IS NOT NULL").count()
