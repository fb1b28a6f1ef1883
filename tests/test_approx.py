"""Approximate reports stay within their stated error of exact brute-force values."""

from collections import defaultdict

from parcelwatch.plans import reference_sql, reports
from tests.conftest import duck


def test_distinct_tracking_estimate_within_5_percent(spark, odd_dir):
    exact = dict(duck(odd_dir).sql(
        "SELECT shipping_carrier, count(DISTINCT tracking_number) FROM fulfillments GROUP BY 1").fetchall())
    rows = reports.approx_distinct_tracking_by_carrier(spark, odd_dir).collect()
    assert {r.shipping_carrier for r in rows} == set(exact)
    for r in rows:
        assert abs(r.distinct_tracking_estimate - exact[r.shipping_carrier]) <= 0.05 * exact[r.shipping_carrier]


def test_daily_orders_estimate_within_5_percent(spark, odd_dir):
    exact = {(d, c): n for d, c, n in duck(odd_dir).sql(
        "SELECT CAST(created_date_utc AS DATE), dc, count(DISTINCT order_id) FROM ("
        + reference_sql.CLEAN_FULFILLMENTS_SQL + ") WHERE order_id IS NOT NULL GROUP BY 1, 2").fetchall()}
    rows = reports.approx_daily_orders_by_center(spark, odd_dir).collect()
    assert len(rows) == len(exact)
    for r in rows:
        n = exact[(r.day, r.dc)]
        assert abs(r.orders_estimate - n) <= 0.05 * n


def test_lag_quantiles_within_one_percent_rank(spark, odd_dir):
    lags = defaultdict(list)
    sql = reference_sql._with(reference_sql._CLEAN, reference_sql._LAGS) + "SELECT dc, lag_hours FROM lags"
    for dc, lag in duck(odd_dir).sql(sql).fetchall():
        lags[dc].append(float(lag))
    rows = reports.approx_ship_lag_quantiles(spark, odd_dir).collect()
    assert {r.dc for r in rows} == set(lags)
    for r in rows:
        values = lags[r.dc]
        n = len(values)
        assert r.shipments == n
        for p, v in ((0.5, r.p50_lag_hours), (0.9, r.p90_lag_hours)):
            at_or_below = sum(1 for x in values if x <= v + 1e-9) / n
            below = sum(1 for x in values if x < v - 1e-9) / n
            assert at_or_below >= p - 0.01 and below <= p + 0.01
