"""Grace periods tried on past days."""

import datetime as dt

from parcelwatch import schemas
from parcelwatch.plans.history import unshipped_grace_backtest


def _feed(spark, folder, rows):
    """Shipment rows of (order, created, changed, tracking number); all made up for the test."""
    made = [(o, created, changed, "Open", number, None, None, None, None, None) for o, created, changed, number in rows]
    spark.createDataFrame(made, schemas.FULFILLMENTS).write.parquet(f"{folder}/fulfillments.parquet")


def test_warnings_and_waits_by_grace_period(spark, tmp_folder):
    def day(n):
        return dt.datetime(2026, 6, n, 12)  # June 1 is a Monday

    _feed(spark, tmp_folder, [
        (1, day(1), day(1), None), (1, day(1), day(8), "A"),  # known as shipped from the 9th
        (2, day(1), day(1), None),  # never ships
        (3, day(2), day(2), "B"),  # never waits
        (None, day(1), day(1), None), (4, None, day(1), None),
        (5, day(9), day(10), None),
    ])
    found = {r.shipwarning_days: tuple(r)[1:] for r in unshipped_grace_backtest(spark, tmp_folder, end=dt.date(2026, 6, 11)).collect()}
    # On Wednesday the 3rd orders 1 and 2 are two days old, on Friday four; on Monday the 8th five beyond that day's two.
    assert found[0] == (3, 1, 6) and found[2] == (3, 1, 6) and found[3] == (2, 1, 5) and found[4] == (2, 1, 4)
    assert found[5] == (2, 1, 1) and found[6] == (1, 0, None) and found[7] == (1, 0, None)


def test_feed_without_rows_gives_zeros(spark, tmp_folder):
    _feed(spark, tmp_folder, [])
    assert sorted(map(tuple, unshipped_grace_backtest(spark, tmp_folder).collect())) == [(n, 0, 0, None) for n in range(8)]
