"""Failure spikes on made-up days of two centers, against plain arithmetic."""

import datetime as dt
import random

from parcelwatch.operators.spikes import failure_spikes


def test_spikes_match_plain_arithmetic(spark):
    draw, rows, counts = random.Random(2), [], {}
    for center in ("A", None):
        for day in range(0, 90, 1 if center else 4):
            n, rate = draw.randint(5, 30), 0.7 if day % 17 == 0 else 0.1
            failed = sum(draw.random() < rate for _ in range(n))
            counts[center, day] = (n, failed)
            at = dt.datetime(2026, 1, 1, 23) + dt.timedelta(days=day)
            rows += [(center, at, "Failed: lost" if i < failed else None) for i in range(n)]
    rows.append(("A", None, "fail"))
    found = failure_spikes(spark.createDataFrame(rows, "dc string, created_date_utc timestamp_ntz, external_fulfillment_status string"))
    want = set()
    for (center, day), (n, failed) in counts.items():
        earlier = [counts[center, d] for d in range(day - 28, day) if (center, d) in counts]
        if earlier:
            p = sum(f for _, f in earlier) / sum(m for m, _ in earlier)
            if failed / n > p + 3 * (p * (1 - p) / n) ** 0.5 + 1e-12:
                want.add((center, dt.date(2026, 1, 1) + dt.timedelta(days=day), n, failed))
    assert want and {(r.dc, r.day, r.shipment_rows, r.failed_rows) for r in found.collect()} == want
