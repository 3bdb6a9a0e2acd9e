"""Estimates of open hours equal a plain calculation that looks at one hour's end at a time."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from ordertally.operators import lateness
from ordertally.plans import messages


def _plainly(orders) -> dict:
    """``orders``: minutes of order and bus time."""
    out = {}
    for hour in {m // 60 for m, _ in orders}:
        end = 60 * hour + 60
        cells = Counter((m, max(b - m, 0)) for m, b in orders if b < end and m < end)
        late = {}
        for d in {d for _, d in cells}:
            exact = sum(n for (m, x), n in cells.items() if x == d and m + d < end)
            upto = sum(n for (m, x), n in cells.items() if x <= d and m + d < end)
            late[d] = exact / upto if 0 < exact < upto else 0
        estimate = 0.0
        for m in range(end - 60, end):
            received = sum(n for (x, _), n in cells.items() if x == m)
            for d, share in late.items():
                if m + d >= end:
                    received /= 1 - share
            estimate += received
        inside = [(m, b) for m, b in orders if m // 60 == hour]
        out[hour] = (sum(b < end for _, b in inside), estimate, len(inside))
    return out


def test_estimates_equal_a_plain_calculation(spark):
    rng = random.Random(11)
    orders = [(m := rng.randrange(600), m + rng.choice([-2, 0, 0, 0, 1, 3, 20, 59, 60, 61, 170])) for _ in range(700)]
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    at = lambda minute: start + dt.timedelta(minutes=minute, seconds=rng.randrange(60))
    rows = spark.createDataFrame([(at(m), at(b)) for m, b in orders], "timestamp timestamp, bus_time timestamp")
    found = lateness.open_hour_estimates(rows).collect()
    expected = _plainly(orders)
    assert len(found) == len(expected)
    for r in found:
        hour = round((r.start_time.astimezone(dt.timezone.utc) - start).total_seconds() / 3600)
        received, estimate, final = expected[hour]
        assert (r.received_orders, r.final_orders) == (received, final)
        assert r.estimated_orders == pytest.approx(estimate, rel=1e-9)
    assert lateness.open_hour_estimates(rows.limit(0)).count() == 0


def test_estimates_of_an_export(spark, odd):
    found = messages.open_hour_estimates(spark, odd).toPandas()
    assert len(found) and (found.estimated_orders >= found.received_orders).all()
    assert (found.received_orders <= found.final_orders).all()
