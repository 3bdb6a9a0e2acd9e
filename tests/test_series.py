"""The block-wise series operators agree with a plain in-order computation.

Series are generated with gaps, null and zero values and keys (the null key
included); small blocks force many block boundaries, including blocks with a
single row, so the carried rows across blocks are exercised.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ordertally.operators import forecast, series

BASE = dt.datetime(2026, 3, 2, 0, 0)


def _make(seed: int, keys=("a", "b", None)):
    rng = random.Random(seed)
    rows = []
    for k in keys:
        minute = 0
        for _ in range(rng.randint(1, 60)):
            minute += rng.choice([1, 1, 2, 5, 30, 200])
            v = rng.choice([None, 0, rng.randint(1, 500), rng.randint(1, 500), -rng.randint(1, 50)])
            rows.append((k, BASE + dt.timedelta(minutes=minute), v))
    return rows


def _expected(rows):
    by_key = {}
    for k, t, v in sorted(rows, key=lambda r: (str(r[0]), r[1])):
        by_key.setdefault(k, []).append((t, v))
    out = {}
    for k, items in by_key.items():
        for i, (t, v) in enumerate(items):
            p1 = items[i - 1][1] if i >= 1 else None
            p2 = items[i - 2][1] if i >= 2 else None
            ma = (v + p1 + p2) / 3 if i >= 2 and None not in (v, p1, p2) else None
            ch = v / p1 - 1 if i >= 1 and v is not None and p1 not in (None, 0) else None
            out[(k, t)] = (i, ma, ch)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("block_seconds", [60 * 7, 3600, 86_400])
def test_keyed_series_match_in_order_computation(spark, seed, block_seconds):
    rows = _make(seed)
    df = spark.createDataFrame(rows, "product string, start_time timestamp, revenue bigint")
    expected = _expected(rows)
    pos = {(r.product, r.start_time): r.position
           for r in series.with_position(df, ["product"], block_seconds=block_seconds).collect()}
    ma = {(r.product, r.start_time): r.moving_avg
          for r in series.moving_average(df, ["product"], block_seconds=block_seconds).collect()}
    ch = {(r.product, r.start_time): r.pct_change
          for r in series.pct_change(df, ["product"], block_seconds=block_seconds).collect()}
    assert set(pos) == set(expected)
    for key, (i, m, c) in expected.items():
        assert pos[key] == i
        assert ma[key] == pytest.approx(m) if m is not None else ma[key] is None
        assert ch[key] == pytest.approx(c) if c is not None else ch[key] is None


def test_unkeyed_series_spans_blocks(spark):
    rows = [(None, t, v) for _, t, v in _make(7, keys=("x",))]
    df = spark.createDataFrame([(t, v) for _, t, v in rows], "start_time timestamp, revenue bigint")
    expected = _expected(rows)
    got = {r.start_time: r.position for r in series.with_position(df, block_seconds=600).collect()}
    assert got == {t: i for (_, t), (i, _, _) in expected.items()}


def test_zero_and_null_predecessors(spark):
    values = [100, None, 200, 0, 0, 50]
    df = spark.createDataFrame([(BASE + dt.timedelta(minutes=i), v) for i, v in enumerate(values)],
                               "start_time timestamp, revenue bigint")
    ch = [r.pct_change for r in series.pct_change(df).orderBy("start_time").collect()]
    ma = [r.moving_avg for r in series.moving_average(df).orderBy("start_time").collect()]
    assert ch == [None, None, None, -1.0, None, None]
    assert ma[:4] == [None, None, None, None]
    assert ma[4] == pytest.approx(200 / 3) and ma[5] == pytest.approx(50 / 3)


def test_linear_forecast_matches_least_squares(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    rows = []
    for key, n in (("p", 40), ("q", 1), ("r", 2)):
        for i in range(n):
            v = None if (key == "p" and i % 7 == 3) else float(5 + 2 * i + rng.normal())
            rows.append((key, i, v))
    df = spark.createDataFrame(rows, "product string, position bigint, revenue double")
    got = {(r.product, r.step): (r.position, r.predicted_revenue)
           for r in forecast.forecast_linear(df, ["product"], 10).collect()}
    for key in ("p", "q", "r"):
        xs = np.array([i for k, i, v in rows if k == key and v is not None], dtype=float)
        ys = np.array([v for k, i, v in rows if k == key and v is not None])
        n = sum(1 for k, _, _ in rows if k == key)
        b, a = (np.polyfit(xs, ys, 1) if len(xs) > 1 else (0.0, ys.mean()))
        for step in range(1, 11):
            pos, pred = got[(key, step)]
            assert pos == n - 1 + step
            assert pred == pytest.approx(a + b * pos, rel=1e-9)


@pytest.mark.parametrize("block_rows", [1, 3, 50])
def test_deep_lags_cross_many_blocks(spark, block_rows):
    rng = random.Random(block_rows)
    rows = [(k, i, rng.choice([None, rng.randint(0, 9)]))
            for k in ("a", None) for i in range(0, 90, rng.choice([1, 2]))]
    df = spark.createDataFrame(rows, "product string, t bigint, v bigint")
    got = series.with_lags(df, ["product"], "t", "v", 11, series.position_blocks("t", block_rows)).collect()
    by_key = {}
    for k, t, v in sorted(rows, key=lambda r: (str(r[0]), r[1])):
        by_key.setdefault(k, []).append(v)
    for r in got:
        values = by_key[r.product]
        i = r.position
        assert values[i] == r.v
        for lag in range(1, 12):
            assert getattr(r, f"has_lag{lag}") == (i - lag >= 0)
            assert getattr(r, f"lag{lag}") == (values[i - lag] if i - lag >= 0 else None)
