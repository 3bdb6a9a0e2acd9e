"""Forecasts: the Spark ARIMA estimator recovers known coefficients and fits every series."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from ordertally.functions import arima
from ordertally.operators import forecast


def _simulate(n, ar, ma, seed):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n + 2)
    z = np.zeros(n + 2)
    for t in range(2, n + 2):
        z[t] = ar[0] * z[t - 1] + ar[1] * z[t - 2] + e[t] + ma[0] * e[t - 1] + ma[1] * e[t - 2]
    return 1000 + np.cumsum(z[2:])


def test_projection_keeps_stationary_coefficients():
    assert arima.stationary(np.array([0.5, -0.3])) == pytest.approx([0.5, -0.3])
    assert arima.invertible(np.array([0.4, 0.2])) == pytest.approx([0.4, 0.2])
    ar = arima.stationary(np.array([1.5, 0.2]))
    assert np.all(np.abs(np.roots([1.0, -ar[0], -ar[1]])) < 1.0)


def test_forecast_of_a_random_walk_is_flat():
    walk = arima.Filter(np.zeros((1, 2)), np.zeros((1, 2)))
    walk.update(np.array([1.0, 2.0, -0.5]))
    assert list(walk.forecast(0, 7.0, 3)) == [7.0] * 3


def _dense_misfit(z, ar, ma):
    """The same likelihood from the full covariance matrix of the differences."""
    response = np.zeros(3000)
    response[0] = 1.0
    for k in range(1, len(response)):
        response[k] = (ma[k - 1] if k <= len(ma) else 0.0) + sum(a * response[k - 1 - i] for i, a in enumerate(ar) if i < k)
    lagged = np.array([response[:len(response) - h] @ response[h:] for h in range(len(z))])
    covariance = lagged[np.abs(np.subtract.outer(range(len(z)), range(len(z))))]
    scale = z @ np.linalg.solve(covariance, z) / len(z)
    return 0.5 * (len(z) * math.log(scale) + np.linalg.slogdet(covariance)[1])


@pytest.mark.parametrize("n", [1, 5, 12, 90])
def test_likelihood_equals_the_dense_one(n):
    ar = np.array([[0.5, -0.3], [0.0, 0.0], [1.2, -0.5]])
    ma = np.array([[0.4, 0.2], [0.9, 0.3], [-0.5, 0.1]])
    z = np.random.default_rng(n).normal(size=n) * 40
    whole, pieces = arima.Filter(ar, ma), arima.Filter(ar, ma)
    whole.update(z)
    for start in range(0, n, 7):
        pieces.update(z[start:start + 7])
    assert whole.misfit() == pytest.approx([_dense_misfit(z, a, m) for a, m in zip(ar, ma)])
    assert pieces.misfit() == pytest.approx(whole.misfit())
    assert pieces.forecast(0, 1.0, 4) == pytest.approx(whole.forecast(0, 1.0, 4))


def test_no_neighbour_of_a_fit_is_likelier():
    z = np.diff(_simulate(300, (0.5, -0.3), (0.4, 0.2), seed=8))
    search = arima.Search(2, 2)
    while not search.done:
        reading = search.filter()
        reading.update(z)
        search.learn(reading, 0.0, 1)
    around = search.best + np.random.default_rng(1).normal(scale=0.05, size=(200, 4))
    models = [arima.coefficients(point, 2) for point in around]
    neighbours = arima.Filter(np.array([a for a, _ in models]), np.array([m for _, m in models]))
    neighbours.update(z)
    assert search.misfit <= neighbours.misfit().min() + 1e-3


def test_long_series_are_fitted_in_several_passes(spark):
    long, short = _simulate(700, (0.5, -0.3), (0.4, 0.2), seed=2), _simulate(9, (0.5, -0.3), (0.4, 0.2), seed=7)
    rows = [(None, i, float(v)) for i, v in enumerate(long)] + [("short", i, float(v)) for i, v in enumerate(short)]
    df = spark.createDataFrame(rows, "product string, position bigint, revenue double")
    at_once = {r.product: r for r in forecast.fit_arima(df, ["product"]).collect()}
    passes = {r.product: r for r in forecast.fit_arima(df, ["product"], held=100).collect()}
    assert {r.method for r in passes.values()} == {"arima(2,1,2)"} and set(passes) == {None, "short"}
    for key, row in at_once.items():
        assert (passes[key].n, passes[key].ar) == (row.n, pytest.approx(row.ar))
        assert passes[key].predicted == pytest.approx(row.predicted)


@pytest.mark.parametrize("minutes", range(6, 13))
def test_six_to_twelve_values_get_a_model(spark, minutes):
    y = [100.0 + 30 * math.sin(2.1 * k) + 7 * k for k in range(minutes)]
    df = spark.createDataFrame(list(enumerate(y)), "position bigint, revenue double")
    row = forecast.fit_arima(df, []).first()
    assert row.method == "arima(2,1,2)" and all(map(math.isfinite, row.predicted))


def test_fit_recovers_coefficients(spark):
    y = _simulate(3000, (0.5, -0.3), (0.4, 0.2), seed=11)
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(y)], "position bigint, revenue double")
    row = forecast.fit_arima(df, [], steps=5).first()
    assert row.method == "arima(2,1,2)"
    assert row.ar == pytest.approx([0.5, -0.3], abs=0.12)
    assert row.ma == pytest.approx([0.4, 0.2], abs=0.12)
    assert row.n == 3000 and len(row.predicted) == 5


def test_short_series_get_a_model(spark):
    y = _simulate(20, (0.5, -0.3), (0.4, 0.2), seed=3)
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(y)], "position bigint, revenue double")
    assert forecast.fit_arima(df, [], steps=5).first().method == "arima(2,1,2)"


def test_spark_job_fits_each_series(spark):
    rows = []
    y = _simulate(400, (0.5, -0.3), (0.4, 0.2), seed=5)
    rows += [("arma", i, float(v)) for i, v in enumerate(y)]
    rows += [("flat", i, 9.0) for i in range(60)]
    rows += [("two", i, v) for i, v in enumerate([1.0, 5.0])]
    rows += [(None, i, float(i % 5) if i % 9 else None) for i in range(40)]
    rows += [("empty", i, None) for i in range(3)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "product string, position bigint, revenue double")
    out = forecast.forecast_arima(df, ["product"], steps=10).collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r.product, []).append(r)
    assert set(by_key) == {"arma", "flat", "two", None}
    for key, rs in by_key.items():
        assert sorted(r.step for r in rs) == list(range(1, 11))
        n = sum(1 for k, _, _ in rows if k == key)
        assert sorted(r.position for r in rs) == [n - 1 + s for s in range(1, 11)]
        assert all(math.isfinite(r.predicted_revenue) for r in rs)
    assert {r.method for r in by_key["flat"]} == {arima.LAST_VALUE}
    assert {r.predicted_revenue for r in by_key["flat"]} == {9.0}
    assert {r.method for r in by_key["two"]} == {arima.LAST_VALUE}
    assert {r.predicted_revenue for r in by_key["two"]} == {5.0}
    assert {r.method for r in by_key["arma"]} == {"arima(2,1,2)"}


def test_requests_take_their_own_horizon(spark):
    ahead = spark.createDataFrame([(s, 99 + s, float(s)) for s in range(1, 21)],
                                  "step int, position bigint, predicted_revenue double")
    reqs = spark.createDataFrame([(1, 5), (2, 20), (3, None), (4, 0)], "request_id bigint, forecast_steps int")
    got = forecast.requested_forecasts(ahead, reqs).groupBy("request_id").count().collect()
    assert {r.request_id: r["count"] for r in got} == {1: 5, 2: 20}
