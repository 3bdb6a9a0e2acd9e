"""Hourly series: forecasts that add up, and segmentations equal to trying them all."""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pytest

from ordertally.operators import hours
from ordertally.plans import reports, trends


def _tried_in_full(levels, shortest: int) -> list[int]:
    """The best segmentation found by trying every one, forwards and without pruning."""
    n = len(levels)
    price = np.mean(np.diff(levels) ** 2) * math.log(n)

    @lru_cache(None)
    def rest(s: int):
        options = [(float(np.sum((levels[s:] - levels[s:].mean()) ** 2)), 0, ())]
        for t in range(s + shortest, n - shortest + 1):
            total, splits, cuts = rest(t)
            options.append((float(np.sum((levels[s:t] - levels[s:t].mean()) ** 2)) + price + total, splits + 1, (t, *cuts)))
        least = min(o[0] for o in options)
        return min((o for o in options if o[0] <= least + 1e-7), key=lambda o: (o[1], o[2]))

    return [0, *rest(0)[2]]


def test_runs_equal_trying_every_segmentation():
    rng = np.random.default_rng(3)
    found = 0
    for case in range(120):
        n = int(rng.integers(4, 60))
        jumps = np.repeat(rng.integers(-6, 7, 6), 10)[:n]
        levels = (jumps + rng.integers(-1, 2, n)).astype(float) if case % 3 else np.repeat([0.0, 5.0, 0.0], 20)[:n]
        runs = hours.run_starts(levels, 4)
        assert runs == _tried_in_full(levels, 4)
        found += len(runs) > 1
    assert found > 40
    assert hours.run_starts(np.zeros(48)) == [0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_product_hour_is_in_one_run(spark, data_root, folder):
    data = str(data_root / folder)
    runs = trends.revenue_shifts(spark, data).toPandas()
    clean = reports.cleaned(spark, data).toPandas()
    days = clean.timestamp.dt.floor("D").nunique()
    for product, of in runs.groupby("product", dropna=False):
        of = of.sort_values("start_time")
        assert of.hours.sum() == 24 * days and of.hours.min() >= 24
        assert (of.end_time.iloc[:-1].to_numpy() <= of.start_time.iloc[1:].to_numpy()).all()
        rows = clean[clean["product"].isna()] if product != product or product is None else clean[clean["product"] == product]
        assert (of.hours * of.hourly_revenue).sum() == pytest.approx(rows.revenue.sum())
    assert runs["product"].nunique(dropna=False) == clean["product"].nunique(dropna=False)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_product_forecasts_add_up_to_the_store(spark, data_root, folder):
    data = str(data_root / folder)
    made = trends.reconciled_forecasts(spark, data).toPandas()
    clean = reports.cleaned(spark, data).toPandas()
    assert len(made) == 10 * (1 + clean["product"].nunique(dropna=False))
    for step, rows in made.groupby("step"):
        store, products = rows[rows.level == "store"], rows[rows.level == "product"]
        assert store.revenue.item() == pytest.approx(products.revenue.sum(), rel=1e-9, abs=1e-3)
        moved = products.revenue - products.base_revenue
        assert np.allclose(moved, -(store.revenue - store.base_revenue).item(), atol=1e-4)
        assert (rows.start_time - clean.timestamp.max().floor("h")).dt.total_seconds().eq(3600 * step).all()
