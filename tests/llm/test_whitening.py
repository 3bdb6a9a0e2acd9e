"""Whitening against exact fractions and plain sums."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from ordertally.llm import whitening

NAMES = "vec_id long, embedding array<float>, component string, n string"


def test_bit_planes_give_exact_sums():
    random = np.random.default_rng(3)
    for low, high in ((0, 1), (-5, 90), (-(2 ** 40), 2 ** 40), (999_990, 1_000_010)):
        x = random.integers(low, high, (300, 5), endpoint=True)
        plain = x.astype(object)
        assert (whitening.sums_of_products(x) == plain.T @ plain).all()


def test_whitened_vectors(spark):
    random = np.random.default_rng(5)
    good = (random.normal(size=(400, 6)) @ random.normal(size=(6, 6))).astype(np.float32)
    good[7] = good[8]
    bad = [None, [], [1.0] * 5, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows = [(k, v.tolist(), "a", "b") for k, v in enumerate(good)] + [(1000 + k, v, "a", "b") for k, v in enumerate(bad)]
    found = whitening.whitened(spark.createDataFrame(rows, NAMES).repartition(5), components=4).toPandas()
    assert sorted(set(found.vec_id)) == list(range(400)) and len(found) == 1600 and set(found.n) == {400}

    x = [[math.floor(64 * float(c)) + 1_000_000 for c in v] for v in good]
    total = [sum(column) for column in zip(*x)]
    deviation = found.drop_duplicates("vec_id").set_index("vec_id").deviation
    assert all(int(deviation[k]) == sum((400 * c - s) ** 2 for c, s in zip(v, total)) for k, v in enumerate(x))
    variance = sum(Fraction(400 * c - s, 400) ** 2 for v in x for c, s in zip(v, total)) / 400
    centred = np.array([[float(Fraction(400 * c - s, 400)) for c, s in zip(v, total)] for v in x])
    values = np.sort(np.linalg.svd(centred, compute_uv=False) ** 2 / 400)[::-1]
    explained = found.drop_duplicates("component").sort_values("component").explained
    assert explained.tolist() == pytest.approx((values[:4] / float(variance)).tolist(), rel=1e-9)
    y = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(y.T @ y / 400 - np.eye(4)).max() < 1e-9 and found.identity_error.max() < 1e-9
    # Whitened distances follow from the data alone, whichever sign a component has.
    full = centred @ np.linalg.svd(centred, full_matrices=False)[2][:4].T / np.sqrt(values[:4])
    assert np.abs(y) == pytest.approx(np.abs(full), abs=1e-6)


def test_tables_without_variance_have_no_components(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], "", ""), (2, [1.0, 2.0], "", "")], NAMES)
    assert whitening.whitened(table).count() == 0
    assert whitening.whitened(table.limit(0)).count() == 0
    line = spark.createDataFrame([(k, [float(k), 2.0 * k], "", "") for k in range(9)], NAMES)
    assert {r.component for r in whitening.whitened(line).collect()} == {1}


def test_deviations_beyond_64_bits_stay_exact(spark):
    table = spark.createDataFrame([(k, [k * 1e9, 1.0], "", "") for k in range(50)], NAMES)
    x = [math.floor(64 * float(np.float32(k * 1e9))) for k in range(50)]
    exact = {r.vec_id: int(r.deviation) for r in whitening.whitened(table).collect()}
    assert exact == {k: (50 * v - sum(x)) ** 2 for k, v in enumerate(x)}
