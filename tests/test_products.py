"""Product selection per request: filter, sort, cut, share, best and lowest, on a hand-built catalog.

The sales figures and requests are made up for the tests.
"""

from __future__ import annotations

import pytest

from ordertally.operators import metrics, products

SALES = [("A", 300, 1), ("B", 200, 3), ("C", 200, 2), (None, 50, 5), ("D", None, 4)]
REQUESTS = [
    (1, None, "Revenue", 5),
    (1, None, "Revenue", 5),  # a client retry: the same request again
    (2, [], "orders", 2),
    (3, ["C", "C", "nope"], " REVENUE ", None),
    (4, ["nope"], "Revenue", 5),
    (5, None, "Revenue", 0),
    (6, ["A", "B", "D"], "by revenue", 50),
    (7, [None, "A"], None, 3),
    (8, ["B", "C"], "Revenue", 1),
]


@pytest.fixture(scope="module")
def frames(spark):
    sales = spark.createDataFrame(SALES, "product string, total_sales bigint, total_orders bigint")
    reqs = products.distinct_requests(spark.createDataFrame(
        [(rid, None, "s", prods, sort, top, None) for rid, prods, sort, top in REQUESTS],
        "request_id bigint, requested_at timestamp, session_ref string, products array<string>, "
        "sort_by string, top_n int, forecast_steps int"))
    selection = products.product_selection(sales, reqs)
    return sales, reqs, selection


def _by_request(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.request_id, r.rank)):
        out.setdefault(r.request_id, []).append(r.product)
    return out


def test_selection(frames):
    _, _, selection = frames
    got = _by_request(selection.collect())
    assert got == {
        1: ["A", "B", "C", None, "D"],
        2: [None, "D"],
        3: ["C"],
        6: ["D", "B", "A"],
        7: ["A"],
        8: ["B"],
    }


def test_ranks_are_positions(frames):
    _, _, selection = frames
    for rid, group in _by_request(selection.collect()).items():
        ranks = sorted(r.rank for r in selection.where(f"request_id = {rid}").collect())
        assert ranks == list(range(1, len(group) + 1))


def test_selection_count(frames):
    _, reqs, selection = frames
    got = {r.request_id: r.selected for r in products.selection_count(selection, reqs).collect()}
    assert got == {1: 5, 2: 2, 3: 1, 4: 0, 5: 0, 6: 3, 7: 1, 8: 1}


def test_shares_are_of_the_selection(frames):
    _, _, selection = frames
    shares = {(r.request_id, r.product): r.share for r in products.revenue_share(selection).collect()}
    assert shares[(1, "A")] == pytest.approx(300 / 750)
    assert shares[(1, None)] == pytest.approx(50 / 750)
    assert shares[(1, "D")] is None
    assert shares[(3, "C")] == pytest.approx(1.0)
    assert shares[(6, "B")] == pytest.approx(0.4)


def test_best_and_lowest(frames):
    _, _, selection = frames
    got = {r.request_id: (r.best_product, r.best_sales, r.lowest_product, r.lowest_sales)
           for r in products.best_and_lowest(selection).collect()}
    assert got[1] == ("A", 300, "D", None)
    assert got[3] == ("C", 200, "C", 200)
    assert got[6] == ("D", None, "A", 300)
    assert 4 not in got and 5 not in got


def _names(df):
    return sorted((r.product for r in df.collect()), key=lambda p: (p is None, p))


def test_filter_products(spark, frames):
    sales, _, _ = frames
    names = _names
    assert names(products.filter_products(sales, [])) == ["A", "B", "C", "D", None]
    assert names(products.filter_products(sales, ["B", "B", "zzz"])) == ["B"]
    chosen = spark.createDataFrame([("A",), ("nope",), (None,)], "name string")
    assert names(products.filter_products(sales, chosen)) == ["A"]
    empty = spark.createDataFrame([], "name string")
    assert names(products.filter_products(sales, empty)) == ["A", "B", "C", "D", None]


def test_default_view(frames):
    sales, _, _ = frames
    rows = sorted(products.default_view(sales).collect(), key=lambda r: r.rank)
    assert [r.product for r in rows] == ["A", "B", "C", None, "D"]
    assert [r.is_best for r in rows] == [True, False, False, False, False]
    assert [r.is_lowest for r in rows] == [False, False, False, False, True]
    assert sum(r.share for r in rows if r.share is not None) == pytest.approx(1.0)


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_global_rank_matches_a_plain_sort(spark, parts):
    import random

    rng = random.Random(parts)
    names = [None] + [f"p{i:03d}" for i in range(200)]
    rows = [(n, rng.choice([None, 0, 5, 5, rng.randint(1, 1000)]), rng.randint(1, 9)) for n in names]
    df = spark.createDataFrame(rows, "product string, total_sales bigint, total_orders bigint")
    got = {r.product: r.rank for r in metrics.global_rank(df, metrics.sales_order(), parts=parts).collect()}
    ordered = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0] is None, r[0] or ""))
    assert got == {r[0]: i + 1 for i, r in enumerate(ordered)}
