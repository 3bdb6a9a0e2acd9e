"""Suspect orders and revenue effects against plain Python over the same records."""

from __future__ import annotations

from collections import defaultdict
from statistics import median

import pytest

from ordertally.operators import plausibility
from ordertally.plans import messages, reports, storage
from ordertally.schemas import RECORD_KEY
from ordertally.sources import tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suspects_equal_plain_medians(spark, data_root, folder):
    data = str(data_root / folder)
    orders = storage.silver_rejects(spark, data).collect()
    values = defaultdict(list)
    for r in orders:
        for name in ("price", "quantity"):
            if r[name] is not None:
                values[r["product"], name].append(r[name])
    typical = {key: median(v) for key, v in values.items()}
    expected = {}
    for r in orders:
        off = [n for n in ("price", "quantity") if r[n] is not None
               and (r[n] > 10 * typical[r["product"], n] or 10 * r[n] < typical[r["product"], n])]
        if off:
            expected[tuple(r[k] for k in RECORD_KEY)] = "both" if len(off) == 2 else off[0]
    found = storage.suspect_orders(spark, data).collect()
    assert expected and {tuple(r[k] for k in RECORD_KEY): r.reason for r in found} == expected and len(found) == len(expected)
    assert all(r.typical_price == typical.get((r["product"], "price")) for r in found)


def test_ten_times_the_median_is_still_plausible(spark):
    rows = [("a", 10, 1)] * 3 + [("a", 100, 1), ("a", 1, 1), ("a", 101, 11), ("a", 0, None), (None, None, 5)]
    orders = spark.createDataFrame(rows, "product string, price int, quantity int")
    found = plausibility.with_suspicion(orders).collect()
    assert sorted((r.price, r.reason) for r in found if r.reason) == [(0, "price"), (101, "both")] and len(found) == len(rows)


def test_orders_stay_in_place_while_typical_values_are_few(spark, tmp_path):
    rows = [("a", 10, 1)] * 3 + [("a", 101, 11), ("b", None, None), (None, 5, 5), (None, 51, None), ("", 2, 2)]
    orders = spark.createDataFrame(rows, "product string, price int, quantity int")
    tables.overwrite_table(plausibility.typical_values(orders), f"{tmp_path}/typical")
    expected = sorted(map(repr, plausibility.with_suspicion(orders).collect()))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for most, moved in ((limit, False), ("1", True)):  # a large catalog is joined by product instead
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
        try:
            found = plausibility.with_suspicion(orders, tables.read_table(spark, f"{tmp_path}/typical"))
            assert ("Exchange hashpartitioning" in found._jdf.queryExecution().executedPlan().toString()) == moved
            assert sorted(map(repr, found.collect())) == expected and len(expected) == len(rows)
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_copies_and_odd_records(spark, tmp_path):
    # Message bodies made up for the test.
    body = lambda price, time="10:00:00": bytearray(
        f'{{"order_id": "1", "product": null, "price": {price}, "quantity": 1, "timestamp": "2026-03-02 {time}"}}', "utf-8")
    rows = [("t", 0, k, 1, body(10)) for k in range(9)] + [("t", 0, 20, 1, body(500))] * 3 + [
        ("t", 0, 21, 1, body(500)), (None, None, None, 1, body(500)), (None, None, None, 2, body(500)),
        ("t", 0, 22, 1, None), ("t", 0, 23, 1, body(500, "25:00:00"))]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, second int, value binary").selectExpr(
        "topic", "partition", "offset", "timestamp_seconds(second) as timestamp", "0 as timestampType", "binary(null) as key", "value")
    for name, some in (("all", messages), ("none", messages.limit(0))):
        some.write.parquet(f"{tmp_path}/{name}/order_messages.parquet")
    found = storage.suspect_orders(spark, f"{tmp_path}/all").collect()
    assert sorted((str(r.offset), r.revenue, r.typical_price, r.reason) for r in found) == [
        ("20", 500, 10.0, "price"), ("21", 500, 10.0, "price"), ("None", 500, 10.0, "price"), ("None", 500, 10.0, "price")]
    assert storage.suspect_orders(spark, f"{tmp_path}/none").count() == 0


def test_bridge_adds_up(spark, data_root):
    data = str(data_root / "odd")
    sides = []
    for rows in (reports.clean_orders(spark, data).collect(), messages.cleaned_records(spark.read.parquet(f"{data}/order_messages.parquet")).collect()):
        sums = defaultdict(lambda: [0, 0])
        for r in rows:
            if r.revenue is not None:
                sums[r["product"]][0] += r.revenue
                sums[r["product"]][1] += r.quantity
        sides.append(sums)
    found = {r["product"]: r for r in messages.revenue_bridge(spark, data).collect()}
    assert set(found) == set(sides[0]) | set(sides[1])
    for product, r in found.items():
        (before, units), (after, later_units) = sides[0][product], sides[1][product]
        assert (r.earlier_revenue, r.earlier_units, r.later_revenue, r.later_units) == (before, units, after, later_units)
        volume = (later_units - units) * before / units if units and later_units else after - before
        assert r.volume_effect == pytest.approx(volume) and r.price_effect == pytest.approx(after - before - volume, abs=1e-3)
