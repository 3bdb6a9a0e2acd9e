"""Record audit, retries, repaired rejects, merged names and the forecast backtest against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ordertally.operators import forecast, products, records
from ordertally.plans import inputs, refresh, storage, trends
from ordertally.sources import tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_equals_plain_counting(spark, data_root, folder):
    data = str(data_root / folder)
    # Every seventh offset is taken out to make gaps for the test.
    messages = inputs.messages(spark, data).where("offset % 7 != 3")
    seen = defaultdict(Counter)
    for r in messages.select("topic", "partition", "offset").collect():
        seen[r.topic, r.partition][r.offset] += 1
    expected = set()
    for key, offsets in seen.items():
        low, high = min(offsets), max(offsets)
        missing = [o for o in range(low, high + 1) if o not in offsets]
        runs = sum(o - 1 not in missing for o in missing)
        expected.add((*key, low, high, len(offsets), sum(offsets.values()) - len(offsets), len(missing), runs))
    blocks = records.received_blocks(messages)
    assert {tuple(r) for r in records.audit(blocks, records.missing_ranges(blocks)).collect()} == expected


def test_gaps_across_blocks(spark):
    rows = spark.createDataFrame([("t", 0, o) for o in (5, 6, 6, 999_998, 2_000_001)], "topic string, partition int, offset long")
    gaps = records.missing_ranges(records.received_blocks(rows)).orderBy("first_offset").collect()
    assert [tuple(g)[2:] for g in gaps] == [(7, 999_997), (999_999, 2_000_000)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_retries_add_up_to_the_silver_table(spark, data_root, folder):
    data = str(data_root / folder)
    sent = records.cleaned_with_body(inputs.messages(spark, data)).collect()
    groups = defaultdict(list)
    for r in sent:
        groups[r.topic, bytes(r.value)].append((r.bus_time, r.partition, r.offset))
    expected = {(topic, *min(g)[1:], len(g) - 1) for (topic, _), g in groups.items()}
    got = storage.collapse_retries(spark, data)
    assert {(r.topic, r.partition, r.offset, r.retries) for r in got.collect()} == expected
    assert sum(1 + e[-1] for e in expected) == storage.silver_rejects(spark, data).count()


def test_copies_are_removed_and_counted_before_bodies_are_parsed(spark, sf001):
    received = records.distinct_records(inputs.messages(spark, sf001))
    for orders in (records.cleaned_with_body(inputs.messages(spark, sf001)),
                   records.cleaned_with_body(records.without_retries(received))):
        plan = orders._jdf.queryExecution().optimizedPlan().toString()  # the last step comes first
        assert plan.count("Aggregate") in (1, 2) and plan.rindex("Generate") < plan.index("Aggregate")


def test_suppressed_copies_name_the_kept_record(spark):
    # Message bodies made up for the test; the last two hold no order.
    a, b, bad, empty = (bytearray(t, "utf-8") for t in (
        '{"order_id": "1", "product": null, "price": 3, "quantity": 2, "timestamp": "2026-03-02 10:00:00"}',
        '{"order_id": "1", "product": null, "price": 3, "quantity": 2,  "timestamp": "2026-03-02 10:00:00"}', "{}", ""))
    rows = [("t", 1, 5, 20, a), ("t", 0, 9, 10, a), ("t", 0, 9, 10, a), ("t", 2, 1, 10, a), ("t", 0, 10, 5, b), ("u", 0, 9, 1, a),
            (None, 0, 1, 1, a), (None, 0, 2, 2, a), ("t", 0, 11, 1, bad), ("t", 0, 12, 2, bad), ("t", 0, 13, 1, empty),
            ("t", 0, 14, 1, None), ("t", 0, 15, 2, None)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, second int, value binary").withColumn(
        "timestamp", F.timestamp_seconds("second"))
    received = records.distinct_records(messages)
    orders = records.cleaned_with_body(records.without_retries(received))
    assert {(r.topic, r.partition, r.offset, r.revenue, r.retries) for r in orders.collect()} == {
        ("t", 0, 9, 6, 2), ("t", 0, 10, 6, 0), ("u", 0, 9, 6, 0), (None, 0, 1, 6, 1)}
    copies = records.suppressed_copies(received, orders).collect()
    assert sorted((r.topic, r.partition, r.offset, r.order_id, r["product"], r.revenue, r.kept_partition, r.kept_offset) for r in copies) == [
        ("t", 1, 5, "1", None, 6, 0, 9), ("t", 2, 1, "1", None, 6, 0, 9)]


TIMES = {
    "2026-03-02T10:00:00": "2026-03-02 10:00:00",
    "2026-03-02 10:00:00.1234569+02:30": "2026-03-02 07:30:00.123456",
    "2026-03-02T10:00:00.5Z": "2026-03-02 10:00:00.500000",
    "2026-03-02 10:00:00-18:00": "2026-03-03 04:00:00",
    "2026-03-02 10:00:00+18:01": None,
    "2026-02-30T10:00:00": None,
    "2026-03-02T10:00:00 ": None,
    "2026-03-02T10:00:00\n": None,
    "2026-03-02TT10:00:00": None,
    "": None,
}


def test_readable_times(spark):
    rows = spark.createDataFrame([(t,) for t in TIMES], "timestamp string")
    got = {r[0]: r[1] for r in rows.select("timestamp", records.readable_time().cast("string")).collect()}
    trimmed = {k: v and str(dt.datetime.fromisoformat(v)).rstrip("0") if v and "." in v else v for k, v in TIMES.items()}
    assert got == trimmed


def test_second_repair_changes_nothing(spark, odd, tmp_path):
    silver, rejects = f"{tmp_path}/silver", f"{tmp_path}/rejects"
    refresh.split_silver_rejects(inputs.messages(spark, odd), silver, rejects)
    count = lambda path: tables.read_table(spark, path).count()
    before = count(silver), count(rejects)
    moved = refresh.repair_rejects(spark, silver, rejects).count()
    assert moved > 0 and (count(silver), count(rejects)) == (before[0] + moved, before[1] - moved)
    assert refresh.repair_rejects(spark, silver, rejects).count() == 0
    assert (count(silver), count(rejects)) == (before[0] + moved, before[1] - moved)


def test_merged_names(spark):
    sales = spark.createDataFrame(
        [("Straße", 5, 2), (" STRASSE", None, 3), ("café", 1, 1), ("café　", 2, 1), ("cafe", 7, 1),
         (None, 4, 9), ("", None, 1)], "product string, total_sales long, total_orders long")
    got = {tuple(map(lambda x: tuple(x) if isinstance(x, list) else x, r)) for r in products.merged_names(sales).collect()}
    assert got == {
        (" STRASSE", (" STRASSE", "Straße"), 5, 5), ("café　", ("café　", "café"), 3, 2),
        ("cafe", ("cafe",), 7, 1), (None, (), 4, 9), ("", ("",), None, 1)}


def test_backtest_prefers_the_line_on_a_line(spark):
    start = dt.datetime(2026, 1, 1)
    rows = [(p, start + dt.timedelta(minutes=i), i, v(i)) for p, n, v in
            ((None, 40, lambda i: 3 * i), ("short", 11, lambda i: 7), ("none", 10, lambda i: i)) for i in range(n)]
    series = spark.createDataFrame(rows, "product string, start_time timestamp, position long, revenue long")
    got = {r["product"]: r for r in forecast.backtest(series, "product").collect()}
    assert set(got) == {None, "short"}
    assert got[None].train_minutes == 30 and got[None].best_model in ("linear", "arima")
    assert got[None].last_value_mae == pytest.approx(16.5) and got[None].linear_mae == pytest.approx(0, abs=1e-6)
    assert got["short"].train_minutes == 1 and got["short"].best_model == "last_value" and got["short"].arima_mae is None


def test_backtest_covers_every_long_enough_series(spark, data_root):
    data = str(data_root / "sf0.001")
    got = trends.forecast_backtest(spark, data)
    assert got.where(F.col("linear_mae").isNull() | F.col("best_model").isNull()).count() == 0
