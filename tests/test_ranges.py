"""Trends per request: choices, open and empty ranges, and averages that start anew in every range."""

from __future__ import annotations

import datetime as dt

from ordertally.operators import ranges


def _at(minute: int) -> dt.datetime:
    return dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def test_requests_share_trends_but_not_their_first_rows(spark):
    minutes = spark.createDataFrame(
        [("a", _at(m), 10 * m) for m in (0, 1, 5, 59, 60, 61)] + [("b", _at(1), None), ("b", _at(5), 7), (None, _at(200), 1)],
        "product string, start_time timestamp, revenue bigint")
    requests = spark.createDataFrame(
        [(1, ["a"]), (1, ["a"]), (2, ["a", None, "a", "none such"]), (3, ["b"]), (4, None), (5, []), (6, [None]), (7, ["a"]), (8, ["b", "a"])],
        "request_id bigint, products array<string>")
    spans = spark.createDataFrame(
        [(1, _at(1), _at(61)), (1, _at(1), _at(61)), (2, None, _at(60)), (4, _at(60), None), (7, _at(9), _at(5))],
        "request_id bigint, range_start timestamp, range_end timestamp")
    found = ranges.request_trends(minutes, ranges.ranged_requests(requests, spans)).collect()
    rows = {}
    for r in found:
        minute = int((r.start_time.astimezone(dt.timezone.utc) - _at(0)).total_seconds() // 60)
        assert minute not in rows.setdefault(r.request_id, {})
        rows[r.request_id][minute] = (r.revenue, r.moving_avg)
    assert rows == {
        1: {1: (10, None), 5: (50, None), 59: (590, 650 / 3), 60: (600, 1240 / 3)},
        2: {0: (0, None), 1: (10, None), 5: (50, 20.0), 59: (590, 650 / 3)},
        3: {1: (None, None), 5: (7, None)},
        4: {60: (600, None), 61: (610, None), 200: (1, 1211 / 3)},
        5: {0: (0, None), 1: (10, None), 5: (57, 67 / 3), 59: (590, 657 / 3), 60: (600, 1247 / 3), 61: (610, 600.0), 200: (1, 1211 / 3)},
        8: {0: (0, None), 1: (10, None), 5: (57, 67 / 3), 59: (590, 657 / 3), 60: (600, 1247 / 3), 61: (610, 600.0)},
    }


def test_no_orders_give_no_trend(spark):
    minutes = spark.createDataFrame([], "product string, start_time timestamp, revenue bigint")
    requests = spark.createDataFrame([(1, None)], "request_id bigint, products array<string>")
    spans = spark.createDataFrame([], "request_id bigint, range_start timestamp, range_end timestamp")
    assert ranges.request_trends(minutes, ranges.ranged_requests(requests, spans)).count() == 0


def test_trends_are_made_in_place_whatever_the_size_of_a_group(spark):
    minutes = spark.createDataFrame(
        [(p, _at(m), m) for p in "ab" for m in range(0, 1500, 7)], "product string, start_time timestamp, revenue bigint")
    requests = spark.createDataFrame([(k, ["a", "b"][: k % 3]) for k in range(40)], "request_id bigint, products array<string>")
    spans = spark.createDataFrame(
        [(k, _at(20 * k), _at(20 * k + k * k)) for k in range(1, 40)], "request_id bigint, range_start timestamp, range_end timestamp")
    wanted = ranges.ranged_requests(requests, spans)
    small, large = (ranges.request_trends(minutes, wanted, group_hours=h) for h in (1, 1_000_000))
    assert small.count() > 1000 and small.exceptAll(large).isEmpty() and large.exceptAll(small).isEmpty()
    # No step after the one that makes the trends: they are neither sent on nor stored.
    assert large._jdf.queryExecution().optimizedPlan().toString().startswith("FlatMapCoGroupsInArrow")


def test_ranges_of_every_length_find_their_hours(spark):
    orders = [(p, 60 * h + h % 60, h) for k, p in enumerate(("a", "b", None)) for h in range(-700 + k, 700, 3)]
    minutes = spark.createDataFrame([(p, _at(m), v) for p, m, v in orders], "product string, start_time timestamp, revenue bigint")
    asked = {k: (60 * (37 * k % 1300 - 650), 60 * [1, 8, 9, 64, 65, 512, 513, 1400][k % 8], [["a"], ["b", "a"], None][k % 3]) for k in range(48)}
    requests = spark.createDataFrame([(k, names) for k, (_, _, names) in asked.items()], "request_id bigint, products array<string>")
    spans = spark.createDataFrame(
        [(k, _at(start), _at(start + length)) for k, (start, length, _) in asked.items()],
        "request_id bigint, range_start timestamp, range_end timestamp")
    found = ranges.request_trends(minutes, ranges.ranged_requests(requests, spans)).collect()
    expected = {}
    for k, (start, length, names) in asked.items():
        for p, m, v in orders:
            if start <= m < start + length and (names is None or p in names):
                expected[k, _at(m)] = expected.get((k, _at(m)), 0) + v
    assert {(r.request_id, r.start_time.astimezone(dt.timezone.utc)): r.revenue for r in found} == expected and len(found) == len(expected)


def test_hours_are_copied_for_every_second_level_only(spark):
    hours = spark.range(-100, 100).withColumnRenamed("id", "hour")
    copies = ranges._hours_in_blocks(hours, 5)
    assert copies.count() == 3 * 200
    wanted = spark.createDataFrame([(k, 8 ** k - 1, 2 * 8 ** k - 2) for k in range(6)], "level int, begin bigint, end bigint")
    assert ranges._wanted_in_blocks(wanted).groupBy("level").count().where("count > 2").isEmpty()
