"""Parsing and cleaning on small hand-built inputs with known answers.

The order bodies below are made up for the tests; several are deliberately
broken (a decimal price, a missing product, a T separator, no time, cut JSON).
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ordertally.functions import orders as fx
from ordertally.operators import cleaning, metrics, products, series
from ordertally.schemas import BUS_RECORD

DIRTY_BODIES = [
    '{"order_id":1,"product":"A","price":100,"quantity":2,"timestamp":"2024-01-01 10:00:00.000001"}',
    '{"order_id":1,"product":"B","price":100,"quantity":1,"timestamp":"2024-01-01 10:00:59.999999"}',
    '{"order_id":3,"product":"B","price":50,"quantity":3,"timestamp":"2024-01-01 10:01:00"}',
    '{"order_id":4,"product":"C","price":300,"quantity":2,"timestamp":"2024-01-01 10:05:10.5","extra":1}',
    '{"order_id":5,"product":"A","price":50,"quantity":1,"timestamp":"2024-01-01 10:02:30.250000"}',
    '{"order_id":6,"product":"C","price":9.5,"quantity":1,"timestamp":"2024-01-01 10:02:31.250000"}',
    '{"order_id":7,"price":25,"quantity":1,"timestamp":"2024-01-01 10:02:32.250000"}',
    '{"order_id":8,"product":"A","price":10,"quantity":1,"timestamp":"2024-01-01T10:03:00.000001"}',
    '{"order_id":9,"product":"A","price":10,"quantity":1}',
    '{broken',
]


@pytest.fixture(scope="module")
def dirty_records(spark):
    rows = [("orders", 0, i, None, 0, None, b.encode("utf-8")) for i, b in enumerate(DIRTY_BODIES)]
    return spark.createDataFrame(rows, BUS_RECORD)


@pytest.fixture(scope="module")
def dirty_clean(dirty_records):
    return cleaning.clean_orders(cleaning.parse_messages(dirty_records))


def test_cleaning_drops_only_rows_without_a_valid_time(dirty_clean):
    rows = dirty_clean.collect()
    assert sorted(r.order_id for r in rows) == ["1", "1", "3", "4", "5", "6", "7"]
    kept = {r.order_id: r for r in rows}
    assert kept["6"].price is None and kept["6"].revenue is None
    assert kept["7"].product is None and kept["7"].revenue == 25


def test_kpi_divides_by_priced_orders_only(dirty_clean):
    row = metrics.kpi(dirty_clean).first()
    assert (row.total_revenue, row.total_orders, row.avg_order_value) == (1125, 7, 187.5)


def test_products_ranked_with_ties_by_name_and_null_last(dirty_clean):
    sales = metrics.product_sales(dirty_clean)
    ranked = [(r.product, r.total_sales, r.total_orders) for r in metrics.top_products(sales).orderBy("rank").collect()]
    assert ranked == [("C", 600, 2), ("A", 250, 2), ("B", 250, 2), (None, 25, 1)]
    top3 = metrics.top_n(sales, 3)
    ends = products.best_and_lowest(top3.withColumn("k", F.lit(1)), ["k"]).first()
    assert (ends.best_product, ends.lowest_product) == ("C", "B")


def test_minute_trend_moving_average_and_change(dirty_clean):
    trend = metrics.trend_with_orders(dirty_clean)
    ma = {r.start_time.strftime("%H:%M"): r.moving_avg
          for r in series.moving_average(trend.select("start_time", "revenue")).collect()}
    ch = {r.start_time.strftime("%H:%M"): r.pct_change
          for r in series.pct_change(trend.select("start_time", "revenue")).collect()}
    counts = {r.start_time.strftime("%H:%M"): (r.order_count, r.revenue) for r in trend.collect()}
    assert counts == {"10:00": (2, 300), "10:01": (1, 150), "10:02": (3, 75), "10:05": (1, 600)}
    assert ma == {"10:00": None, "10:01": None, "10:02": 175.0, "10:05": 275.0}
    assert ch == {"10:00": None, "10:01": -0.5, "10:02": -0.5, "10:05": 7.0}
    growth = series.average_growth(series.pct_change(trend.select("start_time", "revenue"))).first()
    assert growth.average_growth_pct == pytest.approx(200.0)


def test_record_outcomes(dirty_records, spark):
    extra = spark.createDataFrame(
        [("orders", 1, 0, None, 0, None, None), ("orders", 1, 1, None, 0, None, b""),
         ("orders", 1, 2, None, 0, None, b"[{\"order_id\": 1}]"), ("orders", 1, 3, None, 0, None, b"null"),
         ("orders", 1, 4, None, 0, None, b"{}"), ("orders", 1, 5, None, 0, None, b"\xff\xfe{\"a\": 1}")],
        BUS_RECORD)
    counts = {r.outcome: r.records for r in cleaning.reject_summary(dirty_records.unionByName(extra)).collect()}
    assert counts == {"ok": 7, "bad_timestamp": 1, "missing_timestamp": 2, "bad_body": 6}


@pytest.mark.parametrize("text,ok", [
    ("2026-03-01 10:00:00", True),
    ("2026-03-01 10:00:00.5", True),
    ("2026-03-01 10:00:00.123456", True),
    ("2026-03-01 10:00:00.1234567", False),
    ("2026-02-30 10:00:00", False),
    ("2026-03-01T10:00:00", False),
    ("2026-03-01 10:00:00+05:30", False),
    (" 2026-03-01 10:00:00", False),
    ("2026-03-01 10:00:00 ", False),
    ("2026-3-01 10:00:00", False),
    ("2026-03-01 10:00:00.", False),
    ("2026-03-01 24:00:00", False),
    ("2026-03-01 10:00:00\n", False),
    ("yesterday", False),
    ("", False),
])
def test_order_time_shape(spark, text, ok):
    got = spark.createDataFrame([(text,)], "t string").select(fx.order_time("t").alias("ts")).first().ts
    assert (got is not None) == ok


def test_order_time_is_utc_whatever_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([("2026-03-01 10:00:30.25",)], "t string")
        row = df.select(F.unix_micros(fx.order_time("t")).alias("us"),
                        F.unix_micros(fx.bucket_start(fx.order_time("t"), 3600)).alias("hour")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.us == 1772359230250000
    assert row.hour == 1772359200000000


@pytest.mark.parametrize("body,expected", [
    ('{"order_id": 53679339}', ("53679339", None, None, None, None)),
    ('{"order_id": "007", "price": 3000000000, "quantity": 2}', ("007", None, None, 2, None)),
    ('{"price": "1299", "quantity": 0}', (None, None, None, 0, None)),
    ('{"product": "Bris\\u00e9 Lamp  ", "price": -5}', (None, "Brisé Lamp  ", -5, None, None)),
    ('{"timestamp": null, "coupon": "X"}', (None, None, None, None, None)),
])
def test_body_fields(spark, body, expected):
    df = spark.createDataFrame([("t", 0, 0, None, 0, None, body.encode("utf-8"))], BUS_RECORD)
    row = cleaning.parse_messages(df).first()
    assert (row.order_id, row.product, row.price, row.quantity, row.timestamp) == expected


def test_overflow_free_revenue(spark):
    df = spark.createDataFrame([(2_000_000_000, 2)], "price int, quantity int")
    assert df.select(fx.revenue().alias("r")).first().r == 4_000_000_000


def test_encoded_body_round_trips(spark, dirty_clean):
    encoded = cleaning.encode_orders(dirty_clean)
    for row in encoded.collect():
        body = json.loads(bytes(row.value).decode("utf-8"))
        for field in ("order_id", "product", "price", "quantity"):
            assert body.get(field) == getattr(row, field)
        assert len(body["timestamp"]) == len("2024-01-01 10:00:00.000000")
    reparsed = cleaning.clean_orders(cleaning.parse_records(encoded.select("value")))
    fields = ("order_id", "product", "price", "quantity", "timestamp")
    left = sorted(tuple(r) for r in dirty_clean.select(*fields).collect())
    right = sorted(tuple(r) for r in reparsed.select(*fields).collect())
    assert left == right


# Made-up bodies: what stands around or inside an order decides whether it is one.
BODY = '{"order_id": 7, "product": "mug", "price": 5, "quantity": 2, "timestamp": "2026-03-02 10:00:00.5"}'
NOT_ORDERS = [
    BODY + " xyz", BODY + BODY, f"{BODY}, {BODY}", BODY + "]", BODY + "] xyz", BODY + "}", BODY.replace('"', "'"), f"[{BODY}]", "[]", "null", "7",
    '"text"', "", " ", BODY[:-1], BODY.replace("5,", "NaN,"), "{", "}",
]


def test_only_a_single_json_object_is_an_order(spark):
    texts = [BODY, f"\n {BODY} ", "{}", BODY.replace("5,", "9.5,"), *NOT_ORDERS, None]
    rows = spark.createDataFrame([("t", 0, k, None if t is None else bytearray(t, "utf-8")) for k, t in enumerate(texts)],
                                 "topic string, partition int, offset bigint, value binary")
    parsed = {r.offset: (r.order_id, r["product"], r.price, r.quantity) for r in cleaning.parse_messages(rows).collect()}
    assert [parsed[k] for k in range(4)] == [("7", "mug", 5, 2), ("7", "mug", 5, 2), (None,) * 4, ("7", "mug", None, 2)]
    assert {texts[k] for k in range(4, len(texts)) if parsed[k] != (None,) * 4} == set()
    outcomes = {r.offset: r.outcome for r in cleaning.record_outcomes(rows).collect()}
    assert [outcomes[k] for k in range(4)] == ["ok", "ok", "missing_timestamp", "ok"]
    assert {texts[k] for k in range(4, len(texts)) if outcomes[k] != "bad_body"} == set()
