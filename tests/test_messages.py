"""Message parsing, validation and lateness against a plain-Python reading of the same records."""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd
import pytest

from ordertally.operators import cleaning
from ordertally.plans import messages

TIME_SHAPE = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?")


def _text_field(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v)
    return v if isinstance(v, str) else json.dumps(v)


def _int_field(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def _order_time(text):
    if text is None or not TIME_SHAPE.fullmatch(text):
        return None
    head, _, frac = text.partition(".")
    try:
        t = dt.datetime.strptime(head, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return t + dt.timedelta(microseconds=int(frac.ljust(6, "0")) if frac else 0)


def _records(data_dir):
    m = pd.read_parquet(f"{data_dir}/order_messages.parquet").drop_duplicates(["topic", "partition", "offset"])
    out = []
    for r in m.itertuples(index=False):
        body = None
        if r.value is not None:
            try:
                body = json.loads(r.value.decode("utf-8", "replace"))
            except ValueError:
                body = None
        is_object = isinstance(body, dict)
        b = body if is_object else {}
        fields = (_text_field(b.get("order_id")), _text_field(b.get("product")), _int_field(b.get("price")),
                  _int_field(b.get("quantity")), _text_field(b.get("timestamp")))
        if not is_object:
            outcome = "bad_body"
        elif fields[4] is None:
            outcome = "missing_timestamp"
        elif _order_time(fields[4]) is None:
            outcome = "bad_timestamp"
        else:
            outcome = "ok"
        bus = r.timestamp.tz_convert("UTC").tz_localize(None).to_pydatetime()
        out.append(((r.topic, r.partition, r.offset), fields, outcome, bus))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def _plain(v):
    if v is None or (isinstance(v, float) and v != v):
        return None
    return int(v) if isinstance(v, float) else v


def test_parse_messages(spark, folder):
    expected = {key: fields for key, fields, _, _ in _records(folder)}
    got = messages.parse_messages(spark, folder).toPandas()
    assert len(got) == len(expected)
    for r in got.itertuples(index=False):
        fields = tuple(_plain(v) for v in (r.order_id, r.product, r.price, r.quantity, r.timestamp))
        assert expected[(r.topic, r.partition, r.offset)] == fields


def test_reject_summary(spark, folder):
    expected = {}
    for _, _, outcome, _ in _records(folder):
        expected[outcome] = expected.get(outcome, 0) + 1
    got = {r.outcome: r.records for r in messages.reject_summary(spark, folder).collect()}
    assert got == expected


def test_daily_late_share(spark, folder):
    expected = {}
    for _, fields, outcome, bus in _records(folder):
        if outcome != "ok":
            continue
        t = _order_time(fields[4])
        day = dt.datetime(t.year, t.month, t.day)
        rec, late = expected.get(day, (0, 0))
        expected[day] = (rec + 1, late + ((bus - t) > dt.timedelta(minutes=10)))
    got = {r.day: (r.records, r.late, r.late_share) for r in messages.daily_late_share(spark, folder).collect()}
    assert {d: v[:2] for d, v in got.items()} == expected
    for records, late, share in got.values():
        assert share == pytest.approx(late / records)


def test_product_sales_and_kpi_from_messages(spark, folder):
    sales, revenues = {}, []
    for _, fields, outcome, _ in _records(folder):
        if outcome != "ok":
            continue
        _, product, price, quantity, _ = fields
        revenue = price * quantity if price is not None and quantity is not None else None
        total, orders = sales.get(product, (None, 0))
        if revenue is not None:
            total = (total or 0) + revenue
            revenues.append(revenue)
        sales[product] = (total, orders + 1)
    got = {r.product: (r.total_sales, r.total_orders)
           for r in messages.product_sales_from_messages(spark, folder).collect()}
    assert got == sales
    kpi = messages.kpi_from_messages(spark, folder).first()
    assert kpi.total_revenue == sum(revenues)
    assert kpi.total_orders == sum(n for _, n in sales.values())
    assert kpi.avg_order_value == pytest.approx(sum(revenues) / len(revenues))


def test_export_reader_and_record_de_duplication(spark, folder):
    from ordertally.sources import messages as bus

    export = bus.read_messages(spark, f"{folder}/order_messages.parquet")
    distinct = bus.distinct_records(export)
    keys = ["topic", "partition", "offset"]
    assert distinct.count() == export.select(*keys).distinct().count()
    assert distinct.groupBy(*keys).count().where("count > 1").count() == 0


def test_each_body_is_parsed_once(spark):
    records = spark.createDataFrame([("t", 0, 0, b"{}")], "topic string, partition int, offset bigint, value binary")
    plan = cleaning.parse_messages(records)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_each_order_time_is_read_once_for_silver_and_rejects(spark):
    records = spark.createDataFrame([("t", 0, 0, b"{}")], "topic string, partition int, offset bigint, value binary")
    plan = cleaning.classify_records(records)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("yyyy-MM-dd HH:mm:ss[.SSSSSS] XX") == 1


def test_each_order_time_is_read_once_when_cleaning(spark):
    records = spark.createDataFrame([("t", 0, 0, b"{}")], "topic string, partition int, offset bigint, value binary")
    plan = cleaning.clean_orders(cleaning.parse_messages(records))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("yyyy-MM-dd HH:mm:ss[.SSSSSS] XX") == 1


def test_texts_are_decoded_and_order_times_read_in_compiled_steps(spark):
    records = spark.createDataFrame([("t", 0, 0, b"{}")], "topic string, partition int, offset bigint, value binary")
    plan = cleaning.clean_orders(cleaning.parse_messages(records))._jdf.queryExecution().optimizedPlan().toString()
    interpreted = [line for line in plan.splitlines() if "Generate " in line]
    assert len(interpreted) == 2 and "makeValid" in plan
    assert not any("makeValid" in line or "yyyy-MM-dd" in line or "lambda" in line for line in interpreted)
