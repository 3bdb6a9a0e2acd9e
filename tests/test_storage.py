"""Jobs that write: the gold refresh reconciles, round trips give back what was written."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows
from ordertally.operators import cleaning, metrics
from ordertally.plans import increments, inputs, messages, refresh, reports, storage
from ordertally.schemas import PRODUCT_SALES, REVENUE_TREND
from ordertally.sources import tables


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


@pytest.fixture(scope="module")
def gold(spark, sf001):
    root = tempfile.mkdtemp(prefix="gold-")
    report = refresh.refresh_gold(spark, inputs.orders(spark, sf001), root)
    return root, {r.table_name: r for r in report.collect()}


def test_gold_tables_reconcile(spark, sf001, gold):
    _, report = gold
    clean = reports.cleaned(spark, sf001)
    total, count = clean.agg(F.sum("revenue"), F.count(F.lit(1))).first()
    assert set(report) == set(refresh.GOLD_TABLES)
    assert {r.revenue for r in report.values() if r.revenue is not None} == {total}
    assert {r.orders for r in report.values() if r.orders is not None} == {count}
    assert report["product_sales"].row_count == report["top_products"].row_count
    assert report["orders_per_minute"].row_count == report["revenue_trend"].row_count
    assert report["avg_order_value"].revenue is None and report["total_revenue"].orders is None


def test_gold_tables_equal_direct_metrics(spark, sf001, gold):
    root, _ = gold
    clean = reports.cleaned(spark, sf001)
    paths = refresh.gold_paths(root)
    for name, direct in (("product_sales", metrics.product_sales(clean)), ("kpi", metrics.kpi(clean)),
                         ("revenue_trend", metrics.revenue_trend(clean)),
                         ("orders_per_minute", metrics.orders_per_minute(clean)),
                         ("top_products", metrics.top_products(metrics.product_sales(clean))),
                         ("avg_order_value", metrics.avg_order_value(clean))):
        assert_same_rows(spark.read.parquet(paths[name]).toPandas(), direct.toPandas())


def test_each_extract_is_one_headed_csv_file(spark, gold):
    root, _ = gold
    for name, path in refresh.extract_paths(root).items():
        parts = glob.glob(os.path.join(_local(path), "*.csv"))
        assert len(parts) == 1, name
        with open(parts[0], encoding="utf-8") as fh:
            header = fh.readline().strip()
        assert header == ",".join(spark.read.parquet(refresh.gold_paths(root)[name]).columns)


def test_csv_extract_keeps_awkward_product_names(spark):
    # Made-up product names with a comma, quotes, non-ASCII letters, an empty name and a null.
    rows = [("Lamp, large", 10, 1), ('The "Best" Kettle', 20, 2), ("Crème Brûlée Set", 30, 3),
            ("", 40, 4), (None, 50, 5), ("back\\slash", None, 6), ("  outer blanks ", 70, 7)]
    df = spark.createDataFrame(rows, PRODUCT_SALES)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "product_sales")
    tables.export_csv(df, path, ["product"])
    back = tables.read_extract(spark, path, PRODUCT_SALES)
    assert_same_rows(back.toPandas(), df.toPandas())


def test_read_extract_tolerates_missing_and_empty_folders(spark):
    base = tempfile.mkdtemp(prefix="extract-")
    missing = tables.read_extract(spark, os.path.join(base, "nothing-here"), REVENUE_TREND)
    assert missing.count() == 0 and missing.schema == REVENUE_TREND
    os.makedirs(os.path.join(base, "empty"))
    with open(os.path.join(base, "empty", "notes.txt"), "w") as fh:
        fh.write("no csv here\n")
    empty = tables.read_extract(spark, os.path.join(base, "empty"), REVENUE_TREND)
    assert empty.count() == 0


def test_table_roundtrip_overwrites(spark, sf001):
    got = storage.table_roundtrip(spark, sf001)
    expected = reports.cleaned(spark, sf001)
    assert got.schema == expected.schema
    assert_same_rows(got.toPandas(), expected.toPandas())


def test_published_messages_parse_back_to_the_orders(spark, sf001):
    published = storage.publish_orders(spark, sf001)
    back = cleaning.clean_orders(cleaning.parse_records(published))
    assert_same_rows(back.toPandas(), reports.cleaned(spark, sf001).toPandas())


def test_batch_ingest_equals_parsed_records(spark, sf001):
    got = storage.batch_ingest(spark, sf001)
    expected = messages.parse_messages(spark, sf001).drop("topic", "partition", "offset")
    assert_same_rows(got.toPandas(), expected.toPandas())


def test_every_record_lands_in_silver_or_rejects(spark, sf001):
    root = tempfile.mkdtemp(prefix="split-")
    msgs = spark.read.parquet(f"{sf001}/order_messages.parquet")
    refresh.split_silver_rejects(msgs, f"{root}/silver", f"{root}/rejects")
    silver = spark.read.parquet(f"{root}/silver")
    rejects = spark.read.parquet(f"{root}/rejects")
    keys = ["topic", "partition", "offset"]
    distinct = msgs.select(*keys).distinct().count()
    assert silver.count() + rejects.count() == distinct
    assert silver.select(*keys).union(rejects.select(*keys)).distinct().count() == distinct
    assert set(r.reason for r in rejects.select("reason").distinct().collect()) <= {
        "bad_body", "missing_timestamp", "bad_timestamp"}
    expected = cleaning.clean_orders(cleaning.parse_messages(msgs.dropDuplicates(keys)))
    assert_same_rows(silver.select(*cleaning.SILVER_COLUMNS).toPandas(), expected.toPandas())


def test_refresh_of_an_empty_table(spark):
    from ordertally.schemas import ORDERS_TABLE

    root = tempfile.mkdtemp(prefix="gold-empty-")
    empty = spark.createDataFrame([], ORDERS_TABLE)
    report = {r.table_name: r for r in refresh.refresh_gold(spark, empty, root).collect()}
    assert report["kpi"].row_count == 1 and report["product_sales"].row_count == 0
    kpi = spark.read.parquet(refresh.gold_paths(root)["kpi"]).first()
    assert tuple(kpi) == (None, 0, None)


def test_text_message_folder_round_trip(spark, sf001):
    from ordertally.sources import messages as bus

    folder = os.path.join(tempfile.mkdtemp(prefix="lines-"), "messages")
    clean = reports.cleaned(spark, sf001)
    bus.publish_messages(bus.orders_as_messages(clean), folder, fmt="text")
    back = cleaning.clean_orders(cleaning.parse_records(bus.read_message_lines(spark, folder)))
    assert_same_rows(back.toPandas(), clean.toPandas())


def test_refresh_after_ingest_covers_every_writer(spark, sf001):
    root = tempfile.mkdtemp(prefix="refresh-")
    orders_path, out = f"{root}/orders", f"{root}/out"
    orders = inputs.orders(spark, sf001)
    orders.write.parquet(orders_path)
    refresh.refresh_gold(spark, spark.read.parquet(orders_path), out)
    orders.limit(50).write.mode("append").parquet(orders_path)  # another writer, between two refreshes
    msgs = spark.read.parquet(f"{sf001}/order_messages.parquet")
    increments.ingest_and_refresh(spark, msgs, orders_path, out)

    clean = cleaning.clean_orders(spark.read.parquet(orders_path))
    paths = refresh.gold_paths(out)
    for name, direct in (("product_sales", metrics.product_sales(clean)), ("kpi", metrics.kpi(clean)),
                         ("revenue_trend", metrics.revenue_trend(clean)),
                         ("orders_per_minute", metrics.orders_per_minute(clean))):
        assert_same_rows(spark.read.parquet(paths[name]).toPandas(), direct.toPandas())
    assert spark.read.parquet(orders_path).count() == orders.count() + 50 + refresh.parsed_records(msgs).count()
