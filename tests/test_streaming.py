"""Streaming ingest and live metrics end where the batch computation ends, and restarts lose nothing."""

from __future__ import annotations

import tempfile
import time

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows
from ordertally.operators import metrics
from ordertally.plans import live, messages, storage
from ordertally.schemas import BUS_RECORD, GOLD_SCHEMAS
from ordertally.sources.messages import read_message_stream
from ordertally.streaming import ingest
from ordertally.streaming import live as live_stream


def test_stream_ingest_equals_batch_ingest(spark, sf001):
    assert_same_rows(live.stream_ingest(spark, sf001).toPandas(), storage.batch_ingest(spark, sf001).toPandas())


def test_bodies_are_parsed_after_copies_are_removed(spark, sf001):
    root = tempfile.mkdtemp(prefix="parse-late-")
    stream = read_message_stream(spark, f"{sf001}/order_messages.parquet")
    q = ingest.start_ingest(stream, f"{root}/orders", f"{root}/ck", trigger=ingest.AVAILABLE_NOW)
    ingest.await_bounded(q)
    plan = q._jsq.explainInternal(False)  # the last step comes first
    assert 0 <= plan.index("from_json(") < plan.index("InPandasWithState")


def test_bronze_keeps_every_distinct_record_unparsed(spark, sf001):
    bronze = live.bronze_ingest(spark, sf001)
    msgs = spark.read.parquet(f"{sf001}/order_messages.parquet").dropDuplicates(["topic", "partition", "offset"])
    expected = msgs.select("topic", "partition", "offset", F.col("timestamp").alias("bus_time"), "value")
    assert_same_rows(bronze.toPandas(), expected.toPandas())


def test_restart_resumes_without_loss_or_repeats(spark, sf001):
    root = tempfile.mkdtemp(prefix="restart-")
    msgs = spark.read.parquet(f"{sf001}/order_messages.parquet")
    mid = msgs.groupBy("partition").agg(F.expr("percentile(offset, 0.5)").alias("mid"))
    marked = msgs.join(mid, "partition")
    landing, table, checkpoint = f"{root}/landing", f"{root}/orders", f"{root}/checkpoint"
    sizes = []
    for arrival, cond in ((1, F.col("offset") <= F.col("mid")), (2, F.col("offset") > F.col("mid")), (3, None)):
        if cond is not None:
            marked.where(cond).select(*BUS_RECORD.fieldNames()).write.parquet(f"{landing}/arrival={arrival}")
        q = ingest.start_ingest(read_message_stream(spark, landing), table, checkpoint, trigger=ingest.AVAILABLE_NOW)
        ingest.await_bounded(q)
        sizes.append(spark.read.parquet(table).count())
    assert sizes[1] == sizes[2]
    assert_same_rows(spark.read.parquet(table).toPandas(), storage.batch_ingest(spark, sf001).toPandas())


@pytest.mark.parametrize("stream,batch", [
    (live.stream_kpi, messages.kpi_from_messages),
    (live.stream_product_sales, messages.product_sales_from_messages),
])
def test_live_totals_equal_batch(spark, sf001, stream, batch):
    assert_same_rows(stream(spark, sf001).toPandas(), batch(spark, sf001).toPandas())


def test_live_buckets_equal_batch(spark, sf001):
    batch = messages.revenue_trend_from_messages(spark, sf001)
    assert_same_rows(live.stream_orders_per_minute(spark, sf001).toPandas(),
                     batch.select("start_time", "end_time", "order_count").toPandas())
    assert_same_rows(live.stream_revenue_trend(spark, sf001).toPandas(),
                     batch.select("start_time", "end_time", "revenue").toPandas())


def test_live_top_products(spark, sf001):
    expected = metrics.top_n(messages.product_sales_from_messages(spark, sf001), 5)
    assert_same_rows(live.stream_top_products(spark, sf001).toPandas(), expected.toPandas())


def test_stream_clean_equals_batch_split(spark, sf001):
    assert_same_rows(live.stream_clean_orders(spark, sf001).toPandas(), storage.silver_rejects(spark, sf001).toPandas())


def test_late_orders_per_bus_minute(spark, sf001):
    got = live.stream_late_orders(spark, sf001).toPandas()
    records = messages.cleaned_records(spark.read.parquet(f"{sf001}/order_messages.parquet"))
    msgs = spark.read.parquet(f"{sf001}/order_messages.parquet").dropDuplicates(["topic", "partition", "offset"])
    joined = records.join(msgs.select("topic", "partition", "offset", F.col("timestamp").alias("bus_time")),
                          ["topic", "partition", "offset"])
    lag = (F.unix_micros("bus_time") - F.unix_micros("timestamp")) / F.lit(1e6)
    expected = joined.groupBy(F.window("bus_time", "1 minute").start.alias("bus_minute")).agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(lag > 600, 1)).alias("late"),
        F.max(lag).alias("max_lag_seconds"))
    assert_same_rows(got, expected.toPandas())


def _bodies(spark, rows, offset0):
    # Made-up orders for the watermark test: (order time text, price).
    data = [("orders", 0, offset0 + i, None, 0, None,
             f'{{"order_id": {i}, "product": "P", "price": {p}, "quantity": 1, "timestamp": "{t}"}}'.encode())
            for i, (t, p) in enumerate(rows)]
    return spark.createDataFrame(data, BUS_RECORD)


def test_watermark_drops_an_order_arriving_after_its_bucket_closed(spark):
    root = tempfile.mkdtemp(prefix="late-")
    landing = f"{root}/landing"
    # Three arrivals, one micro-batch each; the watermark (latest order time less ten minutes) only
    # applies to a micro-batch as the micro-batches before it left it, so the late order comes third.
    arrivals = [[("2024-01-01 10:00:10", 5), ("2024-01-01 10:30:00", 7)], [("2024-01-01 10:31:00", 1)],
                [("2024-01-01 10:00:20", 100)]]
    for i, rows in enumerate(arrivals):
        _bodies(spark, rows, 10 * i).coalesce(1).write.parquet(f"{landing}/a={i}")
        time.sleep(1.5)  # the file source takes files in modification-time order
    stream = read_message_stream(spark, landing, max_files_per_trigger=1)
    q = live_stream.start_watermarked_trend(stream, f"{root}/wm", f"{root}/wm_ck", trigger=ingest.AVAILABLE_NOW)
    ingest.await_bounded(q)
    stream = read_message_stream(spark, landing, max_files_per_trigger=1)
    q = live_stream.start_revenue_trend(stream, f"{root}/all", f"{root}/all_ck", trigger=ingest.AVAILABLE_NOW)
    ingest.await_bounded(q)
    watermarked = {r.start_time.strftime("%H:%M"): r.revenue for r in spark.read.parquet(f"{root}/wm").collect()}
    complete = {r.start_time.strftime("%H:%M"): r.revenue
                for r in live_stream.latest_rows(spark, f"{root}/all", ["start_time"], GOLD_SCHEMAS["revenue_trend"]).collect()}
    assert watermarked.get("10:00") == 5
    assert complete["10:00"] == 105 and complete["10:31"] == 1


def test_a_flood_of_copies_gives_one_row_per_record(spark, sf001):
    root = tempfile.mkdtemp(prefix="flood-")
    msgs = spark.read.parquet(f"{sf001}/order_messages.parquet")
    # Made-up flood: one record copied 2,000 times into the export.
    hot = msgs.limit(1).select("*", F.explode(F.sequence(F.lit(1), F.lit(2000))).alias("_copy")).drop("_copy")
    msgs.unionByName(hot).write.parquet(f"{root}/landing/part=1")
    stream = read_message_stream(spark, f"{root}/landing")
    q = ingest.start_ingest(stream, f"{root}/orders", f"{root}/ck", trigger=ingest.AVAILABLE_NOW)
    ingest.await_bounded(q)
    assert_same_rows(spark.read.parquet(f"{root}/orders").toPandas(), storage.batch_ingest(spark, sf001).toPandas())
    q = live_stream.start_kpi(stream, f"{root}/kpi", f"{root}/kpi_ck", trigger=ingest.AVAILABLE_NOW, salt_buckets=8)
    ingest.await_bounded(q)
    assert_same_rows(spark.read.parquet(f"{root}/kpi").toPandas(), messages.kpi_from_messages(spark, sf001).toPandas())


def test_state_partitions_apply_at_start_and_restore_the_session(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    root = tempfile.mkdtemp(prefix="sized-")
    with ingest.state_partitions(spark, 3):
        q = live_stream.start_kpi(read_message_stream(spark, f"{sf001}/order_messages.parquet"), f"{root}/kpi",
                                  f"{root}/ck", trigger=ingest.AVAILABLE_NOW)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    ingest.await_bounded(q)
    instances = {op["numStateStoreInstances"] for p in q.recentProgress for op in p["stateOperators"]}
    assert instances == {3, 1}  # keyed de-duplication state: 3; the global KPI aggregate: one partition


def test_a_copy_in_a_later_run_counts_once(spark, sf001):
    root = tempfile.mkdtemp(prefix="late-copy-")
    some = spark.read.schema(BUS_RECORD).parquet(f"{sf001}/order_messages.parquet").limit(300)
    for arrival in (1, 2):
        some.write.parquet(f"{root}/landing/arrival={arrival}")
        with ingest.state_partitions(spark, 4):
            q = ingest.start_ingest(read_message_stream(spark, f"{root}/landing"), f"{root}/orders", f"{root}/ck",
                                    trigger=ingest.AVAILABLE_NOW)
        ingest.await_bounded(q)
    assert spark.read.parquet(f"{root}/orders").count() == some.select("topic", "partition", "offset").distinct().count()


@pytest.mark.parametrize("stream", [
    live.stream_ingest, live.stream_clean_orders, live.stream_orders_per_minute, live.stream_revenue_trend,
    live.stream_late_orders, live.stream_product_sales,
])
def test_an_empty_export_gives_an_empty_table(spark, stream):
    root = tempfile.mkdtemp(prefix="empty-export-")
    spark.createDataFrame([], BUS_RECORD).write.parquet(f"{root}/order_messages.parquet")
    assert stream(spark, root).count() == 0
