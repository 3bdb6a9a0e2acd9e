"""Live metrics over a message stream, kept up to date micro-batch by micro-batch.

* Whole-result metrics (the KPI row, sales per product, the top five) use
  complete mode: their state is one row, or one row per product, and each
  micro-batch overwrites the result table with the new totals.
* Per-bucket metrics use update mode: only buckets a micro-batch changed are
  written, into a change log partitioned by micro-batch; the current table is
  the latest row of every bucket (``latest_rows``). Late orders are counted in
  their own bucket however late they are, so this state grows with the number
  of buckets (time), never with the number of orders.
* ``start_watermarked_trend`` is the bounded-state alternative: a watermark on
  order time finalizes each bucket once, appends it, and drops orders that
  arrive after their bucket was finalized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ordertally.operators import cleaning, metrics
from ordertally.sources import tables
from ordertally.streaming.ingest import parsed_stream, with_trigger

MINUTE = "1 minute"


def clean_stream(messages: DataFrame, salt_buckets: int | None = None) -> DataFrame:
    """Cleaned orders of the distinct records of a message stream, with the record's ``bus_time``.

    ``salt_buckets`` tunes the de-duplication (see
    ``sources.messages.distinct_record_stream``); every ``start_*`` query below
    passes its ``salt_buckets`` through.
    """
    return cleaning.clean_orders(parsed_stream(messages, salt_buckets))


def _overwrite_each_batch(path: str, fmt: str, shape=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = shape(batch) if shape else batch
        out.write.format(fmt).mode("overwrite").save(path)
    return write


def _append_changes(path: str, fmt: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.format(fmt).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").save(path))
    return write


def _start(result: DataFrame, mode: str, sink, checkpoint: str, trigger: str | None) -> StreamingQuery:
    writer = result.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def start_kpi(messages: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
              salt_buckets: int | None = None,
              trigger: str | None = None) -> StreamingQuery:
    """The KPI row over every order so far, rewritten after each micro-batch."""
    return _start(metrics.kpi(clean_stream(messages, salt_buckets=salt_buckets)), "complete",
                  _overwrite_each_batch(path, fmt),
                  checkpoint, trigger)


def start_product_sales(messages: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                        salt_buckets: int | None = None,
                        trigger: str | None = None) -> StreamingQuery:
    """Revenue and orders per product over every order so far, rewritten after each micro-batch."""
    return _start(metrics.product_sales(clean_stream(messages, salt_buckets=salt_buckets)), "complete",
                  _overwrite_each_batch(path, fmt),
                  checkpoint, trigger)


def start_top_products(messages: DataFrame, path: str, checkpoint: str, n: int = 5, fmt: str = "parquet",
                       salt_buckets: int | None = None,
                       trigger: str | None = None) -> StreamingQuery:
    """The ranking of the ``n`` best-selling products, refreshed after each micro-batch."""
    sink = _overwrite_each_batch(path, fmt, lambda sales: metrics.top_n(sales, n, "total_sales"))
    sales = metrics.product_sales(clean_stream(messages, salt_buckets=salt_buckets))
    return _start(sales, "complete", sink, checkpoint, trigger)


def _bucket_aggregate(clean: DataFrame, measure: str) -> DataFrame:
    bucket = F.window("timestamp", MINUTE)
    if measure == "orders":
        agg = clean.groupBy(bucket.alias("w")).agg(F.count(F.lit(1)).alias("order_count"))
        value = "order_count"
    else:
        agg = clean.groupBy(bucket.alias("w")).agg(F.sum("revenue").alias("revenue"))
        value = "revenue"
    return agg.select(F.col("w.start").alias("start_time"), F.col("w.end").alias("end_time"), value)


def start_orders_per_minute(messages: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                            salt_buckets: int | None = None,
                            trigger: str | None = None) -> StreamingQuery:
    """Orders per minute of order time; every changed bucket is written after each micro-batch."""
    buckets = _bucket_aggregate(clean_stream(messages, salt_buckets=salt_buckets), "orders")
    return _start(buckets, "update", _append_changes(path, fmt),
                  checkpoint, trigger)


def start_revenue_trend(messages: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                        salt_buckets: int | None = None,
                        trigger: str | None = None) -> StreamingQuery:
    """Revenue per minute of order time; every changed bucket is written after each micro-batch."""
    buckets = _bucket_aggregate(clean_stream(messages, salt_buckets=salt_buckets), "revenue")
    return _start(buckets, "update", _append_changes(path, fmt),
                  checkpoint, trigger)


def start_watermarked_trend(messages: DataFrame, path: str, checkpoint: str, delay: str = "10 minutes",
                            fmt: str = "parquet", trigger: str | None = None) -> StreamingQuery:
    """Revenue per minute, each bucket appended once after the watermark (max order time - ``delay``) passes it.

    Order time is the only event time of this query: records are parsed and
    cleaned first, then de-duplicated and aggregated under one watermark, so an
    order older than the watermark is dropped by both steps alike.
    """
    parsed = cleaning.parse_records(messages, ["topic", "partition", "offset"])
    clean = cleaning.clean_orders(parsed).withWatermark("timestamp", delay)
    distinct = clean.dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
    trend = distinct.groupBy(F.window("timestamp", MINUTE).alias("w")).agg(F.sum("revenue").alias("revenue"))
    out = trend.select(F.col("w.start").alias("start_time"), F.col("w.end").alias("end_time"), "revenue")
    writer = out.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start(path)


def start_late_orders(messages: DataFrame, path: str, checkpoint: str, late_after_seconds: int = 600,
                      fmt: str = "parquet", trigger: str | None = None,
                      salt_buckets: int | None = None) -> StreamingQuery:
    """Per bus minute: cleaned records, how many lag their order time by more than the limit, and the largest lag.

    The state is one row per bus minute, so it grows with time, not with orders.
    """
    clean = clean_stream(messages, salt_buckets=salt_buckets)
    lag = (F.unix_micros("bus_time") - F.unix_micros("timestamp")).cast("double") / F.lit(1_000_000.0)
    per_minute = clean.groupBy(F.window("bus_time", MINUTE).alias("w")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(lag > F.lit(float(late_after_seconds)), True)).alias("late"),
        F.max(lag).alias("max_lag_seconds"),
    )
    out = per_minute.select(F.col("w.start").alias("bus_minute"), "records", "late", "max_lag_seconds")
    return _start(out, "update", _append_changes(path, fmt), checkpoint, trigger)


def latest_rows(spark: SparkSession, path: str, keys: list[str], schema: StructType, fmt: str = "parquet") -> DataFrame:
    """The current table behind a change log: for every key, its row from the latest micro-batch."""
    log = tables.read_result(spark, path, StructType(schema.fields + [StructField("batch_id", LongType())]), fmt)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
