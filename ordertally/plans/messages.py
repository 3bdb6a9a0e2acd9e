"""Batch queries over a message-bus export: parse, validate and aggregate orders end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.functions import orders as fx
from ordertally.operators import cleaning, lateness, metrics, plausibility
from ordertally.plans import inputs
from ordertally.schemas import RECORD_KEY


def distinct_parsed(messages: DataFrame) -> DataFrame:
    """Parsed records, one row per (topic, partition, offset).

    Copies of a record are identical rows, so they parse to identical rows:
    removing them *after* parsing shuffles a few typed columns instead of the
    message bodies, and as a hash aggregate over whole rows (partial before the
    shuffle) rather than a sort-based keep-first.
    """
    return cleaning.parse_messages(messages).distinct()


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct record: its topic, partition, offset and the five parsed order fields."""
    return distinct_parsed(inputs.messages(spark, data_dir))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records counted by parse outcome: bad_body, missing_timestamp, bad_timestamp or ok."""
    return cleaning.reject_summary(inputs.messages(spark, data_dir))


CLEAN_COLUMNS = ["order_id", "product", "price", "quantity", "timestamp", "revenue"]


def cleaned_records(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Cleaned orders of distinct records: the record key and ``columns`` (all clean columns by default).

    Cleaning is a filter, so it runs before de-duplication, and only the
    columns the caller needs are kept: the shuffle carries the narrow typed
    rows that survive, never the bodies.
    """
    keep = RECORD_KEY + list(columns or CLEAN_COLUMNS)
    return cleaning.clean_orders(cleaning.parse_messages(messages)).select(*keep).distinct()


def product_sales_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders per product, end to end from raw messages."""
    return metrics.product_sales(cleaned_records(inputs.messages(spark, data_dir), ["product", "revenue"]))


def kpi_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI row, end to end from raw messages."""
    return metrics.kpi(cleaned_records(inputs.messages(spark, data_dir), ["revenue"]))


def revenue_trend_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and order count per minute of order time (not bus time), from raw messages."""
    clean = cleaned_records(inputs.messages(spark, data_dir), ["timestamp", "revenue"])
    return metrics.trend_with_orders(clean, metrics.MINUTE)


def daily_late_share(spark: SparkSession, data_dir: str, late_after_seconds: int = 600) -> DataFrame:
    """Per UTC day of order time: cleaned records, those that reached the bus late, and their share.

    A record is late when its bus time is more than ``late_after_seconds`` after
    its order time -- the figure that sizes a streaming watermark. The bus time
    of a record is the same in all its copies, so it rides along the de-duplication.
    """
    msgs = inputs.messages(spark, data_dir)
    parsed = cleaning.parse_records(msgs.withColumnRenamed("timestamp", "bus_time"), RECORD_KEY + ["bus_time"])
    clean = cleaning.clean_orders(parsed).select(*RECORD_KEY, "bus_time", "timestamp").distinct()
    lag = F.unix_micros("bus_time") - F.unix_micros("timestamp")
    day = fx.bucket_start("timestamp", 86_400)
    return clean.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(lag > F.lit(late_after_seconds * 1_000_000), True)).alias("late"),
    ).withColumn("late_share", F.col("late") / F.col("records"))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the revenue of the stored orders to that of the newly arrived ones: what units and prices did, per product."""
    later = cleaned_records(inputs.messages(spark, data_dir), ["product", "quantity", "revenue"])
    return plausibility.revenue_bridge(cleaning.clean_orders(inputs.orders(spark, data_dir)), later)


def open_hour_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hour's orders as received by its end, as estimated then, and as known after late ones arrived."""
    renamed = inputs.messages(spark, data_dir).withColumnRenamed("timestamp", "bus_time")
    orders = cleaning.clean_orders(cleaning.parse_records(renamed, [*RECORD_KEY, "bus_time"]))
    return lateness.open_hour_estimates(orders.select(*RECORD_KEY, "bus_time", "timestamp").distinct())
