"""Streaming jobs over a data folder's message export, run as bounded (available-now) streams.

Each job starts its Structured Streaming query over the export, lets it
process everything available, and returns the table the query maintains, read
back. State partitions are sized to the cluster when a stream starts (see
``streaming.ingest.state_partitions``). On a cluster the same
``ordertally.streaming`` calls run unbounded against the live topic
(``trigger=None``, ``fmt="kafka"`` on the source).
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from ordertally.plans import inputs
from ordertally.schemas import BRONZE_RECORD, GOLD_SCHEMAS, LATE_ORDERS, ORDERS_TABLE, SILVER_RECORD
from ordertally.sources import tables
from ordertally.sources.messages import read_message_stream
from ordertally.streaming import ingest, live
from ordertally.workspace import run_folder

AVAILABLE_NOW = ingest.AVAILABLE_NOW


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_message_stream(spark, inputs.table_path(data_dir, inputs.MESSAGES))


def _sized(spark: SparkSession) -> AbstractContextManager:
    """Start a stream with state partitions sized to the cluster's cores."""
    return ingest.state_partitions(spark, ingest.cluster_partitions(spark))


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export into an orders table (parsed, nothing cleaned) and read the table back."""
    root = run_folder(spark, "stream_ingest")
    with _sized(spark):
        q = ingest.start_ingest(_stream(spark, data_dir), f"{root}/orders", f"{root}/checkpoint",
                                trigger=AVAILABLE_NOW)
    ingest.await_bounded(q)
    return tables.read_table(spark, f"{root}/orders", schema=ORDERS_TABLE)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every distinct raw record, unparsed, into a bronze table and read it back."""
    root = run_folder(spark, "bronze")
    with _sized(spark):
        q = ingest.start_bronze(_stream(spark, data_dir), f"{root}/bronze", f"{root}/checkpoint",
                                trigger=AVAILABLE_NOW)
    ingest.await_bounded(q)
    return tables.read_table(spark, f"{root}/bronze", schema=BRONZE_RECORD)


def stream_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export into a silver table and a rejects table; return the silver table."""
    root = run_folder(spark, "stream_clean")
    with _sized(spark):
        q = ingest.start_clean_split(_stream(spark, data_dir), f"{root}/silver", f"{root}/rejects",
                                     f"{root}/checkpoint", trigger=AVAILABLE_NOW)
    ingest.await_bounded(q)
    return tables.read_result(spark, f"{root}/silver", SILVER_RECORD)


def stream_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export into the live KPI row (complete mode) and read the row back."""
    root = run_folder(spark, "stream_kpi")
    with _sized(spark):
        q = live.start_kpi(_stream(spark, data_dir), f"{root}/kpi", f"{root}/checkpoint", trigger=AVAILABLE_NOW)
    ingest.await_bounded(q)
    return tables.read_result(spark, f"{root}/kpi", GOLD_SCHEMAS["kpi"])


def stream_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export into live revenue and orders per product and read the table back."""
    root = run_folder(spark, "stream_sales")
    with _sized(spark):
        q = live.start_product_sales(_stream(spark, data_dir), f"{root}/product_sales", f"{root}/checkpoint",
                                     trigger=AVAILABLE_NOW)
    ingest.await_bounded(q)
    return tables.read_result(spark, f"{root}/product_sales", GOLD_SCHEMAS["product_sales"])


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export into the live top five products by revenue and read the ranking back."""
    root = run_folder(spark, "stream_top")
    with _sized(spark):
        q = live.start_top_products(_stream(spark, data_dir), f"{root}/top_products", f"{root}/checkpoint",
                                    trigger=AVAILABLE_NOW)
    ingest.await_bounded(q)
    return tables.read_result(spark, f"{root}/top_products", GOLD_SCHEMAS["top_products"])


def stream_orders_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export into live order counts per minute of order time; late orders count in their minute."""
    root = run_folder(spark, "stream_opm")
    with _sized(spark):
        q = live.start_orders_per_minute(_stream(spark, data_dir), f"{root}/changes", f"{root}/checkpoint",
                                         trigger=AVAILABLE_NOW)
    ingest.await_bounded(q)
    return live.latest_rows(spark, f"{root}/changes", ["start_time"], GOLD_SCHEMAS["orders_per_minute"])


def stream_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export into live revenue per minute of order time; late orders count in their minute."""
    root = run_folder(spark, "stream_trend")
    with _sized(spark):
        q = live.start_revenue_trend(_stream(spark, data_dir), f"{root}/changes", f"{root}/checkpoint",
                                     trigger=AVAILABLE_NOW)
    ingest.await_bounded(q)
    return live.latest_rows(spark, f"{root}/changes", ["start_time"], GOLD_SCHEMAS["revenue_trend"])


def stream_trend_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute revenue finalized by a ten-minute watermark on order time."""
    root = run_folder(spark, "stream_watermarked")
    with _sized(spark):
        q = live.start_watermarked_trend(_stream(spark, data_dir), f"{root}/trend", f"{root}/checkpoint",
                                         trigger=AVAILABLE_NOW)
    ingest.await_bounded(q)
    return tables.read_result(spark, f"{root}/trend", GOLD_SCHEMAS["revenue_trend"])


def stream_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bus minute: cleaned records, those lagging their order time by over ten minutes, the largest lag."""
    root = run_folder(spark, "stream_late")
    with _sized(spark):
        q = live.start_late_orders(_stream(spark, data_dir), f"{root}/changes", f"{root}/checkpoint",
                                   trigger=AVAILABLE_NOW)
    ingest.await_bounded(q)
    return live.latest_rows(spark, f"{root}/changes", ["bus_minute"], LATE_ORDERS)
