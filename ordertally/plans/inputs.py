"""The input tables of a data folder, read with their declared schemas.

A data folder holds ``order_messages`` (a message-bus export), ``silver_orders``
(the orders table an ingest appended), ``view_requests`` (dashboard requests)
and ``view_ranges`` (the time ranges they look at), one Parquet table each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertally.schemas import BUS_RECORD, ORDERS_TABLE, VIEW_RANGE, VIEW_REQUEST

MESSAGES = "order_messages"
ORDERS = "silver_orders"
REQUESTS = "view_requests"
RANGES = "view_ranges"


def table_path(data_dir: str, name: str) -> str:
    """Path of one input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders table: order_id, product, price, quantity and the order time as sent (text)."""
    return spark.read.schema(ORDERS_TABLE).parquet(table_path(data_dir, ORDERS))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message export in the bus source's layout."""
    return spark.read.schema(BUS_RECORD).parquet(table_path(data_dir, MESSAGES))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard requests: product filter, sort, top-N and forecast horizon per request."""
    return spark.read.schema(VIEW_REQUEST).parquet(table_path(data_dir, REQUESTS))


def ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time range each dashboard request looks at; an open side is null."""
    return spark.read.schema(VIEW_RANGE).parquet(table_path(data_dir, RANGES))
