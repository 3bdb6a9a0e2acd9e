"""Refreshing the gold tables from the files that are new in the orders table.

Table files never change once written; writers only add or remove some. Each
refresh aggregates the files it has not seen into (product, minute) totals, an
*increment*, and then notes in a log which files it holds. Gold is published
from all increments in the log. What is summed up and what is noted therefore
always agree: a refresh that stops before its log entry leaves an increment that
nobody reads, and one that stops after it is completed by the next.

A file that has gone (a rewritten or compacted table) makes the next refresh
start over. So that refreshes stay fast, many increments are merged into one
from time to time, without reading the orders again.
"""

from __future__ import annotations

import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from ordertally.operators import cleaning, metrics
from ordertally.plans import refresh
from ordertally.schemas import GOLD_SCHEMAS, GOLD_STAGING, ORDERS_TABLE
from ordertally.sources import tables

MERGED_AFTER = 50
_LOG = StructType([
    StructField("sequence", LongType()),
    StructField("increment", StringType()),
    StructField("starts_over", BooleanType()),
    StructField("files", ArrayType(StringType())),
])


def _log(spark: SparkSession, root: str) -> list:
    """The log's entries since the last one that starts over, in order: as many as there are increments to read."""
    entries = sorted(tables.read_result(spark, f"{root}/log", _LOG).collect(), key=lambda e: e.sequence)
    first = max((k for k, e in enumerate(entries) if e.starts_over), default=0)
    return entries[first:]


def _increments(spark: SparkSession, root: str, entries: list) -> DataFrame:
    """The totals of all given increments; a product and minute can have a row in each."""
    parts = [tables.read_table(spark, f"{root}/increments/{e.increment}", schema=GOLD_STAGING) for e in entries]
    return reduce(DataFrame.unionByName, parts)


def fold_in(spark: SparkSession, orders_path: str, root: str, merged_after: int = MERGED_AFTER) -> DataFrame:
    """Bring the increments under ``root`` up to date with a Parquet orders table and return all their totals.

    One refresh at a time may write to ``root``.
    """
    present = {unquote(f) for f in tables.read_table(spark, orders_path, schema=ORDERS_TABLE).inputFiles()}
    entries = _log(spark, root)
    known = {f for e in entries for f in e.files}
    if known - present:
        entries, known = [], set()
    new = sorted(present - known)
    if new or not entries:
        orders = spark.read.schema(ORDERS_TABLE).parquet(*new) if new else spark.createDataFrame([], ORDERS_TABLE)
        totals, files, starts_over = metrics.gold_staging(cleaning.clean_orders(orders)), new, not entries
        if len(entries) >= merged_after:
            both = _increments(spark, root, entries).unionByName(totals)
            totals = both.groupBy("product", "start_time").agg(*[F.sum(c).alias(c) for c in ("revenue", "orders", "priced_orders")])
            files, starts_over = sorted(present), True
        name = uuid.uuid4().hex
        tables.overwrite_table(totals, f"{root}/increments/{name}")
        sequence = max((e.sequence for e in tables.read_result(spark, f"{root}/log", _LOG).select("sequence").collect()), default=0) + 1
        # A single small file, which appears as a whole or not at all.
        tables.append_table(spark.createDataFrame([(sequence, name, starts_over, files)], _LOG).coalesce(1), f"{root}/log")
        entries = _log(spark, root)
    return _increments(spark, root, entries)


def refresh_gold(spark: SparkSession, orders_path: str, root: str, merged_after: int = MERGED_AFTER) -> DataFrame:
    """Refresh and export the seven gold tables, reading only orders that no earlier refresh has read; report each table."""
    return refresh.publish_gold(spark, fold_in(spark, orders_path, f"{root}/staged", merged_after), root)


def ingest_and_refresh(spark: SparkSession, new_messages: DataFrame, orders_path: str, root: str) -> DataFrame:
    """Append newly arrived messages to the orders table, then refresh gold over the whole table.

    What other writers appended, and what an earlier, interrupted run left in the
    table, is folded in too. Returns the refreshed ``product_sales`` gold table.
    """
    refresh.append_messages(new_messages, orders_path)
    refresh_gold(spark, orders_path, root)
    return tables.read_table(spark, refresh.gold_paths(root)["product_sales"], schema=GOLD_SCHEMAS["product_sales"])
