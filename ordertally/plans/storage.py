"""Write-and-read-back jobs over a data folder.

Each job writes into a fresh run folder under the shared job root (see
``ordertally.workspace``) and returns what it wrote, read back by path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.functions import orders as fx
from ordertally.operators import cleaning, metrics, plausibility, records
from ordertally.plans import inputs, refresh, reports
from ordertally.schemas import CLEAN_ORDER, ORDERS_TABLE, PRODUCT_SALES
from ordertally.sources import messages as bus
from ordertally.sources import tables
from ordertally.workspace import materialize, run_folder


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the seven gold tables and their CSV extracts from the orders table; report each table."""
    root = run_folder(spark, "gold")
    return refresh.refresh_gold(spark, inputs.orders(spark, data_dir), root)


def table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table with the cleaned orders twice, then read the latest version back by path."""
    path = f"{run_folder(spark, 'roundtrip')}/clean_orders"
    clean = reports.cleaned(spark, data_dir)
    tables.overwrite_table(clean, path)
    tables.overwrite_table(clean, path)
    return tables.read_table(spark, path, schema=CLEAN_ORDER)


def export_gold_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export product sales as one headed CSV file and read the extract back with its declared schema."""
    path = f"{run_folder(spark, 'extract')}/product_sales"
    tables.export_csv(metrics.product_sales(reports.cleaned(spark, data_dir)), path, ["product"])
    return tables.read_extract(spark, path, PRODUCT_SALES)


def preview_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty rows of the orders table, untruncated."""
    return tables.preview(inputs.orders(spark, data_dir))


def publish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every cleaned order as one message (no key) to a message folder and read the messages back."""
    folder = f"{run_folder(spark, 'publish')}/messages"
    bus.publish_messages(bus.orders_as_messages(reports.cleaned(spark, data_dir)), folder)
    return spark.read.parquet(folder).select("value")


def batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the message export as a batch, exactly as the streaming ingest does, and append it to an orders table."""
    path = f"{run_folder(spark, 'batch_ingest')}/orders"
    refresh.append_messages(inputs.messages(spark, data_dir), path)
    return tables.read_table(spark, path, schema=ORDERS_TABLE)


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the distinct records into a cleaned silver table and a rejects table; return the silver table."""
    root = run_folder(spark, "silver_rejects")
    silver, rejects = f"{root}/silver", f"{root}/rejects"
    refresh.split_silver_rejects(inputs.messages(spark, data_dir), silver, rejects)
    return tables.read_table(spark, silver).select(*cleaning.SILVER_COLUMNS)


def repair_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the records into silver and rejects tables, then recover rejects with a readable order time."""
    root = run_folder(spark, "repair_rejects")
    silver, rejects = f"{root}/silver", f"{root}/rejects"
    refresh.split_silver_rejects(inputs.messages(spark, data_dir), silver, rejects)
    return refresh.repair_rejects(spark, silver, rejects)


def collapse_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders that were sent several times once, and every suppressed copy to a table of its own."""
    root = run_folder(spark, "collapse_retries")
    received = materialize(records.distinct_records(inputs.messages(spark, data_dir)))
    orders = materialize(records.cleaned_with_body(records.without_retries(received)))
    tables.overwrite_table(orders.select(*cleaning.SILVER_COLUMNS, "retries"), f"{root}/orders")
    tables.overwrite_table(records.suppressed_copies(received, orders), f"{root}/suppressed")
    return tables.read_table(spark, f"{root}/orders")


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each bus partition for lost and repeated records, and write every missing range of offsets to a table."""
    path = f"{run_folder(spark, 'ingest_audit')}/missing_ranges"
    blocks = materialize(records.received_blocks(inputs.messages(spark, data_dir)))
    tables.overwrite_table(records.missing_ranges(blocks), path)
    return records.audit(blocks, tables.read_table(spark, path))


def suspect_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set orders with an implausible price or quantity apart; return the quarantined ones.

    Writes them and all trusted orders to a table each, the total revenue with
    and without them to a third, and what is typical of each product to a fourth.
    """
    root = run_folder(spark, "suspect_orders")
    # Time text and revenue would only make the rows wider that are compared to find copies.
    records_once = cleaning.classify_records(inputs.messages(spark, data_dir)).drop("timestamp_text", "revenue").distinct()
    orders = materialize(cleaning.silver_rows(records_once.withColumn("revenue", fx.revenue())))
    tables.overwrite_table(plausibility.typical_values(orders), f"{root}/typical")
    judged = materialize(plausibility.with_suspicion(orders, tables.read_table(spark, f"{root}/typical")))
    suspect = judged.where("reason is not null").select(
        "topic", "partition", "offset", "product", "price", "quantity", "revenue", "typical_price", "typical_quantity", "reason")
    tables.overwrite_table(suspect, f"{root}/quarantine")
    tables.overwrite_table(judged.where("reason is null").select(*cleaning.SILVER_COLUMNS), f"{root}/trusted")
    trusted = F.sum(F.when(F.col("reason").isNull(), F.col("revenue")))
    tables.overwrite_table(judged.agg(F.sum("revenue").alias("all_revenue"), trusted.alias("trusted_revenue")), f"{root}/revenue")
    return tables.read_table(spark, f"{root}/quarantine")
