"""Jobs that write tables: the gold refresh, appends to the orders table, and the silver/rejects split.

The gold refresh reads one snapshot of the orders table and aggregates it once
into a stored table of (product, minute) totals. One grouping-sets pass rolls
these up per product, per minute and in total, and all seven gold tables are
cut from that roll-up, so they agree with each other even while ingest keeps
appending, and a lost executor only recomputes from stored tables, never from a
newer orders table. ``plans.increments`` keeps the totals up to date from one
refresh to the next.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.operators import cleaning, metrics, records
from ordertally.schemas import GOLD_SCHEMAS, GOLD_STAGING, ORDER_FIELDS, RECORD_KEY
from ordertally.functions import orders as fx
from ordertally.sources import tables
from ordertally.workspace import materialize

GOLD_TABLES = (
    "total_revenue",
    "product_sales",
    "top_products",
    "orders_per_minute",
    "revenue_trend",
    "avg_order_value",
    "kpi",
)

# For the refresh report: each table's revenue column and order-count column, if it has one.
_REVENUE_COLUMN = {
    "total_revenue": "total_revenue",
    "product_sales": "total_sales",
    "top_products": "total_sales",
    "revenue_trend": "revenue",
    "kpi": "total_revenue",
}
_ORDERS_COLUMN = {
    "product_sales": "total_orders",
    "top_products": "total_orders",
    "orders_per_minute": "order_count",
    "kpi": "total_orders",
}
# Row order of each CSV extract, for readers that look at the file.
_EXTRACT_ORDER = {
    "product_sales": ["product"],
    "top_products": ["rank"],
    "orders_per_minute": ["start_time"],
    "revenue_trend": ["start_time"],
}


# Levels of the one-pass roll-up of the staging table (grouping_id over product, start_time).
_BY_PRODUCT, _BY_MINUTE, _TOTAL = 1, 2, 3


def _roll_up(staging: DataFrame) -> DataFrame:
    """Per product, per minute and overall totals of the staging table, in one aggregation pass.

    Grouping sets share one scan and one shuffle; ``level`` tells the three apart
    (a null product of the per-product level is the null product, not a roll-up).
    """
    return staging.groupingSets([["product"], ["start_time"], []], "product", "start_time").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.sum("priced_orders").alias("priced_orders"),
        F.grouping_id().alias("level"),
    )


def _derive(rolled: DataFrame) -> dict[str, DataFrame]:
    by_product = rolled.where(F.col("level") == _BY_PRODUCT)
    by_minute = rolled.where(F.col("level") == _BY_MINUTE)
    # A global aggregate over the (at most one) total row: empty input still gives its one row.
    totals = rolled.where(F.col("level") == _TOTAL).agg(
        F.max("revenue").alias("total_revenue"),
        F.coalesce(F.max("orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.max("priced_orders").alias("priced_orders"),
    )
    average = F.try_divide(F.col("total_revenue").cast("double"), F.col("priced_orders"))
    sales = by_product.select("product", F.col("revenue").alias("total_sales"), F.col("orders").alias("total_orders"))
    return {
        "total_revenue": totals.select("total_revenue"),
        "product_sales": sales,
        "top_products": metrics.top_products(sales),
        "orders_per_minute": by_minute.select(
            "start_time", fx.bucket_end("start_time", metrics.MINUTE).alias("end_time"),
            F.col("orders").alias("order_count")),
        "revenue_trend": by_minute.select(
            "start_time", fx.bucket_end("start_time", metrics.MINUTE).alias("end_time"), "revenue"),
        "avg_order_value": totals.select(average.alias("avg_order_value")),
        "kpi": totals.select("total_revenue", "total_orders", average.alias("avg_order_value")),
    }


def gold_paths(root: str) -> dict[str, str]:
    """Where each gold table is written under a refresh root."""
    return {name: f"{root}/gold/{name}" for name in GOLD_TABLES}


def extract_paths(root: str) -> dict[str, str]:
    """Where each gold table's CSV extract is written under a refresh root."""
    return {name: f"{root}/csv/{name}" for name in GOLD_TABLES}


def publish_gold(spark: SparkSession, staging: DataFrame, root: str, fmt: str = "parquet") -> DataFrame:
    """Overwrite and export the seven gold tables from stored (product, minute) totals; report each table."""
    rolled = materialize(_roll_up(staging))

    written = gold_paths(root)
    extracts = extract_paths(root)

    def publish(name: str, df: DataFrame) -> None:
        tables.overwrite_table(df, written[name], fmt)
        tables.export_csv(tables.read_table(spark, written[name], fmt), extracts[name], _EXTRACT_ORDER.get(name))

    # The seven tables are small and independent: submit their jobs side by side, so the
    # cluster runs them together instead of waiting on each one's scheduling in turn.
    with ThreadPoolExecutor(max_workers=len(GOLD_TABLES)) as pool:
        for done in [pool.submit(publish, name, df) for name, df in _derive(rolled).items()]:
            done.result()
    return refresh_report(spark, root, fmt)


def refresh_gold(spark: SparkSession, orders: DataFrame, root: str, fmt: str = "parquet") -> DataFrame:
    """Recompute, overwrite and export the seven gold tables from one snapshot of ``orders``.

    Writes ``root/staging``, ``root/gold/<table>`` (``fmt``) and one headed CSV
    file per table under ``root/csv/<table>``. Returns one row per table:
    ``table_name``, ``row_count``, and the sums of its revenue and order-count
    columns (null where it has none), read back from the written tables.
    """
    staging_path = f"{root}/staging"
    tables.overwrite_table(metrics.gold_staging(cleaning.clean_orders(orders)), staging_path, fmt)
    return publish_gold(spark, tables.read_table(spark, staging_path, fmt, GOLD_STAGING), root, fmt)


def refresh_report(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Row count, revenue and orders of every written gold table, for reconciling them."""
    parts = []
    for name, path in gold_paths(root).items():
        table = tables.read_table(spark, path, fmt, GOLD_SCHEMAS[name])
        rev = _REVENUE_COLUMN.get(name)
        cnt = _ORDERS_COLUMN.get(name)
        parts.append(table.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            (F.sum(rev) if rev else F.lit(None)).cast("bigint").alias("revenue"),
            (F.sum(cnt) if cnt else F.lit(None)).cast("bigint").alias("orders"),
        ))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def parsed_records(messages: DataFrame) -> DataFrame:
    """The distinct records of a message batch as orders-table rows (the five parsed fields)."""
    return cleaning.parse_messages(messages).distinct().select(*ORDER_FIELDS)


def append_messages(messages: DataFrame, orders_path: str, fmt: str = "parquet") -> None:
    """Parse the distinct records of a message batch and append them to the orders table."""
    tables.append_table(parsed_records(messages), orders_path, fmt)


def split_silver_rejects(messages: DataFrame, silver_path: str, rejects_path: str, fmt: str = "parquet") -> None:
    """Write each distinct record to exactly one of two tables: cleaned silver orders or rejects with a reason.

    Records are classified first and copies removed on the classified rows
    (identical copies classify identically). The result is stored once on shared
    storage and both tables are cut from it.
    """
    classified = materialize(cleaning.classify_records(messages).distinct())
    tables.overwrite_table(cleaning.silver_rows(classified), silver_path, fmt)
    tables.overwrite_table(cleaning.reject_rows(classified), rejects_path, fmt)


def repair_rejects(spark: SparkSession, silver_path: str, rejects_path: str, fmt: str = "parquet") -> DataFrame:
    """Move rejects whose order time is readable in another form to the silver table; return the moved rows.

    Records that the silver table already holds are not appended again, so a
    run that was interrupted between its two writes can simply be repeated.
    """
    rejects = materialize(tables.read_table(spark, rejects_path, fmt))
    repaired = materialize(records.repaired_rows(rejects))
    known = tables.read_table(spark, silver_path, fmt).select(*RECORD_KEY)
    new = materialize(repaired.join(known, RECORD_KEY, "left_anti"))
    tables.append_table(new, silver_path, fmt)
    tables.overwrite_table(rejects.join(repaired.select(*RECORD_KEY), RECORD_KEY, "left_anti"), rejects_path, fmt)
    return new
