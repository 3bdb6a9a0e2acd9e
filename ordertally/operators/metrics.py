"""Gold metrics over cleaned orders.

Each metric is one declarative aggregate: Spark runs a partial aggregate in
every scan task and a final one after a single shuffle, so a hot product or a
busy minute is pre-aggregated before it meets in one task.

``gold_staging`` is the shared base of all gold tables: one row per (product,
minute). The gold refresh job materializes it once and derives every table
from it, so the seven tables come from one snapshot and agree with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertally.functions.orders import bucket_end, bucket_start
from ordertally.workspace import materialize

MINUTE = 60
HOUR = 3600


def _count_rows() -> Column:
    return F.count(F.lit(1))


def total_revenue(clean: DataFrame) -> DataFrame:
    """Sum of non-null revenue over all cleaned orders; null when there is none."""
    return clean.agg(F.sum("revenue").alias("total_revenue"))


def product_sales(clean: DataFrame) -> DataFrame:
    """Revenue and orders per exact product text; the null product is its own row."""
    return clean.groupBy("product").agg(
        F.sum("revenue").alias("total_sales"),
        _count_rows().alias("total_orders"),
    )


def sales_order(by: str = "total_sales") -> list[Column]:
    """Ranking order: the measure descending with nulls last, ties by product ascending with null last."""
    return [F.col(by).desc_nulls_last(), F.col("product").asc_nulls_last()]


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", parts: int | None = None) -> DataFrame:
    """Add a 1-based position under a total ``order`` without moving all rows into one task.

    Rows are range-partitioned on the order (a sampled, distributed sort), each
    range is numbered in its own task, and a range's offset is the number of
    rows in the ranges before it -- a table of one row per range, broadcast
    with a proven bound. The range assignment is stored once so that counting
    and numbering see the same ranges. ``order`` must not tie (end it with a
    unique key).
    """
    spark = df.sparkSession
    n = parts or max(spark.sparkContext.defaultParallelism, 1)
    ranges = materialize(df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()))
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = ranges.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    ranked = local.join(F.broadcast(offsets), "_range")
    return ranked.withColumn(name, F.col("_offset") + F.col("_local")).drop("_range", "_offset", "_local")


def top_products(sales: DataFrame) -> DataFrame:
    """Every product ranked by revenue, with no cut; ranks are unique."""
    ranked = global_rank(sales, sales_order())
    return ranked.select(F.col("rank").cast("int"), "product", "total_sales", "total_orders")


def top_n(sales: DataFrame, n: int = 5, by: str = "total_sales") -> DataFrame:
    """The first ``n`` products under ``by`` (``total_sales`` or ``total_orders``), with their rank.

    ``orderBy`` next to ``limit`` plans a TakeOrderedAndProject: each task keeps
    its own top ``n`` and only those meet; the rank window then sees ``n`` rows.
    """
    order = sales_order(by)
    cut = sales.orderBy(*order).limit(n)
    ranked = cut.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "product", "total_sales", "total_orders")


def bucketed(clean: DataFrame, width_seconds: int = MINUTE, keys: list[str] | None = None) -> DataFrame:
    """Per bucket (and key): revenue, order count and priced-order count; empty buckets have no row."""
    keys = list(keys or [])
    return clean.groupBy(*keys, bucket_start("timestamp", width_seconds).alias("start_time")).agg(
        F.sum("revenue").alias("revenue"),
        _count_rows().alias("orders"),
        F.count("revenue").alias("priced_orders"),
    )


def gold_staging(clean: DataFrame) -> DataFrame:
    """One row per (product, minute) with at least one order: revenue, orders and priced orders."""
    return bucketed(clean, MINUTE, ["product"])


def orders_per_bucket(clean: DataFrame, width_seconds: int = MINUTE, keys: list[str] | None = None) -> DataFrame:
    """Order count per bucket (and key), with the bucket's start and end; empty buckets have no row."""
    keys = list(keys or [])
    b = clean.groupBy(*keys, bucket_start("timestamp", width_seconds).alias("start_time")).agg(
        _count_rows().alias("order_count"))
    return b.select(*keys, "start_time", bucket_end("start_time", width_seconds).alias("end_time"), "order_count")


def revenue_per_bucket(clean: DataFrame, width_seconds: int = MINUTE, keys: list[str] | None = None) -> DataFrame:
    """Revenue per bucket (and key), with the bucket's start and end; null when no order in it has revenue."""
    keys = list(keys or [])
    b = clean.groupBy(*keys, bucket_start("timestamp", width_seconds).alias("start_time")).agg(
        F.sum("revenue").alias("revenue"))
    return b.select(*keys, "start_time", bucket_end("start_time", width_seconds).alias("end_time"), "revenue")


def trend_with_orders(clean: DataFrame, width_seconds: int = MINUTE, keys: list[str] | None = None) -> DataFrame:
    """Revenue and order count per bucket, in one aggregate."""
    keys = list(keys or [])
    b = bucketed(clean, width_seconds, keys)
    return b.select(*keys, "start_time", bucket_end("start_time", width_seconds).alias("end_time"),
                    "revenue", F.col("orders").alias("order_count"))


def orders_per_minute(clean: DataFrame) -> DataFrame:
    """Order count per whole UTC minute holding at least one order."""
    return orders_per_bucket(clean, MINUTE)


def revenue_trend(clean: DataFrame) -> DataFrame:
    """Revenue per whole UTC minute holding at least one order."""
    return revenue_per_bucket(clean, MINUTE)


def avg_order_value(clean: DataFrame) -> DataFrame:
    """Mean revenue over orders that have one; null-revenue rows are out of sum and count."""
    return clean.agg(F.avg("revenue").alias("avg_order_value"))


def kpi(clean: DataFrame) -> DataFrame:
    """Total revenue, all cleaned orders, and the mean of non-null revenue; empty input gives (null, 0, null)."""
    return clean.agg(
        F.sum("revenue").alias("total_revenue"),
        _count_rows().alias("total_orders"),
        F.avg("revenue").alias("avg_order_value"),
    )


# Gold tables derived from the staging aggregate instead of the orders.

def staged_product_sales(staging: DataFrame) -> DataFrame:
    """Per-product revenue and orders re-aggregated from the (product, minute) staging rows."""
    return staging.groupBy("product").agg(
        F.sum("revenue").alias("total_sales"), F.sum("orders").alias("total_orders"))


def staged_revenue_trend(staging: DataFrame) -> DataFrame:
    """Per-minute revenue re-aggregated from the (product, minute) staging rows."""
    b = staging.groupBy("start_time").agg(F.sum("revenue").alias("revenue"))
    return b.select("start_time", bucket_end("start_time", MINUTE).alias("end_time"), "revenue")
