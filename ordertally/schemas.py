"""Declared schemas at every boundary: the message bus, the orders table and the gold tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The JSON body of one order message, every field nullable.
ORDER_BODY = StructType(
    [
        StructField("order_id", StringType(), True),
        StructField("product", StringType(), True),
        StructField("price", IntegerType(), True),
        StructField("quantity", IntegerType(), True),
        StructField("timestamp", StringType(), True),
    ]
)
ORDER_FIELDS = [f.name for f in ORDER_BODY.fields]

# One record as a message-bus source delivers it (the Kafka source's column layout).
BUS_RECORD = StructType(
    [
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
    ]
)
RECORD_KEY = ["topic", "partition", "offset"]

# The orders table an ingest appends: the parsed body, nothing cleaned.
ORDERS_TABLE = ORDER_BODY

# Cleaned orders: the order time parsed and revenue added.
CLEAN_ORDER = StructType(
    [
        StructField("order_id", StringType(), True),
        StructField("product", StringType(), True),
        StructField("price", IntegerType(), True),
        StructField("quantity", IntegerType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("revenue", LongType(), True),
    ]
)

BRONZE_RECORD = StructType(
    [
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("bus_time", TimestampType(), True),
        StructField("value", BinaryType(), True),
    ]
)

VIEW_REQUEST = StructType(
    [
        StructField("request_id", LongType(), True),
        StructField("requested_at", TimestampType(), True),
        StructField("session_ref", StringType(), True),
        StructField("products", ArrayType(StringType()), True),
        StructField("sort_by", StringType(), True),
        StructField("top_n", IntegerType(), True),
        StructField("forecast_steps", IntegerType(), True),
    ]
)

VIEW_RANGE = StructType(
    [
        StructField("request_id", LongType(), True),
        StructField("range_start", TimestampType(), True),
        StructField("range_end", TimestampType(), True),
    ]
)

# Gold tables: the schemas the serving layer reads.
TOTAL_REVENUE = StructType([StructField("total_revenue", LongType(), True)])
PRODUCT_SALES = StructType(
    [
        StructField("product", StringType(), True),
        StructField("total_sales", LongType(), True),
        StructField("total_orders", LongType(), True),
    ]
)
TOP_PRODUCTS = StructType([StructField("rank", IntegerType(), True)] + PRODUCT_SALES.fields)
ORDERS_PER_MINUTE = StructType(
    [
        StructField("start_time", TimestampType(), True),
        StructField("end_time", TimestampType(), True),
        StructField("order_count", LongType(), True),
    ]
)
REVENUE_TREND = StructType(
    [
        StructField("start_time", TimestampType(), True),
        StructField("end_time", TimestampType(), True),
        StructField("revenue", LongType(), True),
    ]
)
AVG_ORDER_VALUE = StructType([StructField("avg_order_value", DoubleType(), True)])
KPI = StructType(
    [
        StructField("total_revenue", LongType(), True),
        StructField("total_orders", LongType(), True),
        StructField("avg_order_value", DoubleType(), True),
    ]
)

GOLD_SCHEMAS = {
    "total_revenue": TOTAL_REVENUE,
    "product_sales": PRODUCT_SALES,
    "top_products": TOP_PRODUCTS,
    "orders_per_minute": ORDERS_PER_MINUTE,
    "revenue_trend": REVENUE_TREND,
    "avg_order_value": AVG_ORDER_VALUE,
    "kpi": KPI,
}

GOLD_STAGING = StructType(
    [
        StructField("product", StringType(), True),
        StructField("start_time", TimestampType(), True),
        StructField("revenue", LongType(), True),
        StructField("orders", LongType(), True),
        StructField("priced_orders", LongType(), True),
    ]
)

# A cleaned record of the streaming silver table: its place on the bus and the order.
SILVER_RECORD = StructType(BUS_RECORD.fields[:3] + CLEAN_ORDER.fields)

# Late arrivals per minute of bus time.
LATE_ORDERS = StructType(
    [
        StructField("bus_minute", TimestampType(), True),
        StructField("records", LongType(), True),
        StructField("late", LongType(), True),
        StructField("max_lag_seconds", DoubleType(), True),
    ]
)
