"""Reports over the orders table: cleaning, the gold metrics, product rankings and order rates.

Every function takes the session and a data folder and returns a lazy
DataFrame. The SQL constants state the same results in plain SQL over the
input tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertally.operators import cleaning, insights, metrics, products, rates, series, spelling
from ordertally.plans import inputs
from ordertally.workspace import materialize

# Cleaned orders in SQL: the order time must be exactly 'yyyy-MM-dd HH:mm:ss' with an optional
# fraction of one to six digits, and name a real time (read as UTC); revenue is widened to 64 bits.
CLEAN_ORDERS_CTE = r"""
WITH clean AS (
  SELECT order_id, product, price, quantity,
         try_strptime("timestamp", ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS ts,
         CAST(price AS BIGINT) * CAST(quantity AS BIGINT) AS revenue
  FROM silver_orders
  WHERE regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
    AND try_strptime("timestamp", ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) IS NOT NULL
)
"""

CLEAN_ORDERS_SQL = CLEAN_ORDERS_CTE + """
SELECT order_id, product, price, quantity, ts AS "timestamp", revenue FROM clean
"""

REJECTED_ORDERS_SQL = r"""
SELECT order_id, product, price, quantity, "timestamp",
       CASE WHEN "timestamp" IS NULL THEN 'missing_timestamp' ELSE 'bad_timestamp' END AS reason
FROM silver_orders
WHERE "timestamp" IS NULL
   OR NOT regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
   OR try_strptime("timestamp", ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) IS NULL
"""

GOLD_STAGING_SQL = CLEAN_ORDERS_CTE + """
SELECT product, date_trunc('minute', ts) AS start_time, CAST(SUM(revenue) AS BIGINT) AS revenue,
       COUNT(*) AS orders, COUNT(revenue) AS priced_orders
FROM clean GROUP BY 1, 2
"""

TOTAL_REVENUE_SQL = CLEAN_ORDERS_CTE + "SELECT CAST(SUM(revenue) AS BIGINT) AS total_revenue FROM clean"

PRODUCT_SALES_SQL = CLEAN_ORDERS_CTE + """
SELECT product, CAST(SUM(revenue) AS BIGINT) AS total_sales, COUNT(*) AS total_orders
FROM clean GROUP BY product
"""

TOP_PRODUCTS_SQL = CLEAN_ORDERS_CTE + """
, sales AS (SELECT product, CAST(SUM(revenue) AS BIGINT) AS total_sales, COUNT(*) AS total_orders
            FROM clean GROUP BY product)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, product ASC NULLS LAST) AS INTEGER) AS rank,
       product, total_sales, total_orders
FROM sales
"""

TOP_N_BY_REVENUE_SQL = TOP_PRODUCTS_SQL.replace("FROM sales\n", "FROM sales QUALIFY rank <= 5\n")

TOP_N_BY_ORDERS_SQL = CLEAN_ORDERS_CTE + """
, sales AS (SELECT product, CAST(SUM(revenue) AS BIGINT) AS total_sales, COUNT(*) AS total_orders
            FROM clean GROUP BY product)
SELECT CAST(row_number() OVER (ORDER BY total_orders DESC NULLS LAST, product ASC NULLS LAST) AS INTEGER) AS rank,
       product, total_sales, total_orders
FROM sales QUALIFY rank <= 5
"""

ORDERS_PER_MINUTE_SQL = CLEAN_ORDERS_CTE + """
SELECT date_trunc('minute', ts) AS start_time, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS end_time,
       COUNT(*) AS order_count
FROM clean GROUP BY 1, 2
"""

REVENUE_TREND_SQL = CLEAN_ORDERS_CTE + """
SELECT date_trunc('minute', ts) AS start_time, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS end_time,
       CAST(SUM(revenue) AS BIGINT) AS revenue
FROM clean GROUP BY 1, 2
"""

REVENUE_TREND_HOURLY_SQL = CLEAN_ORDERS_CTE + """
SELECT date_trunc('hour', ts) AS start_time, date_trunc('hour', ts) + INTERVAL 1 HOUR AS end_time,
       CAST(SUM(revenue) AS BIGINT) AS revenue, COUNT(*) AS order_count
FROM clean GROUP BY 1, 2
"""

PRODUCT_TREND_HOURLY_SQL = CLEAN_ORDERS_CTE + """
SELECT product, date_trunc('hour', ts) AS start_time, date_trunc('hour', ts) + INTERVAL 1 HOUR AS end_time,
       CAST(SUM(revenue) AS BIGINT) AS revenue, COUNT(*) AS order_count
FROM clean GROUP BY 1, 2, 3
"""

PRODUCT_REVENUE_TREND_SQL = CLEAN_ORDERS_CTE + """
SELECT product, date_trunc('minute', ts) AS start_time, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS end_time,
       CAST(SUM(revenue) AS BIGINT) AS revenue
FROM clean GROUP BY 1, 2, 3
"""

PRODUCT_ORDERS_PER_MINUTE_SQL = CLEAN_ORDERS_CTE + """
SELECT product, date_trunc('minute', ts) AS start_time, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS end_time,
       COUNT(*) AS order_count
FROM clean GROUP BY 1, 2, 3
"""

AVG_ORDER_VALUE_SQL = CLEAN_ORDERS_CTE + "SELECT AVG(revenue)::DOUBLE AS avg_order_value FROM clean"

KPI_SQL = CLEAN_ORDERS_CTE + """
SELECT CAST(SUM(revenue) AS BIGINT) AS total_revenue, COUNT(*) AS total_orders,
       AVG(revenue)::DOUBLE AS avg_order_value
FROM clean
"""

KPI_SUMMARY_SQL = CLEAN_ORDERS_CTE + """
SELECT CAST(SUM(revenue) AS BIGINT) AS total_revenue, COUNT(*) AS total_orders,
       round_even(AVG(revenue)::DOUBLE, 2) AS avg_order_value
FROM clean
"""

DISTINCT_PRODUCTS_SQL = CLEAN_ORDERS_CTE + "SELECT DISTINCT product FROM clean"

FILTER_PRODUCTS_SQL = CLEAN_ORDERS_CTE + """
, sales AS (SELECT product, CAST(SUM(revenue) AS BIGINT) AS total_sales, COUNT(*) AS total_orders
            FROM clean GROUP BY product),
chosen AS (SELECT * FROM (SELECT product AS name FROM sales
                           ORDER BY total_orders DESC, product ASC NULLS LAST LIMIT 3)
           UNION ALL SELECT 'No Such Product')
SELECT * FROM sales WHERE product IN (SELECT name FROM chosen)
"""

DEFAULT_VIEW_SQL = CLEAN_ORDERS_CTE + """
, sales AS (SELECT product, CAST(SUM(revenue) AS BIGINT) AS total_sales, COUNT(*) AS total_orders
            FROM clean GROUP BY product),
top AS (SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, product ASC NULLS LAST)
                    AS INTEGER) AS rank,
               product, total_sales, total_orders FROM sales QUALIFY rank <= 5)
SELECT rank, product, total_sales, total_orders,
       CASE WHEN SUM(total_sales) OVER () <> 0 THEN total_sales / SUM(total_sales) OVER () END AS share,
       rank = 1 AS is_best, rank = MAX(rank) OVER () AS is_lowest
FROM top
"""

PEAK_MINUTE_SQL = ORDERS_PER_MINUTE_SQL.replace(
    "FROM clean GROUP BY 1, 2\n",
    "FROM clean GROUP BY 1, 2 QUALIFY COUNT(*) = MAX(COUNT(*)) OVER ()\n")

PRODUCT_REVENUE_SHARE_SQL = CLEAN_ORDERS_CTE + """
, sales AS (SELECT product, CAST(SUM(revenue) AS BIGINT) AS total_sales FROM clean GROUP BY product)
SELECT product, total_sales,
       CASE WHEN SUM(total_sales) OVER () <> 0 THEN total_sales / SUM(total_sales) OVER () END AS share
FROM sales
"""

ORDER_RATE_SUMMARY_SQL = CLEAN_ORDERS_CTE + """
, per_minute AS (SELECT date_trunc('minute', ts) AS m, COUNT(*) AS c FROM clean GROUP BY 1)
SELECT COUNT(*) AS minutes, AVG(c)::DOUBLE AS mean_rate, MEDIAN(c)::DOUBLE AS median_rate, MAX(c) AS peak_rate
FROM per_minute
"""


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned orders of a data folder's orders table."""
    return cleaning.clean_orders(inputs.orders(spark, data_dir))


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.product_sales(cleaned(spark, data_dir))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with a parsed UTC time and revenue; rows without a valid time are dropped."""
    return cleaned(spark, data_dir)


def rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders-table rows cleaning drops, with the reason."""
    return cleaning.rejected_orders(inputs.orders(spark, data_dir))


def gold_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (product, minute): revenue, orders and priced orders -- the base of every gold table."""
    return metrics.gold_staging(cleaned(spark, data_dir))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue over all cleaned orders."""
    return metrics.total_revenue(cleaned(spark, data_dir))


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and order count per exact product text."""
    return _sales(spark, data_dir)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """All products ranked by revenue, no cut."""
    return metrics.top_products(_sales(spark, data_dir))


def top_n_by_revenue(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` products with the highest revenue, ranked."""
    return metrics.top_n(_sales(spark, data_dir), n, "total_sales")


def top_n_by_orders(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` products with the most orders, ranked."""
    return metrics.top_n(_sales(spark, data_dir), n, "total_orders")


def orders_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count per whole UTC minute."""
    return metrics.orders_per_minute(cleaned(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per whole UTC minute."""
    return metrics.revenue_trend(cleaned(spark, data_dir))


def revenue_trend_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and order count per whole UTC hour."""
    return metrics.trend_with_orders(cleaned(spark, data_dir), metrics.HOUR)


def product_trend_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and order count per product and whole UTC hour, for product trends over days."""
    return metrics.trend_with_orders(cleaned(spark, data_dir), metrics.HOUR, ["product"])


def product_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product and whole UTC minute."""
    return metrics.revenue_per_bucket(cleaned(spark, data_dir), metrics.MINUTE, ["product"])


def product_orders_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count per product and whole UTC minute."""
    return metrics.orders_per_bucket(cleaned(spark, data_dir), metrics.MINUTE, ["product"])


def avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean revenue per cleaned order that has a revenue."""
    return metrics.avg_order_value(cleaned(spark, data_dir))


def kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue, order count and average order value in one row."""
    return metrics.kpi(cleaned(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI cards: the KPI row with the average rounded to two decimals."""
    return insights.kpi_summary(metrics.kpi(cleaned(spark, data_dir)))


def distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct product text among cleaned orders, as the product filter offers them."""
    return products.distinct_products(cleaned(spark, data_dir))


def filter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sales restricted to the three most-ordered products plus a name no order carries."""
    sales = materialize(_sales(spark, data_dir))
    most_ordered = metrics.top_n(sales, 3, "total_orders").select("product")
    chosen = most_ordered.unionByName(spark.createDataFrame([("No Such Product",)], "product string"))
    return products.filter_products(sales, chosen)


def product_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's share of the whole store's revenue (the pie over the full catalog)."""
    return products.catalog_share(materialize(_sales(spark, data_dir)))


def default_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product panel before any input: top five by revenue with shares and best/lowest flags."""
    return products.default_view(_sales(spark, data_dir))


def peak_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minute or minutes with the most orders."""
    return rates.peak_minutes(materialize(metrics.orders_per_minute(cleaned(spark, data_dir))))


def order_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty minutes and the mean, median and peak orders per minute."""
    return rates.order_rate_summary(materialize(metrics.orders_per_minute(cleaned(spark, data_dir))))


def order_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of orders per minute."""
    return rates.order_rate_percentiles(metrics.orders_per_minute(cleaned(spark, data_dir)))


def encode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned orders with their JSON message body."""
    return cleaning.encode_orders(cleaned(spark, data_dir))


def insight_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best product, lowest product and average growth sentences of the default view.

    Product sales and the minute trend both come from one stored (product,
    minute) aggregate, so the orders are scanned once.
    """
    staging = materialize(metrics.gold_staging(cleaned(spark, data_dir)))
    view = products.default_view(metrics.staged_product_sales(staging))
    trend = metrics.staged_revenue_trend(staging).select("start_time", "revenue")
    growth = series.average_growth(series.pct_change(trend)).select("average_growth_pct")
    return insights.insight_messages(view, growth)


ORDER_RATE_ALERTS_SQL = CLEAN_ORDERS_CTE + """,
hours AS (
  SELECT p.product, d.day + to_hours(h.hour) AS start_time, h.hour
  FROM (SELECT DISTINCT product FROM clean) p, (SELECT DISTINCT date_trunc('day', ts) AS day FROM clean) d,
       (SELECT unnest(range(24)) AS hour) h
),
counted AS (
  SELECT h.product, h.start_time, h.hour, count(c.ts) AS order_count
  FROM hours h LEFT JOIN clean c ON c.product IS NOT DISTINCT FROM h.product AND date_trunc('hour', c.ts) = h.start_time
  GROUP BY ALL
),
usual AS (SELECT *, avg(order_count) OVER (PARTITION BY product, hour) AS expected FROM counted)
SELECT product, start_time, order_count, expected, CASE WHEN order_count > expected THEN 'high' ELSE 'low' END AS direction
FROM usual WHERE abs(order_count - expected) > 3 * sqrt(expected)
"""


def order_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a product's orders run far above or below its usual level for that hour of day."""
    return rates.unusual_hours(cleaned(spark, data_dir))


def merge_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalog, with spellings that differ in case, outer blanks or Unicode form as one product."""
    return products.merged_names(product_sales(spark, data_dir))


def misspelt_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of catalog names so alike that the rarer one may be a misspelling, for review before they are merged."""
    return spelling.similar_names(merge_product_names(spark, data_dir))
