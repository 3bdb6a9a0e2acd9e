"""Per-request dashboard views: every request's product selection and what the panel derives from it.

A request (``view_requests``) names a product filter, a sort and a top-N; the
panel shows the filtered, sorted and cut product sales, their revenue shares,
the best and lowest product, and optionally a revenue forecast. All requests
are answered together in one distributed plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.operators import forecast, insights, metrics, products, ranges, series
from ordertally.plans import inputs, reports, trends
from ordertally.workspace import materialize

# One row per request; the filter, sort and cut as the panel applies them.
_REQUESTS_CTE = """
, req AS (
  SELECT request_id, any_value(products) AS products, any_value(sort_by) AS sort_by, any_value(top_n) AS top_n
  FROM view_requests GROUP BY request_id),
sales AS (SELECT product, CAST(SUM(revenue) AS BIGINT) AS total_sales, COUNT(*) AS total_orders
          FROM clean GROUP BY product),
shaped AS (
  SELECT request_id, products,
         CASE WHEN sort_by IS NULL OR lower(trim(sort_by)) = 'revenue' THEN 'revenue' ELSE 'orders' END AS mode,
         greatest(coalesce(top_n, 5), 0) AS top
  FROM req),
candidates AS (
  SELECT s.request_id, s.mode, s.top, p.product, p.total_sales, p.total_orders
  FROM shaped s JOIN sales p
    ON s.products IS NULL OR len(s.products) = 0 OR list_contains(s.products, p.product)),
selection AS (
  SELECT request_id, CAST(row_number() OVER (
           PARTITION BY request_id
           ORDER BY CASE WHEN mode = 'revenue' THEN total_sales ELSE total_orders END DESC NULLS LAST,
                    product ASC NULLS LAST) AS INTEGER) AS rank,
         product, total_sales, total_orders, top
  FROM candidates QUALIFY rank <= top)
"""

PRODUCT_SELECTION_SQL = reports.CLEAN_ORDERS_CTE + _REQUESTS_CTE + """
SELECT request_id, rank, product, total_sales, total_orders FROM selection
"""

SELECTION_COUNT_SQL = reports.CLEAN_ORDERS_CTE + _REQUESTS_CTE + """
SELECT r.request_id, COUNT(s.rank) AS selected
FROM req r LEFT JOIN selection s ON r.request_id = s.request_id GROUP BY r.request_id
"""

REVENUE_SHARE_SQL = reports.CLEAN_ORDERS_CTE + _REQUESTS_CTE + """
SELECT request_id, product,
       CASE WHEN SUM(total_sales) OVER (PARTITION BY request_id) <> 0
            THEN total_sales / SUM(total_sales) OVER (PARTITION BY request_id) END AS share
FROM selection
"""

BEST_AND_LOWEST_SQL = reports.CLEAN_ORDERS_CTE + _REQUESTS_CTE + """
SELECT request_id,
       arg_min_null(product, rank) AS best_product, arg_min_null(total_sales, rank) AS best_sales,
       arg_max_null(product, rank) AS lowest_product, arg_max_null(total_sales, rank) AS lowest_sales
FROM selection GROUP BY request_id
"""

REQUEST_MOVING_AVERAGE_SQL = reports.CLEAN_ORDERS_CTE + """
, asked AS (SELECT request_id, any_value(products) AS products FROM view_requests GROUP BY request_id),
spans AS (SELECT DISTINCT request_id, range_start, range_end FROM view_ranges),
trend AS (
  SELECT a.request_id, date_trunc('minute', c.ts) AS start_time, CAST(SUM(c.revenue) AS BIGINT) AS revenue
  FROM asked a LEFT JOIN spans s ON s.request_id = a.request_id
  JOIN clean c ON (a.products IS NULL OR len(a.products) = 0 OR list_contains(a.products, c.product))
    AND (s.range_start IS NULL OR date_trunc('minute', c.ts) >= s.range_start)
    AND (s.range_end IS NULL OR date_trunc('minute', c.ts) < s.range_end)
  GROUP BY 1, 2)
SELECT request_id, start_time, revenue, CASE WHEN COUNT(revenue) OVER w = 3 THEN AVG(revenue) OVER w END AS moving_avg
FROM trend WINDOW w AS (PARTITION BY request_id ORDER BY start_time ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct requests, stored once: every branch of a job reads them instead of re-reading and de-duplicating."""
    return materialize(products.distinct_requests(inputs.requests(spark, data_dir)))


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product sales, stored once: the orders are scanned a single time however often the plan uses them."""
    return materialize(metrics.product_sales(reports.cleaned(spark, data_dir)))


def product_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: the products its panel shows, ranked under its own sort."""
    return products.product_selection(_sales(spark, data_dir), _requests(spark, data_dir))


def selection_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: how many products its panel shows (0 when none match)."""
    requests = _requests(spark, data_dir)
    return products.selection_count(products.product_selection(_sales(spark, data_dir), requests), requests)


def revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request and shown product: its share of the revenue of that request's selection."""
    return products.revenue_share(products.product_selection(_sales(spark, data_dir), _requests(spark, data_dir)))


def best_and_lowest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request with a non-empty selection: its first and last product and their revenue."""
    return products.best_and_lowest(products.product_selection(_sales(spark, data_dir), _requests(spark, data_dir)))


def request_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: products shown, best and lowest product, and the store-wide growth.

    Product sales and the minute trend both come from one stored (product,
    minute) aggregate, so the orders are scanned once.
    """
    staging = materialize(metrics.gold_staging(reports.cleaned(spark, data_dir)))
    requests = _requests(spark, data_dir)
    selection = materialize(products.product_selection(metrics.staged_product_sales(staging), requests))
    counts = products.selection_count(selection, requests)
    ends = products.best_and_lowest(selection)
    trend = metrics.staged_revenue_trend(staging).select("start_time", "revenue")
    growth = series.average_growth(series.pct_change(trend)).select("average_growth_pct")
    return insights.request_insights(counts, ends, growth)


def request_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request asking for a forecast: the store's ARIMA forecast with that request's horizon.

    The model is fitted once, for the longest horizon any request asks for, and
    every request takes its first steps of it.
    """
    requests = _requests(spark, data_dir)
    horizon = requests.agg(F.max("forecast_steps")).first()[0] or 0
    if horizon <= 0:
        ahead = spark.createDataFrame([], "step int, position bigint, predicted_revenue double")
    else:
        ahead = forecast.forecast_arima(trends.positioned_trend(spark, data_dir), [], int(horizon))
    return forecast.requested_forecasts(ahead, requests)


def request_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: the revenue trend of its products over its time range, with a three-row moving average."""
    minutes = metrics.gold_staging(reports.cleaned(spark, data_dir))
    wanted = ranges.ranged_requests(inputs.requests(spark, data_dir), inputs.ranges(spark, data_dir))
    return ranges.request_trends(minutes, wanted)
