"""Trend analytics over the per-minute revenue series: moving average, change, growth, positions, forecasts.

Series are ordered by bucket start and looked at by row: gaps between
non-empty minutes are ignored. Store-wide series and per-product series use
the same operators, the latter keyed by the exact product text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertally.operators import forecast, hours, metrics, series
from ordertally.plans import reports
from ordertally.workspace import materialize

_TREND_CTE = """
, trend AS (SELECT date_trunc('minute', ts) AS start_time, CAST(SUM(revenue) AS BIGINT) AS revenue
            FROM clean GROUP BY 1)
"""
_PRODUCT_TREND_CTE = """
, trend AS (SELECT product, date_trunc('minute', ts) AS start_time, CAST(SUM(revenue) AS BIGINT) AS revenue
            FROM clean GROUP BY 1, 2)
"""

MOVING_AVERAGE_SQL = reports.CLEAN_ORDERS_CTE + _TREND_CTE + """
SELECT start_time, revenue,
       CASE WHEN COUNT(revenue) OVER w = 3 THEN AVG(revenue) OVER w END AS moving_avg
FROM trend WINDOW w AS (ORDER BY start_time ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

PRODUCT_MOVING_AVERAGE_SQL = reports.CLEAN_ORDERS_CTE + _PRODUCT_TREND_CTE + """
SELECT product, start_time, revenue,
       CASE WHEN COUNT(revenue) OVER w = 3 THEN AVG(revenue) OVER w END AS moving_avg
FROM trend WINDOW w AS (PARTITION BY product ORDER BY start_time ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

REVENUE_CHANGE_SQL = reports.CLEAN_ORDERS_CTE + _TREND_CTE + """
SELECT start_time, revenue,
       CASE WHEN LAG(revenue) OVER (ORDER BY start_time) <> 0
            THEN revenue / LAG(revenue) OVER (ORDER BY start_time) - 1 END AS pct_change
FROM trend
"""

AVERAGE_GROWTH_SQL = """
SELECT AVG(pct_change) * 100 AS average_growth_pct FROM (
""" + REVENUE_CHANGE_SQL + ")"

PRODUCT_AVERAGE_GROWTH_SQL = reports.CLEAN_ORDERS_CTE + _PRODUCT_TREND_CTE + """
, changes AS (
  SELECT product,
         CASE WHEN LAG(revenue) OVER (PARTITION BY product ORDER BY start_time) <> 0
              THEN revenue / LAG(revenue) OVER (PARTITION BY product ORDER BY start_time) - 1 END AS pct_change
  FROM trend)
SELECT product, AVG(pct_change) * 100 AS average_growth_pct, COUNT(pct_change) AS changes
FROM changes GROUP BY product
"""

SERIES_POSITION_SQL = reports.CLEAN_ORDERS_CTE + _TREND_CTE + """
SELECT row_number() OVER (ORDER BY start_time) - 1 AS position, start_time, revenue FROM trend
"""

FORECAST_LINEAR_SQL = reports.CLEAN_ORDERS_CTE + _PRODUCT_TREND_CTE + """
, positioned AS (
  SELECT product, revenue, row_number() OVER (PARTITION BY product ORDER BY start_time) - 1 AS position FROM trend),
fit AS (
  SELECT product, COUNT(*) AS n, COUNT(revenue) AS m,
         regr_slope(revenue, position) AS b, regr_intercept(revenue, position) AS a, AVG(revenue) AS mean
  FROM positioned GROUP BY product HAVING COUNT(revenue) > 0)
SELECT product, CAST(s.step AS INTEGER) AS step, n - 1 + s.step AS position,
       CASE WHEN m < 2 THEN mean ELSE a + b * (n - 1 + s.step) END AS predicted_revenue
FROM fit CROSS JOIN range(1, 11) AS s(step)
"""

FORECAST_RANGES_SQL = reports.CLEAN_ORDERS_CTE + _PRODUCT_TREND_CTE + """
, positioned AS (
  SELECT product, revenue, row_number() OVER (PARTITION BY product ORDER BY start_time) - 1 AS position FROM trend),
lines AS (
  SELECT product, position, COUNT(*) OVER (PARTITION BY product) AS n, COUNT(revenue) OVER w AS m, AVG(revenue) OVER w AS mean,
         regr_slope(revenue, position) OVER w AS b, regr_intercept(revenue, position) OVER w AS a
  FROM positioned WINDOW w AS (PARTITION BY product ORDER BY position)),
forecasts AS (
  SELECT product, n, m, position AS last, s.step, position + s.step AS position,
         CASE WHEN m < 2 THEN mean ELSE a + b * (position + s.step) END AS predicted
  FROM lines CROSS JOIN range(1, 11) AS s(step) WHERE m > 0),
errors AS (
  SELECT f.product, f.step, abs(f.predicted - p.revenue) AS error
  FROM forecasts f JOIN positioned p ON p.product IS NOT DISTINCT FROM f.product AND p.position = f.position
  WHERE f.m >= 10 AND p.revenue IS NOT NULL),
widths AS (
  SELECT product, step, COUNT(*) AS past_errors, list_sort(list(error))[CAST(ceil(4 * (COUNT(*) + 1) / 5) AS BIGINT)] AS width
  FROM errors GROUP BY product, step)
SELECT f.product, CAST(f.step AS INTEGER) AS step, f.position, f.predicted AS predicted_revenue, f.predicted - width AS lower,
       f.predicted + width AS upper, COALESCE(past_errors, 0) AS past_errors
FROM forecasts f LEFT JOIN widths w ON w.product IS NOT DISTINCT FROM f.product AND w.step = f.step
WHERE f.last = f.n - 1
"""

FORECAST_LINEAR_TOTAL_SQL = reports.CLEAN_ORDERS_CTE + _TREND_CTE + """
, positioned AS (SELECT revenue, row_number() OVER (ORDER BY start_time) - 1 AS position FROM trend),
fit AS (
  SELECT COUNT(*) AS n, COUNT(revenue) AS m,
         regr_slope(revenue, position) AS b, regr_intercept(revenue, position) AS a, AVG(revenue) AS mean
  FROM positioned HAVING COUNT(revenue) > 0)
SELECT CAST(s.step AS INTEGER) AS step, n - 1 + s.step AS position,
       CASE WHEN m < 2 THEN mean ELSE a + b * (n - 1 + s.step) END AS predicted_revenue
FROM fit CROSS JOIN range(1, 11) AS s(step)
"""


def _trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.revenue_trend(reports.cleaned(spark, data_dir)).select("start_time", "revenue")


def _product_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    trend = metrics.revenue_per_bucket(reports.cleaned(spark, data_dir), metrics.MINUTE, ["product"])
    return trend.select("product", "start_time", "revenue")


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-minute-row trailing mean of the store's revenue trend."""
    return series.moving_average(_trend(spark, data_dir))


def product_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-row trailing mean of each product's per-minute revenue."""
    return series.moving_average(_product_trend(spark, data_dir), ["product"])


def revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fractional change from the previous non-empty minute."""
    return series.pct_change(_trend(spark, data_dir))


def average_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store's average minute-to-minute revenue growth, in percent."""
    changes = series.pct_change(_trend(spark, data_dir))
    return series.average_growth(changes).select("average_growth_pct")


def product_average_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average minute-to-minute revenue growth per product, in percent, with the number of changes."""
    changes = series.pct_change(_product_trend(spark, data_dir), ["product"])
    return series.average_growth(changes, ["product"])


def series_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend numbered 0..n-1 by time: the x-axis of the trend and forecast charts."""
    return series.with_position(_trend(spark, data_dir)).select("position", "start_time", "revenue")


def positioned_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store's per-minute revenue trend numbered by position."""
    return series.with_position(_trend(spark, data_dir))


def forecast_linear(spark: SparkSession, data_dir: str, steps: int = forecast.DEFAULT_STEPS) -> DataFrame:
    """Per product, the next ``steps`` points of a least-squares line over series position."""
    positioned = series.with_position(_product_trend(spark, data_dir), ["product"])
    return forecast.forecast_linear(positioned, ["product"], steps)


def forecast_linear_total(spark: SparkSession, data_dir: str, steps: int = forecast.DEFAULT_STEPS) -> DataFrame:
    """The store's next ``steps`` per-minute revenue points from a least-squares line over position."""
    return forecast.forecast_linear(positioned_trend(spark, data_dir), [], steps)


def forecast_arima(spark: SparkSession, data_dir: str, steps: int = forecast.DEFAULT_STEPS) -> DataFrame:
    """ARIMA(2,1,2) forecast of the store's per-minute revenue, fitted to the whole trend in time order."""
    return forecast.forecast_arima(positioned_trend(spark, data_dir), [], steps).select(
        "step", "position", "predicted_revenue", "method")


def forecast_arima_by_product(spark: SparkSession, data_dir: str,
                              steps: int = forecast.DEFAULT_STEPS) -> DataFrame:
    """One ARIMA(2,1,2) model per product series, all fitted in parallel."""
    positioned = series.with_position(_product_trend(spark, data_dir), ["product"])
    return forecast.forecast_arima(positioned, ["product"], steps)


def forecast_timeline(spark: SparkSession, data_dir: str, steps: int = forecast.DEFAULT_STEPS) -> DataFrame:
    """Actual revenue at positions 0..n-1, then the ARIMA forecast at n onward (the trend is computed once)."""
    trend = materialize(positioned_trend(spark, data_dir))
    ahead = forecast.forecast_arima(trend, [], steps)
    return forecast.timeline(trend, ahead)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the revenue forecasts on each product's held-out last ten minutes, and the best model for it."""
    trend = reports.product_revenue_trend(spark, data_dir).where("revenue is not null")
    return forecast.backtest(series.with_position(trend, ["product"]).select("product", "position", "revenue"), "product")


def forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's linear revenue forecast with a range as wide as earlier forecasts missed."""
    positioned = series.with_position(_product_trend(spark, data_dir), ["product"])
    return forecast.linear_ranges(positioned.select("product", "position", "revenue"), "product")


def reconciled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next ten hours' revenue of the store and every product, the products adding up to the store."""
    return hours.reconciled_forecasts(reports.cleaned(spark, data_dir))


def revenue_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each product's hourly revenue moved to a lasting new level, apart from its daily rhythm."""
    return hours.revenue_shifts(reports.cleaned(spark, data_dir))
