"""Laws that hold whatever the data: empty input, input order and partitioning, shares summing to one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows
from ordertally.operators import cleaning, forecast, metrics, products, series
from ordertally.plans import dashboard, inputs
from ordertally.schemas import BUS_RECORD, ORDERS_TABLE


def test_empty_input(spark):
    orders = spark.createDataFrame([], ORDERS_TABLE)
    clean = cleaning.clean_orders(orders)
    assert tuple(metrics.kpi(clean).first()) == (None, 0, None)
    assert metrics.product_sales(clean).count() == 0
    assert metrics.revenue_trend(clean).count() == 0
    trend = series.with_position(metrics.revenue_trend(clean).select("start_time", "revenue"))
    assert forecast.forecast_arima(trend, [], 5).count() == 0
    assert forecast.forecast_linear(trend, [], 5).count() == 0
    msgs = spark.createDataFrame([], BUS_RECORD)
    assert cleaning.reject_summary(msgs).count() == 0


@pytest.mark.parametrize("reshape", [
    lambda df: df.repartition(7),
    lambda df: df.orderBy(F.rand(seed=3)),
    lambda df: df.coalesce(1),
])
def test_results_do_not_depend_on_input_order_or_partitioning(spark, sf001, reshape):
    base = inputs.orders(spark, sf001)
    for build in (
        lambda o: metrics.product_sales(cleaning.clean_orders(o)),
        lambda o: metrics.top_products(metrics.product_sales(cleaning.clean_orders(o))),
        lambda o: series.moving_average(
            metrics.revenue_trend(cleaning.clean_orders(o)).select("start_time", "revenue")),
        lambda o: series.pct_change(
            metrics.revenue_per_bucket(cleaning.clean_orders(o), 60, ["product"]).select(
                "product", "start_time", "revenue"), ["product"]),
    ):
        assert_same_rows(build(reshape(base)).toPandas(), build(base).toPandas())


def test_shares_of_each_request_sum_to_one(spark, sf001):
    shares = dashboard.revenue_share(spark, sf001)
    sums = shares.where(F.col("share").isNotNull()).groupBy("request_id").agg(F.sum("share").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0


def test_selection_never_exceeds_top_n(spark, sf001):
    reqs = products.distinct_requests(inputs.requests(spark, sf001))
    counts = dashboard.selection_count(spark, sf001).join(reqs, "request_id")
    limit = F.greatest(F.coalesce(F.col("top_n"), F.lit(5)), F.lit(0))
    assert counts.where(F.col("selected") > limit).count() == 0
