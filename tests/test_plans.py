"""Physical plans: pruned scans, pushed filters, partial aggregation, top-k, no Python outside forecasts."""

from __future__ import annotations

import numpy as np
import pytest

from ordertally.functions import arima
from ordertally.operators import metrics, products
from ordertally.plans import dashboard, messages, reports, trends

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(reports.product_sales(spark, sf001))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "order_id" not in read_schema
    assert "product" in read_schema and "price" in read_schema


def test_product_filter_reaches_the_scan(spark, sf001):
    sales = metrics.product_sales(reports.cleaned(spark, sf001))
    plan = plan_of(products.filter_products(sales, ["Dunlo Kettle Mini"]))
    pushed = plan[plan.index("PushedFilters"):].split("\n")[0]
    assert "product" in pushed


def test_aggregates_are_partial_before_the_shuffle(spark, sf001):
    plan = plan_of(reports.product_sales(spark, sf001))
    assert "partial_sum" in plan and "partial_count" in plan


def test_record_dedup_is_partial_before_the_shuffle(spark, sf001):
    plan = plan_of(messages.product_sales_from_messages(spark, sf001))
    assert plan.count("HashAggregate") >= 4


def test_top_n_is_a_top_k_not_a_full_sort(spark, sf001):
    plan = plan_of(reports.top_n_by_revenue(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_series_windows_are_partitioned_by_block(spark, sf001):
    plan = plan_of(trends.moving_average(spark, sf001))
    assert "hashpartitioning(_blk" in plan


@pytest.mark.parametrize("query", [
    reports.kpi, reports.top_products, reports.revenue_trend, trends.moving_average, trends.revenue_change,
    trends.forecast_linear, dashboard.product_selection, messages.parse_messages, messages.reject_summary,
])
def test_no_python_in_the_plan(spark, sf001, query):
    plan = plan_of(query(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_forecast_never_holds_a_series_in_one_group(spark, sf001):
    plan = plan_of(trends.forecast_arima_by_product(spark, sf001))
    assert "FlatMapGroups" not in plan
    # The fit itself streams through a series: whatever its length, no more than the given number of values is held.
    reader = arima.Reader((2, 2), 10, 500, None, None)
    for start in range(0, 20_000, 100):
        reader.read(np.sin(np.arange(start, start + 100)))
        assert sum(map(len, reader.pieces)) <= 500
    assert reader.rows == 20_000 and reader.passing.n == 19_999
