"""Hourly revenue series: filled up with quiet hours, reconciled forecasts, and lasting shifts of level."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertally.functions import orders as fx
from ordertally.operators import forecast
from ordertally.workspace import materialize

# The segmentation travels with the tasks by value: workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOUR, DAY = 3600, 86_400
SHORTEST_RUN = 24


def hourly_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per product and UTC hour with an order; orders without a revenue add nothing."""
    return clean.groupBy("product", fx.bucket_start("timestamp", HOUR).alias("start_time")).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))


def every_hour(hourly: DataFrame, keys: list[str]) -> DataFrame:
    """Each series over all hours of every date on which any series has a row, with 0 where it has none.

    ``hourly`` has the keys, start_time and revenue, and should be stored, as it is
    read several times. Adds ``position``, the hour's number from 0.
    """
    dates = hourly.select(fx.bucket_start("start_time", DAY).alias("day")).distinct()
    hours = dates.select(F.explode(F.sequence("day", F.col("day") + F.expr("interval 23 hours"), F.expr("interval 1 hour"))).alias("hour"))
    calendar = hours.agg(F.sort_array(F.collect_list("hour"))).scalar()  # grows with time only
    quiet = hourly.select(*keys).distinct().select(*keys, F.posexplode(calendar).alias("position", "start_time")).withColumn(
        "revenue", F.lit(0).cast("long"))
    busy = hourly.select(*keys, F.lit(None).cast("int").alias("position"), "start_time", "revenue")
    return quiet.unionByName(busy).groupBy(*keys, "start_time").agg(
        F.max("position").alias("position"), F.sum("revenue").alias("revenue"))


def reconciled(forecasts: DataFrame) -> DataFrame:
    """Forecasts changed as little as possible, in squares, so that in each step the products add up to the store.

    ``forecasts`` has level (store or product), step and base_revenue. The store
    and every product share the disagreement in equal parts.
    """
    store = F.col("level") == "store"
    gap = F.sum(F.when(store, F.col("base_revenue")).otherwise(-F.col("base_revenue")))
    parts = forecasts.groupBy("step").agg((gap / F.count(F.lit(1))).alias("part"))
    return forecasts.join(parts, "step").withColumn(
        "revenue", F.col("base_revenue") + F.when(store, -F.col("part")).otherwise(F.col("part"))).drop("part")


def reconciled_forecasts(clean: DataFrame, steps: int = forecast.DEFAULT_STEPS) -> DataFrame:
    """The next hours' revenue of the store and of every product, from one ARIMA model each, adding up."""
    products = hourly_revenue(clean).select(F.lit("product").alias("level"), "product", "start_time", "revenue")
    total = products.groupBy("start_time").agg(F.sum("revenue").alias("revenue")).select(
        F.lit("store").alias("level"), F.lit(None).cast("string").alias("product"), "start_time", "revenue")
    hourly = materialize(products.unionByName(total))
    latest = hourly.agg(F.max("start_time")).scalar()
    series = every_hour(hourly, ["level", "product"]).where(F.col("start_time") <= latest)
    made = forecast.forecast_arima(series, ["level", "product"], steps).select(
        "level", "product", "step", F.timestamp_micros(F.unix_micros(latest) + F.col("step") * 3_600_000_000).alias("start_time"),
        F.col("predicted_revenue").alias("base_revenue"))
    return reconciled(materialize(made)).select("level", "product", "step", "start_time", "base_revenue", "revenue")


def run_starts(levels: np.ndarray, shortest: int = SHORTEST_RUN) -> list[int]:
    """Where the runs of the best segmentation of ``levels`` begin.

    Best is the least sum of squared distances to each run's mean plus a price per
    split; then the fewest splits, then the earliest. Found from the end backwards:
    ``least[s]`` is the total of everything from s on. An end t stops being tried
    once a split at s beats it, as that stays so for all earlier starts.
    """
    n = len(levels)
    sums, squares = np.append(0, np.cumsum(levels)), np.append(0, np.cumsum(levels ** 2))
    price = np.mean(np.diff(levels) ** 2) * np.log(n) if n > 1 else 0.0
    close = 1e-10 * (squares[-1] + price)
    least, splits, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    least[n] = -price  # the last run has no split after it
    splits[n] = -1
    useful_down_to = np.zeros(n + 1, int)
    ends = np.array([n])
    for s in range(n - shortest, -1, -1):
        if s + shortest < n and np.isfinite(least[s + shortest]):
            ends = np.append(ends, s + shortest)
        ends = ends[useful_down_to[ends] <= s]
        apart = squares[ends] - squares[s] - (sums[ends] - sums[s]) ** 2 / (ends - s)
        total = apart + price + least[ends]
        best = np.flatnonzero(total <= total.min() + close)
        chosen = min(best, key=lambda k: (splits[ends[k]], ends[k]))
        least[s], splits[s], following[s] = total[chosen], splits[ends[chosen]] + 1, ends[chosen]
        beaten = ends[apart + least[ends] > least[s] + close]
        useful_down_to[beaten] = np.maximum(useful_down_to[beaten], s - shortest + 1)
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def revenue_shifts(clean: DataFrame) -> DataFrame:
    """Runs of at least a day over which a product's hourly revenue keeps its level, apart from its daily rhythm.

    A product's hours travel as one array, which grows with time, not with orders.
    """
    filled = every_hour(materialize(hourly_revenue(clean)), ["product"])
    usual = F.avg("revenue").over(Window.partitionBy("product", F.col("position") % 24))
    hour = F.struct("position", "start_time", "revenue", (F.col("revenue") - usual).alias("level"))
    series = filled.select("product", hour.alias("hour")).groupBy("product").agg(F.sort_array(F.collect_list("hour")).alias("hours"))

    def starts(levels: pd.Series) -> pd.Series:
        return levels.map(lambda x: run_starts(np.asarray(x, float)))

    found = series.withColumn("starts", F.pandas_udf(starts, "array<int>")(F.col("hours.level")))
    runs = found.select("product", "hours", "starts", F.posexplode("starts").alias("run", "first")).withColumn(
        "length", F.coalesce(F.get("starts", F.col("run") + 1), F.size("hours")) - F.col("first"))
    inside = F.slice("hours", F.col("first") + 1, F.col("length"))
    total = F.aggregate(inside, F.lit(0).cast("long"), lambda a, h: a + h["revenue"])
    end = F.get("hours", F.col("first") + F.col("length") - 1)["start_time"]
    return runs.select(
        "product", F.get("hours", F.col("first"))["start_time"].alias("start_time"), fx.bucket_end(end, HOUR).alias("end_time"),
        F.col("length").cast("long").alias("hours"), (total / F.col("length")).alias("hourly_revenue"))
