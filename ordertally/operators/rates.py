"""Order-rate statistics over the non-empty minutes of ``orders_per_minute``.

Percentiles and the median are taken from a histogram of per-minute counts
(one row per distinct count): the histogram is an ordinary distributed
aggregate and stays tiny however many minutes there are, so the exact median
never gathers the minutes themselves in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertally.functions import orders as fx
from ordertally.workspace import materialize

PERCENTILES = (0.5, 0.9, 0.99)


def peak_minutes(per_minute: DataFrame) -> DataFrame:
    """Every minute whose order count equals the maximum (ties all appear)."""
    peak = per_minute.agg(F.max("order_count")).scalar()
    return per_minute.where(F.col("order_count") == peak)


def _histogram(per_minute: DataFrame) -> DataFrame:
    """(order_count, minutes, first_rank, last_rank): ranks a count occupies in ascending order."""
    hist = per_minute.groupBy("order_count").agg(F.count(F.lit(1)).alias("minutes"))
    w = Window.orderBy("order_count").rowsBetween(Window.unboundedPreceding, 0)
    return hist.withColumn("last_rank", F.sum("minutes").over(w)).withColumn(
        "first_rank", F.col("last_rank") - F.col("minutes") + 1)


def _value_at(hist: DataFrame, rank: Column) -> Column:
    """The count occupying ``rank`` (a column) in the histogram."""
    return F.min(F.when((F.col("first_rank") <= rank) & (F.col("last_rank") >= rank), F.col("order_count")))


def order_rate_summary(per_minute: DataFrame) -> DataFrame:
    """Non-empty minutes, mean, median (mean of the two middle values when even) and peak orders per minute."""
    stats = per_minute.agg(
        F.count(F.lit(1)).alias("minutes"),
        F.avg("order_count").alias("mean_rate"),
        F.max("order_count").alias("peak_rate"),
    )
    n = stats.select("minutes").scalar()
    hist = _histogram(per_minute)
    lo = F.floor((n + F.lit(1)) / 2)
    hi = F.floor(n / 2) + 1
    median = hist.agg((_value_at(hist, lo) + _value_at(hist, hi)) / F.lit(2.0)).scalar()
    return stats.select(
        F.col("minutes").cast("bigint"), "mean_rate", median.cast("double").alias("median_rate"),
        F.col("peak_rate").cast("bigint"))


def order_rate_percentiles(per_minute: DataFrame, qs: tuple[float, ...] = PERCENTILES,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of orders per minute: a mergeable sketch, partial per task.

    With ``accuracy`` a, the rank error is at most n / a.
    """
    approx = per_minute.agg(F.percentile_approx("order_count", list(qs), accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return approx.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.value").cast("bigint").alias("value"))


def unusual_hours(clean: DataFrame) -> DataFrame:
    """Hours in which a product's orders run far above or below its usual level for that hour of day.

    ``expected`` is the mean count at that UTC hour over all days with an order
    of any product, days without this product included. An hour is unusual when
    it differs by more than three times the square root of ``expected``, compared
    in whole numbers so that a difference of exactly that much never counts.
    """
    hourly = materialize(clean.groupBy("product", fx.bucket_start("timestamp", 3600).alias("start_time")).agg(
        F.count(F.lit(1)).alias("order_count")).withColumn("day", fx.bucket_start("start_time", 86_400)))
    days = hourly.agg(F.collect_set("day")).scalar()  # one entry per calendar day
    usual = hourly.groupBy("product", (F.unix_micros("start_time") - F.unix_micros("day")).alias("hour")).agg(
        F.sum("order_count").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("day", "order_count"))).alias("counts")).withColumn("days", days)
    each = usual.select("*", F.size("days").cast("long").alias("n"), F.explode("days").alias("day")).withColumn(
        "order_count", F.coalesce(F.try_element_at("counts", F.col("day")), F.lit(0)).cast("long"))
    apart = (F.col("order_count") * F.col("n") - F.col("total")).cast("decimal(18,0)")
    return each.where(apart * apart > F.col("total") * F.col("n") * 9).select(
        "product", F.timestamp_micros(F.unix_micros("day") + F.col("hour")).alias("start_time"), "order_count",
        (F.col("total") / F.col("n")).alias("expected"), F.when(apart > 0, "high").otherwise("low").alias("direction"))
