"""What is behind a change in revenue: implausible order values, and the effects of units and prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FACTOR = 10


def _far_off(value: str, typical: str) -> Column:
    """More than ten times the typical value, or less than a tenth of it; never for nulls."""
    far = (F.col(value) > F.col(typical) * FACTOR) | (F.col(value) * F.lit(float(FACTOR)) < F.col(typical))
    return F.coalesce(far, F.lit(False))


def typical_values(orders: DataFrame) -> DataFrame:
    """Each product's median price and quantity; the null product is one product.

    Medians are exact; a task sums up how often each value occurs before anything
    is shuffled, so a much sold product is no burden.
    """
    return orders.groupBy("product").agg(
        F.percentile("price", F.lit(0.5)).alias("typical_price"), F.percentile("quantity", F.lit(0.5)).alias("typical_quantity"))


def with_suspicion(orders: DataFrame, typical: DataFrame | None = None) -> DataFrame:
    """Add the product's ``typical_values`` and ``reason``: price, quantity, both, or null for a plausible order.

    ``typical`` may be a stored table of them: Spark then knows its size before
    it moves any order, and moves none while that is below its broadcast limit.
    """
    known = (typical_values(orders) if typical is None else typical).withColumnRenamed("product", "_product")
    price, quantity = _far_off("price", "typical_price"), _far_off("quantity", "typical_quantity")
    return orders.join(known, F.col("product").eqNullSafe(F.col("_product"))).drop("_product").withColumn(
        "reason", F.when(price & quantity, "both").when(price, "price").when(quantity, "quantity"))


def revenue_bridge(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Each product's change of revenue from ``earlier`` to ``later`` orders, as an effect of units and one of price.

    More or fewer units count at the earlier average price; what remains of the
    change is the price's. Without units on one side there is no price to
    compare, and the whole change is one of units. Orders without revenue are
    left out; the null product is one product.
    """
    sums = lambda orders, side: orders.where(F.col("revenue").isNotNull()).groupBy("product").agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity").cast("long").alias("units")).withColumn("side", F.lit(side))
    on = lambda side, value: F.coalesce(F.sum(F.when(F.col("side") == side, F.col(value))), F.lit(0)).alias(f"{side}_{value}")
    both = sums(earlier, "earlier").unionByName(sums(later, "later")).groupBy("product").agg(
        *[on(side, value) for value in ("revenue", "units") for side in ("earlier", "later")])
    change = (F.col("later_revenue") - F.col("earlier_revenue")).cast("double")
    by_units = (F.col("later_units") - F.col("earlier_units")) * F.try_divide(F.col("earlier_revenue"), F.col("earlier_units"))
    volume = F.when((F.col("earlier_units") == 0) | (F.col("later_units") == 0), change).otherwise(by_units)
    return both.withColumn("volume_effect", volume).withColumn("price_effect", change - F.col("volume_effect"))
