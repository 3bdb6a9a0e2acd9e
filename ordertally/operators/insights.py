"""Figures and sentences the dashboard shows: KPI cards and insight messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Insight sentence templates of the dashboard, with the rupee sign it shows before amounts.
BEST_TEMPLATE = "Best Performing Product: {product} (₹ {sales})"
LOWEST_TEMPLATE = "Lowest Performing Product: {product} (₹ {sales})"
GROWTH_TEMPLATE = "Average Revenue Growth: {growth}%"


def round2(c: Column) -> Column:
    """Two decimals, half to even (0.125 becomes 0.12)."""
    return F.bround(c, 2)


def kpi_summary(kpi: DataFrame) -> DataFrame:
    """The KPI cards: total revenue, whole order count and average order value rounded to two decimals."""
    return kpi.select(
        "total_revenue",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        round2(F.col("avg_order_value")).alias("avg_order_value"),
    )


def _text_or_none(c: Column) -> Column:
    """A value as the dashboard prints it: its text, or ``None`` when null."""
    return F.coalesce(c.cast("string"), F.lit("None"))


def short_decimal(c: Column) -> Column:
    """A two-decimal number as the shortest decimal text with at least one fraction digit (33.6, 12.0, -0.25)."""
    fixed = round2(c).cast("decimal(38,2)").cast("string")
    return F.regexp_replace(fixed, "0$", "")


def _fill(template: str, **parts: Column) -> Column:
    pieces: list[Column] = []
    rest = template
    while "{" in rest:
        head, tail = rest.split("{", 1)
        name, rest = tail.split("}", 1)
        pieces.extend([F.lit(head), parts[name]])
    pieces.append(F.lit(rest))
    return F.concat(*pieces)


def insight_messages(view: DataFrame, growth: DataFrame) -> DataFrame:
    """Best, lowest and growth sentences: ``view`` is a ranked selection, ``growth`` has ``average_growth_pct``.

    Best and lowest are the first and last rank of the view; the growth line
    appears only when the growth is not null.
    """
    ends = view.agg(
        F.min_by(F.struct("product", "total_sales"), F.col("rank")).alias("best"),
        F.max_by(F.struct("product", "total_sales"), F.col("rank")).alias("lowest"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") > 0)
    best = ends.select(F.lit("best").alias("kind"), _fill(
        BEST_TEMPLATE, product=_text_or_none(F.col("best.product")), sales=_text_or_none(F.col("best.total_sales"))
    ).alias("message"))
    lowest = ends.select(F.lit("lowest").alias("kind"), _fill(
        LOWEST_TEMPLATE, product=_text_or_none(F.col("lowest.product")),
        sales=_text_or_none(F.col("lowest.total_sales")),
    ).alias("message"))
    grow = growth.where(F.col("average_growth_pct").isNotNull()).select(
        F.lit("growth").alias("kind"),
        _fill(GROWTH_TEMPLATE, growth=short_decimal(F.col("average_growth_pct"))).alias("message"),
    )
    return best.unionByName(lowest).unionByName(grow)


def request_insights(counts: DataFrame, ends: DataFrame, growth: DataFrame) -> DataFrame:
    """One summary row per request: products shown, best and lowest, and the store-wide growth.

    ``growth`` is one row; it enters as a scalar subquery, evaluated once.
    """
    g = growth.select(round2(F.col("average_growth_pct"))).scalar()
    return counts.join(ends, "request_id", "left").select(
        "request_id", "selected", "best_product", "best_sales", "lowest_product", "lowest_sales",
        g.alias("average_growth_pct"),
    )
