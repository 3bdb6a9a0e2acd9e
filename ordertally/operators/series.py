"""Row-positional time-series operators without a single-partition window.

A trend is ordered by ``start_time`` (within optional series keys) and its
operators look at *rows*, not time: the previous row is the previous non-empty
bucket however far back. A plain ``Window.orderBy`` over an unkeyed series
would move the whole series into one task. Instead rows are cut into time
blocks (a day by default) and windowed per (keys, block) in parallel; the only
cross-block facts a row needs -- how many rows come before its block and the
last few values before it -- come from a small per-block summary (one row per
block) that is windowed per key and joined back on (keys, block). Blocks are
bounded (a day of minutes, or a fixed run of positions), so no window ever
holds a whole series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertally.workspace import materialize

DAY = 86_400


def time_blocks(order_col: str, block_seconds: int = DAY) -> Column:
    """Block of a timestamp-ordered series: whole epoch-aligned periods (a day by default)."""
    micros = F.unix_micros(F.col(order_col))
    width = F.lit(int(block_seconds) * 1_000_000)
    return F.floor((micros - F.pmod(micros, width)) / width).cast("long")


def position_blocks(order_col: str = "position", rows: int = 1440) -> Column:
    """Block of a position-ordered series: runs of ``rows`` consecutive positions."""
    return F.floor(F.col(order_col) / F.lit(int(rows))).cast("long")


def with_lags(
    series: DataFrame,
    keys: list[str] | None = None,
    order_col: str = "start_time",
    value_col: str = "revenue",
    lags: int = 2,
    block: Column | None = None,
    prefix: str = "lag",
    store: bool = True,
) -> DataFrame:
    """Add ``position`` and the values 1..``lags`` rows back, in ``order_col`` order within keys.

    Added columns: ``position`` (bigint, zero-based), ``{prefix}{k}`` (the value
    k rows back) and ``has_{prefix}{k}`` (whether that row exists; a value can
    be null while its row exists). Order values must be unique within a key.

    Rows are windowed per (keys, block) in parallel. Per block, a summary keeps
    its row count and its last ``lags`` values; a block's first rows take their
    lags from the summaries of the ``lags`` blocks before it (every block has at
    least one row, so those hold all the values needed), and its position
    offset is the sum of the counts before it. With ``store`` (the default)
    the input is checkpointed first, since both branches read it.
    """
    keys = list(keys or [])
    v = F.col(value_col)
    blk = block if block is not None else time_blocks(order_col)
    # The rows feed both the windows and the block summary; stored once, the input (an
    # aggregate of orders, typically) is computed a single time instead of once per branch.
    source = materialize(series) if store else series
    blocked = source.withColumn("_blk", blk)
    w = Window.partitionBy(*keys, "_blk").orderBy(order_col)
    inner = (
        blocked.withColumn("_pos", F.row_number().over(w))
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys, "_blk")))
    )
    for k in range(1, lags + 1):
        inner = inner.withColumn(f"_l{k}", F.lag(v, k).over(w))
    tail = inner.where(F.col("_pos") > F.col("_n") - lags).groupBy(*keys, "_blk").agg(
        F.max("_n").alias("_bn"),
        F.transform(F.sort_array(F.collect_list(F.struct(F.col("_pos").alias("p"), v.alias("v")))),
                    lambda e: e["v"]).alias("_tail"),
    )
    wb = Window.partitionBy(*keys).orderBy("_blk")
    carry = tail.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col("_blk").alias("_k_blk"),
        F.coalesce(F.sum("_bn").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.flatten(F.collect_list("_tail").over(wb.rowsBetween(-lags, -1))).alias("_carry"),
    )
    cond = inner["_blk"] == carry["_k_blk"]
    for k in keys:
        cond = cond & inner[k].eqNullSafe(carry[f"_k_{k}"])
    joined = inner.join(carry, cond, "left")

    pos = F.col("_pos")
    value_type = series.schema[value_col].dataType.simpleString()
    carried = F.coalesce(F.col("_carry"), F.array().cast(f"array<{value_type}>"))
    cols = [(F.coalesce(F.col("_off"), F.lit(0)) + pos - 1).cast("long").alias("position")]
    for k in range(1, lags + 1):
        back = F.lit(k + 1) - pos  # how far into the carried values, counted from their end
        cols.append(F.when(pos > k, F.col(f"_l{k}")).otherwise(F.try_element_at(carried, -back)).alias(f"{prefix}{k}"))
        cols.append(((pos > k) | (F.size(carried) >= back)).alias(f"has_{prefix}{k}"))
    return joined.select(*series.columns, *cols)


def with_context(
    series: DataFrame,
    keys: list[str] | None = None,
    order_col: str = "start_time",
    value_col: str = "revenue",
    block_seconds: int = DAY,
) -> DataFrame:
    """Add ``position`` and the two previous rows (``prev1``, ``prev2``, ``has_prev1``, ``has_prev2``)."""
    return with_lags(series, keys, order_col, value_col, 2, time_blocks(order_col, block_seconds), prefix="prev")


def with_position(series: DataFrame, keys: list[str] | None = None, order_col: str = "start_time",
                  value_col: str = "revenue", block_seconds: int = DAY) -> DataFrame:
    """Add ``position``: the zero-based row index in time order within keys (gaps do not skip numbers)."""
    ctx = with_context(series, keys, order_col, value_col, block_seconds)
    return ctx.drop("prev1", "has_prev1", "prev2", "has_prev2")


def moving_average(series: DataFrame, keys: list[str] | None = None, value_col: str = "revenue",
                   block_seconds: int = DAY) -> DataFrame:
    """Three-row trailing mean: null for the first two rows and whenever any of the three values is null."""
    ctx = with_context(series, keys, "start_time", value_col, block_seconds)
    v = F.col(value_col)
    full = F.col("has_prev2") & v.isNotNull() & F.col("prev1").isNotNull() & F.col("prev2").isNotNull()
    avg = (v + F.col("prev1") + F.col("prev2")).cast("double") / F.lit(3.0)
    return ctx.select(*series.columns, F.when(full, avg).alias("moving_avg"))


def pct_change(series: DataFrame, keys: list[str] | None = None, value_col: str = "revenue",
               block_seconds: int = DAY) -> DataFrame:
    """Change from the previous row as a fraction.

    Null for the first row, a null value, or a null or zero predecessor.
    """
    ctx = with_context(series, keys, "start_time", value_col, block_seconds)
    change = F.try_divide(F.col(value_col).cast("double"), F.col("prev1").cast("double")) - F.lit(1.0)
    nonzero = F.col("prev1") != F.lit(0)
    return ctx.select(*series.columns, F.when(F.col("has_prev1") & nonzero, change).alias("pct_change"))


def average_growth(changes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """100 times the arithmetic mean of the non-null changes (not a compound rate), and how many there were."""
    keys = list(keys or [])
    return changes.groupBy(*keys).agg(
        (F.avg("pct_change") * F.lit(100.0)).alias("average_growth_pct"),
        F.count("pct_change").alias("changes"),
    )
