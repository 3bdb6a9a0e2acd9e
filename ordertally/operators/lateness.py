"""Estimate how many orders an hour will have once late ones have arrived.

At an hour's end some of its orders are still on their way. How many is learned
from the delays seen until then: of the orders that came with at most some
delay, the share that had exactly it. Each minute's received orders are divided
by the share that had time to arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertally.workspace import materialize

MINUTE = 60_000_000


def open_hour_estimates(records: DataFrame) -> DataFrame:
    """Per hour of order time: orders received by its end, the estimate made then, and the final number.

    ``records`` has one row per order with timestamp and bus_time. They are
    counted per minute and delay first; all further work grows with time and the
    number of different delays, not with orders.
    """
    minute = lambda c: F.floor(F.unix_micros(c) / MINUTE).cast("long")
    cells = materialize(records.groupBy(
        minute("timestamp").alias("minute"),
        F.greatest(minute("bus_time") - minute("timestamp"), F.lit(0)).alias("delay")).agg(F.count(F.lit(1)).alias("orders")))
    delays = cells.agg(F.sort_array(F.collect_set("delay"))).scalar()
    ends = cells.agg(F.sort_array(F.collect_set(_hour_end(F.col("minute"))))).scalar()

    # Per minute and each delay: orders with exactly that delay, and with that delay or less.
    every = cells.select("minute").distinct().select("minute", F.explode(delays).alias("delay"), F.lit(0).cast("long").alias("orders"))
    exact = every.unionByName(cells).groupBy("minute", "delay").agg(F.sum("orders").alias("orders"))
    upto = exact.withColumn("upto", F.sum("orders").over(Window.partitionBy("minute").orderBy("delay")))
    # A minute tells of a delay from the first full hour by which orders so late had arrived.
    known = upto.groupBy("delay", _hour_end(F.col("minute") + F.col("delay")).alias("end")).agg(
        F.sum("orders").alias("orders"), F.sum("upto").alias("upto"), F.lit(False).alias("asked"))
    asked = cells.select("delay").distinct().select(
        "delay", F.explode(ends).alias("end"), F.lit(0).cast("long").alias("orders"), F.lit(0).cast("long").alias("upto"),
        F.lit(True).alias("asked"))
    so_far = Window.partitionBy("delay").orderBy("end").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = known.unionByName(asked).withColumn("n", F.sum("orders").over(so_far)).withColumn("of", F.sum("upto").over(so_far))
    on_time = F.when((F.col("of") > 0) & (F.col("n") < F.col("of")), F.log1p(-F.col("n") / F.col("of"))).otherwise(0.0)
    shares = counted.where("asked").select("end", "delay", on_time.alias("log_share"), F.lit(None).cast("long").alias("received"))

    end = _hour_end(F.col("minute"))
    in_time = F.sum(F.when(F.col("minute") + F.col("delay") < end, F.col("orders")).otherwise(0))
    minutes = cells.groupBy("minute", end.alias("end")).agg(in_time.alias("received"), F.sum("orders").alias("final"))
    waiting = minutes.select("end", (F.col("end") - F.col("minute")).alias("delay"), F.lit(0.0).alias("log_share"), "received")
    longer = Window.partitionBy("end").orderBy(F.desc("delay")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    estimated = shares.unionByName(waiting).withColumn("missing", F.sum("log_share").over(longer)).where(
        "received is not null").groupBy("end").agg(F.sum(F.col("received") * F.exp(-F.col("missing"))).alias("estimated_orders"))
    hours = minutes.groupBy("end").agg(F.sum("received").alias("received_orders"), F.sum("final").alias("final_orders"))
    return hours.join(estimated, "end").select(
        F.timestamp_micros((F.col("end") - 60) * MINUTE).alias("start_time"), "received_orders", "estimated_orders", "final_orders")


def _hour_end(minute: Column) -> Column:
    """The end of the hour that holds a minute, as a minute number."""
    return minute - F.pmod(minute, F.lit(60)) + 60
