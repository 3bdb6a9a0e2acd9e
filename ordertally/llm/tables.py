"""Reading the text tables of a data folder and keeping intermediate results on shared storage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordertally.workspace import run_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def store(rows: DataFrame, job: str) -> DataFrame:
    """Write ``rows`` once to a fresh folder on shared storage and read them back.

    Later steps then start from committed files: a lost executor costs a re-read,
    and values that depend on how a task saw its rows (run numbers, running
    totals) can no longer change.
    """
    folder = run_folder(rows.sparkSession, job)
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def run_starts(rows: DataFrame, size: str) -> DataFrame:
    """First pass of a prefix sum: where each run of rows begins in the whole order.

    ``rows`` carries ``run``, the number of the task that wrote the row, in the
    wanted order. Each run is summed on its own; only the totals, one row per
    run, meet to be accumulated. Returns run, run_start and the grand total.
    """
    totals = rows.groupBy("run").agg(F.sum(size).alias("_size"))
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return totals.select(
        "run",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("run_start"),
        F.sum("_size").over(everything).alias("total"),
    )


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` once however often ``use`` mentions it.

    The optimizer may copy a column's expression to wherever the column is
    used, even into a lambda that runs per element; an element of an array is
    safe from that.
    """
    return F.get(F.transform(F.array(value), use), 0)
