"""Split documents into contiguous shards of nearly equal bytes.

Documents are ordered by doc_id. Byte sizes are summed per range of ids, the
ranges' totals accumulated, and the resulting global prefix sums cut at equal
targets. Only ids, sizes and checksums are moved, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordertally.llm.tables import run_starts, store


def balanced_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Assign every document to one of ``shards`` contiguous ranges of doc_id.

    A document weighs its text's UTF-8 bytes plus one, so that null and empty
    texts count too; it goes where the middle of its bytes falls, which keeps
    each shard within one document of its equal share. Returns doc_id, size,
    text_crc32, shard and slot, the document's place in its shard from 0.
    Repeated rows are separate documents; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    ordered = store(
        rows.repartitionByRange("doc_id").withColumn("run", F.spark_partition_id()).withColumn("one", F.lit(1)),
        "sharding")
    up_to = Window.partitionBy("run").orderBy("doc_id", "text_crc32", "size").rowsBetween(Window.unboundedPreceding, -1)
    counts = run_starts(ordered, "one").select("run", F.col("run_start").alias("rows_before"))
    placed = ordered.select(
        "doc_id", "size", "text_crc32", "run",
        F.coalesce(F.sum("size").over(up_to), F.lit(0)).alias("bytes_in_run"),
        F.coalesce(F.sum("one").over(up_to), F.lit(0)).alias("rows_in_run"),
    ).join(F.broadcast(run_starts(ordered, "size")), "run").join(F.broadcast(counts), "run")
    assigned = placed.select(
        "doc_id", "size", "text_crc32", (F.col("rows_before") + F.col("rows_in_run")).alias("row"),
        F.expr(f"cast(((2 * (run_start + bytes_in_run) + size) * {shards}) div (2 * total) as int)").alias("shard"))
    first = assigned.groupBy("shard").agg(F.min("row").alias("first_row"))  # a row per shard
    return assigned.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot"))
