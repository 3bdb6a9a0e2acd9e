"""Care for received message records: gaps per bus partition, producer retries, and rejects that can be repaired."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertally.functions import orders as fx
from ordertally.operators import cleaning
from ordertally.schemas import RECORD_KEY

BUS_PARTITION = ["topic", "partition"]
_BLOCK = 1_000_000


def received_blocks(records: DataFrame) -> DataFrame:
    """Received offsets summed up per bus partition and block of a million offsets.

    Returns first_offset, last_offset, records, repeated_rows and the gaps
    inside the block. A busy partition is thus never windowed in one task.
    """
    offsets = records.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("rows"))
    block = F.floor(F.col("offset") / _BLOCK)
    following = F.lead("offset").over(Window.partitionBy(*BUS_PARTITION, "block").orderBy("offset"))
    gap = F.when(F.col("following") > F.col("offset") + 1, _gap(F.col("offset"), F.col("following")))
    return offsets.withColumn("block", block).withColumn("following", following).groupBy(*BUS_PARTITION, "block").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"), F.sum(F.col("rows") - 1).alias("repeated_rows"),
        F.collect_list(gap).alias("gaps"))


def _gap(before: Column, after: Column) -> Column:
    return F.struct((before + 1).alias("first_offset"), (after - 1).alias("last_offset"))


def missing_ranges(blocks: DataFrame) -> DataFrame:
    """Every unbroken run of offsets that no record has, between a partition's first and last offset."""
    following = F.lead("first_offset").over(Window.partitionBy(*BUS_PARTITION).orderBy("block"))
    border = F.when(F.col("following") > F.col("last_offset") + 1, _gap(F.col("last_offset"), F.col("following")))
    gaps = F.concat("gaps", F.array_compact(F.array(border)))
    return blocks.withColumn("following", following).select(*BUS_PARTITION, F.inline(gaps))


def audit(blocks: DataFrame, missing: DataFrame) -> DataFrame:
    """One row per bus partition: its offsets, repeated rows, and how many offsets are missing in how many runs."""
    received = blocks.groupBy(*BUS_PARTITION).agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        F.sum("records").alias("records"), F.sum("repeated_rows").alias("repeated_rows"))
    runs = missing.groupBy(*BUS_PARTITION).agg(F.count(F.lit(1)).alias("runs"))
    return received.join(runs, BUS_PARTITION, "left").select(
        *received.columns,
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing_offsets"),
        F.coalesce("runs", F.lit(0)).cast("long").alias("missing_ranges"))


def distinct_records(messages: DataFrame) -> DataFrame:
    """Each record once, as received: its position, bus time (``timestamp``) and message body (``value``)."""
    return messages.select(*RECORD_KEY, "timestamp", "value").distinct()


def without_retries(received: DataFrame) -> DataFrame:
    """One row per message of ``distinct_records``: its earliest record, and the number of other records in ``retries``.

    Records of a topic with the same body, byte for byte, are one message sent repeatedly.
    """
    record = F.struct("timestamp", "partition", "offset")
    sent = received.groupBy("topic", "value").agg(F.min(record).alias("first"), (F.count(F.lit(1)) - 1).alias("retries"))
    return sent.select("topic", "first.*", "value", "retries")


def cleaned_with_body(messages: DataFrame) -> DataFrame:
    """Cleaned orders of the distinct records, with each record's bus time and message body (``value``).

    Copies are removed before bodies are parsed, so what a body holds is not sent
    along with it. Rows of ``without_retries`` are distinct already and keep their ``retries``.
    """
    distinct = messages if "retries" in messages.columns else distinct_records(messages)
    renamed = distinct.withColumnRenamed("timestamp", "bus_time")
    return cleaning.clean_orders(cleaning.parse_records(renamed, renamed.columns))


def suppressed_copies(received: DataFrame, orders: DataFrame) -> DataFrame:
    """Every record of an order but the one kept in ``orders``, with the position of the kept one.

    Copies hold the same order, so its fields come from the few orders that were sent again.
    """
    kept = orders.where("retries > 0").withColumnsRenamed({"partition": "kept_partition", "offset": "kept_offset"})
    same = (F.col("partition") == F.col("kept_partition")) & (F.col("offset") == F.col("kept_offset"))
    return received.select(*RECORD_KEY, "value").join(kept, ["topic", "value"]).where(~same).select(
        *cleaning.SILVER_COLUMNS, "kept_partition", "kept_offset")


# Other readable forms of an order time: T or a blank, up to nine fraction digits, and Z or an offset up to 18:00.
_READABLE = (r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:[.]([0-9]{1,9}))?"
             r"(?:Z|([+-])(0[0-9]|1[0-7]|18(?=:00)):([0-5][0-9]))?\z")


def readable_time(text: str = "timestamp") -> Column:
    """The instant that an order time in another readable form names, or null.

    Without an offset it is UTC; digits beyond microseconds are cut off.
    """
    part = lambda k: F.regexp_extract(text, _READABLE, k)
    number = lambda digits: F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("long"))
    whole = fx.order_time(F.concat(part(1), F.lit(" "), part(2)))
    offset = (number(part(5)) * 3600 + number(part(6)) * 60) * F.when(part(4) == "-", -1).otherwise(1)
    micros = F.unix_micros(whole) + number(F.rpad(part(3), 6, "0")) - offset * 1_000_000
    return F.when(F.col(text).rlike(_READABLE), F.timestamp_micros(micros))


def repaired_rows(rejects: DataFrame) -> DataFrame:
    """Rejected records whose order time can be read after all, in the silver table's layout."""
    readable = rejects.where(F.col("reason") == fx.BAD_TIMESTAMP).withColumn("timestamp", readable_time())
    return readable.where("timestamp is not null").withColumn("revenue", fx.revenue()).select(*cleaning.SILVER_COLUMNS)
