"""Parse message records and clean orders.

The only cleaning rule is the order time: a row whose time text does not parse
is dropped (and reported as a reject). Null product, price or quantity stay,
repeated rows stay, and no text is trimmed, re-cased or normalized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertally.functions import orders as fx
from ordertally.schemas import ORDER_FIELDS, RECORD_KEY


def _parsed(records: DataFrame, keep: list[str], with_text: bool = False) -> DataFrame:
    """Parse each body exactly once.

    The parsed body comes out of a one-element ``explode`` (a Generate node): the
    optimizer cannot split it into one ``from_json`` per field or copy it into
    pushed-down filters, so every body is decoded and parsed a single time
    whatever the plan above needs. Spark interprets what stands inside a Generate
    node, so decoding and picking the fields are steps of their own, which it compiles.
    """
    decoded = records.select(*keep, fx.decoded_body("value").alias("_text"))
    text = ["_text"] if with_text else []
    generated = decoded.select(*keep, *text, F.explode(F.array(fx.marked_body("_text"))).alias("_pair"))
    body = fx.only_body("_pair")
    return generated.select(*keep, *[body[n].alias(n) for n in ORDER_FIELDS], *text)


def parse_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Message records to the five order fields, keeping the ``keep`` columns in front.

    Works on batch and streaming DataFrames alike. A null, empty, invalid or
    non-object body gives one row with all five fields null.
    """
    return _parsed(records, list(keep or []))


def parse_messages(records: DataFrame) -> DataFrame:
    """Parsed records with their topic, partition and offset."""
    return parse_records(records, RECORD_KEY)


def clean_orders(orders: DataFrame) -> DataFrame:
    """Orders with a parsed UTC order time and revenue; rows whose time does not parse are dropped.

    The time passes through a one-element ``explode``: the optimizer would read it
    once more for the filter otherwise. It is read in the step before, which Spark compiles.
    """
    others = [c for c in orders.columns if c != "timestamp"]
    read = orders.select(*others, fx.order_time("timestamp").alias("_time"))
    timed = read.select(*others, F.explode(F.array("_time")).alias("timestamp"))
    return timed.where(F.col("timestamp").isNotNull()).withColumn("revenue", fx.revenue())


def rejected_orders(orders: DataFrame) -> DataFrame:
    """The rows ``clean_orders`` drops, with ``reason`` ``missing_timestamp`` or ``bad_timestamp``."""
    return (
        orders.withColumn("reason", fx.time_outcome("timestamp"))
        .where(F.col("reason") != F.lit(fx.OK))
    )


def _outcome(time_text: str, text: str) -> Column:
    """Parse outcome; the body is checked for being a JSON object only when it has no order time.

    A body with an order time field is necessarily a JSON object, so the
    object check -- a second scan of the text -- runs only for the few records
    without one.
    """
    t = F.col(time_text)
    return F.when(t.isNotNull(), fx.time_outcome(t)).otherwise(_untimed_outcome(text))


def _untimed_outcome(text: str) -> Column:
    """Parse outcome of a body without an order time."""
    return F.when(fx.is_json_object(F.col(text)), F.lit(fx.MISSING_TIMESTAMP)).otherwise(F.lit(fx.BAD_BODY))


def classify_records(records: DataFrame) -> DataFrame:
    """Parsed records with their ``outcome``: ``bad_body``, ``missing_timestamp``, ``bad_timestamp`` or ``ok``.

    Also carries the parsed order time and revenue, so one pass over the records
    feeds both the silver table and the rejects table.
    """
    keep = [c for c in RECORD_KEY if c in records.columns]
    source = records
    if "timestamp" in records.columns:
        source = records.withColumnRenamed("timestamp", "bus_time")
        keep.append("bus_time")
    parsed = _parsed(source, keep, with_text=True).withColumnRenamed("timestamp", "timestamp_text")
    # The order time is read in a step of its own: the outcome then only looks whether there is one.
    timed = parsed.withColumn("timestamp", fx.order_time("timestamp_text"))
    return timed.select(
        *keep, "order_id", "product", "price", "quantity", "timestamp_text",
        F.when(F.col("timestamp").isNotNull(), F.lit(fx.OK)).when(
            F.col("timestamp_text").isNotNull(), F.lit(fx.BAD_TIMESTAMP)).otherwise(
            _untimed_outcome("_text")).alias("outcome"),
        "timestamp", fx.revenue().alias("revenue"),
    )


SILVER_COLUMNS = RECORD_KEY + ["order_id", "product", "price", "quantity", "timestamp", "revenue"]
REJECT_COLUMNS = RECORD_KEY + ["order_id", "product", "price", "quantity", "timestamp", "reason"]


def silver_rows(classified: DataFrame) -> DataFrame:
    """Cleaned records of ``classify_records`` in the silver table's layout."""
    return classified.where(F.col("outcome") == F.lit(fx.OK)).select(*SILVER_COLUMNS)


def reject_rows(classified: DataFrame) -> DataFrame:
    """Rejected records of ``classify_records`` with their reason; the time stays as received text."""
    return classified.where(F.col("outcome") != F.lit(fx.OK)).select(
        *RECORD_KEY, "order_id", "product", "price", "quantity",
        F.col("timestamp_text").alias("timestamp"), F.col("outcome").alias("reason"),
    )


def record_outcomes(records: DataFrame) -> DataFrame:
    """(topic, partition, offset, outcome) of every record row; copies of a record repeat it."""
    parsed = _parsed(records, RECORD_KEY, with_text=True)
    return parsed.select(*RECORD_KEY, _outcome("timestamp", "_text").alias("outcome"))


def reject_summary(records: DataFrame) -> DataFrame:
    """Distinct records counted by parse outcome.

    Copies are removed on the narrow (record key, outcome) rows, not on the
    message bodies; the count is then a partial aggregate per task.
    """
    distinct = record_outcomes(records).distinct()
    return distinct.groupBy("outcome").agg(F.count(F.lit(1)).alias("records"))


def encode_orders(clean: DataFrame) -> DataFrame:
    """Cleaned orders with their wire-format message body in ``value``."""
    return clean.select("order_id", "product", "price", "quantity", "timestamp", fx.encoded_body().alias("value"))
