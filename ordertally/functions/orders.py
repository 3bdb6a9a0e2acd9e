"""Column expressions for order messages: decode, parse, classify, time and revenue, encode.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from ordertally.schemas import ORDER_BODY

_MARK = "_end_of_body"

# The only order-time text accepted: date, a blank, time, and an optional dot with one to six digits.
ORDER_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$"
# Wire format of the order time: zone-less text, always six fraction digits when we write it.
ORDER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Parse outcomes of one message record, in the order they are checked.
BAD_BODY = "bad_body"
MISSING_TIMESTAMP = "missing_timestamp"
BAD_TIMESTAMP = "bad_timestamp"
OK = "ok"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decoded_body(value: str | Column = "value") -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def is_json_object(text: str | Column) -> Column:
    """True when the text is one JSON object; false for null, empty, broken or non-object JSON."""
    return parsed_body(text).isNotNull()


def parsed_body(text: str | Column) -> Column:
    """The five order fields parsed with the fixed schema; null unless the text is one JSON object and nothing else.

    Permissive within the object: a field of the wrong JSON type (a decimal or
    quoted price, a price beyond 32 bits) is null and the other fields are kept.
    String fields take a JSON number's digits. Unknown fields are ignored.

    Reads the text once, at the price of an interpreted lambda function. Where
    every record is parsed, ``marked_body`` and ``only_body`` in two steps are faster.
    """
    return F.get(F.transform(F.array(marked_body(text)), only_body), 0)


def marked_body(text: str | Column) -> Column:
    """The order fields of a text and of a mark set behind it, as an array for ``only_body``.

    The parser stops after the first value and would overlook what follows. So
    the text is read as the first of two elements of an array, and counts only
    if the mark in the second one is found too.
    """
    marked = StructType([*ORDER_BODY.fields, StructField(_MARK, IntegerType())])
    return F.from_json(
        F.concat(F.lit("["), _col(text), F.lit(f',{{"{_MARK}":1}}]')), ArrayType(marked),
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def only_body(pair: str | Column) -> Column:
    """The order in a ``marked_body``, or null if the text was anything but one JSON object."""
    p = _col(pair)
    return F.when((F.size(p) == 2) & (F.get(p, F.lit(1))[_MARK] == 1), F.get(p, F.lit(0)))


def order_time(text: str | Column = "timestamp") -> Column:
    """Order time text read as a UTC instant, or null.

    Accepted only when the text is exactly ``yyyy-MM-dd HH:mm:ss`` with an optional
    dot and one to six fraction digits, and names a real date and time. The zone
    is fixed to UTC by the appended offset, so the session time zone never matters.
    """
    t = _col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS] XX"))
    return F.when(t.rlike(ORDER_TIME_SHAPE), parsed)


def revenue(price: str | Column = "price", quantity: str | Column = "quantity") -> Column:
    """Price times quantity as a 64-bit integer; null if either is null. Widened first, so it never overflows."""
    return _col(price).cast("bigint") * _col(quantity).cast("bigint")


def time_outcome(text: str | Column = "timestamp") -> Column:
    """``missing_timestamp``, ``bad_timestamp`` or ``ok`` for an order time text."""
    t = _col(text)
    return (
        F.when(t.isNull(), F.lit(MISSING_TIMESTAMP))
        .when(order_time(t).isNull(), F.lit(BAD_TIMESTAMP))
        .otherwise(F.lit(OK))
    )


def encoded_body(
    order_id: str | Column = "order_id",
    product: str | Column = "product",
    price: str | Column = "price",
    quantity: str | Column = "quantity",
    ts: str | Column = "timestamp",
) -> Column:
    """UTF-8 JSON bytes of one order in the wire format the ingest reads.

    Null fields are omitted; the order time is written as UTC text with six
    fraction digits, whatever the session time zone.
    """
    body = F.struct(
        _col(order_id).alias("order_id"),
        _col(product).alias("product"),
        _col(price).alias("price"),
        _col(quantity).alias("quantity"),
        _col(ts).alias("timestamp"),
    )
    text = F.to_json(
        body,
        {"timestampFormat": ORDER_TIME_FORMAT, "timeZone": "UTC", "ignoreNullFields": "true"},
    )
    return text.cast("binary")


def bucket_start(ts: str | Column, width_seconds: int) -> Column:
    """Start of the epoch-aligned bucket holding ``ts``: whole UTC minutes, hours, and so on.

    Pure integer arithmetic on epoch microseconds, so it does not depend on the
    session time zone (``date_trunc`` does).
    """
    micros = F.unix_micros(_col(ts))
    width = F.lit(int(width_seconds) * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def bucket_end(start: str | Column, width_seconds: int) -> Column:
    """End of the bucket starting at ``start``: the start plus the bucket width."""
    return F.timestamp_micros(F.unix_micros(_col(start)) + F.lit(int(width_seconds) * 1_000_000))
