"""Trends of many requests, each with its own products and its own stretch of time.

Orders are summed up per product and minute first. Requests that look at about
the same stretch of time form groups of bounded size, and a group gets the minutes
of its products once, however many of its requests name them. So what is sent
between tasks is the requests and these minutes, never the requests' trends.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertally.workspace import materialize

# The functions travel with the tasks by value: workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MINUTE = 60_000_000
GROUP_HOURS = 20_000  # hours that the requests of one group look at, all in all
_GROUP = ["level", "block", "part"]


def ranged_requests(requests: DataFrame, ranges: DataFrame) -> DataFrame:
    """One row per request id: the choice of products, and the range.

    ``choice`` holds the distinct names in order, or is empty for all products;
    requests that name none but null are left out, as are those whose range
    ends at or before its start. A missing range is open on both sides.
    """
    products = F.col("products")
    everything = products.isNull() | (F.size(products) == 0)
    names = F.array_sort(F.array_distinct(F.filter(products, lambda p: p.isNotNull())))
    chosen = requests.select("request_id", F.when(~everything, names).otherwise(F.array().cast("array<string>")).alias("choice"), everything.alias("all"))
    spans = ranges.select("request_id", "range_start", "range_end").distinct()
    empty = F.coalesce(F.col("range_end") <= F.col("range_start"), F.lit(False))
    return chosen.distinct().join(spans, "request_id", "left").where(
        (F.col("all") | (F.size("choice") > 0)) & ~empty).drop("all")


def _whole(number: Column, width: int) -> Column:
    """How many whole widths lie before a number, in exact integers."""
    return ((number - F.pmod(number, F.lit(width))) / width).cast("long")


def _packed_hours(minutes: DataFrame) -> DataFrame:
    """Per product and hour: its minutes with an order, and their revenue. All products together are product null."""
    entry = F.struct(F.pmod("minute", F.lit(60)).cast("tinyint").alias("minute"), "revenue")
    pack = lambda rows: rows.groupBy("product", _whole(F.col("minute"), 60).alias("hour")).agg(F.collect_list(entry).alias("entries"))
    each = materialize(pack(minutes.select("product", _whole(F.unix_micros("start_time"), MINUTE).alias("minute"), "revenue")))
    single = each.select("hour", F.inline("entries")).groupBy((F.col("hour") * 60 + F.col("minute")).alias("minute")).agg(F.sum("revenue").alias("revenue"))
    every = pack(single.withColumn("product", F.lit(None).cast("string")))
    return each.where("product is not null").unionByName(every).select(
        "product", "hour", F.col("entries.minute").alias("minutes"), F.col("entries.revenue").alias("revenues"))


def _trends(requests: pa.Table, hours: pa.Table) -> pa.Table:
    """The trends of one group of requests, from the packed hours of its products."""
    lists = hours["minutes"].combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    minutes = np.repeat(hours["hour"].to_numpy() * 60, lengths) + lists.flatten().to_numpy(zero_copy_only=False)
    revenues = hours["revenues"].combine_chunks().flatten()
    amounts, priced = revenues.fill_null(0).to_numpy(zero_copy_only=False), revenues.is_valid().to_numpy(zero_copy_only=False)
    axis, places = np.unique(minutes, return_inverse=True)  # only minutes with an order, so gaps cost nothing
    names = hours["product"].combine_chunks().dictionary_encode(null_encoding="encode")
    codes = np.repeat(names.indices.to_numpy(zero_copy_only=False), lengths)
    order = np.lexsort((places, codes))
    cuts = np.searchsorted(codes[order], np.arange(len(names.dictionary) + 1))
    sales = {name: (places[rows], amounts[rows], priced[rows])
             for name, rows in zip(names.dictionary.to_pylist(), (order[a:b] for a, b in zip(cuts, cuts[1:])))}

    firsts, ends = (np.searchsorted(axis, requests[c].to_numpy()) for c in ("first_minute", "end_minute"))
    found = []
    for choice, first, end in zip(requests["choice"].to_pylist(), firsts, ends):
        revenue, seen, known = np.zeros(end - first, "int64"), np.zeros(end - first, bool), np.zeros(end - first, bool)
        for name in choice or [None]:
            if name in sales:
                at, amount, has = sales[name]
                inside = slice(*np.searchsorted(at, (first, end)))
                here = at[inside] - first
                revenue[here] += amount[inside]
                known[here] |= has[inside]
                seen[here] = True
        rows = np.flatnonzero(seen)
        found.append((rows + first, revenue[rows], known[rows]))

    counts = np.array([len(rows) for rows, _, _ in found])
    rows, revenue, known = (np.concatenate(part) for part in zip(*found))
    complete = known & (np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts) >= 2)
    complete[2:] &= known[1:-1] & known[:-2]
    three = revenue.copy()
    three[2:] += revenue[1:-1] + revenue[:-2]
    return pa.table({
        "request_id": np.repeat(requests["request_id"].to_numpy(), counts),
        "start_time": pa.array(axis[rows] * MINUTE).cast(pa.timestamp("us", tz="UTC")),
        "revenue": pa.array(revenue, mask=~known),
        "moving_avg": pa.array(three / 3, mask=~complete)})


def _block(hour: str, level: str) -> Column:
    """Which block of 8^level hours an hour lies in."""
    return F.floor(F.col(hour) / F.pow(F.lit(8.0), F.col(level)))


def _wanted_in_blocks(wanted: DataFrame) -> DataFrame:
    """What groups want, once for each block (``at``) that it lies in: two at most, as ``wide`` is their level or the next."""
    return wanted.withColumn("wide", F.col("level") + 1 - F.pmod("level", F.lit(2))).withColumn(
        "at", F.explode(F.sequence(_block("begin", "wide"), _block("end", "wide"))))


def _hours_in_blocks(hours: DataFrame, highest: int) -> DataFrame:
    """The packed hours, once for every second level up to ``highest``: they are many, so few copies are made of them."""
    wide = F.explode(F.array(*[F.lit(k) for k in range(1, highest + 2, 2)]))
    return hours.withColumn("wide", wide).withColumn("at", _block("hour", "wide"))


def request_trends(minutes: DataFrame, requests: DataFrame, group_hours: int = GROUP_HOURS) -> DataFrame:
    """Each request's per-minute revenue and its moving average over three rows, gaps ignored.

    ``minutes`` holds revenue per product and start_time; ``requests`` comes
    from ``ranged_requests``. Returns request_id, start_time, revenue (null if no
    order of the minute has one) and moving_avg, which is null for a request's
    first two rows and wherever one of the three revenues is.

    A request of up to 8^level hours lies in two neighbouring blocks of that
    width, and is grouped with others of its level that begin in the same block.
    """
    hours = materialize(_packed_hours(minutes))
    first, last = hours.agg(F.min("hour"), F.max("hour")).first()
    if first is None:
        first, last = 0, -1
    widths = [8 ** k for k in range(22) if 8 ** k <= last - first + 1]

    from_minute = lambda c: _whole(F.unix_micros(c) + (MINUTE - 1), MINUTE)  # the first minute that begins at or after c
    inside = requests.select(
        "request_id", "choice",
        F.greatest(from_minute("range_start"), F.lit(first * 60)).alias("first_minute"),
        F.least(from_minute("range_end"), F.lit(last * 60 + 60)).alias("end_minute")).where("first_minute < end_minute")
    begin, end = _whole(F.col("first_minute"), 60), _whole(F.col("end_minute") - 1, 60)
    placed = inside.withColumn("begin", begin).withColumn("end", end).withColumn("length", F.col("end") - F.col("begin") + 1).withColumn(
        "level", sum((F.when(F.col("length") > w, 1).otherwise(0) for w in widths), F.lit(0))).withColumn(
        "block", _block("begin", "level"))
    parts = placed.groupBy("level", "block").agg(F.ceil(F.sum("length") / group_hours).alias("parts"))
    grouped = materialize(placed.join(parts, ["level", "block"]).withColumn("part", F.pmod(F.xxhash64("request_id"), "parts")))

    name = F.explode(F.when(F.size("choice") > 0, F.col("choice")).otherwise(F.array(F.lit(None).cast("string"))))
    wanted = grouped.select(*_GROUP, "begin", "end", name.alias("name")).groupBy(*_GROUP, "name").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end"))
    sent = _wanted_in_blocks(wanted).join(_hours_in_blocks(hours, len(widths)), ["wide", "at"]).where(
        F.col("name").eqNullSafe(F.col("product")) & F.col("hour").between(F.col("begin"), F.col("end")))
    return grouped.select(*_GROUP, "request_id", "choice", "first_minute", "end_minute").groupBy(*_GROUP).cogroup(
        sent.select(*[F.col(c).alias(f"to_{c}") for c in _GROUP], "product", "hour", "minutes", "revenues").groupBy(
            *[f"to_{c}" for c in _GROUP])).applyInArrow(
        _trends,
        "request_id bigint, start_time timestamp, revenue bigint, moving_avg double")
