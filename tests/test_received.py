"""Received offsets kept as ranges: exact for any order of arrival, and small where a topic has no gaps."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
from pyspark.sql import functions as F

from ordertally.streaming import ingest, received


def test_ranges_equal_a_set_of_offsets():
    rng = np.random.default_rng(5)
    ranges, known = np.zeros((0, 2), np.int64), set()
    for _ in range(200):
        offsets = np.unique(rng.integers(0, 400, rng.integers(0, 12)))
        seen = received.within(ranges, offsets)
        assert seen.tolist() == [int(x) in known for x in offsets]
        ranges = received.extended(ranges, offsets[~seen])
        known.update(offsets.tolist())
        assert [x for a, b in ranges for x in range(a, b + 1)] == sorted(known)
        assert (ranges[1:, 0] > ranges[:-1, 1] + 1).all()


def _run(spark, schema, root: str):
    stream = spark.readStream.schema(schema).parquet(f"{root}/landing")
    with ingest.state_partitions(spark, 4):
        q = received.first_receipts(stream, block=1000).writeStream.format("parquet").option(
            "checkpointLocation", f"{root}/ck").trigger(availableNow=True).start(f"{root}/out")
    ingest.await_bounded(q)
    return [p["stateOperators"][0]["numRowsTotal"] for p in q.recentProgress if p["stateOperators"]][-1]


def test_copies_of_any_age_count_once_and_state_stays_small(spark):
    root = tempfile.mkdtemp(prefix="ranges-")
    # Made-up records: nulls, numbers beyond a double's exact range and a far date must come through unchanged.
    records = spark.range(5000).select(
        F.lit("t").alias("topic"), (F.col("id") % 2).cast("int").alias("partition"), F.expr("id div 2").alias("offset"),
        F.when(F.col("id") % 3 > 0, F.col("id") + (1 << 60)).alias("revenue"),
        F.when(F.col("id") % 5 > 0, F.lit(dt.datetime(9000, 1, 1)) + F.make_dt_interval(secs=F.col("id") / 1e6)).alias("at"),
        F.encode(F.col("id").cast("string"), "UTF-8").alias("value"))
    records.where("id % 7 < 4").union(records.where("id < 100")).write.parquet(f"{root}/landing/a=1")
    _run(spark, records.schema, root)
    records.write.parquet(f"{root}/landing/a=2")
    rows = _run(spark, records.schema, root)
    out = spark.read.parquet(f"{root}/out").select(records.columns)
    assert out.count() == 5000
    assert out.exceptAll(records).count() == 0
    assert rows == 6  # two bus partitions, three blocks of a thousand offsets each
