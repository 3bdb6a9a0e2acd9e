"""Streaming ingest: message stream to bronze, orders, and silver/rejects tables.

Each query passes every record on once (see ``streaming.received``), parses the
body with the fixed order schema and appends to a table. Progress lives in the
query's checkpoint folder, so a restart resumes after the last committed
micro-batch: nothing is lost and nothing is written twice.

Triggers: ``None`` runs micro-batches until stopped (the service mode);
``"available_now"`` processes everything available, in as many micro-batches
as the source limits allow, and stops (the bounded mode for scheduled runs).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordertally.operators import cleaning
from ordertally.schemas import RECORD_KEY
from ordertally.sources.messages import distinct_record_stream
from ordertally.streaming.received import first_receipts
from ordertally.workspace import materialize

AVAILABLE_NOW = "available_now"


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Start streams inside this block with ``partitions`` shuffle and state partitions.

    A stream fixes its shuffle (and so state store) partition count from the
    session when it is first started, and keeps it in its checkpoint for good;
    adaptive execution does not resize stream shuffles. The session setting is
    restored as soon as the block ends; running streams keep their own copy.
    """
    if not partitions:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(int(partitions)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def cluster_partitions(spark: SparkSession) -> int:
    """A state partition count sized to the cluster: two per core."""
    return max(2 * spark.sparkContext.defaultParallelism, 1)


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """Apply a trigger: ``None`` (default micro-batches), ``"available_now"``, or a processing interval."""
    if trigger is None:
        return writer
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def parsed_stream(messages: DataFrame, salt_buckets: int | None = None) -> DataFrame:
    """Distinct records of a message stream, parsed into the five order fields (bus time kept as ``bus_time``).

    Parsed before copies are removed, so that only the fields cross the shuffle.
    """
    parsed = cleaning.parse_records(messages.withColumnRenamed("timestamp", "bus_time"),
                                    ["topic", "partition", "offset", "bus_time"])
    return distinct_record_stream(parsed, salt_buckets)


def start_ingest(messages: DataFrame, table_path: str, checkpoint: str, fmt: str = "parquet",
                 trigger: str | None = None) -> StreamingQuery:
    """Append every distinct record, parsed with the fixed schema, to the orders table.

    Nothing is cleaned or dropped: a body that is not an order becomes an
    all-null row, and a body re-sent at another offset is another row. Bodies are
    parsed after copies are removed: one column of bytes passes that step faster
    than five parsed fields.
    """
    parsed = cleaning.parse_records(first_receipts(messages.select(*RECORD_KEY, "value")))
    writer = parsed.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start(table_path)


def start_bronze(messages: DataFrame, table_path: str, checkpoint: str, fmt: str = "parquet",
                 trigger: str | None = None) -> StreamingQuery:
    """Append every distinct raw record, unparsed, with its bus metadata."""
    raw = first_receipts(messages.select(
        "topic", "partition", "offset", F.col("timestamp").alias("bus_time"), "value"))
    writer = raw.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start(table_path)


def _write_batch(df: DataFrame, path: str, batch_id: int, fmt: str) -> None:
    """Write one micro-batch into its own ``batch_id`` partition, replacing only that partition.

    A micro-batch that is re-run after a failure overwrites its own earlier
    attempt, which makes the two-table sink below exactly-once.
    """
    (df.withColumn("batch_id", F.lit(batch_id)).write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").save(path))


def start_clean_split(messages: DataFrame, silver_path: str, rejects_path: str, checkpoint: str,
                      fmt: str = "parquet", trigger: str | None = None) -> StreamingQuery:
    """Clean records as they arrive: valid orders to the silver table, all others to rejects with a reason."""
    classified = first_receipts(cleaning.classify_records(messages))

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = materialize(batch)
        _write_batch(cleaning.silver_rows(stored), silver_path, batch_id, fmt)
        _write_batch(cleaning.reject_rows(stored), rejects_path, batch_id, fmt)

    writer = classified.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def await_bounded(query: StreamingQuery) -> None:
    """Wait for a bounded (available-now) run to finish and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
