"""Message-bus sources and sinks.

A message export is a table in the bus source's own layout (``BUS_RECORD``):
topic, partition, offset, bus timestamp, key and value. It is read either as a
batch or as a stream; on a cluster with the Kafka connector the same code reads
the live topic (``format="kafka"``).

A record is identified by (topic, partition, offset). Overlapping exports can
hold the same record twice; those copies are identical rows, so one row per
record is kept. Producer retries are *different* records (other offsets) and
are kept: they are separate orders as far as the bus knows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.functions.orders import encoded_body
from ordertally.schemas import BUS_RECORD, RECORD_KEY


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """A message export (or, with ``fmt="kafka"``, a topic) as a batch DataFrame in the bus layout."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt != "kafka":
        reader = reader.schema(BUS_RECORD)
    return reader.load(path) if fmt != "kafka" else reader.load()


def read_message_lines(spark: SparkSession, path: str) -> DataFrame:
    """A message folder of text files, one message body per line, as a ``value`` column of bytes.

    Lines carry no bus metadata, so every line is its own message; bodies are
    decoded and parsed exactly as bus records are.
    """
    return spark.read.text(path).select(F.col("value").cast("binary").alias("value"))


def _stream_location(path: str) -> tuple[str, str | None]:
    """A file stream source needs a folder: a single export file is watched through its folder."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        folder, name = path.rsplit("/", 1)
        return folder, name
    return path, None


def read_message_stream(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
    starting: str = "latest",
) -> DataFrame:
    """Order messages as a streaming DataFrame in the bus layout.

    ``fmt="kafka"`` subscribes to a topic given in ``options`` (``subscribe``,
    ``kafka.bootstrap.servers``); ``starting`` is where a query without a
    checkpoint begins: ``"latest"`` skips the backlog, ``"earliest"`` reads it.
    A restarted query always resumes from its checkpoint instead. Any other
    format watches a folder of export files with the declared bus schema (a
    file source reads the files already there on its first run); a path
    naming one file watches that file's folder, filtered to that file name.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        if "startingOffsets" not in (options or {}):
            reader = reader.option("startingOffsets", starting)
        return reader.load()
    reader = reader.schema(BUS_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    folder, name = _stream_location(path)
    if name:
        reader = reader.option("pathGlobFilter", name)
    return reader.load(folder)


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) record of a batch export.

    Copies of a record are identical rows, so removing whole-row duplicates
    keeps exactly one row per record. Spark plans it as a hash aggregate,
    partial before the shuffle (map-side de-duplication) and final after it;
    rows hash on their whole content, so one busy partition does not skew it.
    Where only parsed fields are needed, parse first and de-duplicate the
    narrower rows instead.
    """
    return messages.distinct()


def distinct_record_stream(messages: DataFrame, salt_buckets: int | None = None) -> DataFrame:
    """One row per record of a message stream, however late a copy arrives.

    For streams that aggregate afterwards; ingests use ``streaming.received``. The
    state keeps the key of every record seen, three small values each, for
    as long as the stream lives; keep it in RocksDB on long-running streams. Other
    columns cross the shuffle with the keys, so parse and select before this.

    With ``salt_buckets`` set, copies are first collapsed per (record, random
    bucket) and only then per record: a record copied into a large share of a
    micro-batch is spread over that many tasks before its survivors (at most
    one per bucket) meet. The second pass is exact, so the result is the same;
    the price is a second shuffle and more state.
    """
    if salt_buckets:
        salted = messages.withColumn("_salt", F.floor(F.rand() * F.lit(int(salt_buckets))).cast("int"))
        messages = salted.dropDuplicates(RECORD_KEY + ["_salt"]).drop("_salt")
    return messages.dropDuplicates(RECORD_KEY)


def orders_as_messages(orders: DataFrame) -> DataFrame:
    """Cleaned orders as bus messages: no key, the encoded order as value."""
    return orders.select(F.lit(None).cast("binary").alias("key"), encoded_body().alias("value"))


def publish_messages(messages: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write ``key``/``value`` messages to a Kafka topic (``fmt="kafka"``, topic in ``options``) or a message folder.

    A folder receives the messages in overwrite mode: one row per message
    (Parquet by default), or with ``fmt="text"`` one body per line. The Kafka
    sink appends them to the topic.
    """
    if fmt == "text":
        messages.select(F.col("value").cast("string")).write.mode("overwrite").text(target)
        return
    writer = messages.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("overwrite").save(target)
