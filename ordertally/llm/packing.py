"""Pack documents into training sequences of fixed length: concatenate all tokens, cut at every window's end.

The documents' ids form one long stream. Each task first encodes its own
documents and keeps a running count; the tasks' totals are then accumulated to
the position at which each of them starts in the stream. With that, every
document knows its own global position and cuts itself at the window borders.
No sequence is padded but the last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.encoding import share_tokenizer, word_encoder
from ordertally.llm.tables import run_starts, store


def token_stream(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every text (null: empty) and end it with ``end_id``.

    Returns doc_id, ids (little-endian unsigned 32-bit), n_ids, and its place:
    ``run``, the task that wrote it, and ``before``, the ids that task wrote
    earlier. Rows repeated in ``docs`` are separate documents.
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, run, before = word_encoder(definition.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                ids = [encoder.encode(text or "") + end for text in some.column("text").to_pylist()]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), pa.array(ids, pa.binary()), pa.array(sizes),
                     pa.array(np.full(len(ids), run, np.int32)), pa.array(starts)],
                    ["doc_id", "ids", "n_ids", "run", "before"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, ids binary, n_ids long, run int, before long")


def packed_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096) -> DataFrame:
    """Pack all documents into sequences of ``length`` ids.

    One row per piece of a document: doc_id, start (the document's ids before
    the piece), length, ids, doc_tokens (the document's ids with its end),
    sequence_id and offset (the piece's place in its sequence). A sequence's
    pieces follow each other without gaps from offset 0. A table without
    documents gives no pieces; a null or empty text is its end id alone.
    """
    stream = store(token_stream(docs, tokenizer, end_id), "packing")
    placed = stream.join(F.broadcast(run_starts(stream, "n_ids")), "run").withColumn(
        "at", F.col("run_start") + F.col("before"))
    window = F.explode(F.sequence(F.expr(f"at div {length}"), F.expr(f"(at + n_ids - 1) div {length}")))
    cut = placed.select("doc_id", "ids", "n_ids", "at", window.alias("sequence_id"))
    first = F.greatest("at", F.col("sequence_id") * length)
    last = F.least(F.col("at") + F.col("n_ids"), (F.col("sequence_id") + 1) * length)
    pieces = cut.select(
        "doc_id", (first - F.col("at")).alias("start"), (last - first).alias("length"), "ids",
        F.col("n_ids").alias("doc_tokens"), "sequence_id",
        (first - F.col("sequence_id") * length).alias("offset"))
    return pieces.withColumn("ids", F.expr("substring(ids, cast(start * 4 + 1 as int), cast(length * 4 as int))"))
