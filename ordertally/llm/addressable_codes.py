"""Token ids on disk as directly addressable codes.

An id is split into 8-bit chunks. Level 0 holds every id's lowest chunk, level
1 the second chunk of those ids that have one, and so on. A bitmap per level
marks the ids that go on, and a rank directory counts the marks before every
512th, so the place of any id's next chunk is found without decoding its
neighbours. Small, frequent ids take one byte.

The file format is a Parquet table of segments in document order. A segment
holds whole documents: their ids' levels, bitmaps and directories, and the
documents' doc_ids and lengths.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm.encoding import share_tokenizer, word_encoder
from ordertally.llm.tables import run_starts

_WORDS = 8  # 64-bit words between two entries of a rank directory
_SEGMENT_IDS = 1 << 18
_READ_IDS = 1 << 20


class Codes:
    """A sequence of ids in addressable form: levels, bitmaps of the ids that go on, and rank directories."""

    def __init__(self, levels: list[bytes], marks: list[bytes], ranks: list[bytes]):
        self.levels = [np.frombuffer(x, np.uint8) for x in levels]
        self.marks = [np.frombuffer(x, "<u8") for x in marks]
        self.ranks = [np.frombuffer(x, "<u4") for x in ranks]

    def at(self, places: np.ndarray) -> np.ndarray:
        """The ids at any ``places``, each found on its own."""
        out = np.zeros(len(places), np.uint32)
        open_, place = np.arange(len(places)), places.astype(np.int64)
        for k, level in enumerate(self.levels):
            out[open_] |= level[place].astype(np.uint32) << np.uint32(8 * k)
            if k == len(self.marks):
                break
            goes_on = (self.marks[k][place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1
            open_, place = open_[goes_on], self._rank(k, place[goes_on])
        return out

    def between(self, first: int, last: int) -> np.ndarray:
        """The ids from place ``first`` up to ``last``: only the first one's place is looked up on each level."""
        out = np.zeros(last - first, np.uint32)
        open_ = np.arange(last - first)
        for k, level in enumerate(self.levels):
            out[open_] |= level[first:last].astype(np.uint32) << np.uint32(8 * k)
            if k == len(self.marks):
                break
            word = first >> 6
            bits = np.unpackbits(self.marks[k][word:(last + 63) >> 6].view(np.uint8), bitorder="little")
            open_ = open_[bits[first - 64 * word:last - 64 * word].view(bool)]
            if not len(open_):
                break
            first = int(self._rank(k, np.array([first]))[0])
            last = first + len(open_)
        return out

    def _rank(self, k: int, place: np.ndarray) -> np.ndarray:
        """Marks of level ``k`` before each place."""
        word, marks = place >> 6, self.marks[k]
        first = word - word % _WORDS
        found = self.ranks[k][first // _WORDS].astype(np.int64)
        for step in range(_WORDS - 1):
            inside = first + step < word
            found[inside] += np.bitwise_count(marks[first[inside] + step])
        below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return found + np.bitwise_count(marks[word] & below)


def encode_codes(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Levels, bitmaps and rank directories of ``ids`` (unsigned 32-bit)."""
    levels, marks, ranks, rest = [], [], [], ids.astype(np.uint32)
    while True:
        levels.append((rest & np.uint32(255)).astype(np.uint8).tobytes())
        goes_on = rest > 255
        if not goes_on.any():
            return levels, marks, ranks
        bits = np.zeros(-(-len(rest) // 64) * 64, np.uint8)
        bits[:len(rest)] = goes_on
        words = np.packbits(bits, bitorder="little").view("<u8")
        counts = np.add.reduceat(np.bitwise_count(words).astype(np.int64), np.arange(0, len(words), _WORDS))
        marks.append(words.tobytes())
        ranks.append((np.cumsum(counts) - counts).astype("<u4").tobytes())
        rest = rest[goes_on] >> np.uint32(8)


_SEGMENT = ("run int, before long, n_ids long, doc_ids array<{0}>, lengths array<long>, "
            "levels array<binary>, marks array<binary>, ranks array<binary>")


def write_codes(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text (null: empty), end it with ``end_id`` and write all ids to ``path`` in doc_id order.

    Texts are dealt by ranges of doc_id, so that each task writes the documents
    of one range in order. An empty table writes no segment.
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer)
    end = np.array([end_id], "<u4").tobytes()
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = [x.split()[0] for x in _SEGMENT.split(", ")]

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, run, before = word_encoder(definition.value), TaskContext.get().partitionId(), 0
        doc_ids: list = []
        held: list[bytes] = []

        def segment(doc_type: pa.DataType) -> pa.RecordBatch:
            nonlocal before
            ids = np.frombuffer(b"".join(held), "<u4")
            levels, marks, ranks = encode_codes(ids)
            values = [run, before, len(ids), doc_ids, [len(x) // 4 for x in held], levels, marks, ranks]
            binaries = pa.list_(pa.binary())
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(doc_type), pa.list_(pa.int64()), binaries, binaries, binaries]
            before += len(ids)
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        size, doc_type = 0, None
        for batch in batches:
            doc_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                doc_ids.append(doc_id)
                held.append(encoder.encode(text.as_py() or "") + end)
                size += len(held[-1]) // 4
                if size >= _SEGMENT_IDS:
                    yield segment(doc_type)
                    doc_ids, held, size = [], [], 0
        if held:
            yield segment(doc_type)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, _SEGMENT.format(kind)).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ids back from the codes at ``path``.

    Returns doc_id, start (the ids of all documents before it), n_tokens (with
    the end id) and ids_crc32, the checksum of the ids as little-endian unsigned
    32-bit integers.
    """
    stored = spark.read.parquet(path)
    placed = stored.join(F.broadcast(run_starts(stored, "n_ids")), "run")
    kind = stored.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_type = batch.schema.field("doc_ids").type.value_type
            for row in range(batch.num_rows):
                s = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                codes = Codes(s["levels"], s["marks"], s["ranks"])
                lengths = np.array(s["lengths"], np.int64)
                firsts = np.cumsum(lengths) - lengths
                sums = []
                for first, length in zip(firsts, lengths):
                    crc = 0
                    for at in range(first, first + length, _READ_IDS):
                        ids = codes.between(int(at), int(min(first + length, at + _READ_IDS)))
                        crc = zlib.crc32(ids.astype("<u4").tobytes(), crc)
                    sums.append(crc)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(s["doc_ids"], doc_type), pa.array(s["run_start"] + s["before"] + firsts),
                     pa.array(lengths), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.drop("total").mapInArrow(documents, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
