"""Alignment of two tokenizers over the same texts.

Both tokenizers' tokens are placed by the bytes they cover. The places where
tokens of both end cut a text into groups, and within a group every token is
linked to the tokens of the other side that share a byte with it. How often a
pair of ids is linked in all texts tells which id of the one vocabulary stands
for which of the other.

Words repeat, so texts are handled as parts that neither tokenizer ever joins
to their neighbours, and a part is encoded and aligned when first met.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.encoding import SPACE, WordEncoder, byte_letters
from ordertally.llm.tables import store

# A part ends at white space behind another character. A carriage return never begins one: pieces may end with it.
_PART = re.compile(f"[{SPACE}]*[^{SPACE}]+(?:\r[{SPACE}]*[^{SPACE}]*)*|[{SPACE}]+")
_STARTS = SPACE.replace("\r", "")
_CUT = re.compile(f"(?<=[^{SPACE}])[{_STARTS}]")
_JOINED = re.compile(f"[^{SPACE}\u2581][{_STARTS}\u2581]|\u2581[{_STARTS}]")
_STRETCH = 1 << 20
_REMEMBERED = 3 << 23
_BYTE = re.compile("<0x([0-9A-F]{2})>")


def common_groups(a_ends: list[int], b_ends: list[int]) -> list[tuple[int, int]]:
    """Where both token sequences end a token: pairs of token counts, each closing a group, in order.

    The ends are cumulative byte counts. Each side's become a dictionary from an
    end to the tokens up to it; the ends they share are the borders.
    """
    a_at = {end: k for k, end in enumerate(a_ends, 1)}
    b_at = {end: k for k, end in enumerate(b_ends, 1)}
    return [(a_at[end], b_at[end]) for end in sorted(a_at.keys() & b_at.keys())]


def group_links(a_ends: list[int], b_ends: list[int], a: int, a_last: int, b: int, b_last: int) -> Iterator[tuple[int, int]]:
    """Token places in one group, [a, a_last) and [b, b_last), whose bytes overlap."""
    while a < a_last and b < b_last:
        yield a, b
        a_end, b_end = a_ends[a], b_ends[b]
        a += a_end <= b_end
        b += b_end <= a_end


class Aligner:
    """Aligns texts part by part, remembering the parts it has met until their texts have grown too long.

    ``a`` is a byte-level tokenizer's definition, ``b`` a piece model that puts a
    space before a text. A part begins at white space behind another character:
    the first tokenizer's split pattern ends a word there, and no piece of the
    second model spans such a place, which is checked when it is loaded.
    """

    def __init__(self, a: str, b: bytes):
        from sentencepiece import SentencePieceProcessor

        # Without its special tokens the tokenizer takes their strings for ordinary text.
        self.a = WordEncoder(json.dumps({**json.loads(a), "added_tokens": []}))
        letters = byte_letters()
        values = {letters.get(byte, byte): byte for byte in range(256)}
        self.a_bytes = {i: bytes(values[ord(c)] for c in t) for t, i in self.a.tokenizer.get_vocab().items()}
        self.b = SentencePieceProcessor(model_proto=b)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(_JOINED.search(p) for p in pieces):
            raise ValueError("the piece model joins words across white space")
        self.b_bytes = [
            bytes([int(m[1], 16)]) if (m := _BYTE.fullmatch(p)) else p.replace("\u2581", " ").encode() for p in pieces]
        self.pair_type = pair_type(max(self.a_bytes), len(pieces))
        self.known: dict[str, tuple | None] = {}
        self.held = 0

    def learn(self, parts: list[str]) -> None:
        """Align new parts: tokens on both sides, groups, linked pairs and groups as text; None where bytes do not match."""
        # The model puts a space of its own before a text. It and a line feed, which joins nothing, are cut off again.
        for text, b_ids in zip(parts, self.b.encode([f"\n{p}" for p in parts], num_threads=1)):
            b_ids = b_ids[2:]
            a_ids = array("I", self.a[text]).tolist()
            self.a.pop(text)  # remembered here from now on
            a_parts, b_parts = [self.a_bytes[i] for i in a_ids], [self.b_bytes[i] for i in b_ids]
            matches = b"".join(a_parts) == text.encode() == b"".join(b_parts)
            self.known[text] = self._aligned(a_ids, a_parts, b_ids, b_parts) if matches else None
            self.held += len(text) + 50

    def _aligned(self, a_ids: list[int], a_parts: list[bytes], b_ids: list[int], b_parts: list[bytes]) -> tuple:
        a_ends, b_ends = list(accumulate(map(len, a_parts))), list(accumulate(map(len, b_parts)))
        texts, pairs, a, b, n = [], array(self.pair_type), 0, 0, len(self.b_bytes)
        for a_next, b_next in common_groups(a_ends, b_ends):
            if a_next - a == b_next - b == 1:
                texts.append(f"{a_ids[a]}|{b_ids[b]}")
                pairs.append(a_ids[a] * n + b_ids[b])
            else:
                texts.append(f"{','.join(map(str, a_ids[a:a_next]))}|{','.join(map(str, b_ids[b:b_next]))}")
                for i, j in group_links(a_ends, b_ends, a, a_next, b, b_next):
                    pairs.append(a_ids[i] * n + b_ids[j])
            a, b = a_next, b_next
        return len(a_ids), len(b_ids), len(texts), pairs.tobytes(), ";".join(texts)

    def align(self, text: str) -> Iterator[tuple]:
        """The aligned parts of a space and ``text``, stretch by stretch, as counts, pairs and group texts."""
        text, start = f" {text}", 0
        while start < len(text):
            cut = _CUT.search(text, start + _STRETCH) if len(text) - start > _STRETCH else None
            end = cut.start() if cut else len(text)
            if self.held > _REMEMBERED:
                self.known.clear()
                self.a.clear()
                self.held = 0
            parts = _PART.findall(text, start, end)
            self.learn(list(set(parts).difference(self.known)))
            found = list(map(self.known.__getitem__, parts))
            if None in found:
                yield ()
                return
            a, b, groups, pairs, texts = zip(*found)
            yield sum(a), sum(b), sum(groups), b"".join(pairs), ";".join(texts)
            start = end


def pair_type(a_ids: int, b_ids: int) -> str:
    """The type code of a number that holds a pair of ids, a * ``b_ids`` + b."""
    return "I" if (a_ids + 1) * b_ids <= 1 << 32 else "Q"


@lru_cache(maxsize=1)
def load_aligner(a: str, b: bytes) -> Aligner:
    """One aligner per worker process, shared by the tasks it runs one after another."""
    return Aligner(a, b)


def read_tokenizers(a: str, b: str) -> tuple[str, bytes]:
    """Both tokenizers' files: a few MB, whatever the input."""
    with open(a, encoding="utf-8") as first, open(b, "rb") as second:
        return first.read(), second.read()


def align_texts(docs: DataFrame, tokenizers: Broadcast, digest: bool) -> DataFrame:
    """Tokens, groups and linked pairs of every text, each row with a number of its own."""
    names = ["doc_id", "row", "n_a", "n_b", "n_groups", "pairs", "groups"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = load_aligner(*tokenizers.value), TaskContext.get().partitionId() << 33
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py()
                stretches = list(aligner.align(text)) if text else [()]
                if stretches[-1]:
                    a, b, groups, pairs, texts = zip(*stretches)
                    joined = ";".join(texts)
                    rows.append((row, sum(a), sum(b), sum(groups), b"".join(pairs),
                                 hashlib.sha256(joined.encode()).hexdigest() if digest else joined))
                else:
                    rows.append((row, 0, 0, 0, b"", ""))
                row += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), types))], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {kind}, row long, n_a long, n_b long, n_groups long, pairs binary, groups string")


def count_pairs(aligned: DataFrame, kind: str) -> DataFrame:
    """How often each pair of ids is linked in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, links = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(links, pa.int64())], ["pair", "links"])

    counted = aligned.select("pairs").mapInArrow(count, "pair long, links long")
    return counted.groupBy("pair").agg(F.sum("links").alias("links"))


def aligned_tokens(docs: DataFrame, a: str, b: str, digest: bool = False, common: int = 1 << 20) -> DataFrame:
    """Align the tokens that tokenizer ``a`` gives for a space and each text with those of piece model ``b`` for the text.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose
    pair is linked most often of all pairs with that id of ``b``, ties
    included), count_sum (the corpus-wide counts of all links' pairs) and
    groups (``a1,a2|b1;a3|b2,b3``: ids of both sides between the places where
    both end a token; with ``digest`` the SHA-256 of that text). Special strings
    inside texts are ordinary text. Null and empty texts, and those that a
    side's tokens do not spell exactly, have no tokens: zeros and empty groups.
    Repeated rows count each; an empty table gives no rows.

    The ``common`` commonest pairs' counts are sent to the tasks; rarer pairs get
    theirs in a join.
    """
    spark, files = docs.sparkSession, read_tokenizers(a, b)
    aligner = load_aligner(*files)
    n_pieces, kind = len(aligner.b_bytes), aligner.pair_type
    aligned = store(align_texts(docs, spark.sparkContext.broadcast(files), digest), "aligned_texts")
    counts = store(count_pairs(aligned, kind), "pair_counts")
    piece = F.col("pair") % n_pieces
    tops = counts.groupBy(piece.alias("piece")).agg(F.max("links").alias("highest"))
    highest = np.zeros(n_pieces, np.int64)
    for top in tops.collect():  # a row per id of the vocabulary at most
        highest[top["piece"]] = top["highest"]
    often = counts.orderBy(F.desc("links"), "pair").limit(common).toPandas().sort_values("pair")
    shared = spark.sparkContext.broadcast((often["pair"].to_numpy(), often["links"].to_numpy(), highest))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, links_of, best_of = shared.value
        for batch in batches:
            rows = []
            for value in batch.column("pairs"):
                pairs = np.frombuffer(value.as_py(), kind).astype(np.int64)
                at = np.searchsorted(known, pairs)
                common_ = at < len(known)
                common_[common_] = known[at[common_]] == pairs[common_]
                links = links_of[at[common_]]
                rare, n = np.unique(pairs[~common_], return_counts=True)
                rows.append((len(pairs), int((links == best_of[pairs[common_] % n_pieces]).sum()), int(links.sum()),
                             list(zip(rare.tolist(), n.tolist()))))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.map_(pa.int64(), pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                [*kept, "n_links", "n_best", "count_sum", "rarer"])

    kept = [c for c in aligned.columns if c != "pairs"]
    types = ", ".join(f"{c} {aligned.schema[c].dataType.simpleString()}" for c in kept)
    scored = store(
        aligned.mapInArrow(score, f"{types}, n_links long, n_best long, count_sum long, rarer map<long,long>"), "scored_texts")
    rarer = scored.select("row", F.explode("rarer").alias("pair", "n")).join(counts, "pair").join(
        F.broadcast(tops), piece == F.col("piece"))
    more = rarer.groupBy("row").agg(
        F.sum(F.when(F.col("links") == F.col("highest"), F.col("n"))).alias("more_best"),
        F.sum(F.col("n") * F.col("links")).alias("more_links"))
    return scored.join(more, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_links", F.lit(0))).alias("count_sum"), "groups")
