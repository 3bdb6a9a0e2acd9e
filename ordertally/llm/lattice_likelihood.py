"""Score texts by the likelihood of their words' subword lattices.

A tokenizer's vocabulary can split a word in many ways. The model gives each
piece of the vocabulary a probability and a word the sum over all its
segmentations, computed by a forward recursion in log space. A word of the
training texts is also known as a whole, so common words need no spelling out.

Every training word gives up a small, equal part of its count (the discount,
estimated from the words seen once and twice) to being spelled. The pieces'
probabilities come from that part: each round counts how often a piece is
expected over all segmentations of all distinct words, starting from the
vocabulary's own ranking. Unseen words are thus judged by how rare words look,
not by how often the common ones occur.

Words repeat, so texts are first turned into blocks: per block the distinct
words, and per document the numbers and counts of its words. Only distinct
words are counted, joined and scored across the cluster; every block then gets
its own words' figures back. No task holds more than a block, and only the
vocabulary's probabilities, a fixed number, reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.tables import store

_BLOCK_WORDS = 300_000
_BLOCK_TOKENS = 8_000_000
_SMOOTHING = 0.1
_SHORT = 48
_PRIME = 0x9E3779B97F4A7C15
#: Ends a spelled word.
END = b""


def vocabulary(model_file: str) -> dict[bytes, float]:
    """Pieces of a sentencepiece vocabulary with starting weights by their rank.

    A word's first piece carries a leading space. Pieces with capitals cannot
    occur in lower-cased words and are left out; every single byte is a piece,
    so that any word has a segmentation.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    weights: dict[bytes, float] = {END: 1e-3}
    for k in range(model.get_piece_size()):
        if model.is_control(k) or model.is_unknown(k) or model.is_byte(k):
            continue
        piece = model.id_to_piece(k).replace("▁", " ").encode()
        if piece == piece.lower() and b" " not in piece[1:]:
            weights[piece] = 1 / (k + 10)
    for byte in range(256):
        weights.setdefault(bytes([byte]), 1e-6)
    total = sum(weights.values())
    return {piece: math.log(w / total) for piece, w in weights.items()}


class Lattice:
    """All segmentations of words into pieces with known log probabilities."""

    def __init__(self, pieces: dict[bytes, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces))

    def _arcs(self, word: bytes) -> Iterator[list[tuple[int, bytes, float]]]:
        """For each end in the word: where the pieces that end there begin, and their log probabilities."""
        text, get = b" " + word, self.pieces.get
        for end in range(1, len(text) + 1):
            arcs = []
            for start in range(max(0, end - self.longest), end):
                piece = text[start:end]
                if (p := get(piece)) is not None:
                    arcs.append((start, piece, p))
            yield arcs

    def log_likelihood(self, word: bytes) -> float:
        """Natural logarithm of the summed probability of all the word's segmentations."""
        before = [0.0]
        for arcs in self._arcs(word):
            before.append(_log_sum([before[start] + p for start, _, p in arcs]))
        return before[-1]

    def expected(self, word: bytes, times: float, counts: dict[bytes, float]) -> None:
        """Add to ``counts`` how often each piece is expected in ``times`` occurrences of the word."""
        lattice, before = list(self._arcs(word)), [0.0]
        for arcs in lattice:
            before.append(_log_sum([before[start] + p for start, _, p in arcs]))
        # Share of all segmentations that pass each place, handed down from the word's end.
        passing = [0.0] * len(before)
        passing[-1] = times
        for end in range(len(lattice), 0, -1):
            if passing[end] > 1e-12 * times:
                for start, piece, p in lattice[end - 1]:
                    share = passing[end] * math.exp(before[start] + p - before[end])
                    counts[piece] += share
                    passing[start] += share


class WordLattices:
    """The lattices of many words at once: words of equal length, up to ``_SHORT`` bytes, share each step."""

    def __init__(self, pieces: dict[bytes, float]):
        self.single = Lattice(pieces)
        known = sorted((self._number(piece), piece) for piece in pieces if piece)
        self.pieces = [piece for _, piece in known]
        # The last entry stands for strings beyond all numbers.
        self.numbers = np.array([n for n, _ in known] + [2**64 - 1], np.uint64)
        self.logs = np.array([pieces[piece] for piece in self.pieces] + [-np.inf])

    @staticmethod
    def _number(piece: bytes) -> int:
        number = 0
        for byte in piece:
            number = (number * _PRIME + byte + 1) % 2**64
        return number

    def _forward(self, words: list[bytes]) -> tuple[list[list[tuple[int, np.ndarray, np.ndarray]]], list[np.ndarray]]:
        """Per end in the words: its arcs (start, pieces, log probabilities), and the log probability of all ways there."""
        text = np.frombuffer(b"".join([b" " + w for w in words]), np.uint8).reshape(len(words), -1).T.astype(np.uint64)
        arcs: list[list[tuple[int, np.ndarray, np.ndarray]]] = [[] for _ in range(len(text) + 1)]
        for start in range(len(text)):
            number = np.zeros(len(words), np.uint64)
            for end in range(start + 1, min(len(text), start + self.single.longest) + 1):
                number = number * np.uint64(_PRIME) + text[end - 1] + np.uint64(1)
                piece = np.searchsorted(self.numbers, number)
                known = self.numbers[piece] == number
                if known.any():
                    arcs[end].append((start, piece, np.where(known, self.logs[piece], -np.inf)))
        before = [np.zeros(len(words))]
        for ways in arcs[1:]:
            values = np.array([before[start] + p for start, _, p in ways])
            most = values.max(axis=0)
            before.append(most + np.log(np.exp(values - most).sum(axis=0)))
        return arcs, before

    def _groups(self, words: list[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
        for length, places in groupby(sorted(range(len(words)), key=lambda k: len(words[k])), lambda k: len(words[k])):
            if length <= _SHORT:
                chosen = list(places)
                yield chosen, [words[k] for k in chosen]
            else:
                yield from (([k], [words[k]]) for k in places)

    def log_likelihoods(self, words: list[bytes]) -> np.ndarray:
        """``Lattice.log_likelihood`` of every word."""
        out = np.zeros(len(words))
        for places, group in self._groups(words):
            out[places] = self._forward(group)[1][-1] if len(group[0]) <= _SHORT else self.single.log_likelihood(group[0])
        return out

    def expected(self, words: list[bytes], counts: dict[bytes, float]) -> None:
        """``Lattice.expected`` of every word, each occurring once."""
        sums = np.zeros(len(self.numbers))
        for _, group in self._groups(words):
            if len(group[0]) > _SHORT:
                self.single.expected(group[0], 1.0, counts)
                continue
            arcs, before = self._forward(group)
            passing = np.zeros((len(before), len(group)))
            passing[-1] = 1
            used, shares = [], []
            for end in range(len(arcs) - 1, 0, -1):
                for start, piece, p in arcs[end]:
                    share = passing[end] * np.exp(before[start] + p - before[end])
                    passing[start] += share
                    used.append(piece)
                    shares.append(share)
            sums += np.bincount(np.concatenate(used), np.concatenate(shares), len(sums))
        for k in np.flatnonzero(sums):
            counts[self.pieces[k]] += float(sums[k])


def _log_sum(values: list[float]) -> float:
    if len(values) == 1:
        return values[0]
    most = max(values)
    return most + math.log(sum([math.exp(v - most) for v in values]))


_BLOCKS = ("block long, doc_ids array<{0}>, held_out array<boolean>, sizes array<int>, numbers binary, counts binary, "
           "words array<binary>, training array<long>")


def word_blocks(docs: DataFrame) -> DataFrame:
    """Documents in blocks: the block's distinct words with their counts in training texts, and each document's words by number.

    ``docs`` has doc_id, text and held_out. Words are runs of non-space
    characters with A-Z in lower case.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = [x.split()[0] for x in _BLOCKS.split(", ")]

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        words: dict[bytes, int] = {}
        doc_ids, held_out, numbers, counts, doc_type = [], [], [], [], pa.null()

        def finished() -> pa.RecordBatch:
            training = np.zeros(len(words), np.int64)
            for out, n, c in zip(held_out, numbers, counts):
                if not out:
                    training[n] += c
            values = [block, doc_ids, held_out, list(map(len, numbers)), np.concatenate(numbers).tobytes(),
                      np.concatenate(counts).tobytes()]
            types = [pa.int64(), pa.list_(doc_type), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
            arrays = [pa.array([v], t) for v, t in zip(values, types)]
            ends = pa.array([0, len(words)], pa.int32())
            arrays.append(pa.ListArray.from_arrays(ends, pa.array(list(words), pa.binary())))
            arrays.append(pa.ListArray.from_arrays(ends, pa.array(training)))
            return pa.RecordBatch.from_arrays(arrays, names)

        tokens = 0
        for batch in batches:
            doc_type = batch.schema.field("doc_id").type
            for doc_id, text, out in zip(*(batch.column(c) for c in ("doc_id", "text", "held_out"))):
                found = (text.as_py() or "").encode().lower().split()
                number, count = np.unique(np.array([words.setdefault(w, len(words)) for w in found], "<u4"), return_counts=True)
                doc_ids.append(doc_id.as_py())
                held_out.append(out.as_py())
                numbers.append(number)
                counts.append(count.astype("<u4"))
                tokens += len(found)
                if len(words) >= _BLOCK_WORDS or tokens >= _BLOCK_TOKENS:
                    yield finished()
                    block, tokens, words = block + 1, 0, {}
                    doc_ids, held_out, numbers, counts = [], [], [], []
        if doc_ids:
            yield finished()

    return docs.select("doc_id", "text", "held_out").mapInArrow(collect, _BLOCKS.format(kind))


def learn_pieces(words: DataFrame, pieces: dict[bytes, float], rounds: int) -> dict[bytes, float]:
    """Re-estimate the pieces' log probabilities from the distinct ``words`` (word, count) with a count.

    A spelled word begins with a piece that carries the leading space; others
    or the word's end follow. The two choices have a distribution each. One row
    per piece, a fixed number, returns to the driver each round.
    """
    for _ in range(rounds):
        known = words.sparkSession.sparkContext.broadcast(pieces)

        def expect(batches: Iterator[pa.RecordBatch], known: Broadcast = known) -> Iterator[pa.RecordBatch]:
            lattices, counts = WordLattices(known.value), defaultdict(float)
            for batch in batches:
                counts[END] += batch.num_rows
                lattices.expected(batch.column("word").to_pylist(), counts)
            yield pa.RecordBatch.from_pydict(
                {"piece": pa.array(list(counts), pa.binary()), "expected": pa.array(counts.values(), pa.float64())})

        summed = words.where("count > 0").select("word").mapInArrow(
            expect, "piece binary, expected double").groupBy("piece").agg(F.sum("expected").alias("expected"))
        expected = {bytes(piece): n for piece, n in summed.collect()}
        counts = {piece: expected.get(piece, 0) + _SMOOTHING for piece in pieces}
        totals = {first: sum(n for piece, n in counts.items() if piece.startswith(b" ") == first) for first in (True, False)}
        pieces = {piece: math.log(n / totals[piece.startswith(b" ")]) for piece, n in counts.items()}
    return pieces


def lattice_scores(docs: DataFrame, model_file: str, rounds: int = 2) -> DataFrame:
    """Score every whole text by the lattice model, and by plain word frequencies for comparison.

    ``docs`` has doc_id, text and held_out; the models learn from the texts that
    are not held out. A text is its words and one end. Returns doc_id, held_out,
    n_tokens (with the end), n_known (tokens seen in training), train_tokens,
    base_score (words by add-0.1 frequencies) and score (the lattice model), both
    log10 probabilities. Null and empty texts are an end alone; repeated rows
    count as separate texts; without training texts the vocabulary's ranking
    alone decides; an empty table gives no rows.
    """
    blocks = store(word_blocks(docs), "word_blocks")
    listed = blocks.select("block", F.posexplode(F.arrays_zip("words", "training")).alias("number", "w")).select(
        "block", "number", F.col("w.words").alias("word"), F.col("w.training").alias("training"))
    words = store(listed.groupBy("word").agg(F.sum("training").alias("count")), "word_counts")
    texts = blocks.agg(F.sum(F.size(F.filter("held_out", lambda h: ~h)))).first()[0] or 0
    total, distinct, once, twice = (n or 0 for n in words.agg(
        F.sum("count"), F.count_if(F.col("count") > 0), F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)).first())
    discount = (once + 1) / (once + 2 * twice + 2)
    pieces = learn_pieces(words, vocabulary(model_file), rounds)
    # What is shared out among known words, spelled words and ends of texts.
    mass = total + texts + 2 * _SMOOTHING
    spelling = math.log((discount * distinct + _SMOOTHING) / mass) + pieces[END]
    total, distinct = total + texts, distinct + (texts > 0)
    known, end = docs.sparkSession.sparkContext.broadcast(pieces), math.log10((texts + _SMOOTHING) / mass)
    floor = math.log10(total + 0.1 * (distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = WordLattices(known.value)
        for batch in batches:
            spelled = lattices.log_likelihoods(batch.column("word").to_pylist()) + spelling
            whole = np.maximum(batch.column("count").to_numpy() - discount, 1e-300) / mass
            values = np.logaddexp(spelled, np.log(whole)) / math.log(10)
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("count"), pa.array(values, pa.float64())], ["word", "count", "value"])

    scored = words.mapInArrow(score, "word binary, count long, value double")
    figures = listed.select("block", "number", "word").join(scored, "word").select(
        F.col("block").alias("of"), "number", "count", "value")

    def put_together(block: pa.Table, figures: pa.Table) -> pa.Table:
        order = figures.column("number").to_numpy()
        count, value = np.zeros(len(order), np.int64), np.zeros(len(order))
        count[order], value[order] = figures.column("count").to_numpy(), figures.column("value").to_numpy()
        base = np.log10(count + 0.1)
        b = {name: block.column(name)[0] for name in ("held_out", "sizes", "numbers", "counts")}
        numbers, times = np.frombuffer(b["numbers"].as_py(), "<u4"), np.frombuffer(b["counts"].as_py(), "<u4")
        sizes = b["sizes"].values.to_numpy()
        owner = np.repeat(np.arange(len(sizes)), sizes)
        per_text = lambda weights: np.bincount(owner, weights, len(sizes))
        tokens = per_text(times) + 1
        return pa.table({
            "doc_id": block.column("doc_ids")[0].values,
            "held_out": b["held_out"].values,
            "n_tokens": pa.array(tokens.astype(np.int64)),
            "n_known": pa.array((per_text(times * (count[numbers] > 0)) + (texts > 0)).astype(np.int64)),
            "train_tokens": pa.array(np.full(len(sizes), total, np.int64)),
            "base_score": pa.array(per_text(times * base[numbers]) + math.log10(texts + 0.1) - tokens * floor),
            "score": pa.array(per_text(times * value[numbers]) + end),
        })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return blocks.drop("words", "training").groupBy("block").cogroup(figures.groupBy("of")).applyInArrow(
        put_together, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                      "base_score double, score double")
