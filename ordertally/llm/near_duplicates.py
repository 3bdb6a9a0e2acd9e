"""Find groups of near-duplicate texts.

Texts are compared by their sets of word shingles. Each set gets a similarity
sketch: in every round its elements fall into hashed bins, each bin keeps the
smallest value of the first round that reached it, and later rounds fill one
chosen bin each, so that every coordinate is filled. Two sketches agree in a
share of coordinates close to the sets' similarity. Bands of coordinates lead
similar texts into common buckets, and every link is confirmed on the full sets.

Large groups are never compared pair by pair. Texts with equal sets are one
class from the start. In each bucket, all classes are first compared with one
leader only; the links found join most of a group. Where classes of a bucket are still
apart, each is then compared with the others in blocks of bounded size, and only
one link per pair of groups leaves a block. So no link that would join two
groups is missed, and no list of all pairs is ever made.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.tables import store
from ordertally.workspace import materialize

BANDS = 40
ROWS = 6
_ROUND_BITS = np.uint64(40)
_EMPTY = np.uint64(2**64 - 1)
_REMEMBERED = 500_000
_SLICE = 4096


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_SEEDS = mixed(np.arange(1, 4097, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """The similarity sketch of a non-empty set of evenly scattered 64-bit numbers.

    A value carries its round in its high bits, so a bin keeps what its first
    round gave it, and rounds can be computed several at a time.
    """
    out = np.full(size, _EMPTY)
    step, start = max(1, 4096 // len(elements)), 0
    while start < 2 * size and (out == _EMPTY).any():
        rounds = np.arange(start, min(start + step, size if start < size else 2 * size))
        hashes = mixed(elements[None, :] ^ _SEEDS[rounds, None])
        values = (rounds.astype(np.uint64)[:, None] << _ROUND_BITS) | (hashes >> np.uint64(24))
        if start < size:
            bins = ((hashes & np.uint64(0xFFFFFF)) * np.uint64(size)) >> np.uint64(24)
            np.minimum.at(out, bins.ravel().astype(np.int64), values.ravel())
        else:
            out[rounds - size] = np.minimum(out[rounds - size], values.min(axis=1))
        start = int(rounds[-1]) + 1
    return out


def band_keys(coordinates: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One bucket number per band of coordinates."""
    table = coordinates[:bands * rows].reshape(bands, rows)
    keys = _SEEDS[:bands].copy()
    for k in range(rows):
        keys = mixed(keys ^ table[:, k]) + np.uint64(k)
    return keys.view(np.int64)


class Shingler:
    """Turns texts into sets of hashed word shingles."""

    def __init__(self, words: int):
        self.words = words
        self.known: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        """Distinct shingles of a text with A-Z in lower case; of fewer words, the whole sequence; sorted."""
        from xxhash import xxh3_64_intdigest

        found, known = (text or "").encode().lower().split(), self.known
        if not found:
            return np.zeros(0, np.uint64)
        try:
            hashes = list(map(known.__getitem__, found))
        except KeyError:
            if len(known) > _REMEMBERED:
                known.clear()
            for w in set(found).difference(known):
                known[w] = xxh3_64_intdigest(w)
            hashes = list(map(known.__getitem__, found))
        ids = np.array(hashes, np.uint64)
        length = min(self.words, len(ids))
        count = len(ids) - length + 1
        total = np.full(count, length, np.uint64)
        for k in range(length):
            total = mixed(total * np.uint64(3) + ids[k:k + count])
        return np.unique(total)


@lru_cache(maxsize=4)
def shingler(words: int) -> Shingler:
    """One shingler per worker process."""
    return Shingler(words)


def sketches(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """Per text: doc_id, n_shingles, a fingerprint of its shingle set (null if empty), and its bucket in each band."""
    from_type = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        shingles = shingler(words)
        for batch in batches:
            sizes, prints, buckets = [], [], []
            for text in batch.column("text"):
                elements = shingles(text.as_py())
                sizes.append(len(elements))
                prints.append(xxh3_128_digest(elements.tobytes()) if len(elements) else None)
                buckets.append(band_keys(sketch(elements, bands * rows), bands, rows) if len(elements) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(buckets, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "print", "buckets"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {from_type}, n_shingles long, print binary, buckets array<long>")


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Per text: doc_id, its full shingle set, and the set with each element cut to 32 bits."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = shingler(words)
        for batch in batches:
            found = [shingles(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64())),
                 pa.array([x.astype("<u4").tobytes() for x in found], pa.binary())], ["doc_id", "elements", "short"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sets, f"doc_id {kind}, elements array<long>, short binary")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets' intersection has at least ``percent`` per cent of their union."""
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("elements").alias("of_a")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("elements").alias("of_b")), "b")
    shared = both.select("a", "b", (F.size("of_a") + F.size("of_b")).alias("sum"), F.size(F.array_intersect("of_a", "of_b")).alias("both"))
    return shared.where(100 * F.col("both") >= percent * (F.col("sum") - F.col("both"))).select("a", "b")


def links_across(component: np.ndarray, sets: list[bytes], percent: int) -> list[tuple[int, int]]:
    """One similar pair of texts for each pair of components that has one; ``sets`` are shortened shingle sets.

    The largest component is not compared with itself. Intersections are counted
    as products of the texts' element columns, a slice of the elements at a time.
    """
    sizes = np.array([len(x) // 4 for x in sets])
    names, of = np.unique(component, return_inverse=True)
    strays = np.flatnonzero(of != np.bincount(of).argmax())
    elements, column = np.unique(np.frombuffer(b"".join(sets), "<u4"), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    used = np.bincount(column, minlength=len(elements)) > 1
    place = np.cumsum(used) - 1
    owner, column = owner[used[column]], place[column[used[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(strays), len(sets)), np.float32)
    for start in range(0, int(used.sum()), _SLICE):
        a, b = np.searchsorted(column, [start, start + _SLICE])
        has = np.zeros((len(sets), _SLICE), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        both += has[strays] @ has.T
    similar = (100 * both >= percent * (sizes[strays, None] + sizes[None, :] - both)) & (of[strays, None] != of[None, :])
    a, b = np.nonzero(similar)
    a = strays[a]
    low, high = np.minimum(of[a], of[b]), np.maximum(of[a], of[b])
    _, first = np.unique(low * len(names) + high, return_index=True)
    return [(int(a[k]), int(b[k])) for k in first]


def meetings(members: DataFrame, block: int = 1000) -> DataFrame:
    """Deal texts that share a bucket into groups (bucket, i, j) in which all texts not yet in one component meet.

    ``members`` has bucket, doc_id and component. In each bucket the largest
    component's texts needn't meet each other. The others, the outsiders, are
    dealt into blocks; each two of these meet in a group. The large component's
    first block joins every group of an outsider block with itself, and its
    further blocks meet every outsider block. A text of the large component is
    thus sent once per outsider block, however large its bucket is.
    """
    parts = members.groupBy("bucket", "component").agg(F.count("*").alias("texts"))
    split = parts.groupBy("bucket").agg(
        F.max(F.struct("texts", "component")).alias("main"), F.sum("texts").alias("all"), F.count("*").alias("parts")
    ).where("parts > 1").select(
        "bucket", F.col("main.component").alias("main"), F.expr(f"cast(1 + (all - main.texts) div {block} as int)").alias("outside"),
        F.expr(f"cast(1 + main.texts div {block} as int)").alias("inside"))
    is_main = F.col("component") == F.col("main")
    own = F.pmod(F.xxhash64("doc_id"), F.when(is_main, F.col("inside")).otherwise(F.col("outside"))).cast("int")
    dealt = members.join(split, "bucket").withColumn("is_main", is_main).withColumn("own", own)
    first = F.when(F.col("is_main"), F.lit(0)).otherwise(1 - F.col("inside"))
    met = dealt.withColumn("other", F.explode(F.sequence(first, F.col("outside") - 1)))
    # Blocks of the large component beyond the first have negative numbers.
    with_main = F.struct(F.col("other").alias("i"), F.when(F.col("own") == 0, F.col("other")).otherwise(-F.col("own")).alias("j"))
    with_others = F.struct(
        F.when(F.col("other") < 0, F.col("own")).otherwise(F.least("own", "other")).alias("i"),
        F.when(F.col("other") < 0, F.col("other")).otherwise(F.greatest("own", "other")).alias("j"))
    return met.select("bucket", F.when(F.col("is_main"), with_main).otherwise(with_others).alias("at"), "doc_id", "component").select(
        "bucket", "at.i", "at.j", "doc_id", "component")


def remaining_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Similar pairs (a, b) between texts that share a bucket but no component yet, found in groups of bounded size."""
    kind = members.schema["doc_id"].dataType.simpleString()

    def compare(block: pa.Table) -> pa.Table:
        ids = block.column("doc_id").to_numpy()
        found = links_across(block.column("component").to_numpy(), block.column("short").to_pylist(), percent)
        kind_of = block.schema.field("doc_id").type
        return pa.table({name: pa.array([ids[pair[k]] for pair in found], kind_of) for k, name in enumerate("ab")})

    return meetings(members).join(sets.select("doc_id", "short"), "doc_id").groupBy("bucket", "i", "j").applyInArrow(
        compare, f"a {kind}, b {kind}").distinct()


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): every linked id with the smallest id it reaches.

    In turn, every id's larger and smaller neighbours are linked to its smallest
    one, until nothing changes and each component is a star. The number of turns
    grows with the logarithm of the longest chain; no component is ever gathered.
    """
    def nearest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("least"))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(nearest(both), "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        small = large.join(nearest(large), "a")
        edges = materialize(
            small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(small.select("a", F.col("least").alias("b")))
            .where("a != b").distinct())
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS,
) -> DataFrame:
    """Group texts that are linked, directly or through others, by near-equal shingle sets.

    Returns doc_id, n_shingles and component_id, the smallest doc_id of the
    group. ``docs`` has a unique doc_id and text. Null, empty and wordless texts
    have no shingles and stay alone; a text of fewer than ``words`` words is one
    shingle; an empty table gives no rows.

    With 40 bands of 6 coordinates, a pair at 80 % similarity is missed once in
    200,000 times, more similar pairs less often still.
    """
    described = store(sketches(docs, words, bands, rows), "sketches")
    classes = described.where("print is not null").groupBy("print").agg(F.min("doc_id").alias("rep"))
    # Copies have equal buckets; only their representative goes on.
    listed = described.join(classes.select(F.col("rep").alias("doc_id")), "doc_id").select(
        "doc_id", F.explode("buckets").alias("bucket"))
    leaders = listed.groupBy("bucket").agg(
        F.min(F.struct(F.xxhash64("doc_id").alias("order"), "doc_id")).alias("first"), F.count("*").alias("members")
    ).where("members > 1").select("bucket", F.col("first.doc_id").alias("leader"))
    shared = store(listed.join(leaders, "bucket"), "buckets")
    needed = shared.select("doc_id").distinct()
    sets = store(shingle_sets(docs.join(needed, "doc_id", "left_semi"), words), "shingle_sets")

    first = shared.where("doc_id != leader").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct()
    links = materialize(confirmed(first, sets, percent))
    joined = materialize(components(links))

    members = shared.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    second = confirmed(remaining_pairs(members, sets, percent), sets, percent)
    final = components(links.unionAll(second))

    grouped = classes.join(final, classes["rep"] == final["id"], "left").select(
        "print", F.coalesce("component", "rep").alias("component_id"))
    return described.select("doc_id", "n_shingles", "print").join(grouped, "print", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One text of every group, the one with the smallest doc_id, with all its columns."""
    spare = near_duplicate_groups(docs, words, percent).where("doc_id != component_id").select("doc_id")
    return docs.join(spare, "doc_id", "left_anti").select(docs.columns)
