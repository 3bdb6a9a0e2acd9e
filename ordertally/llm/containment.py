"""Find short test items inside long documents.

An item counts as contained when at least a given share of its distinct word
shingles occurs in the document. The candidate search keeps, of every item,
only its smallest shingle hashes. How many depends on the item's size: items
are partitioned by powers of two of their shingle count, and a partition keeps
one hash more than its largest item may miss. A document that holds enough of
an item therefore holds at least one of the kept hashes, however long the
document is, and no contained item is overlooked. Candidates are then verified
on the full shingle sets. An item too short for one shingle is matched as the
run of all its words.

Documents are never moved: the items travel to them, in blocks of bounded size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertally.llm.tables import bound, store

WORD = r"[^\x20\x09-\x0D]+"
_BLOCK_BYTES = 32 << 20


def shingles(text: Column, lengths: list[int]) -> Column:
    """The distinct hashes of all runs of so many words of a text, in lower case; null where there are none."""
    def runs(w: Column) -> Column:
        def of(length: int) -> Column:
            one = lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(length)])
            return F.when(F.size(w) >= length, F.transform(F.sequence(F.lit(0), F.size(w) - length), one))

        if len(lengths) == 1:
            return F.array_distinct(of(lengths[0]))
        every = F.array_distinct(F.concat(*[F.coalesce(of(n), F.array().cast("array<long>")) for n in lengths]))
        return F.when(F.size(every) > 0, every)

    return bound(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)), runs)


def minima(size: Column, share: float) -> Column:
    """Hashes to keep of an item of ``size`` shingles: one more than the largest item of its size partition may miss."""
    largest = F.pow(F.lit(2), F.floor(F.log2(size)) + 1) - 1
    return (F.floor(largest * (1 - share) + 1e-9) + 1).cast("int")


def contained_items(docs: DataFrame, items: DataFrame, share: float = 0.8, words: int = 5) -> DataFrame:
    """All pairs of a document and an item of which it holds at least ``share``.

    ``docs`` has doc_id and text, ``items`` item_id and text. Returns doc_id,
    item_id, item_shingles, found_shingles and containment, one row per pair.
    An item of fewer than ``words`` words is one shingle, found where its words
    follow each other. Null and wordless texts match nothing; repeated items
    count once; empty tables give no pairs.
    """
    counted = items.select("item_id", "text", F.least(F.regexp_count("text", F.lit(WORD)), F.lit(words)).alias("length")).where("length > 0")
    lengths = sorted({words, *(r.length for r in counted.select("length").distinct().collect())})  # ``words`` numbers at most
    item_set = reduce(lambda rest, n: F.when(F.col("length") == n, shingles(F.col("text"), [n])).otherwise(rest), lengths, F.lit(None))
    known = counted.select("item_id", F.array_sort(item_set).alias("item_set")).distinct()
    known = known.where("item_set is not null").select(
        F.xxhash64("item_id", "item_set").alias("item"), "item_id", "item_set",
        F.slice("item_set", 1, minima(F.size("item_set"), share)).alias("smallest"))
    size = known.agg(F.sum(F.size("item_set") * 8 + F.size("smallest") * 16 + 64)).first()[0] or 0
    blocks = 1 + size // _BLOCK_BYTES
    texts = docs.select("doc_id", shingles(F.col("text"), lengths).alias("shingles"))
    if blocks > 1:
        texts = store(texts, "document_shingles")  # made once, read for every block of items
    found = []
    for block in range(blocks):
        part = known.where(F.pmod("item", F.lit(blocks)) == block)
        sketch = part.select("item", F.explode("smallest").alias("shingle"))
        candidates = texts.select("doc_id", "shingles", F.explode_outer("shingles").alias("shingle")).join(
            F.broadcast(sketch), "shingle")
        both = candidates.join(F.broadcast(part.drop("smallest")), "item").select(
            "doc_id", "item_id", "item", F.size("item_set").alias("item_shingles"),
            F.size(F.array_intersect("item_set", "shingles")).alias("found_shingles"))
        found.append(both.where(F.col("found_shingles") >= F.col("item_shingles") * share - 1e-9).distinct())
    return reduce(DataFrame.unionAll, found).drop("item").withColumn(
        "containment", F.col("found_shingles") / F.col("item_shingles"))


def without_items(docs: DataFrame, items: DataFrame, share: float = 0.8, words: int = 5, fewest: int = 3) -> DataFrame:
    """The documents that contain none of the items, with all their columns.

    Items of fewer than ``fewest`` words are left out: an answer like "yes" would
    remove most of a corpus.
    """
    items = items.where(F.regexp_count("text", F.lit(WORD)) >= fewest)
    hit = contained_items(docs, items, share, words).select("doc_id").distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["doc_id"]), "left_anti")
