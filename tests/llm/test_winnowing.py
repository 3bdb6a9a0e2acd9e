"""Fingerprints against a plain winnowing of every window."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from ordertally.llm.winnowing import as_text, fingerprint, likeness

random.seed(13)
WORDS = [f"w{k}" for k in range(40)] + ["Tea,", "größe"]


def plain(text: str | None, gram: int = 5, window: int = 6) -> list[tuple[int, int]]:
    words = (text or "").lower().split()
    hashes = []
    for k in range(max(len(words) - gram, 0) + 1 if words else 0):
        seed = 42
        for word in words[k:k + gram]:
            seed = xxhash.xxh64_intdigest(word.encode(), seed)
        hashes.append(seed & 0xFFFFFFFF)
    signed = lambda h: h - (1 << 32) if h >> 31 else h  # the order of the packed numbers
    chosen = []
    for start in range(max(len(hashes) - window, 0) + 1 if hashes else 0):
        inside = range(start, min(start + window, len(hashes)))
        least = min(signed(hashes[k]) for k in inside)
        place = max(k for k in inside if signed(hashes[k]) == least)
        if (hashes[place], place) not in chosen:
            chosen.append((hashes[place], place))
    return chosen


def test_fingerprints_equal_plain_winnowing(spark):
    texts = [None, "", " \n ", "one", "One", "a b c d e", "x " * 40, *(" \t".join(random.choices(WORDS, k=k)) for k in (4, 5, 6, 11, 12, 300, 3000))]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = rows.select("doc_id", fingerprint(F.col("text")).alias("f"), as_text(fingerprint(F.col("text"))).alias("t")).collect()
    for r in found:
        wanted = plain(texts[r.doc_id])
        assert [(x.hash, x.position) for x in r.f] == wanted
        assert r.t == " ".join(f"{h:x}:{p}" for h, p in wanted)
    assert rows.limit(0).select(fingerprint(F.col("text"))).count() == 0


def test_shared_passages_share_a_hash(spark):
    passage = random.choices(WORDS, k=10)
    texts = [" ".join([*(f"{k}{n}" for n in range(k)), *passage, *(f"{n}{k}" for n in range(30))]) for k in range(25)]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(fingerprint(F.col("text"))["hash"].alias("h")).collect()
    assert set.intersection(*(set(r.h) for r in found))


def test_likeness(spark):
    pairs = [("a b c d e f", "A b  c d e f"), ("", None), ("", "a b"), ("a b c d e", "f g h i j")]
    rows = spark.createDataFrame(pairs, "one string, other string")
    found = rows.select(likeness(fingerprint(F.col("one")), fingerprint(F.col("other"))).alias("x")).collect()
    assert [r.x for r in found] == pytest.approx([1.0, 1.0, 0.0, 0.0])


def test_scripts_without_spaces_have_a_word_per_character(spark):
    row = spark.createDataFrame([("日本語の文章はここにあります",)], "text string").select(fingerprint(F.col("text")).alias("f")).first()
    assert len(row.f) >= 2
