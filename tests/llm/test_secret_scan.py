"""Secret scan against plain Python: patterns, random strings, digest texts and masking."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from ordertally.llm import secret_scan

random.seed(19)
LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"
WORDS = ["tea", "größe", "😀", "api_key: short", "an_ordinary_identifier_of_a_program", "\n", "=", "token"]


def made_up_secret() -> str:
    """A credential invented for the test."""
    body = "".join(random.choices(LETTERS, k=random.randint(3, 50)))
    return random.choice([f"password={body}", f'"Token": "{body}', body, "AKIA" + "".join(random.choices("ABC123", k=20)),
                          "".join(random.choices("0123456789abcdef", k=random.randint(10, 40)))])


TEXTS = [None, "", "one", *(" ".join(random.choice([random.choice(WORDS), made_up_secret()]) for _ in range(n)) for n in (1, 2, 5, 20, 60) * 8)]


def expected(text: str, ratios: list[float]) -> tuple[list[tuple], list[tuple]]:
    """Spans as (start, kind, end): those of the patterns, and all."""
    assign = re.compile(secret_scan.ASSIGN.replace("(?i)", ""), re.I | re.A)
    base = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    base += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    base += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    more = [(m.start(), 3, m.end()) for m in re.finditer(secret_scan.STRING, text)
            if sum(round(ratios[128 * ord(a) + ord(b)], 3) for a, b in zip(m[0], m[0][1:])) > 12.0
            and not any(s < m.end() and m.start() < e for s, _, e in base)]
    return sorted(base), sorted(base + more)


def test_spans_and_masks_equal_plain_python(spark):
    docs = spark.createDataFrame([(k, t, 5) for k, t in enumerate(TEXTS)], "doc_id long, text string, spans int")
    ratios = secret_scan.likelihood_ratios(secret_scan.labelled_strings(
        spark.createDataFrame([("an ordinary text with ordinary words and identifier_names in it",)] * 30, "text string")))
    found = secret_scan.secret_spans(docs, ratios).withColumn("digest", secret_scan.spans_text(F.col("spans"))).withColumn(
        "hidden", secret_scan.masked(F.col("text"), F.col("spans")))
    kinds = set()
    for r in found.collect():
        base, spans = expected(r.text or "", ratios)
        assert ([tuple(s) for s in r.base_spans], [tuple(s) for s in r.spans]) == (base, spans), r.text
        assert r.digest == ",".join(f"{secret_scan.KINDS[k]}:{s}:{e}" for s, k, e in spans)
        characters = list(r.text or "")
        for start, kind, end in spans:
            characters[start:end] = "*" * (end - start)
            kinds.add(kind)
        assert r.hidden == (None if r.text is None else "".join(characters))
    assert kinds == {0, 1, 2, 3}
    assert secret_scan.secret_spans(docs.limit(0), ratios).count() == 0


def test_a_megabyte_without_spaces_takes_seconds(spark):
    long = "".join(random.choices(LETTERS, k=1_000_000))
    many = " ".join(f"password=made{k}up{k}" for k in range(5000))
    docs = spark.createDataFrame([(1, long), (2, many)], "doc_id long, text string")
    start = time.time()
    ratios = secret_scan.likelihood_ratios(docs.select(F.col("text").alias("string"), F.lit(True).alias("random")))
    hidden = secret_scan.secret_spans(docs, ratios).select(F.length(secret_scan.masked(F.col("text"), F.col("spans"))).alias("n"))
    assert sorted(r.n for r in hidden.collect()) == sorted([len(long), len(many)])
    assert time.time() - start < 60
