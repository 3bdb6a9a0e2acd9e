"""Keep or reject texts by a decision list learned from labelled statistics.

Every text is described by a few statistics. From a bounded, labelled sample
of texts, sequential covering learns rules one after another: a rule grows by
adding the threshold that separates rejected from kept texts best, is pruned
on texts it has not seen, and the texts it covers leave the sample. The list
is plain to read and runs as one ordered SQL conditional expression.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertally.llm.samples import sample_of

SYMBOLS = "#*$%&|<>"
_SPACE = " \t\n\x0b\x0c\r"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_upper", "n_exclaim")
_WINDOW = 5
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)

#: What rules may test, as SQL over the counts.
FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "exclaims_per_word": "n_exclaim / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines",
}


class Condition(NamedTuple):
    """``feature`` is above (or else at most) ``threshold``."""

    feature: str
    above: bool
    threshold: float


Rule = list[Condition]


def repeated_words(words: list[bytes]) -> int:
    """Words inside five-word windows that occur twice or more, the first occurrence included."""
    if len(words) <= _WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.uint64) + np.uint64(1)
    ids ^= ids << np.uint64(29)
    count = len(ids) - _WINDOW + 1
    windows = np.zeros(count, np.uint64)
    for k in range(_WINDOW):
        windows += ids[k:k + count] * _MIX[k]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(ids) + 1, np.int64)
    starts = np.flatnonzero(np.isin(windows, twice))
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + _WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def counts_of(text: str | None) -> tuple[int, ...]:
    """The counts of one text, in the order of ``_COUNTS``; a null text has none."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    letters = np.frombuffer(data, np.uint8)
    return (
        len(words),
        len(text) - sum(map(text.count, _SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(set(words)),
        int(((letters >= 65) & (letters <= 90)).sum()),
        text.count("!"),
    )


def text_counts(text: str) -> Column:
    """The counts of a text column as a struct of longs."""
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([counts_of(t) for t in texts], columns=_COUNTS, dtype="int64")

    # Declared nondeterministic so that a filter and a projection share one evaluation.
    return F.pandas_udf(count, ", ".join(f"{c} long" for c in _COUNTS)).asNondeterministic()(text)


def covers(rule: Rule, sample: pd.DataFrame) -> np.ndarray:
    """Which rows of ``sample`` meet every condition of ``rule``."""
    tests = [(sample[c.feature].to_numpy() > c.threshold) == c.above for c in rule]
    return reduce(np.logical_and, tests, np.ones(len(sample), bool))


def _grow(sample: pd.DataFrame, bad: np.ndarray, steps: int = 64) -> Rule:
    """Add the condition with the highest information gain until the rule covers no good text."""
    rule: Rule = []
    inside = np.ones(len(sample), bool)
    while (inside & ~bad).any():
        p, n = (inside & bad).sum(), (inside & ~bad).sum()
        best, gain = None, 1e-9
        for feature in FEATURES:
            values = sample[feature].to_numpy()
            levels = np.unique(np.quantile(values[inside], np.linspace(0, 1, steps), method="lower"))
            for threshold in (levels[1:] + levels[:-1]) / 2:
                over = inside & (values > threshold)
                p1, n1 = (over & bad).sum(), (over & ~bad).sum()
                for above, a, b in ((True, p1, n1), (False, p - p1, n - n1)):
                    if a and (g := a * (math.log2(a / (a + b)) - math.log2(p / (p + n)))) > gain:
                        best, gain = Condition(feature, above, float(threshold)), g
        if best is None:
            break
        rule.append(best)
        inside &= covers([best], sample)
    return rule


def _prune(rule: Rule, sample: pd.DataFrame, bad: np.ndarray) -> tuple[Rule, int, int]:
    """Cut the rule's last conditions where that separates unseen texts better; with the bad and good texts it covers."""
    def score(r: Rule) -> tuple[float, int, int]:
        inside = covers(r, sample)
        p, n = int((inside & bad).sum()), int((inside & ~bad).sum())
        return (p - n) / (p + n) if p + n else -1.0, p, n

    choices = [(score(rule[:k]), rule[:k]) for k in range(1, len(rule) + 1)]
    (_, p, n), kept = max(choices, key=lambda c: (c[0][0], c[0][1]), default=((0.0, 0, 0), []))
    return kept, p, n


def learn_rules(sample: pd.DataFrame, bad: np.ndarray, precision: float = 0.95, least: int = 2) -> list[Rule]:
    """Learn an ordered list of rules for rejecting texts.

    ``sample`` has a column per feature, ``bad`` says which rows to reject.
    Every third row is kept back for pruning. Learning ends with the first rule
    that is right for less than ``precision`` of the rows kept back, or covers
    fewer than ``least`` bad ones; a sample without bad rows gives no rules.
    """
    rules: list[Rule] = []
    held = np.arange(len(sample)) % 3 == 2
    left = np.ones(len(sample), bool)
    while (left & ~held & bad).any():
        rule = _grow(sample[left & ~held], bad[left & ~held])
        rule, p, n = _prune(rule, sample[left & held], bad[left & held])
        if not rule or p < least or p < precision * (p + n):
            break
        rules.append(rule)
        left &= ~covers(rule, sample)
    return rules


def accepted(rules: list[Rule]) -> Column:
    """The decision list as one SQL expression over the counts: false by the first rule that applies, else true."""
    verdict = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        tests = [F.expr(f"({FEATURES[c.feature]}) {'>' if c.above else '<='} {c.threshold!r}D") for c in rule]
        verdict = verdict.when(reduce(Column.__and__, tests), F.lit(False))
    return verdict.otherwise(F.lit(True))


def fit_rules(docs: DataFrame, labels: DataFrame, texts: int = 10_000) -> list[Rule]:
    """Learn the list from at most ``texts`` labelled texts.

    ``labels`` has doc_id and quality, 0 for texts to reject; null labels are left out.
    """
    known = sample_of(labels.where("quality is not null").select("doc_id", "quality"), "doc_id", texts)
    counted = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select(
        "doc_id", "quality", text_counts("text").alias("c")).select("doc_id", "quality", "c.*")
    sample = counted.select("doc_id", "quality", *[F.expr(e).cast("double").alias(f) for f, e in FEATURES.items()])
    rows = sample.toPandas().sort_values("doc_id", ignore_index=True)
    return learn_rules(rows[list(FEATURES)], (rows["quality"] == 0).to_numpy())


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add each text's counts, base_failed and kept to ``docs``.

    A text fails outright with fewer than 10 words or with more than a fifth of
    its words in repeated five-word windows; the decision list judges the rest.
    """
    counted = docs.withColumn("_counts", text_counts("text"))
    for c in _COUNTS:
        counted = counted.withColumn(c, F.col(f"_counts.{c}"))
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return counted.drop("_counts").withColumn("base_failed", failed).withColumn("kept", ~failed & accepted(rules))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns only."""
    text = docs.select(F.struct("*").alias("_doc"), "text")
    return judge(text, fit_rules(docs, labels)).where("kept").select("_doc.*")
