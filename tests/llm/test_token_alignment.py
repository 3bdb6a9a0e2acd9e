"""Token alignment against a plain comparison of every token pair over whole texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from ordertally.llm import token_alignment
from ordertally.llm.encoding import byte_letters, tokenizer_file

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
PARTS = ["tea", " Lamp", "señal", "\n", "\r\n", "();\r", "\t", " ", "  ", "\xa0", "　", "日本", "<|endoftext|>", "<s>", "<0x0A>",
         " unbelievably", "it's", "!!", "\x00", "🙂", "…"]
random.seed(11)
TEXTS = [None, "", " ", "tea", "tea", "a ▁ b", "x" * 2000,
         *("".join(random.choices(PARTS, k=k)) for k in (1, 2, 3, 8, 20, 60, 200) for _ in range(6))]


def expected() -> dict[int, tuple]:
    """Counts and groups of every text, each token compared with each of the other side."""
    first = Tokenizer.from_file(tokenizer_file(A))
    first.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(B))
    letters = {byte_letters().get(b, b): b for b in range(256)}
    rows, counts = {}, Counter()
    for k, text in enumerate(TEXTS):
        a, b = first.encode(f" {text or ''}", add_special_tokens=False).ids, pieces.encode(text or "")
        a_bytes = [bytes(letters[ord(c)] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()
                   for p in map(pieces.id_to_piece, b)]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            rows[k] = None
            continue
        ends = [[len(b"".join(side[:n])) for n in range(len(side) + 1)] for side in (a_bytes, b_bytes)]
        links = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b))
                 if max(ends[0][i], ends[1][j]) < min(ends[0][i + 1], ends[1][j + 1])]
        common = sorted(set(ends[0]) & set(ends[1]))
        groups = [",".join(str(x) for x, end in zip(a, ends[0][1:]) if low < end <= high) + "|"
                  + ",".join(str(x) for x, end in zip(b, ends[1][1:]) if low < end <= high) for low, high in zip(common, common[1:])]
        counts.update(links)
        rows[k] = (len(a), len(b), len(groups), links, ";".join(groups))
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return {k: (0, 0, 0, 0, 0, 0, "") if r is None else (
        *r[:3], len(r[3]), sum(counts[x] == best[x[1]] for x in r[3]), sum(counts[x] for x in r[3]), r[4]) for k, r in rows.items()}


def test_alignment_equals_comparing_all_tokens(spark):
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, row int, pairs string")
    wanted = expected()
    assert sum(r[0] > 0 for r in wanted.values()) > 40
    for common in (1 << 20, 5, 0):  # all counts sent to the tasks, a few, none
        found = token_alignment.aligned_tokens(docs.repartition(3), tokenizer_file(A), tokenizer_file(B), common=common).collect()
        assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found} == wanted
    digests = token_alignment.aligned_tokens(docs, tokenizer_file(A), tokenizer_file(B), digest=True).collect()
    assert all(r.groups == (hashlib.sha256(wanted[r.doc_id][6].encode()).hexdigest() if r.n_a else "") for r in digests)
    assert token_alignment.aligned_tokens(docs.limit(0), tokenizer_file(A), tokenizer_file(B)).count() == 0


def test_long_texts_are_aligned_stretch_by_stretch(monkeypatch):
    aligner = token_alignment.Aligner(*token_alignment.read_tokenizers(tokenizer_file(A), tokenizer_file(B)))
    text = "".join(random.choices(PARTS, k=3000)).replace("▁", "")
    whole = list(aligner.align(text))
    monkeypatch.setattr(token_alignment, "_STRETCH", 100)
    monkeypatch.setattr(token_alignment, "_REMEMBERED", 500)
    pieces = list(aligner.align(text))
    assert len(whole) == 1 and len(pieces) > 10
    assert (sum(p[0] for p in pieces), b"".join(p[3] for p in pieces), ";".join(p[4] for p in pieces)) == (
        whole[0][0], whole[0][3], whole[0][4])
