"""Exact token counts of texts of any length.

A huge document is encoded as overlapping chunks, so the tokenizer never holds
more than a chunk. Two neighbouring chunks are joined at a place where both end
a pre-token. The tokenizer splits a text from left to right and remembers
nothing at the end of a pre-token; what follows such a place is therefore
encoded alike in the chunk and in the whole text. Where an overlap holds no
common place, as inside an endless word, it is widened until one is found or
the two chunks are one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordertally.llm.encoding import share_tokenizer, word_encoder


class Chunk:
    """One encoded stretch of a text: where its pre-tokens end, and how many tokens lie before each end."""

    def __init__(self, tokenizer, text: str, start: int, end: int):
        self.start, self.end = start, end
        encoded = tokenizer.encode(text[start:end], add_special_tokens=False)
        self.tokens = len(encoded.ids)
        words, spans = encoded.word_ids, encoded.offsets
        self.ends: dict[int, int] = {}
        for k in range(self.tokens - 1):
            # White space has no extent of its own in the offsets, so only ends of visible text count.
            if words[k] != words[k + 1] and spans[k][1] > spans[k][0] and not text[start + spans[k][1] - 1].isspace():
                self.ends[start + spans[k][1]] = k + 1


def common_end(left: Chunk, right: Chunk, margin: int) -> int | None:
    """The last place before ``left`` loses sight of what follows (``margin``) where both chunks end a pre-token."""
    ends = list(left.ends)
    for at in range(bisect_left(ends, left.end - margin) - 1, -1, -1):
        if ends[at] <= right.start:
            return None
        if ends[at] in right.ends:
            return ends[at]
    return None


def count_tokens(text: str, tokenizer, chunk: int, overlap: int, margin: int) -> int:
    """Tokens of ``text``, encoded as chunks of ``chunk`` characters that overlap by ``overlap``."""
    left, counted, skip = Chunk(tokenizer, text, 0, min(chunk, len(text))), 0, 0
    while left.end < len(text):
        width, end = overlap, min(len(text), left.end - overlap + chunk)
        while True:
            right = Chunk(tokenizer, text, max(left.start, left.end - width), end)
            place = common_end(left, right, margin)
            if place is not None and left.ends[place] >= skip:
                counted += left.ends[place] - skip
                left, skip = right, right.ends[place]
                break
            if right.start == left.start:  # the wider chunk takes the place of the left one, read from the same start
                left = right
                break
            width *= 2
            end = min(len(text), max(end, left.end + width))
    return counted + left.tokens - skip


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512, chunk: int = 32_768, overlap: int = 512) -> DataFrame:
    """Count the tokens of every whole text as the tokenizer gives them, without added special tokens.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than
    ``limit`` tokens). Special strings inside a text are treated as the
    tokenizer's file says. Null and empty texts have no tokens; repeated rows
    are counted each; an empty table gives no rows. Texts of up to one chunk
    are encoded in one piece.
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        # A special string or a contraction may begin before the end of a chunk and end behind it.
        margin = 8 + max((len(x.content) for x in encoder.tokenizer.get_added_tokens_decoder().values()), default=0)
        for batch in batches:
            sizes, tokens = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                sizes.append(len(text.encode()))
                if len(text) <= chunk:
                    tokens.append(len(encoder.encode(text)) // 4)
                else:
                    tokens.append(count_tokens(text, encoder.tokenizer, chunk, overlap, margin))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array(np.array(tokens, np.int64) > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
