"""Token ids of whole texts, with every distinct word sent through the tokenizer once per worker."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

from pyspark import Broadcast
from pyspark.sql import SparkSession

# The characters with Unicode's White_Space property.
SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
_CUT = re.compile(f"(?<=[^{SPACE}])[{SPACE}]")
_STRETCH = 1 << 20
# A word of Latin letters that Unicode normalization leaves alone, with at most one line feed and one space before it,
# and the punctuation behind it. Apostrophes and the characters of special strings are left to the tokenizer.
_PLAIN = re.compile("(\n?)( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f]+)([!-&(-/:;=?@\\[-`{}~]*)")
_PROBES = ("a", " a", "The", " The", "\nThe", "\n The", "Words", " tokenization", "\u00c9t\u00e9", " stra\u00dfe", " ci\u00f3n",
           "internationalizing", " end.", "\nEnd.", "Why?!")
_REMEMBERED = 1_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer's definition (a few MB, whatever the input) to the executors, which may not see its file."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=2)
def load_tokenizer(definition: str):
    """The tokenizer of this worker process; Spark's tasks already fill the cores, so it runs on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def byte_letters() -> dict[int, int]:
    """The character by which byte-level tokenizers write each byte: itself if printable, else the next from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + k for k, b in enumerate(others)}


_BYTE_LETTERS = byte_letters()


class WordEncoder(dict):
    """Encodes texts as the tokenizer would encode each of them whole, without added special tokens.

    A text is cut before white space that follows a non-space character. The
    split patterns of the supported tokenizers never join a non-space character
    to white space after it, and special strings hold no white space, so every
    cut is a token boundary and the ids of the parts, joined, are those of the
    text. Words repeat, so the encoder is a dictionary of the parts it has met:
    each is encoded when first looked up. It is emptied when full.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = load_tokenizer(definition)
        self.plain = self._shortcut()

    def _shortcut(self) -> Callable[[str], bytes] | None:
        """How to hand a plain word straight to the tokenizer's model, which skips the slow tracking of offsets.

        The split patterns always part letters from punctuation and from a line
        feed before them. Byte-level models differ in whether they see the space
        and the case of a word. The way that gives the tokenizer's own ids for
        all probes is taken; a tokenizer for which none does is always asked in
        full.
        """
        tokenize, space = self.tokenizer.model.tokenize, chr(_BYTE_LETTERS[32])

        def ids(text: str) -> bytes:
            if text.isascii():
                text = text.replace(" ", space)
            else:
                text = text.encode().decode("latin-1").translate(_BYTE_LETTERS)
            return array("I", [t.id for t in tokenize(text)]).tobytes()

        for way in (ids, lambda word: ids(word.lstrip().lower())):
            parts = [_PLAIN.fullmatch(p).groups() for p in _PROBES]
            found = [self._asked(line) + way(word) + self._asked(tail) for line, word, tail in parts]
            if found == [self._asked(p) for p in _PROBES]:
                return way
        return None

    def _asked(self, part: str) -> bytes:
        """The ids that the whole tokenizer gives for a part of a text."""
        return array("I", self.tokenizer.encode(part, add_special_tokens=False).ids).tobytes()

    def __missing__(self, part: str) -> bytes:
        plain = self.plain and _PLAIN.fullmatch(part)
        if not plain:
            ids = self._asked(part)
        elif plain[2] == part:
            ids = self.plain(part)
        else:
            ids = self[plain[1]] + self[plain[2]] + self[plain[3]]
        self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        return b"".join(self._stretches(text))

    def _stretches(self, text: str):
        """Encode a long text stretch by stretch, so that its words are never all in memory as objects."""
        start = 0
        while start < len(text):
            if len(self) > _REMEMBERED:
                self.clear()
            cut = _CUT.search(text, start + _STRETCH) if len(text) - start > _STRETCH else None
            end = cut.start() if cut else len(text)
            yield b"".join(map(self.__getitem__, _WORD.findall(text, start, end)))
            start = end


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per worker process, shared by the tasks it runs one after another."""
    return WordEncoder(definition)
