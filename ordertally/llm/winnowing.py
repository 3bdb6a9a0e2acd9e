"""Document fingerprints by winnowing.

Every run of ``gram`` words of a text is hashed, and from each window of
``window`` successive hashes the smallest is kept, the rightmost of equal ones.
Two texts that share a passage of ``gram + window - 1`` words therefore share a
whole window and with it a fingerprint hash, wherever the passage lies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordertally.llm.tables import bound

# Words end at white space; in scripts written without spaces every character is one.
_BETWEEN_WORDS = r"(?<=[\u0e00-\u0e7f\u3040-\u9fff])\s*|\s+"
_LOW = (1 << 32) - 1
FINGERPRINT = "array<struct<hash: bigint, position: int>>"


def fingerprint(text: Column, gram: int = 5, window: int = 6) -> Column:
    """The fingerprint of a whole text: an array of (hash, position) in the order of the text.

    ``hash`` has 32 bits; ``position`` is the index of its first word. Letter
    case and the kind of white space make no difference. A text of fewer than
    ``gram`` words is hashed as one run, and one with fewer hashes than a
    window is one window. A null text, or one without words, has an empty
    fingerprint. Equal texts have equal fingerprints.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS), lambda w: w != "")
    chosen = bound(words, lambda w: bound(_hashes(w, gram), lambda h: _minima(h, window)))
    return F.coalesce(F.transform(F.array_distinct(chosen), _hash_and_position), F.array().cast(FINGERPRINT))


def _hashes(words: Column, gram: int) -> Column:
    """A number per run of ``gram`` words: its hash above, and below it a part that falls with the place.

    The least of several such numbers is the smallest hash, the rightmost of equal ones.
    """
    places = F.when(F.size(words) > 0, F.sequence(F.lit(0), F.greatest(F.size(words) - gram, F.lit(0))))
    return F.transform(places, lambda i: F.shiftleft(
        F.xxhash64(*[F.get(words, i + k) for k in range(gram)]), 32).bitwiseOR(F.lit(_LOW) - i))


def _minima(numbers: Column, window: int) -> Column:
    """The least number of every window; fewer numbers than a window are one window."""
    starts = F.when(F.size(numbers) > 0, F.sequence(F.lit(0), F.greatest(F.size(numbers) - window, F.lit(0))))
    return F.transform(starts, lambda i: F.least(*[F.get(numbers, i + k) for k in range(window)]))


def _hash_and_position(number: Column) -> Column:
    position = (F.lit(_LOW) - number.bitwiseAND(F.lit(_LOW))).cast("int")
    return F.struct(F.shiftrightunsigned(number, 32).alias("hash"), position.alias("position"))


def as_text(found: Column) -> Column:
    """A fingerprint as text: each hash in hexadecimal and its position, as in ``6626e12:0 8595a3b8:5``."""
    return F.array_join(F.transform(found, lambda x: F.concat(
        F.lower(F.hex(x["hash"])), F.lit(":"), x["position"].cast("string"))), " ")


def likeness(one: Column, other: Column) -> Column:
    """Shared hashes of two fingerprints as a share of all their hashes, 0 to 1; two empty fingerprints are alike."""
    shared, all_ = F.array_intersect(one["hash"], other["hash"]), F.array_union(one["hash"], other["hash"])
    return F.coalesce(F.try_divide(F.size(shared), F.size(all_)), F.lit(1.0))
