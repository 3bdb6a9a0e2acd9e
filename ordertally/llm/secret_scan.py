"""Find secrets in texts: credential assignments, access keys, long hex strings, and strings that look random.

Three patterns find the usual forms. For the rest, two character Markov models
are compared: one of random strings, one of ordinary identifiers, both counted
from labelled samples. A string is a secret when the log-likelihood ratio of
its character transitions favours the random model by a margin.

Everything is SQL expressions over one text at a time.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertally.llm.tables import bound

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "(?<![0-9a-f])[0-9a-f]{24,}"
STRING = "[A-Za-z0-9+/_-]{20,}"
IDENTIFIER = r"(?<![^\x20\x09-\x0D])[A-Za-z_-]{6,}"
KINDS = ("assign", "access", "hex", "random")
_CODES = 128
_SPAN = "array<struct<start:int,kind:int,end:int>>"


def spans(text: Column, pattern: str, kind: int, keep: Callable[[Column], Column]) -> Column:
    """The matches of ``pattern`` as (start, kind, end), in code points, end exclusive.

    The text between the matches gives their places. ``keep`` turns the array
    of matched strings into an array that says which of them to keep.
    """
    def place(found: Column) -> Column:
        steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), keep(found).alias("keep"))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("out"))
        return F.aggregate(steps, start, step, lambda state: state["out"])

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        out = F.when(x["keep"], F.concat(state["out"], F.array(span))).otherwise(state["out"])
        return F.struct(end.alias("at"), out.alias("out"))

    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def _if_any(condition: Column, found: Column) -> Column:
    """Look for matches only in texts that can hold one."""
    return F.when(condition, found).otherwise(F.array().cast(_SPAN))


def pattern_spans(text: Column) -> Column:
    """Matches of the three patterns by start, then kind."""
    every = lambda found: F.transform(found, lambda _: F.lit(True))
    long_value = lambda _: F.transform(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)), lambda v: F.length(v) >= 6)
    return F.array_sort(F.concat(
        _if_any((text.contains("=") | text.contains(":")) & text.rlike(ASSIGN), spans(text, ASSIGN, 0, long_value)),
        _if_any(text.contains("AKIA"), spans(text, ACCESS, 1, every)),
        _if_any(text.rlike(HEX), spans(text, HEX, 2, every))))


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Labelled samples for the models: words of texts without secrets, and ten random strings per text.

    The random ones are digests written in base 64: every character is as likely
    as any other, and the same texts give the same samples.
    """
    seen = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    plain = seen.where(F.size(pattern_spans(F.col("text"))) == 0).select(
        F.explode(F.regexp_extract_all("text", F.lit(IDENTIFIER), F.lit(0))).alias("string"), F.lit(False).alias("random"))
    digest = lambda k: F.rtrim(F.base64(F.unhex(F.sha2(F.concat(k.cast("string"), F.sha2("text", 256)), 256))), F.lit("="))
    random = seen.select(F.explode(F.transform(F.sequence(F.lit(1), F.lit(10)), digest)).alias("string"), F.lit(True).alias("random"))
    return random.unionAll(plain)


def codes_of(string: Column) -> Column:
    """The character codes of an ASCII string, which is taken apart only once."""
    return F.transform(F.split(string, ""), F.ascii)


def likelihood_ratios(samples: DataFrame) -> list[float]:
    """Per pair of ASCII characters, by how much more likely the second follows the first in random strings.

    ``samples`` has string and random (its label). Natural logarithms, indexed
    by 128 * first + second. Characters start evenly likely in both models, so
    a table without samples says nothing.
    """
    codes = samples.where(F.length("string") > 1).select("random", codes_of(F.col("string")).alias("codes"))
    pairs = codes.select("random", F.explode(F.transform("codes", lambda a, i: F.struct(
        a.alias("a"), F.get("codes", i + 1).alias("b")))).alias("pair")).where("pair.b is not null")
    counts = pairs.groupBy("random", F.col("pair.a").alias("a"), F.col("pair.b").alias("b")).count()
    seen: dict[tuple[bool, int, int], int] = {}
    after: dict[tuple[bool, int], int] = defaultdict(int)
    alone: dict[tuple[bool, int], int] = defaultdict(int)
    every: dict[bool, int] = defaultdict(int)
    for random, a, b, n in counts.where(f"a < {_CODES} and b < {_CODES}").collect():  # at most 128 x 128 rows a model
        seen[random, a, b] = n
        after[random, a] += n
        alone[random, b] += n
        every[random] += n
    letters = 66  # characters a candidate can hold

    def chance(random: bool, a: int, b: int) -> float:
        """Of ``b`` after ``a``; where samples rarely show ``a``, that of ``b`` anywhere."""
        anywhere = (alone[random, b] + 1) / (every[random] + letters)
        return (seen.get((random, a, b), 0) + 10 * anywhere) / (after[random, a] + 10)

    return [math.log(chance(True, a, b) / chance(False, a, b)) for a in range(_CODES) for b in range(_CODES)]


def random_spans(text: Column, ratios: list[float], margin: float) -> Column:
    """Strings of 20 or more characters whose transitions favour the random model by more than ``margin``."""
    table = F.expr("cast(split('" + ",".join(f"{x:.3f}" for x in ratios) + "', ',') as array<double>)")
    ratio = lambda s: bound(codes_of(s), lambda codes: F.aggregate(
        F.sequence(F.lit(1), F.size(codes) - 1), F.lit(0.0),
        lambda total, i: total + F.get(table, F.get(codes, i - 1) * _CODES + F.get(codes, i))))
    keep = lambda found: F.transform(found, lambda s: ratio(s) > margin)
    return _if_any(text.rlike(STRING), spans(text, STRING, 3, keep))


def secret_spans(docs: DataFrame, ratios: list[float], margin: float = 12.0) -> DataFrame:
    """Add ``base_spans`` (the patterns' matches) and ``spans`` (with the random strings outside them) to ``docs``.

    Spans are (start, kind, end) by start, then kind; kind numbers ``KINDS``.
    Null and empty texts have none. Columns that already have these names are
    replaced; all others stay as they are.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumn("base_spans", pattern_spans(text)).withColumn("_random", random_spans(text, ratios, margin))
    apart = lambda r: ~F.exists("base_spans", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"]))
    return found.withColumn("spans", F.array_sort(F.concat("base_spans", F.filter("_random", apart)))).drop("_random")


def spans_text(found: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def masked(text: Column, found: Column) -> Column:
    """The text with every span's characters replaced by asterisks; its length stays.

    Characters of equal width give direct access to any stretch, so the text is
    read once however many spans there are. Spans may overlap.
    """
    def hidden(wide: Column) -> Column:
        stretch = lambda start, end: F.decode(F.substring(wide, start * 4 + 1, F.greatest(end - start, F.lit(0)) * 4), "UTF-32")
        begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

        def step(state: Column, s: Column) -> Column:
            stars = F.repeat(F.lit("*"), F.greatest(s["end"] - F.greatest(s["start"], state["at"]), F.lit(0)))
            return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                            F.concat(state["out"], F.array(stretch(state["at"], s["start"]), stars)).alias("out"))

        end = lambda state: F.array_join(F.concat(state["out"], F.array(stretch(state["at"], F.shiftright(F.length(wide), 2)))), "")
        return F.aggregate(found, begin, step, end)

    return F.when(F.size(found) > 0, bound(F.encode(text, "UTF-32"), hidden)).otherwise(text)
