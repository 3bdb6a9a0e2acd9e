"""Find product names that are one or two edits apart, without comparing every name with every other.

Two names within two edits share a remainder after at most two characters are
deleted from each, so names meet on their remainders. Their number grows with
the square of the length; long names are cut in three instead. Two edits leave
one third whole, so it occurs in the other name, at most two places off. Names
that meet are then compared in full.
"""

from __future__ import annotations

import sys
import unicodedata
from itertools import combinations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.operators.products import BLANKS
from ordertally.workspace import materialize

# The helpers travel with the tasks by value: workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDITS = 2
SHORTEST = 6
LONG = 40


def compared(name: str) -> str:
    """A name without outer blanks, case-folded and composed."""
    return unicodedata.normalize("NFC", name.strip(BLANKS).casefold())


def remainders(name: str) -> set[str]:
    """What is left of a name when up to two characters are deleted."""
    cuts = [(), *combinations(range(len(name)), 1), *combinations(range(len(name)), EDITS)]
    return {"".join(name[a + 1:b] for a, b in zip((-1, *cut), (*cut, len(name)))) for cut in cuts}


def thirds(length: int) -> list[tuple[int, int]]:
    """Start and end of the three parts of a name of ``length`` characters."""
    at = [length * k // (EDITS + 1) for k in range(EDITS + 2)]
    return list(zip(at, at[1:]))


def stored_keys(name: str) -> list[str]:
    """The keys under which a name is found."""
    keys = list(remainders(name)) if len(name) <= LONG + EDITS else []
    if len(name) > LONG:
        keys += [f"{len(name)} {part} {name[a:b]}" for part, (a, b) in enumerate(thirds(len(name)))]
    return keys


def sought_keys(name: str) -> list[str]:
    """The keys under which a name looks for names of its own length or shorter."""
    keys = list(remainders(name)) if len(name) <= LONG + EDITS else []
    for length in range(max(LONG + 1, len(name) - EDITS), len(name) + 1):
        for part, (a, b) in enumerate(thirds(length)):
            keys += {f"{length} {part} {name[a + off:b + off]}" for off in range(-EDITS, EDITS + 1) if a + off >= 0}
    return keys


def similar_names(catalog: DataFrame) -> DataFrame:
    """Pairs of products whose names are one or two edits apart, the one with fewer orders first.

    ``catalog`` has product, unique, and total_orders. Names of fewer than six
    characters and the null product are in no pair.
    """
    each = lambda work: lambda names: names.map(work)
    name = F.pandas_udf(each(compared), "string")("product")
    names = materialize(catalog.where("product is not null").select("product", "total_orders", name.alias("name")).where(
        F.char_length("name") >= SHORTEST))

    def keyed(work, alias: str) -> DataFrame:
        keys = F.pandas_udf(each(work), "array<string>")("name")
        return names.select(F.struct("name", "product", "total_orders").alias(alias), F.explode(keys).alias("key")).select(
            alias, F.xxhash64("key").alias("key"))

    edits = F.levenshtein("a.name", "b.name", EDITS)
    pairs = keyed(stored_keys, "a").join(keyed(sought_keys, "b"), "key").where(F.col("a.product") != F.col("b.product"))
    found = pairs.where(edits.between(1, EDITS)).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().withColumn("edits", edits)
    a_likely = (F.col("a.total_orders") > F.col("b.total_orders")) | (
        (F.col("a.total_orders") == F.col("b.total_orders")) & (F.col("a.product") < F.col("b.product")))
    rare, likely = F.when(a_likely, F.col("b")).otherwise(F.col("a")), F.when(a_likely, F.col("a")).otherwise(F.col("b"))
    return found.select(
        rare["product"].alias("name"), likely["product"].alias("likely_name"), "edits",
        rare["total_orders"].alias("name_orders"), likely["total_orders"].alias("likely_orders"))
