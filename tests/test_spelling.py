"""Similar product names equal comparing every pair, whatever the names' length."""

from __future__ import annotations

import random
from itertools import combinations

from ordertally.operators import spelling
from ordertally.plans import reports


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def _all_pairs(rows) -> set:
    found = set()
    known = [(spelling.compared(name), name, orders) for name, orders in rows if name is not None]
    for (a, first, n), (b, second, m) in combinations([k for k in known if len(k[0]) >= 6], 2):
        if abs(len(a) - len(b)) <= 2 and 1 <= (edits := _edits(a, b)) <= 2:
            (_, likely), (_, rare) = sorted([(-n, first), (-m, second)])
            counts = {first: n, second: m}
            found.add((rare, likely, edits, counts[rare], counts[likely]))
    return found


def test_similar_names_equal_all_pairs(spark):
    # Made-up names with typing errors, around every length at which the search changes its keys.
    rng = random.Random(7)
    names = {None, "", "short", "shorx", "  Émilée  ", "emilee", "\U0001f600 lamps", "lamps!"}
    for length in (6, 7, 12, 38, 39, 40, 41, 42, 43, 44, 90):
        for _ in range(3):
            name = "".join(rng.choice("abcé ") for _ in range(length - 2)).join("xy")
            names.add(name)
            for _ in range(6):
                text = list(name)
                for _ in range(rng.randint(1, 3)):
                    at = rng.randrange(len(text))
                    text[at:at + rng.randint(0, 1)] = rng.choice(["", "q", "é"])
                names.add("".join(text))
    # Names that differ in case or blanks only are one product before this search.
    rows = list({n if n is None else spelling.compared(n): (n, rng.randint(1, 3)) for n in sorted(names, key=str)}.values())
    found = spelling.similar_names(spark.createDataFrame(rows, "product string, total_orders long")).collect()
    expected = _all_pairs(rows)
    assert len(found) == len(expected) > 60
    assert {tuple(r) for r in found} == expected


def test_catalog_names(spark, sf001):
    catalog = [(r["product"], r.total_orders) for r in reports.merge_product_names(spark, sf001).collect()]
    found = reports.misspelt_product_names(spark, sf001).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == _all_pairs(catalog)
