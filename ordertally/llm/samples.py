"""Bounded samples to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_of(rows: DataFrame, key: str, size: int) -> DataFrame:
    """``size`` rows of ``rows`` (all, if it has fewer), chosen by the hash of ``key``.

    Only keys are ordered; the chosen ones, a bounded list, then filter the rows.
    The same keys give the same sample in any order of rows.
    """
    chosen = rows.select(key).distinct().orderBy(F.xxhash64(key), key).limit(size)
    return rows.join(F.broadcast(chosen), key, "left_semi")
