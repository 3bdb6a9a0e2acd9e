"""Pass every record of a stream on once, remembering what was received as ranges of offsets.

A bus partition numbers its records without gaps, so the offsets received so far
are a few unbroken ranges, whatever their number. The state has one row per bus
partition and block of offsets; a block received in full is a single range. A
copy is recognised however late it comes, and state grows by one small row per
block instead of one key per record.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BinaryType, DataType, StringType, TimestampType

from ordertally.schemas import RECORD_KEY

# The helpers travel with the tasks by value: workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 1 << 16


def within(ranges: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which offsets lie in one of the sorted, disjoint ``ranges`` (rows of first and last offset)."""
    if not len(ranges):
        return np.zeros(len(offsets), bool)
    before = np.searchsorted(ranges[:, 0], offsets, side="right") - 1
    return (before >= 0) & (offsets <= ranges[np.maximum(before, 0), 1])


def extended(ranges: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``ranges`` with new, distinct offsets added; ranges that touch become one."""
    every = np.concatenate([ranges, np.repeat(offsets[:, None], 2, axis=1)])
    every = every[np.argsort(every[:, 0], kind="stable")]
    starts = np.ones(len(every), bool)
    starts[1:] = every[1:, 0] > every[:-1, 1] + 1
    ends = np.append(starts[1:], True)
    return np.column_stack([every[starts, 0], every[ends, 1]]) if len(every) else every


def _to_text(name: str, kind: DataType) -> Column:
    """A column in a form that pandas keeps exactly, nulls, large numbers and far dates included."""
    if isinstance(kind, (StringType, BinaryType)):
        return F.col(name)
    return (F.unix_micros(name) if isinstance(kind, TimestampType) else F.col(name)).cast("string").alias(name)


def _from_text(name: str, kind: DataType) -> Column:
    if isinstance(kind, (StringType, BinaryType)):
        return F.col(name)
    if isinstance(kind, TimestampType):
        return F.timestamp_micros(F.col(name).cast("long")).alias(name)
    return F.col(name).cast(kind).alias(name)


def first_receipts(records: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per (topic, partition, offset) of a stream, however late a copy arrives.

    ``records`` has the three key columns, never null, and columns of plain types.
    Copies inside a task's batch are dropped before the shuffle, so a record that
    is copied into a large part of the input doesn't gather in one task; blocks
    spread a busy bus partition over many.
    """
    kinds = {f.name: f.dataType for f in records.schema}
    others = [name for name in kinds if name not in RECORD_KEY]
    packed = records.select(*RECORD_KEY, *[_to_text(name, kinds[name]) for name in others])
    columns = list(packed.columns)

    def thinned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.drop_duplicates(RECORD_KEY)

    def unseen(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ranges = np.frombuffer(state.get[0] if state.exists else b"", "<i8").reshape(-1, 2)
        for frame in frames:
            frame = frame.drop_duplicates("offset")
            frame = frame[~within(ranges, frame["offset"].to_numpy("int64"))]
            ranges = extended(ranges, frame["offset"].to_numpy("int64"))
            yield frame[columns]
        state.update((ranges.astype("<i8").tobytes(),))

    blocks = packed.mapInPandas(thinned, packed.schema).withColumn("_block", F.floor(F.col("offset") / F.lit(int(block))))
    passed = blocks.groupBy("topic", "partition", "_block").applyInPandasWithState(
        unseen, packed.schema, "ranges binary", "append", GroupStateTimeout.NoTimeout)
    return passed.select(*[F.col(n) if n in RECORD_KEY else _from_text(n, kinds[n]) for n in kinds])
