"""Dropping re-delivered records while moving and keeping as little as possible.

A record is one (topic, partition, offset). In batch, only records that may have copies
are shuffled. On a stream, the offsets already seen are kept as ranges: a partition
without gaps needs one range per block of offsets, however many records it delivered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riverbed.session import ship_package

RECORD_ID = ("topic", "partition", "offset")
#: Bits of the filter that marks repeated records. It holds 64 bits a row, so at most 1,048,576 rows are broadcast.
FILTER_BITS = 1 << 26
#: Offsets of a topic partition that share a state entry.
OFFSET_BLOCK = 1 << 16


def drop_copies(records: DataFrame) -> DataFrame:
    """One row per record of a batch table; records that were delivered once stay where they are.

    A first pass over the ids finds repeated ones and marks them in a hash filter of
    bounded size, which is broadcast. Rows that the filter doesn't know have no copy. The others are
    the copies and, the fuller the filter, some that share a bit with one; they meet
    in a shuffle. Copies must be equal in every column. The table is scanned again for each
    of these steps, so this suits payloads that cost more to move than to read.
    """
    bit = F.pmod(F.xxhash64(*RECORD_ID), F.lit(FILTER_BITS))
    repeated = records.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(bit.alias("bit"))
    mark = F.expr("shiftleft(1L, cast(bit % 64 as int))")
    marks = repeated.groupBy(F.expr("bit div 64").alias("__group")).agg(F.bit_or(mark).alias("__marks"))
    known = records.withColumn("__bit", bit).withColumn("__group", F.expr("__bit div 64"))
    known = known.join(F.broadcast(marks), "__group", "left")
    marked = F.expr("coalesce(getbit(__marks, cast(__bit % 64 as int)), 0) = 1")
    single, several = (known.where(c).select(*records.columns) for c in (~marked, marked))
    return single.unionByName(several.distinct())


def add_offsets(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add offsets to a set of ranges.

    Ranges hold ``starts[i]`` up to but not including ``ends[i]``, in order and with gaps
    between them. Returns where in ``offsets`` those that were missing first stand, and the new ranges.
    """
    wanted, first = np.unique(offsets, return_index=True)
    at = np.searchsorted(starts, wanted, side="right")
    held = wanted < np.concatenate([[np.iinfo(np.int64).min], ends])[at]
    fresh = wanted[~held]
    starts, ends = np.sort(np.concatenate([starts, fresh])), np.sort(np.concatenate([ends, fresh + 1]))
    gap = starts[1:] != ends[:-1]
    return np.sort(first[~held]), starts[np.append(True, gap)[: len(starts)]], ends[np.append(gap, True)[: len(ends)]]


def _unseen(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    held = state.get if state.exists else ([], [])
    starts, ends = (np.array(side, dtype=np.int64) for side in held)
    for frame in frames:
        rows, starts, ends = add_offsets(starts, ends, frame["__at"].to_numpy())
        yield frame.iloc[rows].drop(columns=["__block"])
    state.update((starts.tolist(), ends.tolist()))


def first_deliveries(stream: DataFrame) -> DataFrame:
    """Each record of a topic stream when it first arrives, whatever time passes before its copies.

    The state of a block of offsets is the ranges seen in it, so it shrinks as gaps close.
    Blocks of a busy topic partition are spread over tasks. Records without an
    offset count as one.
    """
    ship_package(stream.sparkSession)
    # Times travel as whole microseconds, so that no time zone touches them.
    times = [f.name for f in stream.schema if isinstance(f.dataType, T.TimestampType)]
    rows = stream.withColumns({name: F.unix_micros(name) for name in times})
    rows = rows.withColumn("__at", F.coalesce("offset", F.lit(-1))).drop("offset")
    rows = rows.withColumn("__block", F.expr(f"__at div {OFFSET_BLOCK}"))
    found = rows.groupBy("topic", "partition", "__block").applyInPandasWithState(
        _unseen,
        outputStructType=rows.drop("__block").schema,
        stateStructType="starts array<bigint>, ends array<bigint>",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    found = found.withColumns({name: F.timestamp_micros(name) for name in times})
    return found.withColumn("offset", F.expr("nullif(__at, -1)")).select(*stream.columns)
