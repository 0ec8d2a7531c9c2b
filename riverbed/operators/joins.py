"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text that a broadcast table may hold, so that it fits beside a task's own memory.
MAX_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows and ``MAX_BYTES`` of text.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for a
    small lookup table and never scans a large one in full. A streaming side
    is returned unchanged. Above the bound the join falls back to a shuffle
    (sort-merge) join, which adaptive execution may still turn into a
    broadcast from run-time sizes.
    """
    if df.isStreaming:
        return df
    sizes = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if f.dataType.typeName() in ("string", "binary")]
    length = sum(sizes, F.lit(0)).cast("long")
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(length), F.lit(0))).first()
    if rows <= max_rows and size <= MAX_BYTES:
        return F.broadcast(df)
    return df
