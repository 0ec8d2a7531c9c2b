"""Shards of nearly equal size from sampled splitters.

Keys are fingerprints of the texts, so equal texts stand together. A sample that
prefers large documents gives the boundaries of many small ranges; their exact sizes
are then measured, ranges that one text overfills are subdivided, and the ranges are
dealt out to the shards, largest first. Only range sizes, a fixed number of rows for
each shard, reach the Spark driver; texts are read once and never shuffled.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.llm.components import stored

SHARDS = 24
RANGES_PER_SHARD = 64
KEYS_PER_RANGE = 8


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many of the sorted splitters are at most ``key``, by binary search."""
    if not splitters:
        return F.lit(0)
    steps = [1 << k for k in reversed(range(len(splitters).bit_length()))]
    values = F.lit(splitters)
    return F.aggregate(
        F.lit(steps), F.lit(0), lambda at, step: F.when(F.get(values, at + step - 1) <= key, at + step).otherwise(at)
    )


def _deal(cells: dict[int, tuple[int, int]], shards: int) -> tuple[list[int], list[int]]:
    """Shard and first slot of each cell, given its bytes and rows: the largest cell goes to the emptiest shard."""
    load = [(0, 0, shard) for shard in range(shards)]
    target, first = [0] * (max(cells, default=0) + 1), [0] * (max(cells, default=0) + 1)
    for cell, (size, rows) in sorted(cells.items(), key=lambda x: (-x[1][0], x[0])):
        held, slots, shard = heapq.heappop(load)
        target[cell], first[cell] = shard, slots
        heapq.heappush(load, (held + size, slots + rows, shard))
    return target, first


def shard_by_size(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shards: int = SHARDS,
    ranges_per_shard: int = RANGES_PER_SHARD,
) -> DataFrame:
    """Assign every row to one of ``shards`` shards that hold nearly the same number of bytes.

    A row counts the UTF-8 bytes of its text (none if null) plus 8. Returns one row
    per input row: the id, ``size``, ``text_crc32``, ``shard`` and ``slot``, which
    numbers a shard's rows from 0 without gaps. Equal texts share a shard unless
    together they are larger than half a shard; then their rows are spread by id.
    Rows that are equal in id and text take neighbouring slots in any order.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("crc"), F.xxhash64(text).alias("key")
    )
    rows = stored(rows, "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    chance = F.pmod(F.xxhash64("id", "key"), F.lit(1 << 40)) / float(1 << 40)
    wanted = shards * ranges_per_shard * KEYS_PER_RANGE
    drawn = rows.where(chance < F.col("size") * (wanted / max(total, 1))).select("key")
    splitters = sorted(set(sorted(r.key for r in drawn.toLocalIterator())[::KEYS_PER_RANGE]))

    most = max(total // (2 * shards), 1)
    heavy = rows.groupBy("key").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).where((F.col("size") > most) & (F.col("n") > 1))
    parts = {r.key: -(-r["size"] * ranges_per_shard // (2 * most)) for r in heavy.collect()}
    cell, next_cell = _range_of(F.col("key"), splitters), len(splitters) + 1
    for key, count in parts.items():
        spread = F.pmod(F.xxhash64("id", F.lit(key)), F.lit(count)).cast("int") + next_cell
        cell, next_cell = F.when(F.col("key") == key, spread).otherwise(cell), next_cell + count

    celled = rows.withColumn("cell", cell)
    sizes = celled.groupBy("cell").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    target, first = _deal({r.cell: (r["size"], r.n) for r in sizes}, shards)
    place = F.row_number().over(Window.partitionBy("cell").orderBy("key", "id")) - 1
    return celled.select(
        F.col("id").alias(id_col),
        "size",
        F.col("crc").alias("text_crc32"),
        F.get(F.lit(target), F.col("cell")).alias("shard"),
        (F.get(F.lit(first), F.col("cell")) + place).cast("long").alias("slot"),
    )
