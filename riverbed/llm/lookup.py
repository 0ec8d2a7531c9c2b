"""Joins on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it holds more than this share of the rows, so there are never more than 1,000 of them.
FREQUENT = 0.001


def look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which holds each ``key`` once.

    The entries of frequent keys are broadcast, so that their rows stay where they are;
    all other rows meet their entries through a shuffle. Both inputs are read several
    times and should be stored tables.
    """
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    frequent = F.broadcast(sizes.where(F.col("__rows") > FREQUENT * rows.count()).select(key))
    near = rows.join(F.broadcast(table.join(frequent, key, "left_semi")), key)
    return near.unionByName(rows.join(frequent, key, "left_anti").join(table, key))
