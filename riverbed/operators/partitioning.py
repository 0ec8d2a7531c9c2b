"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a freshly read table over more tasks when it has too few splits.

    Call it on a scan, before any shuffle: counting the splits of a scan is
    planning only, while a plan with a shuffle would have to run it first
    (and after a shuffle adaptive execution already sizes the partitions).
    A large input already arrives in many file splits and is returned
    unchanged (no extra shuffle). A table in fewer splits than the cluster
    has cores (one large row group, say) is redistributed before heavy
    per-row work such as tokenizing or decoding. Streams are unchanged.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
