"""Late records: records whose time lies before that of an earlier offset.

Producers stamp records, so within one topic partition the record time
should not go backwards as offsets grow; a record that does is late, and its
lag tells how long a watermark must wait to count it. The obvious window
over a whole topic partition would put that partition in one task, so the
offsets are cut into blocks of at most ``block`` records:

* each block's latest time comes from a map-side combined aggregate;
* a running maximum over the block summary (one row per block) gives the
  latest time before each block;
* a window inside each block (bounded by ``block`` rows) gives the latest
  time of the earlier records of the same block.

The block summary is joined back to the records; it is broadcast only when
it has at most a bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.operators.joins import broadcast_if_small
from riverbed.sources.topics import dedupe_records

BLOCK_RECORDS = 1_000_000
SUMMARY_BROADCAST_ROWS = 1_000_000


def late_records(raw: DataFrame, block: int = BLOCK_RECORDS) -> DataFrame:
    """(topic, partition, offset, timestamp, latest_before, lag_seconds) of late records.

    ``latest_before`` is the latest record time among smaller offsets of the
    same topic partition and ``lag_seconds`` how far the record trails it.
    Re-delivered copies count once; only ids and times are shuffled.
    """
    ids = raw.select("topic", "partition", "offset", "timestamp").withColumn(
        "block", F.floor(F.col("offset") / F.lit(block))
    )
    # One shuffle on (topic, partition, block) serves both the de-duplication
    # (its keys include these columns) and the window inside each block.
    records = dedupe_records(ids.repartition("topic", "partition", "block"))
    per_block = ids.groupBy("topic", "partition", "block").agg(F.max("timestamp").alias("block_latest"))
    earlier_blocks = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    summary = per_block.select(
        "topic", "partition", "block", F.max("block_latest").over(earlier_blocks).alias("before_block")
    )
    earlier_in_block = Window.partitionBy("topic", "partition", "block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = records.withColumn("before_in_block", F.max("timestamp").over(earlier_in_block))
    joined = within.join(
        broadcast_if_small(summary, SUMMARY_BROADCAST_ROWS), on=["topic", "partition", "block"], how="left"
    )
    latest_before = F.greatest(F.col("before_block"), F.col("before_in_block"))
    lag = F.unix_micros(latest_before) - F.unix_micros(F.col("timestamp"))
    return joined.where(F.col("timestamp") < latest_before).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        latest_before.alias("latest_before"),
        (lag / F.lit(1_000_000.0)).alias("lag_seconds"),
    )
