"""A live table of the newest state of every rig, kept up to date while its packets arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.functions.telemetry import PACKET_MIN_BYTES, telemetry_schema
from riverbed.functions.text import decode_utf8
from riverbed.operators.telemetry import accepted, decode_packets
from riverbed.session import ship_package, stream_partitions
from riverbed.sinks.topics import write_batch_dir
from riverbed.streaming.snapshots import SNAPSHOT_EVERY, latest_updates, write_snapshot

#: What a dashboard shows of a rig.
STATE_FIELDS = ("gameOn", "speed", "currentRPM", "gear", "fuel", "lapNumber", "racePos")
_FIELDS = ", ".join(f"{field.name}: {field.dataType.simpleString()}" for field in telemetry_schema(STATE_FIELDS))
LIVE_SCHEMA = f"key struct<partition: int, rig: binary>, value struct<offset: bigint, seen_at: timestamp, {_FIELDS}>, batch_id bigint"


def newest_packets(raw: DataFrame) -> DataFrame:
    """(partition, key, newest): the packet with the highest offset of each rig, with its offset and time.

    A rig is one key within one partition, compared by bytes. Packets too short to decode and
    records without a key are left out. Copies and late packets change nothing, so no record
    ids are kept: the state of a stream is one packet per rig.
    """
    packet = F.substring("value", 1, PACKET_MIN_BYTES).alias("packet")
    newest = F.max(F.struct("offset", F.col("timestamp").alias("seen_at"), packet)).alias("newest")
    return accepted(raw.where("key is not null"), "value").groupBy("partition", "key").agg(newest)


def start_live_states(
    raw_stream: DataFrame,
    table_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Keep the newest state of every rig of a packet stream in a stored table.

    Each micro-batch adds the rigs it heard from, as ``table_dir/batch_id=N``; a replayed one
    replaces its own folder. Only the newest packet of a rig is decoded. Every
    ``snapshot_every`` batches the whole table is written as a snapshot beside it.
    Read it with :func:`read_live_states`, also while the stream runs.
    """
    ship_package(raw_stream.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        rigs = batch.select("partition", "key", "newest.*")
        states = decode_packets(rigs, keep=("partition", "key", "offset", "seen_at"), fields=STATE_FIELDS)
        key = F.struct("partition", F.col("key").alias("rig")).alias("key")
        write_batch_dir(states.select(key, F.struct("offset", "seen_at", *STATE_FIELDS).alias("value")), table_dir, batch_id)
        if (batch_id + 1) % snapshot_every == 0:
            write_snapshot(batch.sparkSession, table_dir, batch_id, LIVE_SCHEMA)

    with stream_partitions(raw_stream.sparkSession, state_partitions):
        return (
            newest_packets(raw_stream)
            .writeStream.outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )


def read_live_states(spark: SparkSession, table_dir: str) -> DataFrame:
    """(partition, offset, rig, seen_at, fields...): one row per rig, as of the last micro-batch."""
    latest = latest_updates(spark, table_dir, schema=LIVE_SCHEMA)
    rig = decode_utf8("key.rig").alias("rig")
    return latest.select("key.partition", "value.offset", rig, "value.seen_at", *[f"value.{name}" for name in STATE_FIELDS])
