"""Streaming telemetry: decode, quarantine and fan out each micro-batch.

Each micro-batch is decoded once, cached, and written to every sink:

* the decoded table and the rejects quarantine, as Parquet under
  ``batch_id=N`` folders (a replayed batch overwrites its own folder, so each
  packet is stored once);
* the JSON-lines archive, the same way; its lines are rendered from the
  decoded rows, so the decoded table also says which packet each line came
  from (:func:`read_rendered`);
* the JSON topic: a topic-layout folder written the same way, or Kafka, where a
  retried batch may publish again (at least once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from riverbed.session import ship_package, stream_partitions
from riverbed.operators.telemetry import decode_packets, json_messages, packet_rejects, telemetry_json
from riverbed.functions.telemetry import telemetry_schema
from riverbed.sinks.topics import read_output, topic_layout, write_batch_dir
from riverbed.sources.topics import RECORD_ID, dedupe_records


def distinct_packets(raw_stream: DataFrame) -> DataFrame:
    """(topic, partition, offset, packet) for each distinct record of a packet stream."""
    return dedupe_records(raw_stream.select(*RECORD_ID, "value")).withColumnRenamed("value", "packet")


def start_telemetry_stream(
    raw_stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    topic: str = "quickstart",
    trigger: dict | None = None,
    kafka_options: dict[str, str] | None = None,
    archive: bool = True,
    publish: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Decode a packet stream and fan each micro-batch out to its sinks.

    Folders below ``out_dir``: ``decoded``, ``rejects``, ``archive`` (text) and
    ``topic`` (topic layout, when no Kafka options are given).
    """
    ship_package(raw_stream.sparkSession)
    packets = distinct_packets(raw_stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            decoded = decode_packets(batch).persist()
            try:
                write_batch_dir(decoded, f"{out_dir}/decoded", batch_id)
                write_batch_dir(packet_rejects(batch), f"{out_dir}/rejects", batch_id)
                rendered = telemetry_json(decoded)
                if archive:
                    write_batch_dir(rendered.select("json"), f"{out_dir}/archive", batch_id, fmt="text")
                if publish:
                    messages = topic_layout(json_messages(rendered), topic, ("partition", "offset"))
                    if kafka_options:
                        messages.write.format("kafka").options(**kafka_options).save()
                    else:
                        write_batch_dir(messages, f"{out_dir}/topic", batch_id)
            finally:
                decoded.unpersist()
        finally:
            batch.unpersist()

    with stream_partitions(raw_stream.sparkSession, state_partitions):
        return (
            packets.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )


def read_decoded(spark, out_dir: str) -> DataFrame:
    """(partition, offset, 49 fields) a telemetry stream decoded (empty before its first batch)."""
    schema = T.StructType(
        [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
        + telemetry_schema().fields
        + [T.StructField("batch_id", T.LongType())]
    )
    return read_output(spark, f"{out_dir}/decoded", schema).drop("batch_id")


def read_rendered(spark, out_dir: str) -> DataFrame:
    """(partition, offset, json) of every archived packet of a telemetry stream.

    The archive lines are rendered from the decoded rows of the same
    micro-batch, so rendering the decoded table again gives the same text.
    """
    return telemetry_json(read_decoded(spark, out_dir))
