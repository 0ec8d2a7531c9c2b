"""Telemetry jobs over a tables folder: ``packet_topic`` holds landed datagrams.

Every job decodes each distinct record once. Jobs that feed several sinks
write the decoded table first and read all sinks' input from it, which cuts
the lineage: a lost executor re-reads the table instead of re-decoding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.telemetry import PACKET_MIN_BYTES
from riverbed.functions.text import decode_utf8
from riverbed.operators.races import COMPARED_FIELDS, HEATMAP_FIELDS, LAP_FIELDS, compare_laps, lap_summary, track_heatmap
from riverbed.operators.telemetry import (
    RIG_FIELDS,
    decode_packets,
    json_messages,
    packet_rejects as rejects_of,
    rig_report,
    telemetry_json,
)
from riverbed.operators.partitioning import spread
from riverbed.plans.tables import PACKET_TOPIC, RACE_TOPIC, TELEMETRY_OUTPUT, load, load_stream, output_dir, run_dir
from riverbed.sinks.topics import append_lines, header_value, publish
from riverbed.sources.deliveries import drop_copies
from riverbed.sources.topics import RECORD_ID, dedupe_records, packets
from riverbed.streaming.livestate import read_live_states, start_live_states
from riverbed.streaming.telemetry import read_decoded, read_rendered, start_telemetry_stream

MESSAGE_HEADERS = ("partition", "offset")


def read_packets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(partition, offset, timestamp, packet): one datagram per distinct record, unvalidated."""
    return packets(load(spark, tables_dir, PACKET_TOPIC))


def _unique_packets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(partition, offset, packet) per distinct record: only ids and repeated packets are shuffled."""
    raw = spread(load(spark, tables_dir, PACKET_TOPIC).select(*RECORD_ID, "value"))
    return drop_copies(raw).select("partition", "offset", F.col("value").alias("packet"))


def decode_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(partition, offset, 49 fields) for every packet of at least 323 bytes."""
    return decode_packets(_unique_packets(spark, tables_dir))


def _quarantine_rejects(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Append the rejects of one run to the quarantine table; only those packets are shuffled."""
    raw = load(spark, tables_dir, PACKET_TOPIC).select(*RECORD_ID, "value")
    short = dedupe_records(raw.where(F.coalesce(F.length("value"), F.lit(0)) < PACKET_MIN_BYTES))
    rejects = rejects_of(short.select("partition", "offset", F.col("value").alias("packet")))
    rejects.write.mode("append").parquet(f"{out}/rejects")
    return rejects


def packet_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine every null or short packet: (partition, offset, length, reason)."""
    out = output_dir(spark, "packet-rejects", out_dir)
    return _quarantine_rejects(spark, tables_dir, out)


def _decoded_table(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    run = run_dir(out)
    decode_telemetry(spark, tables_dir).write.parquet(f"{run}/decoded")
    return spark.read.parquet(f"{run}/decoded")


def _read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder).select(
        header_value("headers", "partition").cast("int").alias("partition"),
        header_value("headers", "offset").cast("bigint").alias("offset"),
        "key",
        "value",
    )


def publish_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish each decoded packet as a keyless JSON message; the messages the topic holds.

    Each message carries its source partition and offset as record headers.
    """
    out = output_dir(spark, "publish-json", out_dir)
    rendered = telemetry_json(_decoded_table(spark, tables_dir, out))
    publish(json_messages(rendered), f"{out}/{TELEMETRY_OUTPUT}", TELEMETRY_OUTPUT, header_cols=MESSAGE_HEADERS)
    return _read_messages(spark, f"{out}/{TELEMETRY_OUTPUT}")


def archive_jsonl(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append one JSON line per decoded packet to an archive folder; the lines it holds."""
    out = output_dir(spark, "archive-jsonl", out_dir)
    rendered = telemetry_json(_decoded_table(spark, tables_dir, out))
    append_lines(rendered, f"{out}/archive")
    return spark.read.text(f"{out}/archive")


def telemetry_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode packets, quarantine rejects, publish JSON messages and archive JSON lines.

    Result: (partition, offset, json) for every decoded packet, rendered from
    the decoded table exactly as both sinks received it.
    """
    out = output_dir(spark, "telemetry-ingest-job", out_dir)
    _quarantine_rejects(spark, tables_dir, out)
    rendered = telemetry_json(_decoded_table(spark, tables_dir, out))
    publish(json_messages(rendered), f"{out}/{TELEMETRY_OUTPUT}", TELEMETRY_OUTPUT, header_cols=MESSAGE_HEADERS)
    append_lines(rendered, f"{out}/archive")
    return rendered


def fan_out(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Send every decoded packet to the JSON topic and the JSON-lines archive from one decode.

    Result: (sink, rows, packets) per sink, counted from what each sink holds;
    the archive's packets are the distinct records of the table it was written from.
    """
    out = output_dir(spark, "fan-out", out_dir)
    decoded = _decoded_table(spark, tables_dir, out)
    rendered = telemetry_json(decoded)
    publish(json_messages(rendered), f"{out}/{TELEMETRY_OUTPUT}", TELEMETRY_OUTPUT, header_cols=MESSAGE_HEADERS)
    append_lines(rendered, f"{out}/archive")
    topic = _read_messages(spark, f"{out}/{TELEMETRY_OUTPUT}").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("partition", "offset").alias("packets"),
    ).select(F.lit("topic").alias("sink"), "rows", "packets")
    id_type = "struct<partition:int,offset:bigint>"
    lines = spark.read.text(f"{out}/archive").select(
        F.lit(1).alias("line"), F.lit(None).cast(id_type).alias("id")
    )
    ids = decoded.select(F.lit(None).cast("int").alias("line"), F.struct("partition", "offset").alias("id"))
    archive = lines.unionByName(ids).agg(
        F.count("line").alias("rows"), F.count_distinct("id").alias("packets")
    ).select(F.lit("archive").alias("sink"), "rows", "packets")
    return topic.unionByName(archive)


def _rig_fields(packets: DataFrame, fields: Sequence[str]) -> DataFrame:
    """The record ids, ``rig`` (the record key) and chosen fields of each distinct packet.

    Packets are decoded where they lie, so only these few columns are shuffled to drop copies.
    """
    raw = spread(packets.select(*RECORD_ID, decode_utf8("key").alias("rig"), F.col("value").alias("packet")))
    return dedupe_records(decode_packets(raw, keep=(*RECORD_ID, "rig"), fields=fields))


def rig_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rig (the packet key): packets, race-on packets, laps, best lap, speeds, distance."""
    return rig_report(_rig_fields(load(spark, tables_dir, PACKET_TOPIC), RIG_FIELDS))


def track_heatmap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packets, speeds and braking per 50-metre square of ground, over both telemetry topics."""
    raw = load(spark, tables_dir, PACKET_TOPIC).unionByName(load(spark, tables_dir, RACE_TOPIC))
    return track_heatmap(_rig_fields(raw, HEATMAP_FIELDS))


def rig_lap_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rig, race and lap: packets, share with the race on, top speed and lap time."""
    return lap_summary(_rig_fields(load(spark, tables_dir, RACE_TOPIC), LAP_FIELDS))


def lap_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time and speed of every lap beside the best lap of its race, each 100 metres along the track."""
    return compare_laps(_rig_fields(load(spark, tables_dir, RACE_TOPIC), COMPARED_FIELDS))


def _run_stream(spark: SparkSession, tables_dir: str, out: str, **kwargs) -> None:
    start_telemetry_stream(
        load_stream(spark, tables_dir, PACKET_TOPIC), out, f"{out}/checkpoint", **kwargs
    ).awaitTermination()


def decode_telemetry_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode packets as the topic is read as a stream; the decoded table it builds."""
    out = output_dir(spark, "decode-telemetry-stream", out_dir)
    _run_stream(spark, tables_dir, out, archive=False, publish=False)
    return read_decoded(spark, out)


def telemetry_ingest_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the telemetry ingest on the packet stream; (partition, offset, json) of archived packets."""
    out = output_dir(spark, "telemetry-ingest-stream", out_dir)
    _run_stream(spark, tables_dir, out)
    return read_rendered(spark, out)


def rig_live_state_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep a table of every rig's newest state while the packet topic is read as a stream; that table."""
    out = output_dir(spark, "rig-live-state-stream", out_dir)
    start_live_states(load_stream(spark, tables_dir, PACKET_TOPIC), f"{out}/rigs", f"{out}/checkpoint").awaitTermination()
    return read_live_states(spark, f"{out}/rigs")
