"""Streaming record jobs: greetings and the IP blocklist filter.

Both are stateless per record apart from the de-duplication of re-delivered
records, whose ids are state. Output goes to a file sink, which commits each
micro-batch exactly once; progress is kept in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.functions.iplog import ip_prefix_of_bytes
from riverbed.functions.text import decode_utf8
from riverbed.operators.blocklist import blocklist_prefixes
from riverbed.operators.greetings import GREETING, greeting
from riverbed.operators.joins import broadcast_if_small
from riverbed.session import stream_partitions
from riverbed.sinks.topics import read_output
from riverbed.sources.topics import RECORD_ID, dedupe_records

BLOCKLIST_BROADCAST_ROWS = 1_000_000


def _start(
    df: DataFrame, sink_dir: str, checkpoint: str, trigger: dict | None, state_partitions: int | None = None
) -> StreamingQuery:
    with stream_partitions(df.sparkSession, state_partitions):
        return (
            df.writeStream.outputMode("append")
            .format("parquet")
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start(sink_dir)
        )


def greetings_stream(raw_stream: DataFrame, prefix: str = GREETING) -> DataFrame:
    """(partition, offset, greeting) for each distinct record of a user-name stream."""
    ids = dedupe_records(raw_stream.select(*RECORD_ID, "value"))
    return ids.select("partition", "offset", greeting(decode_utf8("value"), prefix).alias("greeting"))


def start_greeting_stream(
    raw_stream: DataFrame,
    sink_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Greet user names continuously into a Parquet folder."""
    return _start(greetings_stream(raw_stream), sink_dir, checkpoint, trigger, state_partitions)


def blocklist_stream(raw_stream: DataFrame, blocklist: DataFrame, prefix_col: str = "prefix") -> DataFrame:
    """Distinct records of a log stream whose prefix is on a static blocklist.

    The blocklist is read once when the query starts (a stream-static left
    semi join, broadcast behind a size check), so repeated entries act once.
    Only matching record ids are kept as de-duplication state.
    """
    entries = broadcast_if_small(blocklist_prefixes(blocklist, prefix_col), BLOCKLIST_BROADCAST_ROWS)
    lines = raw_stream.select(*RECORD_ID, "key", "value", ip_prefix_of_bytes("value").alias("prefix"))
    kept = dedupe_records(lines.join(entries, on="prefix", how="left_semi"))
    return kept.select(
        "partition", "offset", decode_utf8("key").alias("key"), decode_utf8("value").alias("value")
    )


def start_blocklist_stream(
    raw_stream: DataFrame,
    blocklist: DataFrame,
    sink_dir: str,
    checkpoint: str,
    topic: str = "iplog-output",
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Filter a log stream against a blocklist table into a topic-layout folder.

    The folder holds (partition, offset, key, value, topic) with key and value
    as UTF-8 bytes; the same rows can be written to Kafka with ``publish_stream``.
    """
    out = blocklist_stream(raw_stream, blocklist).select(
        "partition",
        "offset",
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )
    return _start(out, sink_dir, checkpoint, trigger, state_partitions)


GREETINGS_SCHEMA = "partition int, offset bigint, greeting string"
BLOCKLIST_SINK_SCHEMA = "partition int, offset bigint, key binary, value binary, topic string"


def read_greetings(spark, folder: str) -> DataFrame:
    """Rows a greeting stream wrote (empty before its first batch)."""
    return read_output(spark, folder, GREETINGS_SCHEMA)


def read_blocklist_matches(spark, folder: str) -> DataFrame:
    """(partition, offset, key, value) strings a blocklist stream wrote."""
    return read_output(spark, folder, BLOCKLIST_SINK_SCHEMA).select(
        "partition", "offset", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )
