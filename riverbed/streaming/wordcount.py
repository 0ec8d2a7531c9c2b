"""Streaming word counts: all-time running totals, the per-token changelog and
per-window counts.

All keep their state (the counts, and for topic sources the ids of records
already seen) in the state store of the checkpoint, so a stopped query
restarts where it left off: no record is counted twice or lost. All-time
counts never expire; windowed counts never close a window.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.functions.encoding import bytes_to_long, long_to_bytes, utf8_bytes
from riverbed.functions.text import decode_utf8
from riverbed.operators.words import count_words, windowed_word_count, words
from riverbed.session import ship_package, stream_partitions
from riverbed.sinks.topics import read_output, write_batch_dir
from riverbed.sources.topics import dedupe_records
from riverbed.streaming.snapshots import COUNT_UPDATES_SCHEMA, SNAPSHOT_EVERY, write_snapshot

# Largest count range in one row of the changelog state output; each range is
# expanded to one row per count by the JVM, so no array exceeds this size.
EMIT_CHUNK = 1 << 16
# Local property of a streaming task: the number of its micro-batch, the same when one is replayed.
BATCH_NUMBER = "streaming.sql.batchId"


def topic_text(raw_stream: DataFrame) -> DataFrame:
    """Decoded ``value`` of each distinct record of a raw topic stream."""
    ids = dedupe_records(raw_stream.select("topic", "partition", "offset", "value"))
    return ids.select(decode_utf8("value").alias("value"))


def _trigger(trigger: dict | None) -> dict:
    return trigger or {"availableNow": True}


def start_running_word_count(
    text_stream: DataFrame,
    text_col: str,
    sink_dir: str,
    checkpoint: str,
    topic: str = "wordcount-output",
    trigger: dict | None = None,
    kafka_options: dict[str, str] | None = None,
    state_partitions: int | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Keep an all-time count per word and emit the changed words of each micro-batch.

    Update mode emits, per micro-batch, the new total of every word that
    changed. Each batch lands in ``sink_dir/batch_id=N`` in topic layout
    (key = word bytes, value = 8-byte big-endian count, topic) plus plain
    ``word``/``count`` columns; a replayed batch overwrites its own folder.
    With ``kafka_options`` the batch is also sent to the Kafka topic. Every
    ``snapshot_every`` batches the latest counts are written as a snapshot beside
    ``sink_dir`` (:func:`~riverbed.streaming.snapshots.read_latest_counts`).
    """
    counts = count_words(text_stream, text_col)

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            utf8_bytes("word").alias("key"),
            long_to_bytes("count").alias("value"),
            F.lit(topic).alias("topic"),
            "word",
            "count",
        )
        _write_counts(out, sink_dir, batch_id, kafka_options)
        if (batch_id + 1) % snapshot_every == 0:
            write_snapshot(batch.sparkSession, sink_dir, batch_id)

    with stream_partitions(counts.sparkSession, state_partitions):
        return (
            counts.writeStream.outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**_trigger(trigger))
            .start()
        )


def _write_counts(out: DataFrame, sink_dir: str, batch_id: int, kafka_options) -> None:
    if not kafka_options:
        write_batch_dir(out, sink_dir, batch_id)
        return
    out.persist()
    try:
        out.select("key", "value", "topic").write.format("kafka").options(**kafka_options).save()
        write_batch_dir(out, sink_dir, batch_id)
    finally:
        out.unpersist()


def latest_counts(updates: DataFrame) -> DataFrame:
    """(word, count, value): the last emitted count per word from a batch-folder sink."""
    latest = updates.groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))
    return latest.select(
        F.col("key").cast("string").alias("word"),
        bytes_to_long("value").alias("count"),
        "value",
    )


def _batch_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine the equal words of each Arrow batch, so that hot words are small before the shuffle."""
    for batch in batches:
        counted = batch.column("word").value_counts()
        yield pa.RecordBatch.from_arrays([counted.field("values"), counted.field("counts")], names=["word", "n"])


def _partition_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each word of a partition, with the number of the micro-batch."""
    held = pa.Table.from_batches(batches, pa.schema([("word", pa.string()), ("n", pa.int64())]))
    counted = held.group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])
    number = pa.scalar(int(TaskContext.get().getLocalProperty(BATCH_NUMBER)), pa.int64())
    yield from counted.append_column("batch", pa.repeat(number, len(counted))).to_batches()


def count_ranges(text_stream: DataFrame, text_col: str) -> DataFrame:
    """(word, last, n): the total of each word that a micro-batch holds, and how many of its tokens are new.

    The counts are a streaming aggregation with one state entry per word, so a
    micro-batch reads and writes the entries of its own words only. Each word reaches it in
    one row per micro-batch, and the row of the latest micro-batch tells what is new.
    """
    ship_package(text_stream.sparkSession)
    counted = words(text_stream, text_col).mapInArrow(_batch_counts, "word string, n bigint")
    counted = counted.repartition("word").mapInArrow(_partition_counts, "word string, n bigint, batch bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("last"), F.max_by("n", "batch").alias("n"))


def expand_ranges(ranges: DataFrame, chunk: int = EMIT_CHUNK) -> DataFrame:
    """One row per count, in increasing order: (word, last - n + 1) .. (word, last)."""
    first = F.explode(F.sequence(F.col("last") - F.col("n") + 1, "last", F.lit(chunk))).alias("first")
    pieces = ranges.select("word", first, "last")
    return pieces.select("word", F.explode(F.sequence("first", F.least("last", F.col("first") + chunk - 1))).alias("count"))


def start_word_count_changelog(
    text_stream: DataFrame,
    text_col: str,
    sink_dir: str,
    checkpoint: str,
    topic: str = "wordcount-output",
    trigger: dict | None = None,
    chunk: int = EMIT_CHUNK,
    kafka_options: dict[str, str] | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Emit every successive count of every word, one row per token.

    A micro-batch with n new tokens of a word whose total is c emits (word, c+1) .. (word, c+n)
    consecutively and in increasing order. Batches are written in order, so a consumer
    sees each word's counts increase. Each batch lands in ``sink_dir/batch_id=N`` (replays
    overwrite). Ranges of more than ``chunk`` counts are expanded in pieces.
    """
    ranges = count_ranges(text_stream, text_col)

    def write(batch: DataFrame, batch_id: int) -> None:
        out = expand_ranges(batch, chunk).select(
            utf8_bytes("word").alias("key"),
            long_to_bytes("count").alias("value"),
            F.lit(topic).alias("topic"),
            "word",
            "count",
        )
        _write_counts(out, sink_dir, batch_id, kafka_options)

    with stream_partitions(text_stream.sparkSession, state_partitions):
        return (
            ranges.writeStream.outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**_trigger(trigger))
            .start()
        )


def start_windowed_word_count(
    raw_stream: DataFrame,
    sink_dir: str,
    checkpoint: str,
    every: str = "1 hour",
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Word counts per tumbling window of record time over a raw text-topic stream.

    Every record counts, however late it arrives: windows never close, and
    their state grows with the windows and words seen. Update mode emits the
    new count of every (window, word) that changed; each micro-batch lands in
    ``sink_dir/batch_id=N``, and the latest row per (window, word) is current.
    """
    records = dedupe_records(raw_stream.select("topic", "partition", "offset", "timestamp", "value"))
    counts = windowed_word_count(
        records.select("timestamp", decode_utf8("value").alias("value")), "value", "timestamp", every
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_dir(batch, sink_dir, batch_id)

    with stream_partitions(counts.sparkSession, state_partitions):
        return (
            counts.writeStream.outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**_trigger(trigger))
            .start()
        )


def latest_window_counts(updates: DataFrame) -> DataFrame:
    """(window_start, window_end, word, count): the last emitted count per window and word."""
    latest = updates.groupBy("window_start", "window_end", "word").agg(
        F.max_by("count", "batch_id").alias("count")
    )
    return latest


# Columns of the batch folders written by the windowed word count.
WINDOW_UPDATES_SCHEMA = "window_start timestamp, window_end timestamp, word string, count bigint, batch_id bigint"


def read_count_updates(spark, folder: str) -> DataFrame:
    """Everything a running count or changelog stream wrote (empty before its first batch)."""
    return read_output(spark, folder, COUNT_UPDATES_SCHEMA)


def read_window_updates(spark, folder: str) -> DataFrame:
    """Everything a windowed count stream wrote (empty before its first batch)."""
    return read_output(spark, folder, WINDOW_UPDATES_SCHEMA)
