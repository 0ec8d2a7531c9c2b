"""Topic and archive sinks.

A target topic is either a live Kafka topic (``fmt="kafka"``) or a folder in
topic layout: Parquet files with the Kafka sink's input columns ``key``,
``value`` and ``topic``. Batch writes append; streaming writes keep their
progress in a checkpoint, so a restart neither skips nor repeats files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riverbed.session import stream_partitions


def topic_layout(records: DataFrame, topic: str, header_cols: tuple[str, ...] = ()) -> DataFrame:
    """(key, value, topic[, headers]) binary records ready for a topic sink.

    ``header_cols`` become Kafka record headers (name, UTF-8 text of the value),
    which is how a message carries the coordinates of the record it came from.
    """
    def as_binary(name):
        if name not in records.columns:
            return F.lit(None).cast("binary").alias(name)
        return F.col(name).cast("binary").alias(name)

    cols = [as_binary("key"), as_binary("value"), F.lit(topic).alias("topic")]
    if header_cols:
        headers = F.array(
            *[
                F.struct(F.lit(h).alias("key"), F.col(h).cast("string").cast("binary").alias("value"))
                for h in header_cols
            ]
        )
        cols.append(headers.alias("headers"))
    return records.select(*cols)


def header_value(headers: Column | str, name: str) -> Column:
    """The text of the first header called ``name`` (null when absent)."""
    h = F.col(headers) if isinstance(headers, str) else headers
    found = F.filter(h, lambda x: x["key"] == F.lit(name))
    return F.element_at(found, 1)["value"].cast("string")


def publish(
    records: DataFrame,
    target: str,
    topic: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    header_cols: tuple[str, ...] = (),
) -> None:
    """Write (key, value) records to a topic or to a topic-layout folder, appending."""
    out = topic_layout(records, topic, header_cols)
    opts = dict(options or {})
    if fmt == "kafka":
        out.write.format("kafka").options(**opts).save()
        return
    out.write.mode("append").options(**opts).format(fmt).save(target)


def publish_stream(
    records: DataFrame,
    target: str,
    topic: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict | None = None,
    options: dict[str, str] | None = None,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a stream writing (key, value) records to a topic or topic-layout folder.

    The file sink commits each micro-batch through its own log and is exactly
    once across restarts; the Kafka sink is at least once.
    """
    out = topic_layout(records, topic)
    writer = out.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    opts = dict(options or {})
    with stream_partitions(records.sparkSession, state_partitions):
        if fmt == "kafka":
            return writer.format("kafka").options(**opts).start()
        return writer.format(fmt).options(**opts).start(target)


def append_lines(lines: DataFrame, folder: str, column: str = "json") -> None:
    """Append one text line per row to a folder of part files.

    Earlier files are never rewritten. Lines must not contain line breaks
    (JSON text from ``to_json`` never does).
    """
    lines.select(F.col(column).alias("value")).write.mode("append").text(folder)


def read_output(spark, folder: str, schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """Read a sink folder with a known schema; empty when nothing was written yet.

    A stream that received no input leaves no batch folders (or only its
    commit log), which is an empty result rather than an error.
    """
    try:
        return spark.read.schema(schema).format(fmt).load(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_batch_dir(batch: DataFrame, folder: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to ``folder/batch_id=N``, replacing what a replay wrote.

    Replaying a batch after a failure rewrites the same sub-folder, so the
    folder holds every batch exactly once.
    """
    batch.write.mode("overwrite").format(fmt).save(f"{folder}/batch_id={batch_id}")
