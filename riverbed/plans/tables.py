"""Locating the input tables of the jobs.

Jobs read a *tables folder*: one Parquet file or folder per table, named
``<table>.parquet``. Topic tables hold landed topic records with the Kafka
source's columns; ``log_files`` holds landed log files; ``ip_blocklist`` the
blocklist; ``documents``, ``events`` and ``customer`` are plain tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from riverbed.session import work_dir
from riverbed.sources.topics import read_topic

TEXT_TOPIC = "text_topic"
IPLOG_TOPIC = "iplog_topic"
USER_TOPIC = "user_topic"
PACKET_TOPIC = "packet_topic"
RACE_TOPIC = "race_topic"
ALL_TOPICS = (TEXT_TOPIC, IPLOG_TOPIC, USER_TOPIC, PACKET_TOPIC, RACE_TOPIC)

# Files that one micro-batch takes up; at least one file, however large it is.
MICRO_BATCH_BYTES = 64 << 30

# Topic names the jobs read from and publish to.
WORDCOUNT_INPUT = "wordcount-input"
WORDCOUNT_OUTPUT = "wordcount-output"
IPLOG_INPUT = "iplog-input"
IPLOG_OUTPUT = "iplog-output"
USERS_TOPIC = "users-topic"
TELEMETRY_OUTPUT = "quickstart"

# The live topic that each topic table is landed from.
LIVE_TOPICS = {TEXT_TOPIC: WORDCOUNT_INPUT, IPLOG_TOPIC: IPLOG_INPUT, USER_TOPIC: USERS_TOPIC}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def output_dir(spark: SparkSession, name: str, out_dir: str | None) -> str:
    """``out_dir`` when given, else a fresh folder below the shared checkpoint folder."""
    return out_dir.rstrip("/") if out_dir else work_dir(spark, name)


def run_dir(out: str) -> str:
    """A new folder below ``out`` for the tables of one run, so that a job can run again on its sinks."""
    return f"{out}/runs/{uuid.uuid4().hex}"


def stream_source(path: str) -> str:
    """A path the streaming file source can watch for ``path``.

    The streaming file source watches folders; a table stored as one local
    file is matched instead with a glob that selects exactly that file.
    """
    if os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def load_stream(
    spark: SparkSession, tables_dir: str, name: str, max_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Read one table of a tables folder as a stream of its files, at most ``max_bytes`` at a time."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", str(max_bytes))
    return reader.parquet(stream_source(path))


def load_topic(
    spark: SparkSession, tables_dir: str, name: str, kafka: dict[str, str] | None = None, stream: bool = False
) -> DataFrame:
    """Read a topic table, or with ``kafka`` options the live topic that it is landed from."""
    if kafka:
        return read_topic(spark, LIVE_TOPICS[name], fmt="kafka", stream=stream, options=kafka)
    return load_stream(spark, tables_dir, name) if stream else load(spark, tables_dir, name)
