"""Topic sources: read topic records in batch or as a stream.

A topic is either a live Kafka topic (``fmt="kafka"``) or a folder of landed
records with the Kafka source's columns (Parquet by default). Both give the
same seven columns, so every operator downstream is format-agnostic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.functions.text import decode_utf8
from riverbed.sources.deliveries import RECORD_ID, drop_copies, first_deliveries

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)


def read_topic(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    stream: bool = False,
    options: dict[str, str] | None = None,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Read raw topic records from the earliest available position.

    ``fmt="kafka"`` subscribes to topic ``source`` (pass ``kafka.bootstrap.servers``
    in ``options``) starting from the earliest offset, as a new consumer would.
    Any other format reads a folder of landed records at path ``source``; as a
    stream, each new file is picked up once. ``max_per_trigger`` bounds a
    micro-batch (Kafka offsets, or landed files), which also bounds how much
    of a hot key one stateful task sees at a time.
    """
    opts = dict(options or {})
    if stream and max_per_trigger:
        bound = "maxOffsetsPerTrigger" if fmt == "kafka" else "maxFilesPerTrigger"
        opts.setdefault(bound, str(max_per_trigger))
    if fmt == "kafka":
        opts.setdefault("subscribe", source)
        opts.setdefault("startingOffsets", "earliest")
        reader = spark.readStream if stream else spark.read
        if not stream:
            opts.setdefault("endingOffsets", "latest")
        return reader.format("kafka").options(**opts).load()
    if stream:
        return spark.readStream.schema(TOPIC_SCHEMA).options(**opts).format(fmt).load(source)
    return spark.read.options(**opts).format(fmt).load(source)


def dedupe_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Re-delivered copies share those three columns and are identical in every
    column, so any copy may survive; producer retries carry new offsets and stay.

    In batch the copies collapse with a hash aggregate over the (already
    narrowed) columns, which combines map-side before the shuffle;
    :func:`~riverbed.sources.deliveries.drop_copies` moves less where nearly all of
    a table's payloads are kept. On a stream the offsets seen are kept as ranges, never
    expiring, so a copy arriving any time later is still dropped.
    """
    if df.isStreaming:
        return first_deliveries(df)
    missing = [c for c in RECORD_ID if c not in df.columns]
    if missing:
        raise ValueError(f"record id columns missing: {missing}")
    return df.distinct()


def decode_records(df: DataFrame) -> DataFrame:
    """Topic records as (partition, offset, timestamp, key, value) strings.

    Key and value bytes decode as UTF-8 with each maximal ill-formed sequence
    replaced by U+FFFD. Nothing is trimmed, normalized or lowercased.
    """
    return df.select(
        "partition",
        "offset",
        "timestamp",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
    )


def read_records(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a topic as string records, one row per stored row (copies included)."""
    return decode_records(read_topic(spark, source, fmt=fmt, options=options))


def unique_records(df: DataFrame, columns=("key", "value")) -> DataFrame:
    """Decoded string records, one per (partition, offset) of a raw topic DataFrame.

    Only the id columns and ``columns`` travel through the de-duplication
    shuffle; ``timestamp`` is decoded too when asked for.
    """
    narrow = dedupe_records(df.select(*RECORD_ID, *columns))
    out = [F.col("partition"), F.col("offset")]
    for c in columns:
        out.append(decode_utf8(c).alias(c) if c in ("key", "value") else F.col(c))
    return narrow.select(*out)


def packets(df: DataFrame) -> DataFrame:
    """Telemetry datagrams as (partition, offset, timestamp, packet), one per record.

    The bytes are unchanged (null stays null, any length); the sender key is dropped.
    """
    return drop_copies(df.select(*RECORD_ID, "timestamp", "value")).select(
        "partition", "offset", "timestamp", F.col("value").alias("packet")
    )
