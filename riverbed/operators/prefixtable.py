"""A log table ordered by address prefix, in which a blocklist filter skips what can't match.

Filtering a raw log reads every line. In this table each row group holds few prefixes, so
the smallest and largest prefix of a row group, or its Bloom filter, tells most of them to be skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.iplog import DEFAULT_BLOCKLIST, ip_prefix_of_bytes, on_blocklist
from riverbed.functions.text import decode_utf8
from riverbed.sources.topics import RECORD_ID, dedupe_records

#: Different prefixes that the Bloom filter of a row group is sized for.
BLOOM_PREFIXES = 10_000


def land_by_prefix(raw: DataFrame, folder: str, files: int | None = None) -> None:
    """Append log records to a table in ``folder``, with their ``prefix`` and ordered by it.

    Ranges are cut by prefix and record id, so a prefix that sends much of the log is
    spread over files. ``files`` is their number, by default that of the shuffle partitions.
    """
    order = ["prefix", "partition", "offset"]
    rows = raw.select(*RECORD_ID, "key", "value", ip_prefix_of_bytes("value").alias("prefix"))
    ranges = rows.repartitionByRange(files, *order) if files else rows.repartitionByRange(*order)
    writer = ranges.sortWithinPartitions(*order).write.mode("append")
    writer = writer.option("parquet.bloom.filter.enabled#prefix", "true")
    writer.option("parquet.bloom.filter.expected.ndv#prefix", str(BLOOM_PREFIXES)).parquet(folder)


def landed_records(spark: SparkSession, folder: str, entries: Sequence[str] = DEFAULT_BLOCKLIST) -> DataFrame:
    """Raw records of a table from :func:`land_by_prefix` whose prefix is one of ``entries``, copies included."""
    return spark.read.parquet(folder).where(on_blocklist("prefix", entries))


def filter_landed(spark: SparkSession, folder: str, entries: Sequence[str] = DEFAULT_BLOCKLIST) -> DataFrame:
    """(partition, offset, key, value) strings of the distinct records whose prefix is one of ``entries``."""
    kept = dedupe_records(landed_records(spark, folder, entries).select(*RECORD_ID, "key", "value"))
    return kept.select("partition", "offset", decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))
