"""Record quality operators: re-delivery de-duplication and UTF-8 validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.sources.topics import RECORD_ID, TOPIC_SCHEMA, dedupe_records


def dedupe_redelivered(raw: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) with all seven topic columns as stored."""
    return dedupe_records(raw.select(*TOPIC_SCHEMA.fieldNames()))


def invalid_utf8_fields(raw: DataFrame) -> DataFrame:
    """(topic, partition, offset, field) for each key or value that is not well-formed UTF-8.

    Surrogate code points, overlong forms and truncated sequences are all
    ill-formed; null and empty bytes are valid. The check is a built-in
    expression; only flagged rows (a small share) reach the de-duplication.
    """
    flagged = raw.select(
        *RECORD_ID,
        F.explode(
            F.array(
                F.when(~F.is_valid_utf8(F.col("key").cast("string")), F.lit("key")),
                F.when(~F.is_valid_utf8(F.col("value").cast("string")), F.lit("value")),
            )
        ).alias("field"),
    ).where(F.col("field").isNotNull())
    return flagged.distinct()


def invalid_utf8_records(topics: Iterable[DataFrame]) -> DataFrame:
    """:func:`invalid_utf8_fields` over several raw topics at once."""
    frames = [invalid_utf8_fields(t) for t in topics]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
