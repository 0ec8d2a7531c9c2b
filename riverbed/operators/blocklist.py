"""IP blocklist operators over log records.

The prefix is cut from the raw payload bytes and only the prefix is UTF-8
validated, so the filter never decodes whole lines; kept lines are decoded
after the filter. The fixed list compiles to an ``InSet`` predicate inside
whole-stage code generation. The only shuffle is the de-duplication of
re-delivered copies, which runs after the filter (or on the record ids and
prefix alone), so only kept records, or a few bytes per record, are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.functions.iplog import DEFAULT_BLOCKLIST, ip_prefix, ip_prefix_of_bytes, on_blocklist
from riverbed.functions.text import decode_utf8
from riverbed.operators.joins import broadcast_if_small
from riverbed.sources.topics import RECORD_ID, dedupe_records

# Largest blocklist that is broadcast to every task; a longer list is joined
# with a shuffle instead.
BLOCKLIST_BROADCAST_ROWS = 1_000_000


def _decoded(kept: DataFrame) -> DataFrame:
    """(partition, offset, key, value) strings of raw kept records."""
    return kept.select(
        "partition", "offset", decode_utf8("key").alias("key"), decode_utf8("value").alias("value")
    )


def extract_ip_prefix(raw: DataFrame) -> DataFrame:
    """(partition, offset, prefix): the first-octet text of every record, null when none.

    Copies of a record have equal prefixes, so the prefix is computed first
    and only (id, prefix) pairs are de-duplicated.
    """
    prefixes = raw.select(*RECORD_ID, ip_prefix_of_bytes("value").alias("prefix"))
    return dedupe_records(prefixes).select("partition", "offset", "prefix")


def filter_blocklisted(raw: DataFrame, entries: Sequence[str] = DEFAULT_BLOCKLIST) -> DataFrame:
    """Records whose prefix is on a fixed list: (partition, offset, key, value), unchanged."""
    kept = raw.select(*RECORD_ID, "key", "value").where(on_blocklist(ip_prefix_of_bytes("value"), entries))
    return _decoded(dedupe_records(kept))


def blocklist_prefixes(blocklist: DataFrame, prefix_col: str = "prefix") -> DataFrame:
    """Distinct non-null entries of a blocklist table, exactly as stored."""
    return (
        blocklist.select(F.col(prefix_col).alias("prefix"))
        .where(F.col("prefix").isNotNull())
        .distinct()
    )


def _matching(raw: DataFrame, blocklist: DataFrame, prefix_col: str, columns: Sequence[str]) -> DataFrame:
    """Raw records (ids, ``columns``, prefix) whose prefix equals a blocklist entry.

    A left semi join never repeats a record however many entries match it.
    The list is broadcast when its size is under a checked bound, otherwise
    both sides are shuffled on the prefix.
    """
    entries = broadcast_if_small(blocklist_prefixes(blocklist, prefix_col), BLOCKLIST_BROADCAST_ROWS)
    lines = raw.select(*RECORD_ID, *columns, ip_prefix_of_bytes("value").alias("prefix"))
    return lines.join(entries, on="prefix", how="left_semi")


def blocklist_semi_join(raw: DataFrame, blocklist: DataFrame, prefix_col: str = "prefix") -> DataFrame:
    """Records whose prefix equals some blocklist entry: each record at most once."""
    kept = _matching(raw, blocklist, prefix_col, ["key", "value"]).drop("prefix")
    return _decoded(dedupe_records(kept))


def blocklist_hits(raw: DataFrame, blocklist: DataFrame, prefix_col: str = "prefix") -> DataFrame:
    """(prefix, hits): records caught by each distinct blocklist entry, 0 for none.

    Only (id, prefix) of matching records is de-duplicated and counted per
    prefix (a result the size of the list), then attached to every entry with
    an outer join so idle entries show 0.
    """
    entries = blocklist_prefixes(blocklist, prefix_col)
    caught = dedupe_records(_matching(raw, blocklist, prefix_col, []))
    hits = caught.groupBy("prefix").agg(F.count(F.lit(1)).alias("hits"))
    return entries.join(hits, on="prefix", how="left").select(
        "prefix", F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits")
    )


def event_log_lines(events: DataFrame) -> DataFrame:
    """(event_id, line): a synthetic access-log line per events row.

    The first octets come from the event and user ids, so the lines exercise
    the blocklist on a table that grows with the data. Remainders keep the
    sign of the dividend; a null operand gives a null line.
    """
    def dec(c):
        return c.cast("string")

    line = F.concat(
        dec((F.col("event_id") * 31 + F.col("user_id")) % 256),
        F.lit("."),
        dec(F.col("user_id") % 256),
        F.lit(".0."),
        dec(F.col("event_id") % 256),
        F.lit(" - - GET /"),
        F.col("event_type"),
    )
    return events.select("event_id", line.alias("line"))


def filter_event_lines(events: DataFrame, entries: Sequence[str] = DEFAULT_BLOCKLIST) -> DataFrame:
    """Event log lines whose prefix is on a fixed list: (event_id, line); repeats repeat."""
    return event_log_lines(events).where(on_blocklist(ip_prefix("line"), entries))


def filter_lines(lines: DataFrame, value_col: str = "value", entries: Sequence[str] = DEFAULT_BLOCKLIST) -> DataFrame:
    """Rows of any line table whose prefix is on a fixed list, unchanged."""
    return lines.where(on_blocklist(ip_prefix(value_col), entries))
