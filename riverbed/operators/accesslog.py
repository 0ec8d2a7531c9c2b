"""Access-log lines as typed rows, and the visits of each client."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.functions.iplog import on_blocklist

SESSION_GAP_MINUTES = 30

_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_CLOCK = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_UTC_OFFSET = "[+-](?:(?:0[0-9]|1[0-7])[0-5][0-9]|1800)"
_TIME = rf"[0-9]{{2}}/(?:{_MONTHS})/[0-9]{{4}}:{_CLOCK} {_UTC_OFFSET}"
_LINE = rf'\A[^ ]++ [^ ]++ [^ ]++ \[({_TIME})\] "[^"]*+" [0-9]{{3}} (?:-|[0-9]{{1,18}}) "[^"]*+" "[^"]*+"\z'


def _instant(time: Column) -> Column:
    """The instant of a time like ``04/May/2026:10:00:00 +0200``; null if there is no such date."""
    return F.try_to_timestamp(time, F.lit("dd/MMM/yyyy:HH:mm:ss xx"))


def is_well_formed(line: Column) -> Column:
    """Whether a line has all nine fields in their format, with a time that exists; false for null.

    One expression uses the line once, so that a filter runs one regular expression per row.
    """
    return _instant(F.regexp_extract(line, _LINE, 1)).isNotNull()


def access_log_fields(line: Column) -> list[Column]:
    """The typed fields of a well-formed line: what stands between its first spaces, then between its quotes."""
    head = F.split(line, " ", 4)
    parts = F.split(F.get(head, F.lit(3)), '"')
    numbers = F.split(F.trim(F.get(parts, F.lit(2))), " ")
    return [
        *(F.get(head, F.lit(n)).alias(name) for n, name in enumerate(("client", "ident", "user"))),
        _instant(F.substring(F.get(parts, F.lit(0)), 2, 26)).alias("time"),
        F.get(parts, F.lit(1)).alias("request"),
        F.get(numbers, F.lit(0)).try_cast("int").alias("status"),
        F.get(numbers, F.lit(1)).try_cast("bigint").alias("bytes"),
        F.get(parts, F.lit(3)).alias("referer"),
        F.get(parts, F.lit(5)).alias("agent"),
    ]


def client_sessions(records: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Visits of each client: (client, started, ended, requests, blocked).

    ``records`` has ``client`` and ``timestamp``, one row per record. A visit ends when
    the next record comes more than ``gap_minutes`` later. Records within one time slot
    of that length always belong together, so they are combined before the shuffle, and
    a busy client leaves one row per slot for the ordered pass.
    """
    gap = gap_minutes * 60_000_000
    time = F.unix_micros("timestamp")
    slots = records.groupBy("client", F.floor(time / gap).alias("slot")).agg(
        F.min(time).alias("first"), F.max(time).alias("last"), F.count(F.lit(1)).alias("requests")
    )
    order = Window.partitionBy("client").orderBy("slot")
    opens = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True))
    visits = slots.withColumn("opens", opens.cast("int")).withColumn("visit", F.sum("opens").over(order))
    return visits.groupBy("client", "visit").agg(
        F.timestamp_micros(F.min("first")).alias("started"),
        F.timestamp_micros(F.max("last")).alias("ended"),
        F.sum("requests").alias("requests"),
    ).select("client", "started", "ended", "requests", on_blocklist(F.substring_index("client", ".", 1)).alias("blocked"))
