"""Audits of landed topics: lost offsets, re-delivered copies, producer retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.sources.topics import RECORD_ID, dedupe_records

RETRY_SECONDS = 5


def audit_topics(raw: DataFrame) -> DataFrame:
    """One row per topic partition: what landed, what landed again, and what is missing.

    ``records`` are distinct offsets, ``copies`` the rows beyond the first of each,
    ``missing`` the offsets without a record between the first and the last.
    Copies collapse per record first, so payloads never leave the scan.
    """
    empty = F.col("value").isNull().cast("int")
    records = raw.groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("rows"), F.max(empty).alias("empty"), F.min("timestamp").alias("time")
    )
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("rows") - F.count(F.lit(1))).alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("missing"),
        F.sum("empty").alias("null_values"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def producer_retries(raw: DataFrame, seconds: int = RETRY_SECONDS) -> DataFrame:
    """(topic, records, retries, retry_share): records that repeat an earlier one within ``seconds``.

    A retry has the key and value of a record with a lower offset in its topic
    partition whose time is the same or at most ``seconds`` earlier. Null values are
    never retries.

    Time is cut into slots of ``seconds``, so a value that fills a topic is spread over
    many groups. What a record can repeat lies in its own slot or the one before;
    each record therefore also enters the next slot, at the time when it expires.
    """
    span = seconds * 1_000_000
    content = F.md5(F.concat(F.coalesce(F.md5("key"), F.lit("")), F.lit(":"), F.md5("value")))
    records = dedupe_records(raw.select(*RECORD_ID, F.unix_micros("timestamp").alias("time"), content.alias("content")))
    slot = F.floor(F.col("time") / span)
    entries = F.array(
        F.struct(slot.alias("slot"), F.col("time").alias("at"), F.lit(True).alias("own")),
        F.struct((slot + 1).alias("slot"), (F.col("time") + span).alias("at"), F.lit(False).alias("own")),
    )
    placed = records.select("topic", "partition", "offset", "content", F.inline(entries))
    group = Window.partitionBy("topic", "partition", "content", "slot")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    same_slot = F.min(F.when(F.col("own"), F.col("offset"))).over(group.orderBy("at").rangeBetween(*so_far))
    slot_before = F.min(F.when(~F.col("own"), F.col("offset"))).over(group.orderBy(F.desc("at")).rangeBetween(*so_far))
    repeats = F.col("content").isNotNull() & (F.least(same_slot, slot_before) < F.col("offset"))
    judged = placed.withColumn("retry", repeats).where("own")
    return judged.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("retry").alias("retries"),
        (F.count_if("retry") / F.count(F.lit(1))).alias("retry_share"),
    )
