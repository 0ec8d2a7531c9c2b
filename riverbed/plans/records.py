"""Topic record jobs over a tables folder: reading, republishing and cleaning records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from riverbed.operators.quality import dedupe_redelivered, invalid_utf8_records as flag_invalid
from riverbed.operators import topicaudit
from riverbed.plans.tables import ALL_TOPICS, IPLOG_TOPIC, TEXT_TOPIC, USER_TOPIC, USERS_TOPIC, load, output_dir, run_dir, table_path
from riverbed.sinks.topics import publish
from riverbed.sources.topics import read_records as read_topic_records, unique_records


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(partition, offset, timestamp, key, value) for every stored row of the word-count topic."""
    return read_topic_records(spark, table_path(tables_dir, TEXT_TOPIC))


def publish_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Republish the decoded user-name records to a target topic; the (key, value) it holds."""
    out = output_dir(spark, "publish-records", out_dir)
    records = unique_records(load(spark, tables_dir, USER_TOPIC), columns=("key", "value"))
    publish(records, f"{out}/{USERS_TOPIC}", USERS_TOPIC)
    return spark.read.parquet(f"{out}/{USERS_TOPIC}").select("key", "value")


def dedupe_redelivered_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the log topic with re-delivered copies collapsed; the written table."""
    out = run_dir(output_dir(spark, "dedupe-redelivered", out_dir))
    dedupe_redelivered(load(spark, tables_dir, IPLOG_TOPIC)).write.parquet(f"{out}/{IPLOG_TOPIC}")
    return spark.read.parquet(f"{out}/{IPLOG_TOPIC}")


def invalid_utf8_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine (topic, partition, offset, field) of text records with ill-formed UTF-8."""
    out = run_dir(output_dir(spark, "invalid-utf8", out_dir))
    topics = [load(spark, tables_dir, name) for name in (TEXT_TOPIC, IPLOG_TOPIC, USER_TOPIC)]
    flag_invalid(topics).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def _all_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reduce(DataFrame.unionByName, (load(spark, tables_dir, name) for name in ALL_TOPICS))


def topic_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, copies, missing offsets and null values of every partition of every landed topic."""
    return topicaudit.audit_topics(_all_topics(spark, tables_dir))


def producer_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(topic, records, retries, retry_share): how often producers sent a record again within seconds."""
    return topicaudit.producer_retries(_all_topics(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the landed topics.
_ALL_TOPICS_SQL = " UNION ALL ".join(f"SELECT * FROM {name}" for name in ALL_TOPICS)

TOPIC_AUDIT_SQL = f"""
WITH r AS (
  SELECT topic, "partition" AS p, "offset" AS o, count(*) AS n, bool_or(value IS NULL) AS empty, min("timestamp") AS t
  FROM ({_ALL_TOPICS_SQL}) GROUP BY ALL)
SELECT topic, p AS "partition", count(*) AS records, CAST(sum(n) - count(*) AS BIGINT) AS copies,
       min(o) AS first_offset, max(o) AS last_offset, max(o) - min(o) + 1 - count(*) AS missing,
       count(*) FILTER (empty) AS null_values,
       min(t) AT TIME ZONE 'UTC' AS first_time, max(t) AT TIME ZONE 'UTC' AS last_time
FROM r GROUP BY topic, p
"""

PRODUCER_RETRIES_SQL = f"""
WITH r AS (SELECT DISTINCT topic, "partition" AS p, "offset" AS o, "timestamp" AS t, key, value FROM ({_ALL_TOPICS_SQL})),
     s AS (
       SELECT DISTINCT b.topic, b.p, b.o FROM r a JOIN r b
       ON a.topic = b.topic AND a.p = b.p AND a.value = b.value AND a.key IS NOT DISTINCT FROM b.key
       AND a.o < b.o AND a.t BETWEEN b.t - INTERVAL 5 SECOND AND b.t)
SELECT topic, count(*) AS records, count(s.o) AS retries, count(s.o) / count(*) AS retry_share
FROM r LEFT JOIN s USING (topic, p, o) GROUP BY topic
"""
