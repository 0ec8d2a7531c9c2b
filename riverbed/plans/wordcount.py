"""Word-count jobs over a tables folder.

``documents`` rows are text records keyed by ``doc_id``; ``text_topic`` holds
landed records of the word-count input topic. Topic jobs count each record
once however often it was re-delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbed.operators import words as W
from riverbed.operators.lateness import late_records
from riverbed.operators.partitioning import spread
from riverbed.operators.phrases import phrase_counts, phrases, trending_words
from riverbed.plans.tables import (
    TEXT_TOPIC,
    WORDCOUNT_OUTPUT,
    load,
    load_stream,
    load_topic,
    output_dir,
)
from riverbed.session import ensure_checkpoint_dir
from riverbed.sinks.topics import publish
from riverbed.sources.topics import unique_records
from riverbed.streaming.snapshots import read_latest_counts
from riverbed.streaming.wordcount import (
    latest_window_counts,
    read_count_updates,
    read_window_updates,
    start_running_word_count,
    start_windowed_word_count,
    start_word_count_changelog,
    topic_text,
)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(load(spark, tables_dir, "documents").select("doc_id", "text"))


def _topic_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_records(load(spark, tables_dir, TEXT_TOPIC), columns=("value",))


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, pos, word): every token of every document, in order."""
    return W.tokenize(_documents(spark, tables_dir), "text", keep=["doc_id"])


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, count) over all documents."""
    return W.count_words(_documents(spark, tables_dir), "text")


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """(rank, word, count) of the k most frequent words of the documents."""
    return W.top_words(word_count(spark, tables_dir), k)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(distinct_words, tokens): sketched vocabulary size and exact token count of the documents."""
    return W.approx_distinct_words(_documents(spark, tables_dir), "text")


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """(word, estimate) for the most frequent words of the word-count topic, one sketch pass."""
    return W.approx_top_words(_topic_values(spark, tables_dir), "value", k)


def windowed_word_count(spark: SparkSession, tables_dir: str, every: str = "1 hour") -> DataFrame:
    """(window_start, window_end, word, count): topic word counts per hour of record time."""
    records = unique_records(load(spark, tables_dir, TEXT_TOPIC), columns=("timestamp", "value"))
    return W.windowed_word_count(records, "value", "timestamp", every)


def windowed_word_count_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly topic word counts kept by a stream; the latest count per window and word.

    Late records count too, so the result equals :func:`windowed_word_count`
    in whatever order the records arrive.
    """
    out = output_dir(spark, "windowed-word-count-stream", out_dir)
    start_windowed_word_count(
        load_stream(spark, tables_dir, TEXT_TOPIC), f"{out}/counts", f"{out}/checkpoint"
    ).awaitTermination()
    return latest_window_counts(read_window_updates(spark, f"{out}/counts"))


def feed_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(feed, word, count, weight): how typical each word is of the feed (record key) that used it."""
    return W.feed_keywords(unique_records(load(spark, tables_dir, TEXT_TOPIC)), "key", "value")


def phrases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(first, second, count, lift): the set phrases of the word-count topic."""
    ensure_checkpoint_dir(spark)
    return phrases(phrase_counts(_topic_values(spark, tables_dir), "value").checkpoint())


def trending_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, word, count, previous, trend): words of the word-count topic that rise or fall from day to day."""
    return trending_words(unique_records(load(spark, tables_dir, TEXT_TOPIC), columns=("timestamp", "value")), "value", "timestamp")


def late_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late records of the word-count topic: (topic, partition, offset, timestamp, latest_before, lag_seconds).

    It shows which producers or partitions deliver out of order, and by how much.
    """
    return late_records(load(spark, tables_dir, TEXT_TOPIC))


def word_count_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, count) rows 1..n for every word of the documents with total n.

    The counts are checkpointed to the shared checkpoint folder (cutting the
    lineage, so the tokenizing is not repeated) and their total sizes the
    number of tasks that expand them.
    """
    ensure_checkpoint_dir(spark)
    counts = word_count(spark, tables_dir).checkpoint()
    return W.count_changelog(counts, tasks=W.changelog_tasks(counts))


def publish_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish topic word counts as (word bytes, 8-byte count) records; returns what the topic holds."""
    target = output_dir(spark, "publish-counts", out_dir)
    counts = W.count_words(_topic_values(spark, tables_dir), "value")
    publish(W.counts_as_topic_records(counts), target, WORDCOUNT_OUTPUT)
    return spark.read.parquet(target).select("key", "value")


def word_count_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, kafka: dict[str, str] | None = None
) -> DataFrame:
    """Count the word-count topic from its earliest record and publish the counts.

    Runs as a streaming query that processes everything available and stops;
    its checkpoint keeps consumer progress and counts, so running it again
    after new records land continues the totals instead of recounting. The
    result is the latest published (word, count, value) per word. With ``kafka``
    options the live topic is read and the counts are published to Kafka as well.
    """
    out = output_dir(spark, "word-count-job", out_dir)
    query = start_running_word_count(
        topic_text(load_topic(spark, tables_dir, TEXT_TOPIC, kafka, stream=True)),
        "value",
        f"{out}/{WORDCOUNT_OUTPUT}",
        f"{out}/checkpoint",
        kafka_options=kafka,
    )
    query.awaitTermination()
    return read_latest_counts(spark, f"{out}/{WORDCOUNT_OUTPUT}")


def running_word_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All-time (word, count) of the documents read as a stream; the last emitted count per word."""
    out = output_dir(spark, "running-word-count", out_dir)
    query = start_running_word_count(
        load_stream(spark, tables_dir, "documents"), "text", f"{out}/updates", f"{out}/checkpoint"
    )
    query.awaitTermination()
    return read_latest_counts(spark, f"{out}/updates").select("word", "count")


def word_count_changelog_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The per-token changelog of the word-count topic, as published: (word, count)."""
    out = output_dir(spark, "word-count-changelog-job", out_dir)
    query = start_word_count_changelog(
        topic_text(load_stream(spark, tables_dir, TEXT_TOPIC)),
        "value",
        f"{out}/{WORDCOUNT_OUTPUT}",
        f"{out}/checkpoint",
    )
    query.awaitTermination()
    return read_count_updates(spark, f"{out}/{WORDCOUNT_OUTPUT}").select("word", "count")


# Reference SQL (DuckDB dialect) over the tables registered as views. DuckDB's
# \w is ASCII-only, so the word class is spelled out: letters, marks, decimal
# and letter numbers, connector punctuation and the two join controls.
_WORD_CLASS = r"[\pL\pM\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]"
_NON_WORD_CLASS = r"[^\pL\pM\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]"

# Token lists per document, with the leading empty token when the text is
# empty or starts with a non-word character and holds a word.
_DOCUMENT_TOKENS = f"""
  SELECT doc_id,
         CASE WHEN text = '' OR regexp_matches(text, '^{_NON_WORD_CLASS}+{_WORD_CLASS}')
              THEN list_prepend('', regexp_extract_all(lower(text), '{_WORD_CLASS}+'))
              ELSE regexp_extract_all(lower(text), '{_WORD_CLASS}+') END AS toks
  FROM documents WHERE text IS NOT NULL
"""

TOKENIZE_WORDS_SQL = f"""
WITH t AS ({_DOCUMENT_TOKENS}),
     s AS (SELECT doc_id, toks, unnest(range(len(toks))) AS i FROM t)
SELECT doc_id, CAST(i AS INTEGER) AS pos, toks[i + 1] AS word FROM s
"""

WORD_COUNT_SQL = f"""
WITH t AS ({_DOCUMENT_TOKENS})
SELECT word, count(*) AS count FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word
"""

TOP_WORDS_SQL = f"""
WITH c AS ({WORD_COUNT_SQL})
SELECT CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word ASC LIMIT 100
"""
