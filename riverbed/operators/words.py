"""Word operators: tokenize, count, rank, sketch and changelog.

Tokenizing and counting are built-in expressions and a hash aggregate with
map-side partial counts, so a hot word such as "the" is combined inside each
task before the single shuffle on ``word``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.functions.encoding import long_to_bytes, utf8_bytes
from riverbed.functions.text import with_tokens
from riverbed.operators.joins import broadcast_if_small
from riverbed.session import ensure_checkpoint_dir

# Largest number of changelog rows generated from one array; hot words are cut
# into chunks of this many counts that are spread over tasks.
CHANGELOG_CHUNK = 1 << 17
# Changelog rows one task should emit; the task count follows from the total.
CHANGELOG_ROWS_PER_TASK = 50_000_000
# Feed totals (a name and a number each) are broadcast up to this many feeds.
FEED_BROADCAST_ROWS = 100_000


def tokenize(df: DataFrame, text_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based) and ``word``."""
    exploded = with_tokens(df, text_col, keep).select(
        *keep, F.posexplode_outer("tokens").alias("pos", "word")
    )
    return exploded.where(F.col("word").isNotNull()).withColumn("pos", F.col("pos").cast("int"))


def words(df: DataFrame, text_col: str) -> DataFrame:
    """One row per token with just the ``word`` column (no position).

    ``explode_outer`` plus a null check (tokens are never null) instead of
    ``explode``: for ``explode`` the optimizer infers a non-empty-array filter
    and pushes it down to the scan, which would tokenize every text twice.
    """
    exploded = with_tokens(df, text_col).select(F.explode_outer("tokens").alias("word"))
    return exploded.where(F.col("word").isNotNull())


def count_words(df: DataFrame, text_col: str) -> DataFrame:
    """(word, count): token occurrences across all records, repeats all counting."""
    return words(df, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent words: (rank, word, count).

    Sorted by count descending, ties by word ascending (byte order of UTF-8,
    which is code point order). ``orderBy().limit()`` plans as a bounded
    top-k per task, so only k rows per task reach the final sort.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    order = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "word", "count"
    )


def approx_distinct_words(df: DataFrame, text_col: str, lg_k: int = 16) -> DataFrame:
    """(distinct_words, tokens): HLL sketch of the vocabulary size and the exact token count.

    One pass with no shuffle of words: each task folds its tokens into a
    fixed-size HyperLogLog sketch (2^lg_k buckets, about 64 KB at the default)
    and only the sketches are merged. The relative standard error is about
    1.04 / sqrt(2^lg_k), 0.4% at the default. The sketch skips empty strings, so
    words enter it with a letter in front and the empty word counts as one.
    """
    return words(df, text_col).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("w"), "word"), lg_k)).alias("distinct_words"),
        F.count(F.lit(1)).alias("tokens"),
    )


def approx_top_words(df: DataFrame, text_col: str, k: int = 100, max_items: int = 65_536) -> DataFrame:
    """The most frequent words from one bounded-memory pass: (word, estimate).

    Each task folds its tokens into a frequent-items sketch (Spark's
    ``approx_top_k``); only the fixed-size sketches are merged, so nothing
    proportional to the vocabulary is shuffled. Tracking ``max_items`` items
    sizes the sketch map at 2^ceil(log2(max_items / 0.75)) entries (131,072 by
    default), and the sketch bounds every estimate's error by 3.5 / map size
    of the token count N, about N/37,000 by default.
    """
    sketch = words(df, text_col).agg(
        F.call_function("approx_top_k", F.col("word"), F.lit(k), F.lit(max_items)).alias("top")
    )
    return sketch.select(F.explode("top").alias("e")).select(
        F.col("e.item").alias("word"), F.col("e.count").cast("bigint").alias("estimate")
    )


def changelog_tasks(counts: DataFrame, rows_per_task: int = CHANGELOG_ROWS_PER_TASK) -> int:
    """Tasks needed so that each emits about ``rows_per_task`` changelog rows.

    Runs one small aggregate over ``counts``; pass materialized counts (a
    written table or a checkpoint) so the counting is not repeated.
    """
    spark = counts.sparkSession
    total = counts.agg(F.sum("count").alias("n")).collect()[0]["n"] or 0
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // rows_per_task))


def count_changelog(counts: DataFrame, chunk: int = CHANGELOG_CHUNK, tasks: int | None = None) -> DataFrame:
    """Every successive count of every word: (word, 1) .. (word, n) for total n.

    A word's range is cut into chunks of ``chunk`` counts and the chunks are
    hash-spread over ``tasks`` tasks (default: the shuffle partitions; size it
    with :func:`changelog_tasks` for large inputs, since the output has one
    row per token) before they are expanded, so a word with billions of
    occurrences neither builds one giant array nor lands in a single task.
    Rows of one chunk come out in increasing order.
    """
    spark = counts.sparkSession
    tasks = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    last_chunk = F.floor((F.col("count") - 1) / F.lit(chunk)).cast("bigint")
    pieces = counts.where(F.col("count") > 0).select(
        "word", "count", F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk)).alias("chunk")
    )
    spread = pieces.repartition(tasks, "word", "chunk")
    first = F.col("chunk") * F.lit(chunk) + F.lit(1)
    last = F.least(F.col("chunk") * F.lit(chunk) + F.lit(chunk), F.col("count"))
    return spread.select("word", F.explode(F.sequence(first, last)).alias("count"))


def windowed_word_count(df: DataFrame, text_col: str, time_col: str, every: str = "1 hour") -> DataFrame:
    """(window_start, window_end, word, count): word counts per tumbling window of record time."""
    windowed = df.select(F.window(time_col, every).alias("w"), text_col)
    tokens = with_tokens(windowed, text_col, keep=["w"]).select("w", F.explode_outer("tokens").alias("word"))
    tokens = tokens.where(F.col("word").isNotNull())
    return tokens.groupBy("w", "word").agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "word",
        "count",
    )


def count_records(counts: DataFrame) -> DataFrame:
    """(word, count, value): the count also as its 8-byte big-endian wire value."""
    return counts.select("word", "count", long_to_bytes("count").alias("value"))


def counts_as_topic_records(counts: DataFrame) -> DataFrame:
    """(key, value) records: the word's UTF-8 bytes and the 8-byte count."""
    return counts.select(
        utf8_bytes("word").alias("key"), long_to_bytes("count").alias("value")
    )


def feed_keywords(df: DataFrame, feed_col: str, text_col: str) -> DataFrame:
    """(feed, word, count, weight): how typical each word is of each feed.

    The weight is the word's share of the feed's words times the logarithm of how many
    times rarer than feeds the feeds with that word are; a word of every feed has
    weight 0. Rows without a feed and empty tokens are left out. Counts are
    checkpointed, so that totals are taken from them and no text is read twice.
    """
    tokens = with_tokens(df.where(F.col(feed_col).isNotNull()), text_col, keep=[feed_col])
    tokens = tokens.select(F.col(feed_col).alias("feed"), F.explode_outer("tokens").alias("word")).where("word != ''")
    ensure_checkpoint_dir(df.sparkSession)
    counts = tokens.groupBy("feed", "word").agg(F.count(F.lit(1)).alias("count")).checkpoint()
    totals = counts.groupBy("feed").agg(F.sum("count").alias("total"))
    feeds = totals.count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("used_by"))
    joined = counts.join(broadcast_if_small(totals, FEED_BROADCAST_ROWS), "feed").join(spread, "word")
    weight = F.col("count") / F.col("total") * F.log(F.lit(feeds) / F.col("used_by"))
    return joined.select("feed", "word", "count", weight.alias("weight"))
