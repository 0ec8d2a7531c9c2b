"""Word jobs on the landed tables, checked against row-by-row Python."""

from __future__ import annotations

from collections import Counter

import brute
import pytest
from riverbed.plans import wordcount


@pytest.fixture(scope="module")
def doc_counts(tables):
    return brute.word_counts(r["text"] for r in brute.rows(tables, "documents"))


@pytest.fixture(scope="module")
def topic_counts(tables):
    return brute.word_counts(brute.decode(r["value"]) for r in brute.unique_records(tables, "text_topic"))


def test_tokenize_words(spark, tables):
    want = sorted(
        (r["doc_id"], pos, w)
        for r in brute.rows(tables, "documents")
        for pos, w in enumerate(brute.tokens(r["text"]))
    )
    got = sorted(tuple(r) for r in wordcount.tokenize_words(spark, tables).collect())
    assert got == want


def test_word_count_and_top_words(spark, tables, doc_counts):
    got = {r.word: r["count"] for r in wordcount.word_count(spark, tables).collect()}
    assert got == dict(doc_counts)
    ranked = sorted(doc_counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    want = [(i + 1, w, c) for i, (w, c) in enumerate(ranked)]
    assert [tuple(r) for r in wordcount.top_words(spark, tables).orderBy("rank").collect()] == want


def test_approx_distinct_words(spark, tables, doc_counts):
    row = wordcount.approx_distinct_words(spark, tables).collect()[0]
    assert row.tokens == sum(doc_counts.values())
    assert abs(row.distinct_words - len(doc_counts)) <= 0.02 * len(doc_counts)


def test_approx_top_words_guarantees(spark, tables, topic_counts):
    n = sum(topic_counts.values())
    got = {r.word: r.estimate for r in wordcount.approx_top_words(spark, tables).collect()}
    assert len(got) <= 100
    for word, estimate in got.items():
        assert abs(estimate - topic_counts[word]) <= n / 10_000
    ordered = sorted(topic_counts.values(), reverse=True)
    kth = ordered[99] if len(ordered) >= 100 else 0
    for word, count in topic_counts.items():
        if count > kth + n / 5_000:
            assert word in got


def test_word_count_job_publishes_topic_counts(spark, tables, topic_counts):
    rows = wordcount.word_count_job(spark, tables).collect()
    assert {r.word: r["count"] for r in rows} == dict(topic_counts)
    for r in rows:
        assert bytes(r.value) == r["count"].to_bytes(8, "big", signed=True)
    published = wordcount.publish_counts(spark, tables).collect()
    assert {bytes(r.key).decode("utf-8"): int.from_bytes(bytes(r.value), "big", signed=True) for r in published} == dict(topic_counts)
    assert len(published) == len(topic_counts)


def test_changelogs(spark, tables, doc_counts, topic_counts):
    got = Counter(tuple(r) for r in wordcount.word_count_changelog(spark, tables).collect())
    want = Counter((w, i) for w, n in doc_counts.items() for i in range(1, n + 1))
    assert got == want
    streamed = Counter(tuple(r) for r in wordcount.word_count_changelog_job(spark, tables).collect())
    assert streamed == Counter((w, i) for w, n in topic_counts.items() for i in range(1, n + 1))


def test_running_word_count(spark, tables, doc_counts):
    got = {r.word: r["count"] for r in wordcount.running_word_count(spark, tables).collect()}
    assert got == dict(doc_counts)


def test_windowed_word_count(spark, tables):
    want = {}
    for start, counts in brute.hour_counts(brute.unique_records(tables, "text_topic")).items():
        for w, c in counts.items():
            want[(start, w)] = c
    got = {}
    for r in wordcount.windowed_word_count(spark, tables).collect():
        assert (r.window_end - r.window_start).total_seconds() == 3600
        got[(r.window_start.replace(tzinfo=None), r.word)] = r["count"]
    want = {(k[0].replace(tzinfo=None), k[1]): v for k, v in want.items()}
    assert got == want


def test_windowed_stream_equals_batch(spark, tables):
    batch = {tuple(r) for r in wordcount.windowed_word_count(spark, tables).collect()}
    streamed = {tuple(r) for r in wordcount.windowed_word_count_stream(spark, tables).collect()}
    assert streamed == batch


def test_late_record_report(spark, tables):
    from collections import defaultdict

    by_partition = defaultdict(list)
    for r in brute.unique_records(tables, "text_topic"):
        by_partition[(r["topic"], r["partition"])].append(r)
    want = {}
    for (topic, partition), rows in by_partition.items():
        latest = None
        for r in sorted(rows, key=lambda x: x["offset"]):
            if latest is not None and r["timestamp"] < latest:
                want[(topic, partition, r["offset"])] = (latest - r["timestamp"]).total_seconds()
            latest = r["timestamp"] if latest is None else max(latest, r["timestamp"])
    got = {(r.topic, r.partition, r.offset): r.lag_seconds for r in wordcount.late_record_report(spark, tables).collect()}
    assert set(got) == set(want)
    for key, lag in want.items():
        assert abs(got[key] - lag) < 1e-6


def test_late_records_across_blocks(spark):
    import datetime as dt

    from riverbed.operators.lateness import late_records
    from riverbed.sources.topics import TOPIC_SCHEMA

    t0 = dt.datetime(2026, 5, 4, 12, 0, 0)
    times = [0, 5, 3, 9, 1, 10, 10, 2]
    rows = [(None, None, "t", 0, i, t0 + dt.timedelta(seconds=s), 0) for i, s in enumerate(times)]
    rows.append((None, None, "t", 1, 0, t0, 0))
    raw = spark.createDataFrame(rows, TOPIC_SCHEMA)
    got = sorted((r.offset, r.lag_seconds) for r in late_records(raw, block=3).collect())
    assert got == [(2, 2.0), (4, 8.0), (7, 8.0)]
