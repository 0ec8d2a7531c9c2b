"""Physical plan shape: JVM-only expressions, pushed-down scans, shuffles only where needed."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from riverbed.operators.joins import broadcast_if_small
from riverbed.operators.telemetry import decode_packets
from riverbed.operators.words import count_words
from riverbed.plans import iplog, telemetry, wordcount

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "MapInArrow", "FlatMapGroupsInPandas")


def plan(df) -> str:
    """The physical plan text that ``explain()`` prints."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_word_count_stays_in_jvm_with_one_partial_aggregate(spark, sf):
    text = plan(wordcount.word_count(spark, sf))
    assert not any(node in text for node in PYTHON_NODES)
    assert "partial_count" in text
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in text or "struct<text:string>" in text


def test_blocklist_filter_prunes_and_filters_before_dedupe(spark, sf):
    df = iplog.filter_blocklisted(spark, sf)
    text = plan(df)
    assert not any(node in text for node in PYTHON_NODES)
    assert "timestampType" not in text.split("ReadSchema:")[1].split("\n")[0]
    # Exactly one shuffle: the de-duplication of kept records, after the filter.
    assert text.count("Exchange hashpartitioning") == 1


def test_semi_join_broadcasts_small_blocklist(spark, sf):
    text = plan(iplog.blocklist_semi_join(spark, sf))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_broadcast_only_within_bound(spark):
    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "BroadcastHashJoin" in plan(big.join(broadcast_if_small(small, 100), "k", "left_semi"))
        assert "BroadcastHashJoin" not in plan(small.join(broadcast_if_small(big, 100), "k", "left_semi"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_decode_is_narrow(spark):
    df = spark.createDataFrame([(1, bytearray(324))], "offset bigint, packet binary")
    text = plan(decode_packets(df, keep=["offset"]))
    assert "Exchange" not in text
    assert "MapInArrow" in text or "PythonMapInArrow" in text


def test_decode_telemetry_reads_only_needed_columns(spark, sf):
    text = plan(telemetry.decode_telemetry(spark, sf))
    scan = text.split("ReadSchema:")[1].split("\n")[0]
    assert "key" not in scan.replace("keys", "") and "timestampType" not in scan


def test_event_lines_have_no_shuffle(spark, sf):
    assert "Exchange" not in plan(iplog.ip_filter_events(spark, sf))


def test_count_words_on_small_frame(spark):
    df = spark.createDataFrame([("a b",)], "text string")
    assert "Exchange hashpartitioning(word" in plan(count_words(df, "text"))


def test_sketches_stay_in_jvm(spark, sf):
    for df in (wordcount.approx_distinct_words(spark, sf), wordcount.approx_top_words(spark, sf)):
        assert not any(node in plan(df) for node in PYTHON_NODES)


def test_late_records_shuffle_each_side_once(spark, sf):
    text = plan(wordcount.late_record_report(spark, sf))
    # Records: one exchange on (topic, partition, block) for de-duplication
    # and the block window; block summary: partial and final aggregate plus
    # its running window.
    assert text.count("Exchange hashpartitioning") == 3
    assert "BroadcastHashJoin" in text
