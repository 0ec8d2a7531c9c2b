"""Jobs that run again on the same output folder, and input that arrives in odd forms."""

from __future__ import annotations

import glob
import os

import pytest

from riverbed.functions.iplog import ip_prefix
from riverbed.operators.words import approx_distinct_words
from riverbed.plans import iplog, records, telemetry, wordcount
from riverbed.streaming.wordcount import latest_window_counts, read_window_updates, start_windowed_word_count


@pytest.fixture
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_archive_appends(spark, small, tmp_path):
    once = telemetry.archive_jsonl(spark, small, str(tmp_path)).count()
    first = {f: os.path.getmtime(f) for f in glob.glob(f"{tmp_path}/archive/part-*")}
    assert telemetry.archive_jsonl(spark, small, str(tmp_path)).count() == 2 * once > 0
    assert first.items() <= {f: os.path.getmtime(f) for f in glob.glob(f"{tmp_path}/archive/part-*")}.items()


@pytest.mark.parametrize(
    "job, sink",
    [
        (telemetry.publish_json, "quickstart"),
        (telemetry.telemetry_ingest_job, "quickstart"),
        (telemetry.packet_rejects, "rejects"),
        (telemetry.fan_out, "quickstart"),
        (iplog.ip_blocklist_filter_job, "iplog-output"),
        (iplog.log_files_blocklist_job, "iplog-output"),
        (iplog.ingest_log_lines, "iplog-input"),
    ],
)
def test_sinks_take_a_second_run(spark, small, tmp_path, job, sink):
    job(spark, small, str(tmp_path)).count()
    once = spark.read.parquet(f"{tmp_path}/{sink}").count()
    job(spark, small, str(tmp_path)).count()
    assert spark.read.parquet(f"{tmp_path}/{sink}").count() == 2 * once > 0


def test_result_tables_are_made_anew(spark, small, tmp_path):
    for job in (records.dedupe_redelivered_records, records.invalid_utf8_records):
        assert job(spark, small, str(tmp_path)).count() == job(spark, small, str(tmp_path)).count()


def test_windowed_stream_counts_late_partitions(spark, small, tmp_path):
    rows = spark.read.parquet(f"{small}/text_topic.parquet")
    for (number,) in sorted(rows.select("partition").distinct().collect(), reverse=True):
        rows.where(rows.partition == number).write.mode("append").parquet(f"{tmp_path}/topic")
        stream = spark.readStream.schema(rows.schema).parquet(f"{tmp_path}/topic")
        start_windowed_word_count(stream, f"{tmp_path}/counts", f"{tmp_path}/checkpoint").awaitTermination()
    got = latest_window_counts(read_window_updates(spark, f"{tmp_path}/counts")).collect()
    assert {tuple(r) for r in got} == {tuple(r) for r in wordcount.windowed_word_count(spark, small).collect()}


def test_prefix_of_lines_with_terminators(spark):
    lines = {"   \n": "", "...\n": "", " \r": "", ".. ": "", "  ": None, "...": None, "... x": None, "": "", "10\n": "10\n"}
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r.line: r.prefix for r in df.select("line", ip_prefix("line").alias("prefix")).collect()} == lines


def test_empty_word_counts_as_distinct(spark):
    df = spark.createDataFrame([(" a b",), ("a",)], "text string")
    assert approx_distinct_words(df, "text").first().distinct_words == 3
