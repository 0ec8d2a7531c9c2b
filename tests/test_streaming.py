"""Streams stopped and restarted on the same checkpoint."""

from __future__ import annotations

from riverbed.session import work_dir
from riverbed.sources.topics import TOPIC_SCHEMA, read_topic
from riverbed.streaming.records import start_greeting_stream
from riverbed.streaming.telemetry import start_telemetry_stream
from riverbed.streaming.wordcount import (
    latest_counts,
    start_running_word_count,
    start_word_count_changelog,
    topic_text,
)


def _land(spark, folder, rows):
    data = [
        (None, None if v is None else bytearray(v), "wordcount-input", p, o, None, 0)
        for p, o, v in rows
    ]
    spark.createDataFrame(data, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _batches(spark, folder):
    """Rows of a batch-folder sink, per batch in batch order."""
    out = {}
    for r in spark.read.parquet(folder).orderBy("batch_id").collect():
        out.setdefault(r.batch_id, []).append((r.word, r["count"]))
    return {b: sorted(rows) for b, rows in sorted(out.items())}


def test_counts_and_changelog_across_restart(spark):
    work = work_dir(spark, "test-restart")
    landing = f"{work}/landing"
    _land(spark, landing, [(0, 0, b"a b a")])
    runs = []
    for wave in range(2):
        if wave == 1:
            # The re-delivered copy of record (0, 0) must not count again.
            _land(spark, landing, [(0, 0, b"a b a"), (0, 1, b"a")])
        text = topic_text(read_topic(spark, landing, stream=True))
        runs.append(start_running_word_count(text, "value", f"{work}/counts", f"{work}/ck-counts"))
        runs[-1].awaitTermination()
        text = topic_text(read_topic(spark, landing, stream=True))
        runs.append(start_word_count_changelog(text, "value", f"{work}/log", f"{work}/ck-log"))
        runs[-1].awaitTermination()

    counts = _batches(spark, f"{work}/counts")
    assert list(counts.values()) == [[("a", 2), ("b", 1)], [("a", 3)]]
    log = _batches(spark, f"{work}/log")
    assert list(log.values()) == [[("a", 1), ("a", 2), ("b", 1)], [("a", 3)]]
    final = {r.word: r["count"] for r in latest_counts(spark.read.parquet(f"{work}/counts")).collect()}
    assert final == {"a": 3, "b": 1}


def test_changelog_order_within_batch(spark):
    work = work_dir(spark, "test-order")
    landing = f"{work}/landing"
    _land(spark, landing, [(0, i, b"x x y x") for i in range(50)])
    start_word_count_changelog(
        topic_text(read_topic(spark, landing, stream=True)), "value", f"{work}/log", f"{work}/ck", chunk=7
    ).awaitTermination()
    rows = [(r.word, r["count"]) for r in spark.read.parquet(f"{work}/log").collect()]
    xs = [c for w, c in rows if w == "x"]
    assert xs == list(range(1, 151))
    assert sorted(c for w, c in rows if w == "y") == list(range(1, 51))


def test_greeting_stream_restart_no_repeats(spark):
    # Made-up user names for the test.
    work = work_dir(spark, "test-greeting")
    landing = f"{work}/landing"
    _land(spark, landing, [(0, 0, b"ada"), (0, 1, None)])
    for wave in range(2):
        if wave == 1:
            _land(spark, landing, [(0, 1, None), (1, 0, b"bo")])
        start_greeting_stream(read_topic(spark, landing, stream=True), f"{work}/out", f"{work}/ck").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{work}/out").collect())
    assert got == [(0, 0, "Hello, ada"), (0, 1, "Hello, null"), (1, 0, "Hello, bo")]


def test_telemetry_stream_sinks_once(spark):
    work = work_dir(spark, "test-telemetry")
    landing = f"{work}/landing"
    packet = bytearray(324)
    packet[0] = 1
    rows = [(None, packet, "telemetry-raw", 0, 0, None, 0), (None, bytearray(6), "telemetry-raw", 0, 1, None, 0)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(landing)
    for _ in range(2):
        start_telemetry_stream(read_topic(spark, landing, stream=True), f"{work}/out", f"{work}/ck").awaitTermination()
    from riverbed.streaming.telemetry import read_rendered

    lines = [r.value for r in spark.read.text(f"{work}/out/archive").collect()]
    assert lines == [r.json for r in read_rendered(spark, f"{work}/out").collect()]
    assert [tuple(r)[:3] for r in spark.read.parquet(f"{work}/out/decoded").select("partition", "offset", "gameOn").collect()] == [(0, 0, 1)]
    assert [(r.offset, r.reason) for r in spark.read.parquet(f"{work}/out/rejects").collect()] == [(1, "short")]
    assert spark.read.parquet(f"{work}/out/topic").count() == 1


def test_publish_stream_exactly_once_across_restart(spark):
    from riverbed.sinks.topics import publish_stream
    from riverbed.sources.topics import decode_records

    work = work_dir(spark, "test-publish")
    landing = f"{work}/landing"
    _land(spark, landing, [(0, 0, b"one"), (0, 1, None)])
    for wave in range(2):
        if wave == 1:
            _land(spark, landing, [(0, 2, b"tw\xc3\xb6")])
        records = decode_records(read_topic(spark, landing, stream=True))
        publish_stream(records, f"{work}/target", "copy", f"{work}/ck").awaitTermination()
    got = sorted((None if r.value is None else bytes(r.value) for r in spark.read.parquet(f"{work}/target").collect()), key=repr)
    assert got == sorted([b"one", None, "twö".encode()], key=repr)
    assert {r.topic for r in spark.read.parquet(f"{work}/target").collect()} == {"copy"}


def test_processor_on_a_stream(spark):
    from riverbed.operators.hooks import GREETING_SCHEMA, GreetingProcessor, process_records
    from riverbed.sources.topics import decode_records

    work = work_dir(spark, "test-processor-stream")
    landing = f"{work}/landing"
    # Made-up user names for the test.
    _land(spark, landing, [(0, 0, b"ada"), (0, 1, None)])
    records = decode_records(read_topic(spark, landing, stream=True)).select("partition", "offset", "value")
    (
        process_records(records, GreetingProcessor, GREETING_SCHEMA)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{work}/ck")
        .trigger(availableNow=True)
        .start(f"{work}/out")
        .awaitTermination()
    )
    got = sorted(tuple(r) for r in spark.read.parquet(f"{work}/out").collect())
    assert got == [(0, 0, "Processor) Hello, ada"), (0, 1, "Processor) Hello, null")]


def test_streams_with_no_input_read_back_empty(spark):
    import pyarrow.fs as pafs

    from riverbed.streaming.records import read_greetings
    from riverbed.streaming.telemetry import read_decoded
    from riverbed.streaming.wordcount import read_count_updates

    work = work_dir(spark, "test-empty")
    fs, base = pafs.FileSystem.from_uri(f"{work}/landing")
    fs.create_dir(base, recursive=True)
    text = topic_text(read_topic(spark, f"{work}/landing", stream=True))
    start_running_word_count(text, "value", f"{work}/counts", f"{work}/ck").awaitTermination()
    assert read_count_updates(spark, f"{work}/counts").count() == 0
    assert latest_counts(read_count_updates(spark, f"{work}/counts")).columns == ["word", "count", "value"]
    start_greeting_stream(read_topic(spark, f"{work}/landing", stream=True), f"{work}/greet", f"{work}/ck2").awaitTermination()
    assert read_greetings(spark, f"{work}/greet").count() == 0
    start_telemetry_stream(read_topic(spark, f"{work}/landing", stream=True), f"{work}/tel", f"{work}/ck3").awaitTermination()
    assert read_decoded(spark, f"{work}/tel").count() == 0


def test_micro_batches_are_bounded(spark):
    work = work_dir(spark, "test-bound")
    landing = f"{work}/landing"
    for i in range(3):
        _land(spark, landing, [(0, i, b"w")])
    text = topic_text(read_topic(spark, landing, stream=True, max_per_trigger=1))
    start_running_word_count(text, "value", f"{work}/counts", f"{work}/ck").awaitTermination()
    batches = _batches(spark, f"{work}/counts")
    assert list(batches.values()) == [[("w", 1)], [("w", 2)], [("w", 3)]]


def test_state_partitions_are_sized_for_streams(spark):
    import os

    work = work_dir(spark, "test-state-partitions")
    landing = f"{work}/landing"
    _land(spark, landing, [(0, 0, b"a b")])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    text = topic_text(read_topic(spark, landing, stream=True))
    start_running_word_count(text, "value", f"{work}/counts", f"{work}/ck", state_partitions=3).awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    state = f"{work}/ck/state/0".removeprefix("file:")
    assert len([d for d in os.listdir(state) if d.isdigit()]) == 3


def test_changelog_writes_the_state_of_its_own_words(spark):
    work = work_dir(spark, "test-state-size")
    landing = f"{work}/landing"
    written = []
    for wave, text in enumerate([b" ".join(b"w%d" % n for n in range(500)), b" ".join(b"w%d w%d" % (n, n) for n in range(10))]):
        _land(spark, landing, [(0, wave, text)])
        query = start_word_count_changelog(
            topic_text(read_topic(spark, landing, stream=True)), "value", f"{work}/log", f"{work}/ck"
        )
        query.awaitTermination()
        counts = [o["numRowsUpdated"] for p in query.recentProgress for o in p["stateOperators"] if o["operatorName"] == "stateStoreSave"]
        written.append(sum(counts))
    assert written == [500, 10]
    assert _batches(spark, f"{work}/log")[1] == sorted((f"w{n}", c) for n in range(10) for c in (2, 3))


def test_replayed_telemetry_batch_is_published_once(spark):
    import pyarrow.fs as pafs

    work = work_dir(spark, "test-replay")
    packet = bytearray(324)
    rows = [(None, packet, "telemetry-raw", 0, n, None, 0) for n in range(5)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(f"{work}/landing")
    for attempt in range(2):
        start_telemetry_stream(read_topic(spark, f"{work}/landing", stream=True), f"{work}/out", f"{work}/ck").awaitTermination()
        if attempt == 0:
            # Without its commit the batch runs again, as after a crash between writing and committing.
            fs, base = pafs.FileSystem.from_uri(f"{work}/ck" if "://" in work or work.startswith("file:") else f"file://{work}/ck")
            fs.delete_file(f"{base}/commits/0")
            for crc in [f for f in fs.get_file_info(pafs.FileSelector(f"{base}/commits")) if f.base_name.startswith(".0")]:
                fs.delete_file(crc.path)
    assert spark.read.parquet(f"{work}/out/topic").count() == 5


def test_snapshots_and_state_hold_the_latest_counts(spark):
    from riverbed.streaming.snapshots import counts_in_checkpoint, read_latest_counts

    work = work_dir(spark, "test-snapshots")
    landing, total = f"{work}/landing", {}
    for wave in range(5):
        _land(spark, landing, [(0, wave, b"a b%d" % (wave % 2))])
        text = topic_text(read_topic(spark, landing, stream=True))
        start_running_word_count(text, "value", f"{work}/counts", f"{work}/ck", snapshot_every=2).awaitTermination()
        for word in ("a", f"b{wave % 2}"):
            total[word] = total.get(word, 0) + 1
        latest = read_latest_counts(spark, f"{work}/counts")
        assert {r.word: r["count"] for r in latest.collect()} == total
        assert {r.word: r["count"] for r in counts_in_checkpoint(spark, f"{work}/ck").collect()} == total
    assert {r.word: r["count"] for r in counts_in_checkpoint(spark, f"{work}/ck", 1).collect()} == {"a": 2, "b0": 1, "b1": 1}
    # The snapshot after batch 3 and batch 4 are all that is opened.
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "(batch_id#" in plan and "> 3)" in plan and "= 3)" in plan


def test_live_states_across_restarts(spark):
    from datetime import datetime

    from riverbed.streaming.livestate import read_live_states, start_live_states

    work = work_dir(spark, "test-live")
    assert read_live_states(spark, f"{work}/rigs").count() == 0
    # Made-up packets: only the number of the race position differs; one is too short and one has no key.
    packet = lambda place, size=323: bytearray(314) + bytearray([place]) + bytearray(size - 315)
    day = lambda n: datetime(2026, 5, n)
    waves = [
        [(b"a", 0, 5, day(4), packet(1)), (b"a", 1, 1, day(4), packet(2)), (b"b", 0, 6, day(4), packet(3))],
        # An earlier packet that arrives late, and a newer one with an earlier time.
        [(b"a", 0, 2, day(9), packet(4)), (b"b", 0, 8, day(3), packet(5)), (None, 0, 9, day(4), packet(6))],
        [(b"b", 0, 8, day(3), packet(5)), (b"a", 0, 10, day(9), packet(7, 322)), (b"A", 0, 11, day(4), packet(8))],
    ]
    for wave in waves:
        rows = [(bytearray(k) if k else None, v, "telemetry-raw", p, o, t, 0) for k, p, o, t, v in wave]
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        stream = read_topic(spark, f"{work}/landing", stream=True)
        start_live_states(stream, f"{work}/rigs", f"{work}/ck", snapshot_every=2).awaitTermination()
    got = read_live_states(spark, f"{work}/rigs")
    assert {(r.rig, r.partition, r.offset, r.racePos) for r in got.collect()} == {("a", 0, 5, 1), ("a", 1, 1, 2), ("b", 0, 8, 5), ("A", 0, 11, 8)}
    assert got.where("rig = 'b' and date(seen_at) = '2026-05-03'").count() == 1
