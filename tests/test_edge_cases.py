"""Edge cases of each rule, on small rows built here."""

from __future__ import annotations

import json
import math
import random
import struct

import brute
import pytest
from riverbed.functions.encoding import bytes_to_long, long_to_bytes
from riverbed.functions.iplog import ip_prefix
from riverbed.functions.text import decode_utf8, word_tokens
from riverbed.functions.telemetry import FIELD_NAMES
from riverbed.operators import blocklist as B
from riverbed.operators.greetings import PROCESSOR_GREETING, greet_users
from riverbed.operators.hooks import GREETING_SCHEMA, GreetingProcessor, process_records
from riverbed.operators.telemetry import decode_packets, packet_rejects, telemetry_json
from riverbed.operators.words import count_changelog, count_words
from riverbed.sources.logfiles import log_lines
from riverbed.sources.topics import TOPIC_SCHEMA

TOKEN_CASES = [
    ("a.", ["a"]),
    (" a", ["", "a"]),
    ("", [""]),
    ("...", []),
    ("“Hi,” x.", ["", "hi", "x"]),
    ("cat’s", ["cat", "s"]),
    ("9,500-year-old", ["9", "500", "year", "old"]),
    ("a_b", ["a_b"]),
    ("Café 고양이", ["café", "고양이"]),
    ("x²y", ["x", "y"]),
    ("İx", ["i̇x"]),
    ("ΟΔΟΣ Σ", ["οδος", "σ"]),
    ("a‍b c‌d", ["a‍b", "c‌d"]),
    ("été", ["été"]),
    ("  \t ", []),
    (None, None),
]


def test_tokenizer_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOKEN_CASES], "text string")
    got = [r.toks for r in df.select(word_tokens("text").alias("toks")).collect()]
    assert got == [want for _, want in TOKEN_CASES]


PREFIX_CASES = [
    ("10.1.2.3 - -", "10"),
    ("100.1.2.3 x", "100"),
    ("010.1.1.1", "010"),
    ("10", "10"),
    ("10 x.y", "10"),
    ("10.evil", "10"),
    ("10\tx", "10\tx"),
    (" 10.1.1.1", ""),
    ("::1 x", "::1"),
    ("... x", None),
    ("", ""),
    ("   ", None),
    (".10 x", ""),
    ("..", None),
    (None, None),
]


def test_prefix_cases(spark):
    df = spark.createDataFrame([(v,) for v, _ in PREFIX_CASES], "v string")
    got = [r.p for r in df.select(ip_prefix("v").alias("p")).collect()]
    assert got == [want for _, want in PREFIX_CASES]


def _topic(spark, values, keys=None):
    keys = keys or [None] * len(values)
    rows = [
        (k if k is None else bytearray(k), v if v is None else bytearray(v), "t", 0, i, None, 0)
        for i, (k, v) in enumerate(zip(keys, values))
    ]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_filter_keeps_key_and_value(spark):
    # Made-up log lines and gateway key for the test; the last line holds
    # deliberately corrupted (invalid UTF-8) bytes after its prefix.
    values = [b"10.1.2.3 - -", b"100.1.2.3 x", b"010.1.1.1", b"10", b"10 x.y", b"10.evil", b"10\tx",
              b" 10.1.1.1", b"::1 x", b"... x", b"", b"   ", None, b"12.\xff\xfe x"]
    keys = [b"gw-1"] + [None] * (len(values) - 1)
    raw = _topic(spark, values, keys)
    got = sorted((r.offset, r.key, r.value) for r in B.filter_blocklisted(raw).collect())
    assert got == [(0, "gw-1", "10.1.2.3 - -"), (3, None, "10"), (4, None, "10 x.y"), (5, None, "10.evil"),
                   (13, None, "12.�� x")]


def test_semi_join_repeats_and_empty_entry(spark):
    raw = _topic(spark, [b"10.1.1.1", b" 1.1.1.1", b"", b"11.2", b".5 x", b"   "])
    blocklist = spark.createDataFrame([("10",), ("10",), ("",), (None,), (" 11",)], "prefix string")
    got = sorted(r.offset for r in B.blocklist_semi_join(raw, blocklist).collect())
    assert got == [0, 1, 2, 4]
    hits = {r.prefix: r.hits for r in B.blocklist_hits(raw, blocklist).collect()}
    assert hits == {"10": 1, "": 3, " 11": 0}


def test_redelivered_copies_count_once(spark):
    raw = _topic(spark, [b"10.1.1.1", b"10.1.1.1"])
    doubled = raw.unionByName(raw.where("offset = 0"))
    assert doubled.count() == 3
    assert sorted(r.offset for r in B.filter_blocklisted(doubled).collect()) == [0, 1]


def test_utf8_repair(spark):
    # Deliberately corrupted byte strings, made up for the test.
    cases = [
        (b"a\xff\xfeb", "a��b"),
        (b"\xed\xa0\x80x", "���x"),
        (b"\xc0\x80", "��"),
        (b"\xe2\x82", "�"),
        (b"\xe2\x82\xac", "€"),
        (b"", ""),
        (None, None),
    ]
    df = spark.createDataFrame([(None if b is None else bytearray(b),) for b, _ in cases], "b binary")
    got = [r.s for r in df.select(decode_utf8("b").alias("s")).collect()]
    assert got == [want for _, want in cases]
    for b, want in cases:
        if b is not None:
            assert b.decode("utf-8", errors="replace") == want


def test_log_line_breaks(spark):
    files = [
        ("a", b"a\r\nb\rc\n\nd"),
        ("b", b"\xef\xbb\xbf10.1.1.1 x\r\n"),
        ("c", b""),
        ("d", None),
        ("e", b"\n"),
        ("f", b"x\r\r\ny"),
    ]
    df = spark.createDataFrame([(p, None if c is None else bytearray(c)) for p, c in files], "path string, content binary")
    got = sorted((r.path, r.line_no, r.value) for r in log_lines(df).collect())
    assert got == [
        ("a", 1, "a"), ("a", 2, "b"), ("a", 3, "c"), ("a", 4, ""), ("a", 5, "d"),
        ("b", 1, "﻿10.1.1.1 x"),
        ("e", 1, ""),
        ("f", 1, "x"), ("f", 2, ""), ("f", 3, "y"),
    ]
    assert all(r.key is None for r in log_lines(df).collect())


def test_count_bytes(spark):
    df = spark.createDataFrame([(258,), (0,), (-1,), (2**63 - 1,)], "n bigint")
    rows = df.select("n", long_to_bytes("n").alias("b")).select("n", "b", bytes_to_long("b").alias("back")).collect()
    for r in rows:
        assert bytes(r.b) == r.n.to_bytes(8, "big", signed=True)
        assert r.back == r.n
    assert bytes(rows[0].b) == bytes.fromhex("0000000000000102")


def test_greetings_keep_names_as_given(spark):
    # Made-up user names; the last one is a deliberately invalid UTF-8 byte.
    raw = _topic(spark, [b"ada", None, b"", b"  Bo ", b"\xff"])
    got = sorted((r.offset, r.greeting) for r in greet_users(raw).collect())
    assert got == [(0, "Hello, ada"), (1, "Hello, null"), (2, "Hello, "), (3, "Hello,   Bo "), (4, "Hello, �")]
    records = raw.select("partition", "offset", decode_utf8("value").alias("value"))
    processed = sorted((r.offset, r.greeting) for r in process_records(records, GreetingProcessor, GREETING_SCHEMA).collect())
    assert processed[1] == (1, PROCESSOR_GREETING + "null")
    assert processed[0] == (0, PROCESSOR_GREETING + "ada")


def test_processor_that_forwards_nothing(spark):
    class _Silent:
        def process(self, batch):
            return None

    records = _topic(spark, [b"a", b"b"]).select("partition", "offset", decode_utf8("value").alias("value"))
    assert process_records(records, _Silent, GREETING_SCHEMA).count() == 0


def _packet(spark, blobs):
    rows = [(i, None if b is None else bytearray(b)) for i, b in enumerate(blobs)]
    return spark.createDataFrame(rows, "offset bigint, packet binary")


def _hand_packed() -> bytes:
    """A packet with a different value in every field, written at literal offsets."""
    buf = bytearray(324)
    struct.pack_into("<i", buf, 0, 1)
    struct.pack_into("<I", buf, 4, 3_000_000_000)
    for k, off in enumerate(range(8, 68, 4)):
        struct.pack_into("<f", buf, off, 1.5 + k)
    for k, off in enumerate(range(212, 232, 4)):
        struct.pack_into("<i", buf, off, -100 - k)
    for k, off in enumerate(range(244, 312, 4)):
        struct.pack_into("<f", buf, off, -0.25 - k)
    struct.pack_into("<h", buf, 312, -1234)
    for k, off in enumerate(range(314, 320)):
        struct.pack_into("<B", buf, off, 200 + k)
    for k, off in enumerate(range(320, 323)):
        struct.pack_into("<b", buf, off, -120 + k)
    return bytes(buf)


def test_decode_hand_packed(spark):
    packed = _hand_packed()
    row = decode_packets(_packet(spark, [packed]), keep=["offset"]).collect()[0]
    values = [row[n] for n in FIELD_NAMES]
    expected = (
        [1, 3_000_000_000]
        + [1.5 + k for k in range(15)]
        + [-100 - k for k in range(5)]
        + [-0.25 - k for k in range(17)]
        + [-1234]
        + [200 + k for k in range(6)]
        + [-120 + k for k in range(3)]
    )
    assert values == expected


def test_decode_lengths_and_special_bytes(spark):
    # Packets made up for the test, with bytes set at literal offsets.
    zero = bytes(323)
    skipped = bytearray(324)
    skipped[68:212] = b"\xff" * 144
    skipped[232:244] = b"\xff" * 12
    special = bytearray(323)
    special[4:8] = b"\xff\xff\xff\xff"
    special[312:314] = b"\xff\xff"
    special[315] = 0xFF
    special[320] = 0x80
    special[256:260] = bytes.fromhex("CDCCCC3D")
    nan = bytearray(323)
    nan[256:260] = bytes.fromhex("0000C07F")
    long_one = bytes(_hand_packed()) + b"\x01" * 76
    blobs = [zero, bytes(skipped), bytes(special), bytes(nan), long_one, _hand_packed(), b"", b"\x00" * 6, bytes(322), None]
    df = _packet(spark, blobs)
    decoded = {r.offset: r for r in decode_packets(df, keep=["offset"]).collect()}
    assert sorted(decoded) == [0, 1, 2, 3, 4, 5]
    assert all(decoded[0][n] == 0 for n in FIELD_NAMES)
    assert all(decoded[1][n] == 0 for n in FIELD_NAMES)
    assert decoded[2].timestamp == 4294967295
    assert decoded[2].lapNumber == -1
    assert decoded[2].accel == 255 and decoded[2].steer == -128
    assert decoded[2].speed == 0.10000000149011612
    assert math.isnan(decoded[3].speed)
    assert [decoded[4][n] for n in FIELD_NAMES] == [decoded[5][n] for n in FIELD_NAMES]
    rejects = sorted(tuple(r) for r in packet_rejects(df, keep=["offset"]).collect())
    assert rejects == [(6, 0, "short"), (7, 6, "short"), (8, 322, "short"), (9, None, "null")]
    rendered = {r.offset: json.loads(r.json) for r in telemetry_json(decode_packets(df, keep=["offset"]), keep=["offset"]).collect()}
    assert rendered[3]["speed"] is None
    assert list(rendered[3]) == list(FIELD_NAMES)
    assert rendered[2]["speed"] == 0.10000000149011612


def test_changelog_chunks(spark):
    counts = spark.createDataFrame([("a", 5), ("b", 1), ("c", 0)], "word string, count bigint")
    got = sorted(tuple(r) for r in count_changelog(counts, chunk=2).collect())
    assert got == [("a", 1), ("a", 2), ("a", 3), ("a", 4), ("a", 5), ("b", 1)]


def test_count_words_handles_null_and_empty(spark):
    df = spark.createDataFrame([("a b a",), (None,), ("",), ("...",), (" a",)], "text string")
    got = {r.word: r["count"] for r in count_words(df, "text").collect()}
    assert got == {"a": 3, "b": 1, "": 2}


@pytest.mark.parametrize("entries", [("10",), ("10", "11", "12")])
def test_event_lines(spark, entries):
    events = spark.createDataFrame(
        [(1, 9, "view"), (2, None, "view"), (-3, 5, "x")], "event_id bigint, user_id bigint, event_type string"
    )
    lines = {r.event_id: r.line for r in B.event_log_lines(events).collect()}
    assert lines == {1: "40.9.0.1 - - GET /view", 2: None, -3: "-88.5.0.-3 - - GET /x"}
    assert B.filter_event_lines(events, entries).count() == 0


def test_read_log_files_from_a_folder(spark):
    import pyarrow.fs as pafs

    from riverbed.session import work_dir
    from riverbed.sources.logfiles import read_log_files

    folder = work_dir(spark, "test-logs")
    fs, base = pafs.FileSystem.from_uri(folder)
    fs.create_dir(base + "/2026", recursive=True)
    # Made-up access-log lines for the test.
    for name, data in [("2026/a.log", b"10.0.0.1 - -\r\n11.0.0.2 x\rz"), ("b.log", b""), ("b.log.1", b"\n\n")]:
        with fs.open_output_stream(f"{base}/{name}") as out:
            out.write(data)
    files = read_log_files(spark, folder)
    assert set(files.columns) == {"path", "modified_at", "content"}
    got = sorted((r.path.rsplit("/", 1)[-1], r.line_no, r.value) for r in log_lines(files).collect())
    assert got == [("a.log", 1, "10.0.0.1 - -"), ("a.log", 2, "11.0.0.2 x"), ("a.log", 3, "z"),
                   ("b.log.1", 1, ""), ("b.log.1", 2, "")]


def test_only_the_asked_fields_are_decoded(spark):
    from riverbed.operators.telemetry import decode_packets

    df = spark.createDataFrame([(1, bytearray(256) + b"\x00\x00\x20\x41" + bytearray(64))], "id int, packet binary")
    got = decode_packets(df, keep=["id"], fields=["speed", "gameOn"])
    assert got.columns == ["id", "speed", "gameOn"]
    assert tuple(got.first()) == (1, 10.0, 0)


@pytest.mark.parametrize("size", [1, 2, 3, 7, 40])
def test_large_logs_are_split_by_range(spark, size):
    # Made up for the test, ill-formed bytes included: breaks and characters lie across the borders of ranges.
    contents = [b"a\r\nb\rc\n\nd", b"\r\n\r\n", b"\n", b"\r\r\n\n\r", "één\r\nlöng €€ line\r".encode(), b"\xef\xbb\xbfx\xff\xe2\x82\r\ny\xe2", b"", None]
    contents += [bytes(random.Random(seed).choices(b"\r\n\xe2\x82\xacab", k=50)) for seed in range(40)]
    rows = [(f"f{n}", None if c is None else bytearray(c)) for n, c in enumerate(contents)]
    rows.append(rows[4])
    got = log_lines(spark.createDataFrame(rows, "path string, content binary"), range_bytes=size).collect()
    want = [(path, n, None, line) for path, c in rows for n, line in enumerate(brute.log_lines(c), start=1)]
    assert sorted((r.path, r.line_no, r.value) for r in got) == sorted((p, n, v) for p, n, _, v in want)
