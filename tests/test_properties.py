"""Property tests: the Spark operators against direct Python rules on random input."""

from __future__ import annotations

import math

import brute
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from riverbed.functions.iplog import DEFAULT_BLOCKLIST
from riverbed.functions.text import word_tokens
from riverbed.operators import blocklist as B
from riverbed.operators.telemetry import decode_packets
from riverbed.operators.words import count_changelog, count_words
from riverbed.sources.topics import TOPIC_SCHEMA

FAST = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@FAST
@given(st.lists(st.binary(min_size=323, max_size=340), min_size=1, max_size=30))
def test_decoder_equals_struct_unpack(spark, blobs):
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(blobs)], "offset bigint, packet binary")
    got = {r.offset: r for r in decode_packets(df, keep=["offset"]).collect()}
    for i, b in enumerate(blobs):
        want = brute.decode_packet(b)
        for name, value in want.items():
            g = got[i][name]
            assert g == value or (isinstance(value, float) and math.isnan(value) and math.isnan(g))


LINE_PARTS = st.sampled_from(["10", "11", "010", "224", " ", ".", "..", "x", "\t", "::1", "198", ""])


@FAST
@given(st.lists(st.lists(LINE_PARTS, max_size=6).map("".join), min_size=1, max_size=40))
def test_fixed_filter_equals_semi_join(spark, lines):
    rows = [(None, bytearray(s.encode()), "t", 0, i, None, 0) for i, s in enumerate(lines)]
    raw = spark.createDataFrame(rows, TOPIC_SCHEMA)
    blocklist = spark.createDataFrame([(p,) for p in DEFAULT_BLOCKLIST], "prefix string")
    fixed = sorted(tuple(r) for r in B.filter_blocklisted(raw).collect())
    joined = sorted(tuple(r) for r in B.blocklist_semi_join(raw, blocklist).collect())
    assert fixed == joined
    assert [r[1] for r in fixed] == sorted(i for i, s in enumerate(lines) if brute.prefix(s) in brute.BLOCKLIST)


TEXT = st.text(alphabet=st.sampled_from(list("ab Σσİi.,’-_²é‍́ \t가")), max_size=25)


@FAST
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=20))
def test_tokens_and_changelog(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r.t for r in df.select(word_tokens("text").alias("t")).collect()]
    assert got == [None if t is None else brute.tokens(t) for t in texts]
    counts = count_words(df, "text")
    want = brute.word_counts(texts)
    assert {r.word: r["count"] for r in counts.collect()} == dict(want)
    log = count_changelog(counts, chunk=3).collect()
    top = {}
    for r in log:
        top[r.word] = max(top.get(r.word, 0), r["count"])
    assert top == dict(want)
    assert len(log) == sum(want.values())


# Made-up byte pieces, some deliberately ill-formed UTF-8 (lone lead bytes,
# an encoded surrogate, truncated sequences).
BYTE_PARTS = st.sampled_from([b" ", b".", b"10", b"\xff", b"\xe2\x82", b"\xc3\xa9", b"\xed\xa0\x80", b"x", b"\t", b"\xf0\x9f"])


@FAST
@given(st.lists(st.lists(BYTE_PARTS, max_size=8).map(b"".join), min_size=1, max_size=40))
def test_prefix_of_bytes_equals_prefix_of_decoded(spark, blobs):
    from riverbed.functions.iplog import ip_prefix, ip_prefix_of_bytes
    from riverbed.functions.text import decode_utf8

    df = spark.createDataFrame([(bytearray(b),) for b in blobs], "v binary")
    rows = df.select(ip_prefix_of_bytes("v").alias("a"), ip_prefix(decode_utf8("v")).alias("b")).collect()
    assert all(r.a == r.b for r in rows)
    assert [r.b for r in rows] == [brute.prefix(brute.decode(b)) for b in blobs]
