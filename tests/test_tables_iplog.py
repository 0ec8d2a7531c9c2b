"""IP blocklist jobs on the landed tables, checked against row-by-row Python."""

from __future__ import annotations

from collections import Counter

import brute
from riverbed.operators.prefixtable import filter_landed, land_by_prefix, landed_records
from riverbed.plans import iplog


def _log_records(tables):
    return brute.unique_records(tables, "iplog_topic")


def test_extract_ip_prefix(spark, tables):
    got = {(r.partition, r.offset): r.prefix for r in iplog.extract_ip_prefix(spark, tables).collect()}
    want = {(r["partition"], r["offset"]): brute.prefix(brute.decode(r["value"])) for r in _log_records(tables)}
    assert got == want


def test_filter_blocklisted_and_job(spark, tables):
    want = sorted(
        (r["partition"], r["offset"], brute.decode(r["key"]), brute.decode(r["value"]))
        for r in _log_records(tables)
        if brute.prefix(brute.decode(r["value"])) in brute.BLOCKLIST
    )
    got = sorted(tuple(r) for r in iplog.filter_blocklisted(spark, tables).collect())
    assert got == want
    job = sorted(tuple(r) for r in iplog.ip_blocklist_filter_job(spark, tables).collect())
    assert job == want
    assert sorted(tuple(r) for r in iplog.prefix_table_job(spark, tables).collect()) == want


def test_semi_join_and_hits(spark, tables):
    entries = {r["prefix"] for r in brute.rows(tables, "ip_blocklist") if r["prefix"] is not None}
    kept = [
        r for r in _log_records(tables) if brute.prefix(brute.decode(r["value"])) in entries
    ]
    want = sorted((r["partition"], r["offset"], brute.decode(r["key"]), brute.decode(r["value"])) for r in kept)
    got = sorted(tuple(r) for r in iplog.blocklist_semi_join(spark, tables).collect())
    assert got == want
    hits = Counter(brute.prefix(brute.decode(r["value"])) for r in kept)
    want_hits = {e: hits.get(e, 0) for e in entries}
    got_hits = {r.prefix: r.hits for r in iplog.blocklist_hits_by_prefix(spark, tables).collect()}
    assert got_hits == want_hits
    assert sum(got_hits.values()) == len(got)


def test_blocklist_stream_equals_semi_join(spark, tables):
    streamed = sorted(tuple(r) for r in iplog.ip_blocklist_filter_stream(spark, tables).collect())
    batch = sorted(tuple(r) for r in iplog.blocklist_semi_join(spark, tables).collect())
    assert streamed == batch


def test_log_lines_and_blocklist_job(spark, tables):
    want = []
    for f in brute.rows(tables, "log_files"):
        for i, line in enumerate(brute.log_lines(f["content"]), start=1):
            want.append((f["path"], i, None, line))
    got = sorted(tuple(r) for r in iplog.ingest_log_lines(spark, tables).collect())
    assert got == sorted(want)
    kept = sorted((p, n, v) for p, n, _k, v in want if brute.prefix(v) in brute.BLOCKLIST)
    assert sorted(tuple(r) for r in iplog.log_files_blocklist_job(spark, tables).collect()) == kept


def test_ip_filter_events(spark, tables):
    want = []
    for e in brute.rows(tables, "events"):
        ids = (e["event_id"], e["user_id"])
        if None in ids or e["event_type"] is None:
            continue

        def rem(a, b):
            r = abs(a) % b
            return r if a >= 0 else -r

        line = (
            f"{rem(e['event_id'] * 31 + e['user_id'], 256)}.{rem(e['user_id'], 256)}.0."
            f"{rem(e['event_id'], 256)} - - GET /{e['event_type']}"
        )
        if brute.prefix(line) in brute.BLOCKLIST:
            want.append((e["event_id"], line))
    got = sorted(tuple(r) for r in iplog.ip_filter_events(spark, tables).collect())
    assert got == sorted(want)


def test_prefix_table_reads_a_fraction(spark, tables, tmp_path):
    raw = spark.read.parquet(f"{tables}/iplog_topic.parquet")
    land_by_prefix(raw, f"{tmp_path}/log", files=16)
    total, records = raw.count(), _log_records(tables)
    for prefix in ("10", "198", "no such prefix"):
        want = {(r["partition"], r["offset"]) for r in records if brute.prefix(brute.decode(r["value"])) == prefix}
        assert {(r.partition, r.offset) for r in filter_landed(spark, f"{tmp_path}/log", [prefix]).collect()} == want
        found = landed_records(spark, f"{tmp_path}/log", [prefix])
        rows = len(found.collect())
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        # Besides the rows that match, at most the rest of the two files at the ends of their range.
        assert rows <= scan.metrics().apply("numOutputRows").value() <= rows + total * 3 / 16
