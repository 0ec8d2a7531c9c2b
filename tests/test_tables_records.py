"""Greeting and record jobs on the landed tables, checked against row-by-row Python."""

from __future__ import annotations

import brute
from riverbed.plans import greeting, records


def _greetings(tables, prefix="Hello, "):
    out = []
    for r in brute.unique_records(tables, "user_topic"):
        name = brute.decode(r["value"])
        out.append((r["partition"], r["offset"], prefix + ("null" if name is None else name)))
    return sorted(out)


def test_greet_users(spark, tables):
    assert sorted(tuple(r) for r in greeting.greet_users(spark, tables).collect()) == _greetings(tables)


def test_greet_customers(spark, tables):
    want = sorted(
        (c["c_custkey"], "Hello, " + ("null" if c["c_name"] is None else c["c_name"]))
        for c in brute.rows(tables, "customer")
    )
    assert sorted(tuple(r) for r in greeting.greet_customers(spark, tables).collect()) == want


def test_actions_and_processors(spark, tables):
    want = _greetings(tables)
    assert sorted(tuple(r) for r in greeting.greeting_job(spark, tables).collect()) == want
    assert sorted(tuple(r) for r in greeting.foreach_record(spark, tables).collect()) == want
    assert sorted(tuple(r) for r in greeting.greeting_stream(spark, tables).collect()) == want
    processed = sorted(tuple(r) for r in greeting.process_records(spark, tables).collect())
    assert processed == _greetings(tables, "Processor) Hello, ")


def test_read_records(spark, tables):
    want = sorted(
        (r["partition"], r["offset"], brute.decode(r["key"]), brute.decode(r["value"]))
        for r in brute.rows(tables, "text_topic")
    )
    got = sorted((r.partition, r.offset, r.key, r.value) for r in records.read_records(spark, tables).collect())
    assert got == want


def test_publish_records(spark, tables):
    want = sorted(
        (
            (
                None if r["key"] is None else brute.decode(r["key"]).encode("utf-8"),
                None if r["value"] is None else brute.decode(r["value"]).encode("utf-8"),
            )
            for r in brute.unique_records(tables, "user_topic")
        ),
        key=repr,
    )
    got = [
        (None if r.key is None else bytes(r.key), None if r.value is None else bytes(r.value))
        for r in records.publish_records(spark, tables).collect()
    ]
    assert sorted(got, key=repr) == want


def test_dedupe_redelivered(spark, tables):
    got = records.dedupe_redelivered_records(spark, tables).collect()
    ids = [(r.topic, r.partition, r.offset) for r in got]
    assert len(ids) == len(set(ids)) == len(brute.unique_records(tables, "iplog_topic"))


def test_invalid_utf8(spark, tables):
    want = set()
    for name in ("text_topic", "iplog_topic", "user_topic"):
        for r in brute.unique_records(tables, name):
            for field in ("key", "value"):
                b = r[field]
                if b is None:
                    continue
                try:
                    bytes(b).decode("utf-8")
                except UnicodeDecodeError:
                    want.add((r["topic"], r["partition"], r["offset"], field))
    got = {tuple(r) for r in records.invalid_utf8_records(spark, tables).collect()}
    assert got == want
