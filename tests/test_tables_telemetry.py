"""Telemetry jobs on the landed tables, checked against struct-based Python decoding."""

from __future__ import annotations

import math

import brute
import pytest
from riverbed.functions.telemetry import FIELD_NAMES
from riverbed.streaming.livestate import STATE_FIELDS
from riverbed.plans import telemetry


@pytest.fixture(scope="module")
def packets(tables):
    return brute.unique_records(tables, "packet_topic")


@pytest.fixture(scope="module")
def expected(packets):
    out = {}
    for r in packets:
        v = r["value"]
        if v is not None and len(v) >= 323:
            out[(r["partition"], r["offset"])] = brute.decode_packet(bytes(v))
    return out


def test_read_packets(spark, tables, packets):
    got = sorted((r.partition, r.offset, None if r.packet is None else bytes(r.packet)) for r in telemetry.read_packets(spark, tables).collect())
    want = sorted((r["partition"], r["offset"], None if r["value"] is None else bytes(r["value"])) for r in packets)
    assert got == want


def test_decode_telemetry(spark, tables, expected):
    got = {(r.partition, r.offset): r.asDict() for r in telemetry.decode_telemetry(spark, tables).collect()}
    assert set(got) == set(expected)
    for key, want in expected.items():
        row = got[key]
        for name in FIELD_NAMES:
            assert brute.same_float(row[name], want[name]), (key, name, row[name], want[name])


def test_packet_rejects(spark, tables, packets):
    want = sorted(
        (r["partition"], r["offset"], None if r["value"] is None else len(r["value"]),
         "null" if r["value"] is None else "short")
        for r in packets
        if r["value"] is None or len(r["value"]) < 323
    )
    got = sorted(tuple(r) for r in telemetry.packet_rejects(spark, tables).collect())
    assert got == want


def test_json_sinks(spark, tables, expected):
    job = {(r.partition, r.offset): r.json for r in telemetry.telemetry_ingest_job(spark, tables).collect()}
    assert set(job) == set(expected)
    for key, text in job.items():
        assert brute.json_equal(text, expected[key])
    messages = telemetry.publish_json(spark, tables).collect()
    assert sorted((m.partition, m.offset) for m in messages) == sorted(expected)
    for m in messages:
        assert m.key is None
        assert brute.json_equal(bytes(m.value).decode("utf-8"), expected[(m.partition, m.offset)])
    lines = [r.value for r in telemetry.archive_jsonl(spark, tables).collect()]
    assert sorted(lines) == sorted(job.values())


def test_fan_out(spark, tables, expected):
    got = {r.sink: (r.rows, r.packets) for r in telemetry.fan_out(spark, tables).collect()}
    n = len(expected)
    assert got["archive"] == (n, n)
    assert got["topic"][1] == n and got["topic"][0] >= n


def test_decode_stream_equals_batch(spark, tables, expected):
    rows = telemetry.decode_telemetry_stream(spark, tables).collect()
    assert len(rows) == len(expected)
    for r in rows:
        want = expected[(r.partition, r.offset)]
        for name in FIELD_NAMES:
            assert brute.same_float(r[name], want[name])
    ingest = telemetry.telemetry_ingest_stream(spark, tables).collect()
    assert sorted((r.partition, r.offset) for r in ingest) == sorted(expected)


def test_live_states(spark, tables):
    newest = {}
    for r in brute.unique_records(tables, "packet_topic"):
        if r["key"] is not None and r["value"] is not None and len(r["value"]) >= 323:
            rig = (r["partition"], bytes(r["key"]))
            newest[rig] = max(newest.get(rig, r), r, key=lambda x: x["offset"])
    rows = {(r.partition, r.offset): r for r in telemetry.rig_live_state_stream(spark, tables).collect()}
    assert set(rows) == {(r["partition"], r["offset"]) for r in newest.values()}
    for r in newest.values():
        got, want = rows[r["partition"], r["offset"]], brute.decode_packet(bytes(r["value"]))
        assert got.rig == brute.decode(r["key"])
        assert all(brute.same_float(got[name], want[name]) for name in STATE_FIELDS)


def test_nan_speed_is_json_null(spark, tables, expected):
    nan_keys = [k for k, v in expected.items() if math.isnan(v["speed"])]
    if not nan_keys:
        pytest.skip("no NaN speed in these tables")
    job = {(r.partition, r.offset): r.json for r in telemetry.telemetry_ingest_job(spark, tables).collect()}
    for k in nan_keys:
        assert '"speed":null' in job[k]


def test_rig_summary(spark, tables, packets):
    groups = {}
    for r in packets:
        v = r["value"]
        if v is None or len(v) < 323:
            continue
        rig = brute.decode(r["key"])
        groups.setdefault(rig, []).append(brute.decode_packet(bytes(v)))

    def finite(x):
        return not (math.isnan(x) or math.isinf(x))

    got = {r.rig: r for r in telemetry.rig_summary(spark, tables).collect()}
    assert set(got) == set(groups)
    for rig, rows in groups.items():
        g = got[rig]
        racing = [p for p in rows if p["gameOn"] == 1]
        assert g.packets == len(rows)
        assert g.race_on_packets == len(racing)
        assert g.laps == len({p["lapNumber"] for p in racing})
        best = [p["bestLap"] for p in rows if finite(p["bestLap"]) and p["bestLap"] > 0]
        assert g.best_lap == (min(best) if best else None)
        speeds = [p["speed"] for p in rows if finite(p["speed"])]
        assert g.top_speed == (max(speeds) if speeds else None)
        race_speeds = [p["speed"] for p in racing if finite(p["speed"])]
        if race_speeds:
            assert math.isclose(g.mean_race_speed, sum(race_speeds) / len(race_speeds), rel_tol=1e-9, abs_tol=1e-9)
        else:
            assert g.mean_race_speed is None
        travel = [p["travel"] for p in rows if finite(p["travel"])]
        assert g.distance == (max(travel) if travel else None)
