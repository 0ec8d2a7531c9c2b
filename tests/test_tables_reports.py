"""Reports over the landed topics, checked against row-by-row Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import brute
import pytest
from pyspark.sql import functions as F
from riverbed.operators.accesslog import access_log_fields, client_sessions, is_well_formed
from riverbed.operators.races import COMPARED_FIELDS, LAP_FIELDS, compare_laps, lap_summary
from riverbed.plans import iplog, telemetry, wordcount

LINE = re.compile(
    r'([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9:]{8} [+-][0-9]{4})\] "([^"]*)" ([0-9]{3}) (-|[0-9]{1,18}) "([^"]*)" "([^"]*)"'
)


def _entry(line):
    found = LINE.fullmatch(line or "")
    if not found:
        return None
    client, ident, user, stamp, request, status, size, referer, agent = found.groups()
    try:
        local = datetime.strptime(stamp[:20], "%d/%b/%Y:%H:%M:%S")
    except ValueError:
        return None
    offset = timedelta(hours=int(stamp[22:24]), minutes=int(stamp[24:]))
    if offset > timedelta(hours=18) or int(stamp[24:]) > 59:
        return None
    time = local + offset if stamp[21] == "-" else local - offset
    return client, ident, user, time, request, int(status), None if size == "-" else int(size), referer, agent


def _utc(t):
    return t.astimezone(timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def _naive(df, *names):
    """Times as text, which no session or Python time zone changes."""
    return df.withColumns({n: F.unix_micros(n) for n in names})


def _micros(t):
    return (_utc(t) - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def test_access_log_table(spark, tables, tmp_path):
    want = {}
    records = brute.unique_records(tables, "iplog_topic")
    for r in records:
        entry = _entry(brute.decode(r["value"]))
        if entry:
            want[(r["partition"], r["offset"])] = (*entry[:3], _micros(entry[3]), *entry[4:])
    rows = _naive(iplog.access_log_table_job(spark, tables, str(tmp_path)), "time").collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in rows} == want and len(rows) == len(want)
    assert spark.read.parquet(f"{tmp_path}/runs/*/records/well_formed=false").count() == len(records) - len(want)


def test_access_log_edges(spark):
    # Lines made up for this test, each off by one detail but the first three.
    good = 'a - - [29/Feb/2024:23:59:59 -0930] "" 200 - "" ""'
    lines = [good, good.replace("-0930", "+1800"), good.replace("a - -", 'a"\t [ -')]
    bad = [("2024", "2023"), ("23:59:59", "24:00:00"), ("-0930", "+1801"), ("Feb", "feb"), ("200 -", "200  -"), ("200", "２00"), ('"" ""', '""" ""')]
    lines += [good.replace(a, b, 1) for a, b in bad] + [good + "\n", " " + good, "", None]
    df = spark.createDataFrame([(n, x) for n, x in enumerate(lines)], "n int, line string")
    kept = df.where(is_well_formed(F.col("line"))).select("n", *access_log_fields(F.col("line")))
    got = {r.n: r for r in _naive(kept, "time").collect()}
    assert set(got) == {0, 1, 2}
    assert got[0].time == _micros(datetime(2024, 3, 1, 9, 29, 59)) and got[0].bytes is None and got[0].agent == ""
    assert got[1].time == _micros(datetime(2024, 2, 29, 5, 59, 59)) and got[2].client == 'a"\t'


def _sessions(records):
    times = defaultdict(list)
    for client, t in records:
        times[client].append(t)
    out = []
    for client, found in times.items():
        found.sort()
        begin = 0
        for n in range(1, len(found) + 1):
            if n == len(found) or found[n] - found[n - 1] > 30 * 60_000_000:
                out.append((client, found[begin], found[n - 1], n - begin, client.split(".")[0] in brute.BLOCKLIST))
                begin = n
    return Counter(out)


def test_client_sessions(spark, tables):
    records = []
    for r in brute.unique_records(tables, "iplog_topic"):
        client = (brute.decode(r["value"]) or "").split(" ")[0]
        if client:
            records.append((client, _micros(r["timestamp"])))
    got = _naive(iplog.client_sessions_job(spark, tables), "started", "ended").collect()
    assert Counter(tuple(r) for r in got) == _sessions(records)


def test_session_gap_is_exact(spark):
    minute = 60_000_000
    records = [("10.1", 0), ("10.1", 30 * minute), ("10.1", 60 * minute + 1), ("10", 5), ("10", 5), ("9", 29 * minute), ("9", 31 * minute)]
    df = spark.createDataFrame(records, "client string, t long").select("client", F.timestamp_micros("t").alias("timestamp"))
    got = _naive(client_sessions(df), "started", "ended").collect()
    assert Counter(tuple(r) for r in got) == _sessions(records) and len(got) == 4


def _finite(x):
    return not (math.isnan(x) or math.isinf(x))


def _decoded(tables, name):
    for r in brute.unique_records(tables, name):
        if r["value"] is not None and len(r["value"]) >= 323:
            yield r, brute.decode_packet(bytes(r["value"]))


def test_track_heatmap(spark, tables):
    cells = defaultdict(list)
    for name in ("packet_topic", "race_topic"):
        for _, p in _decoded(tables, name):
            if p["gameOn"] == 1 and _finite(p["speed"]) and abs(p["posX"]) < 1e6 and abs(p["posZ"]) < 1e6:
                cells[(math.floor(p["posX"] / 50), math.floor(p["posZ"] / 50))].append(p)
    got = {(r.cell_x, r.cell_z): r for r in telemetry.track_heatmap_job(spark, tables).collect()}
    assert set(got) == set(cells)
    for cell, found in cells.items():
        r = got[cell]
        assert r.packets == len(found) and r.top_speed == max(p["speed"] for p in found)
        assert math.isclose(r.mean_speed, sum(p["speed"] for p in found) / len(found), rel_tol=1e-9)
        assert math.isclose(r.braking_share, sum(p["brake"] > 0 for p in found) / len(found))


def _laps(packets, driven=None):
    """Laps of (partition, rig, offset, fields) rows; their race-on packets go into ``driven``."""
    rigs = defaultdict(list)
    for partition, rig, offset, p in packets:
        if rig is not None:
            rigs[(partition, rig)].append((offset, p))
    out = {}
    for (partition, rig), rows in rigs.items():
        rows = [p for _, p in sorted(rows, key=lambda x: x[0])]
        race, clock, places = 1, None, []
        for p in rows:
            if p["gameOn"] != 1:
                places.append(None)
                continue
            if _finite(p["currentRaceTime"]):
                race += clock is not None and clock - p["currentRaceTime"] > 5
                clock = p["currentRaceTime"]
            places.append((race, p["lapNumber"]))
        before, after, last = [], [], None
        for place in places:
            last = place or last
            before.append(last)
        last = None
        for place in reversed(places):
            last = place or last
            after.append(last)
        laps = defaultdict(list)
        for p, b, a in zip(rows, before, reversed(after)):
            if a and a == b:
                laps[a].append(p)
        for (race, lap), found in laps.items():
            on = [p for p in found if p["gameOn"] == 1]
            following = [p["lastLap"] for p in laps.get((race, lap + 1), []) if p["gameOn"] == 1 and _finite(p["lastLap"])]
            if driven is not None:
                driven[(partition, rig, race, lap)] = on
            top = max((p["speed"] for p in on if _finite(p["speed"])), default=None)
            out[(partition, rig, race, lap)] = (len(found), len(on) / len(found), top, following[0] if following else None)
    return out


def _by_lap(df):
    assert df.columns == ["partition", "rig", "race", "lap", "packets", "race_on_share", "top_speed", "lap_time"]
    return {tuple(r[:4]): tuple(r[4:]) for r in df.collect()}


def test_rig_laps(spark, tables):
    packets = [(r["partition"], brute.decode(r["key"]), r["offset"], p) for r, p in _decoded(tables, "race_topic")]
    assert _by_lap(telemetry.rig_lap_summary(spark, tables)) == _laps(packets)


@pytest.mark.parametrize("block", [1, 3, 8, 1000])
def test_laps_do_not_depend_on_blocks(spark, block):
    # Invented packets: clocks that restart, stop or are missing, pauses within and between laps.
    nan = float("nan")
    clocks = [nan, 9, 20, nan, 3, 4, nan, nan, 30, 24.9, 25, 20, 19.99, 0, 40, nan, 2, 1, 50, 44]
    packets = []
    for n in range(60):
        p = {"gameOn": int(n % 7 not in (2, 3)), "speed": nan if n % 5 == 0 else n, "lastLap": nan if n % 4 == 0 else n / 2}
        p |= {"currentRaceTime": float(clocks[n % len(clocks)]), "lapNumber": n // 6 % 3}
        packets.append((0, "ab"[n % 11 == 0] if n % 13 else None, n * 2, p))
    rows = [(a, b, c, *(p[f] if f in ("gameOn", "lapNumber") else float(p[f]) for f in LAP_FIELDS)) for a, b, c, p in packets]
    kinds = {"gameOn": "int", "lapNumber": "int"}
    df = spark.createDataFrame(rows, "partition int, rig string, offset long, " + ", ".join(f"{f} {kinds.get(f, 'double')}" for f in LAP_FIELDS))
    assert _by_lap(lap_summary(df, block)) == _laps(packets)


def _track(packets):
    """(metres, seconds, speed) along one lap."""
    points = {}
    for p in packets:
        if _finite(p["currentLap"]) and _finite(p["speed"]) and abs(p["travel"]) < 1e6:
            at = (p["currentLap"], p["speed"])
            points[p["travel"]] = min(at, points.get(p["travel"], at))
    rows = [(metres, *at) for metres, at in sorted(points.items())]
    return [(m - rows[0][0], s - rows[0][1], v) for m, s, v in rows]


def _at_mark(track, mark):
    for (m, *a), (n, *b) in zip(track, track[1:]):
        if m <= mark <= n:
            return [x + (y - x) * (mark - m) / (n - m) for x, y in zip(a, b)]


def _compared(packets):
    driven, out = {}, {}
    laps = _laps(packets, driven)
    tracks = {lap: _track(on) for lap, on in driven.items()}
    for lap, track in tracks.items():
        times = [(found[3], other) for other, found in laps.items() if other[:3] == lap[:3] and (found[3] or 0) > 0]
        best = tracks[min(times)[1]] if times else []
        for mark in range(100, int(min(track[-1][0], best[-1][0])) + 1, 100) if track and best else ():
            out[(*lap, mark)] = _at_mark(track, mark) + _at_mark(best, mark)
    return out


def _same_comparison(rows, want):
    assert {tuple(r[:5]) for r in rows} == set(want) and len(rows) == len(want)
    for r in rows:
        assert r[5:] == pytest.approx(want[tuple(r[:5])], rel=1e-9, abs=1e-9)


def test_lap_comparison(spark, tables):
    packets = [(r["partition"], brute.decode(r["key"]), r["offset"], p) for r, p in _decoded(tables, "race_topic")]
    _same_comparison(telemetry.lap_comparison_job(spark, tables).collect(), _compared(packets))


def test_lap_comparison_edges(spark):
    # Invented laps: marks on packets, a car that stands still or rolls back, gaps, bad readings, one packet only.
    nan, packets = float("nan"), []
    travels = [[0, 100, 100, 350, 340, 400], [400, 500, nan, 650, 2e6, 900], [900, 905, 1300.5], [1400], [1500, 1600]]
    for lap, places in enumerate(travels):
        for n, travel in enumerate(places):
            p = {"gameOn": 1, "speed": n * 1.5, "lastLap": [0.0, 50.0, 40.0, 40.0, nan][lap], "currentRaceTime": lap * 60.0 + n}
            packets.append((0, "a", len(packets), p | {"lapNumber": lap, "travel": float(travel), "currentLap": float(n * n)}))
    rows = [(a, b, c, *(p[f] for f in COMPARED_FIELDS)) for a, b, c, p in packets]
    kinds = {"gameOn": "int", "lapNumber": "int"}
    df = spark.createDataFrame(rows, "partition int, rig string, offset long, " + ", ".join(f"{f} {kinds.get(f, 'double')}" for f in COMPARED_FIELDS))
    want = _compared(packets)
    assert len(want) > 5
    _same_comparison(compare_laps(df, block=4).collect(), want)


def test_feed_keywords(spark, tables):
    feeds = defaultdict(Counter)
    for r in brute.unique_records(tables, "text_topic"):
        if r["key"] is not None:
            feeds[brute.decode(r["key"])].update(w for w in brute.tokens(brute.decode(r["value"])) if w)
    feeds = {feed: words for feed, words in feeds.items() if words}
    used_by = Counter(w for words in feeds.values() for w in words)
    got = {(r.feed, r.word): r for r in wordcount.feed_keywords(spark, tables).collect()}
    assert set(got) == {(feed, w) for feed, words in feeds.items() for w in words}
    for (feed, word), r in got.items():
        words = feeds[feed]
        assert r["count"] == words[word]
        assert math.isclose(r.weight, words[word] / sum(words.values()) * math.log(len(feeds) / used_by[word]), rel_tol=1e-9, abs_tol=1e-15)
