"""Traffic, phrase and trend reports, checked against row-by-row Python."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from datetime import date, timedelta

import brute
import pytest
from pyspark.sql import functions as F
from test_tables_reports import _entry, _micros, _naive, _utc

from riverbed.operators.traffic import request_bursts
from riverbed.plans import iplog, wordcount


def test_network_traffic(spark, tables):
    requests, clients = Counter(), defaultdict(set)
    for r in brute.unique_records(tables, "iplog_topic"):
        client = (brute.decode(r["value"]) or "").split(" ", 1)[0]
        numbers = client.split(".")
        if len(numbers) == 4 and all(re.fullmatch("0|[1-9][0-9]{0,2}", n, re.ASCII) and int(n) < 256 for n in numbers):
            for k in range(4):
                requests[".".join(numbers[:k])] += 1
                clients[".".join(numbers[:k])].add(client)
    want = {
        (n, 8 * len(n.split(".")), c, len(clients[n]), c / requests[n.rpartition(".")[0]], n.split(".")[0] in brute.BLOCKLIST)
        for n, c in requests.items() if n
    }
    rows = iplog.network_traffic_job(spark, tables).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_page_traffic(spark, tables):
    pages = defaultdict(list)
    for r in brute.unique_records(tables, "iplog_topic"):
        entry = _entry(brute.decode(r["value"]))
        parts = entry[4].split(" ") if entry else []
        if len(parts) == 3 and all(parts):
            pages[entry[3].date(), parts[1].split("?")[0]].append(entry)
    want = set()
    for (day, page), found in pages.items():
        sizes = sorted(e[6] for e in found if e[6] is not None)
        p95 = sizes[-(-len(sizes) * 95 // 100) - 1] if sizes else None
        want.add((day, page, len(found), len({e[0] for e in found}), sum(400 <= e[5] < 600 for e in found), sum(sizes), p95))
    rows = iplog.page_traffic_job(spark, tables).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_phrases(spark, tables):
    pairs = Counter()
    for r in brute.unique_records(tables, "text_topic"):
        words = [t for t in brute.tokens(brute.decode(r["value"])) if t]
        pairs.update(zip(words, words[1:]))
    begins, ends = Counter(), Counter()
    for (a, b), n in pairs.items():
        begins[a] += n
        ends[b] += n
    rows = {(r.first, r.second): (r["count"], r.lift) for r in wordcount.phrases_job(spark, tables).collect()}
    assert {k: n for k, (n, _) in rows.items()} == pairs
    for (a, b), (n, lift) in rows.items():
        assert lift == pytest.approx(n * pairs.total() / (begins[a] * ends[b]))


def test_trending_words(spark, tables):
    days = defaultdict(Counter)
    start = date(1970, 1, 1)
    for r in brute.unique_records(tables, "text_topic"):
        words = [t for t in brute.tokens(brute.decode(r["value"])) if t]
        if words:
            days[(_utc(r["timestamp"]).date() - start).days].update(words)
    want = {}
    for day, now in days.items():
        before = days.get(day - 1)
        for word in now | before if before else ():
            trend = (now[word] + 1) / (before[word] * now.total() / before.total() + 1)
            want[start + timedelta(day), word] = (now[word], before[word], pytest.approx(trend))
    rows = wordcount.trending_words_job(spark, tables).collect()
    assert {(r.day, r.word): (r["count"], r.previous, r.trend) for r in rows} == want and len(rows) == len(want)


def _bursts(records, span=60_000_000):
    times = defaultdict(list)
    for client, t in records:
        times[client].append(t)
    out = set()
    for client, found in times.items():
        found.sort()
        peak, start = max((bisect_left(found, t + span) - bisect_left(found, t), -t) for t in found)
        out.add((client, len(found), peak, -start, client.split(".")[0] in brute.BLOCKLIST))
    return out


def test_request_bursts(spark, tables):
    records = []
    for r in brute.unique_records(tables, "iplog_topic"):
        client = (brute.decode(r["value"]) or "").split(" ")[0]
        if client:
            records.append((client, _micros(r["timestamp"])))
    rows = _naive(iplog.request_bursts_job(spark, tables), "peak_start").collect()
    assert {tuple(r) for r in rows} == _bursts(records) and len(rows) == len(_bursts(records))


@pytest.mark.parametrize("block", [60, 61, 600])
def test_bursts_do_not_depend_on_blocks(spark, block):
    # Made-up requests around the borders of blocks, some at the same moment and some before 1970.
    seconds = [-61, -60, -1, 0, 0, 1, 59, 59.999999, 60, 61, 118, 119, 120, 599, 600, 601, 658, 659, 660, 661]
    records = [(client, round(s * 1_000_000)) for client in ("10.1", "9") for s in seconds[len(client) % 4:]] + [("x", 5)]
    df = spark.createDataFrame(records, "client string, t long").select("client", F.timestamp_micros("t").alias("timestamp"))
    rows = _naive(request_bursts(df, block=block), "peak_start").collect()
    assert {tuple(r) for r in rows} == _bursts(records)
