from __future__ import annotations

import collections
import random
import zlib

from riverbed.llm.sharding import shard_by_size


def test_balanced_gapless_and_whole_groups(docs_of):
    rng = random.Random(4)
    texts = ["x" * rng.randint(0, 900) + str(i) for i in range(700)] + ["same text é"] * 30 + [None, "", None]
    rows = shard_by_size(docs_of(texts), shards=6).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    load, slots, homes = collections.Counter(), collections.defaultdict(list), collections.defaultdict(set)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        load[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[data].add(r.shard)
    assert set(load) == set(range(6)) and max(load.values()) < 1.02 * min(load.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_one_text_fills_most_shards(docs_of):
    rows = shard_by_size(docs_of(["hot" * 50] * 900 + [f"cold {i}" for i in range(300)]), shards=4).collect()
    load = collections.Counter()
    for r in rows:
        load[r.shard] += r["size"]
    assert len(rows) == 1200 and max(load.values()) < 1.05 * min(load.values())


def test_odd_tables(spark, docs_of):
    rows = [(None, "a"), (1, "a"), (1, "a"), (1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as size", "2 as key", "3 as cell")
    assert len(shard_by_size(docs, shards=2).collect()) == 4
    assert shard_by_size(docs_of([])).count() == 0
