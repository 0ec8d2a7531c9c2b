"""Re-delivered records in batch and on streams."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverbed.session import work_dir
from riverbed.sources import deliveries
from riverbed.sources.deliveries import add_offsets, drop_copies, first_deliveries
from riverbed.sources.topics import TOPIC_SCHEMA, read_topic


def _records(spark, ids):
    rows = [(None, bytearray(b"%d" % o), "t", p, o, None, None if o % 7 else 0) for p, o in ids]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


@pytest.mark.parametrize("bits", [1 << 26, 64])
def test_batch_drops_copies_only(spark, monkeypatch, bits):
    monkeypatch.setattr(deliveries, "FILTER_BITS", bits)
    rng = random.Random(8)
    ids = [(rng.randrange(3), rng.randrange(3000)) for _ in range(4000)]
    rows = drop_copies(_records(spark, ids)).collect()
    assert sorted((r.partition, r.offset, bytes(r.value)) for r in rows) == sorted((p, o, b"%d" % o) for p, o in set(ids))


def test_batch_shuffles_ids_and_repeated_rows(spark, tmp_path):
    rows = _records(spark, [(0, n) for n in range(500)] + [(0, 3)] * 2)
    rows.withColumn("value", F.repeat(F.lit("x"), 1000).cast("binary")).write.parquet(str(tmp_path / "topic"))
    # The rows without a copy reach the union without an exchange; only the broadcast marks are built from a shuffle.
    plan = drop_copies(spark.read.parquet(str(tmp_path / "topic")))._jdf.queryExecution().sparkPlan().toString()
    assert "Union" in plan and "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_offset_ranges():
    rng = random.Random(9)
    starts = ends = np.zeros(0, np.int64)
    seen: set[int] = set()
    for _ in range(200):
        offsets = [rng.randrange(300) for _ in range(rng.choice([1, 2, 9]))]
        rows, starts, ends = add_offsets(starts, ends, np.array(offsets))
        fresh = [n for n, o in enumerate(offsets) if o not in seen and o not in offsets[:n]]
        assert rows.tolist() == fresh
        seen.update(offsets)
        assert [o for s, e in zip(starts, ends) for o in range(s, e)] == sorted(seen)
        assert (starts[1:] > ends[:-1]).all()
    rows, starts, ends = add_offsets(starts, ends, np.arange(300))
    assert (starts.tolist(), ends.tolist()) == ([0], [300])


def test_stream_keeps_one_range_per_block(spark, monkeypatch):
    monkeypatch.setattr(deliveries, "OFFSET_BLOCK", 100)
    work = work_dir(spark, "test-ranges")
    waves = [[(0, n) for n in range(0, 200, 2)] * 2, [(0, n) for n in range(1, 200, 2)] + [(0, 4)], [(0, n) for n in range(200)] + [(1, 5)]]
    for wave in waves:
        _records(spark, wave).withColumn("timestamp", F.timestamp_micros(F.lit(1_777_852_800_123_456))).write.mode("append").parquet(f"{work}/landing")
        found = first_deliveries(read_topic(spark, f"{work}/landing", stream=True))
        query = found.writeStream.format("parquet").option("checkpointLocation", f"{work}/ck").trigger(availableNow=True)
        query.start(f"{work}/out").awaitTermination()
    rows = spark.read.schema(TOPIC_SCHEMA).parquet(f"{work}/out").withColumn("micros", F.unix_micros("timestamp")).collect()
    assert sorted((r.partition, r.offset) for r in rows) == [(0, n) for n in range(200)] + [(1, 5)]
    assert all(bytes(r.value) == b"%d" % r.offset and r.micros == 1_777_852_800_123_456 for r in rows)
    assert all(r.timestampType == (None if r.offset % 7 else 0) for r in rows)
    state = spark.read.format("statestore").load(f"{work}/ck").select("key.*", "value.*")
    held = {(r["partition"], r["__block"]): r for r in state.collect()}
    assert len(held) == 3 and "[0]" in str(held[0, 0]) and "[100]" in str(held[0, 1])
