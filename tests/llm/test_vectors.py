from __future__ import annotations

import numpy as np
import pytest

from riverbed.llm.vectors import SmallWorld, link_vectors


def brute(rows):
    good = [(i, r) for i, r in enumerate(rows) if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and np.any(r[1])]
    links, root = {i: 0 for i in range(len(rows))}, list(range(len(rows)))
    units = {i: np.array(r[1]) / np.linalg.norm(r[1]) for i, r in good}
    for k, (i, a) in enumerate(good):
        for j, b in good[:k]:
            if a[2] == b[2] and len(a[1]) == len(b[1]) and units[i] @ units[j] >= 0.93:
                links[i] += 1
                links[j] += 1
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    return {i: (links[i], root[i], root[i] == i) for i in range(len(rows))}


@pytest.mark.parametrize("shard_vectors", [60, 20_000])
def test_equals_brute_force(spark, shard_vectors):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 16))
    rows = []
    for i in range(500):
        vector = (centres[rng.integers(60)] + rng.normal(size=16) * rng.choice([0.05, 0.2, 0.3])).tolist()
        rows.append((i, vector, int(rng.integers(2)) if i % 50 else None))
    rows += [(500 + k, rows[7][1], rows[7][2]) for k in range(9)]
    rows += [(509, None, 1), (510, [0.0] * 16, 1), (511, [float("nan")] * 16, 1), (512, [None, 1.0], 1), (513, [], 1), (514, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as node", "2 as n")
    got = {r.vec_id: tuple(r)[1:] for r in link_vectors(table, shard_vectors=shard_vectors).collect()}
    assert got == brute(rows)
    assert link_vectors(table.limit(0)).count() == 0


def test_graph_recall():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(5000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    found, _ = SmallWorld(vectors).search(vectors[:300].astype(np.float32), 64)
    exact = np.argsort(-(vectors[:300] @ vectors.T), axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(found, exact)]) >= 0.9
