from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from riverbed.llm.components import components
from riverbed.llm.near_duplicates import _bands, near_duplicates, shingles, signatures
from riverbed.llm.words import PLAIN, Words


def sets(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def classes(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("block_texts", [7, 400])
def test_equals_brute_force(docs_of, block_texts):
    rng = random.Random(8)
    texts = []
    for base in range(12):
        words = [f"w{rng.randint(0, 5000)}" for _ in range(rng.randint(60, 200))]
        texts += [edited(rng, words, rng.choice([0, 0, 1, 2, 3, 8])) for _ in range(rng.randint(1, 14))]
    texts += ["a b", "a  b", "a b c", "", "", "x y z u v"]
    rng.shuffle(texts)
    similar = lambda a, b: len(a & b) >= 0.8 * len(a | b) and a
    known = [sets(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if texts[i] == texts[j] or similar(known[i], known[j])]
    out = near_duplicates(docs_of([*texts, None, None]), block_texts=block_texts).collect()
    assert {r.doc_id: r.class_id for r in out} == classes(links, range(len(texts) + 2))
    assert all(r.kept == (r.doc_id == r.class_id) for r in out)


def test_large_group_of_chained_texts(docs_of):
    """Texts that each resemble only their neighbours, beside many copies of one that all differ."""
    rng = random.Random(5)
    words = [f"w{n}" for n in range(460)]
    chain = [" ".join(words[at : at + 100]) for at in range(0, 360, 6)]
    copies = [edited(rng, words[:100], 2) for _ in range(60)]
    apart = [edited(rng, words[:100], 6) for _ in range(20)]
    texts = [*chain, *copies, *apart]
    rng.shuffle(texts)
    known = [sets(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if len(known[i] & known[j]) >= 0.8 * len(known[i] | known[j])]
    expected = classes(links, range(len(texts)))
    assert 1 < len(set(expected.values())) < 40
    assert {r.doc_id: r.class_id for r in near_duplicates(docs_of(texts), block_texts=10).collect()} == expected


def test_number_of_repeats_does_not_part_texts(docs_of):
    """Texts of equal shingle sets, of which one repeats a line far more often."""
    bodies = [" ".join(f"b{base}w{n}" for n in range(120)) for base in range(5)]
    lines = [" " + " ".join(f"b{base}l{n}" for n in range(14)) for base in range(5)]
    texts = [body + line * times for body, line in zip(bodies, lines) for times in (2, 50)]
    assert [r.class_id for r in near_duplicates(docs_of(texts)).orderBy("doc_id").collect()] == [0, 0, 2, 2, 4, 4, 6, 6, 8, 8]


def test_signatures_estimate_probability_jaccard():
    rng = np.random.default_rng(1)
    prints = rng.integers(1, 2**63, 300).astype(np.uint64)
    x, y = rng.integers(1, 5, 200).astype(float), rng.integers(1, 5, 200).astype(float)
    owner = np.repeat([0, 1], 200)
    signed = signatures(owner, np.concatenate([prints[:200], prints[100:]]), np.concatenate([x, y]), 2, 4096)
    a, b = np.zeros(300), np.zeros(300)
    a[:200], b[100:] = x, y
    both = (a > 0) & (b > 0)
    expected = sum(1 / np.maximum(a / a[d], b / b[d]).sum() for d in np.flatnonzero(both))
    assert abs((signed[0] == signed[1]).mean() - expected) < 0.03
    words = Words(pa.array(["a b c d e f a b c d e", None, "x"]), PLAIN)
    assert shingles(words)[2].tolist().count(2) == 1


def test_odd_tables(spark, docs_of):
    rows = [(None, "same words here", 1), (3, "same words here", 2), (3, "same words here", 3), (None, None, 4), (7, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id long")
    got = sorted((r.doc_id or 0, r.class_id or 0, r.class_size, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(0, 0, 1, True), (0, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True), (7, 7, 1, True)]
    assert near_duplicates(docs_of([])).count() == 0


def test_components_of_paths(spark):
    rng = random.Random(2)
    nodes = list(range(300))
    rng.shuffle(nodes)
    links = [(a, b) for a, b in zip(nodes, nodes[1:]) if rng.random() < 0.95] + [(5, 5)]
    expected = {n: r for n, r in classes(links, nodes).items() if n != r}
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == expected and len(found) == len(expected)


def test_signing_needs_little_memory():
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randint(0, 50_000)}" for _ in range(170)) for _ in range(1000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(1000)), pa.array(texts)], names=["copy", "text"])
    tracemalloc.start()
    try:
        signed = sum(part.num_rows for part in _bands(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert signed == 1000
    assert peak < 100e6
