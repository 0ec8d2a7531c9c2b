from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from riverbed.llm.target_sampling import cutoff, sample_like_target


def plain_sample(docs, target, percent=10, seed=2024, least_words=20, longest=1, buckets=10_000):
    """Row by row: {(id, n_features, weight, score, rank)} with repeats."""

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        runs = [" ".join(words[n : n + k]) for k in range(1, longest + 1) for n in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    found = [(i, *features(text)) for i, text in docs]
    raw, like = Counter(), Counter()
    for _, _, own in found:
        raw.update(own)
    for text in target:
        like.update(features(text)[1])
    s_all, t_all = raw.total() + buckets, like.total() + buckets
    rows = []
    for i, words, own in found:
        weight = sum(math.floor(1000 * math.log((like[b] + 1) * s_all / ((raw[b] + 1) * t_all))) for b in own)
        h = int(sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words))
    eligible = sorted((r for r in rows if r[4] >= least_words), key=lambda r: (-r[3], r[0]))
    drawn = {r[0]: n for n, r in enumerate(eligible[: percent * len(eligible) // 100], 1)}
    return [(*r[:4], drawn.get(r[0])) for r in rows]


@pytest.mark.parametrize("options", [{}, {"percent": 60, "least_words": 3, "longest": 3, "buckets": 97, "seed": 5}, {"percent": 100, "least_words": 0}])
def test_equals_plain_sample(spark, docs_of, options):
    rng = random.Random(6)
    words = ["Ähre", "Tea", "tea", "x1", "고양이", "Σ", "it's", "a-b", "\t", "ÀÉ"] + [f"w{n}" for n in range(50)]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 3, 25, 200]))) for _ in range(400)] + [None, "", "x" * 50_000]
    target = [" ".join(rng.choices(words[:12], k=40)) for _ in range(30)] + [None]
    docs = docs_of(texts).withColumnRenamed("lang", "rank").withColumnRenamed("source", "score")
    got = sample_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string"), **options).collect()
    assert sorted(map(tuple, got)) == sorted(plain_sample(list(enumerate(texts)), target, **options))


def test_cutoff_between_brackets(spark, monkeypatch):
    monkeypatch.setattr("riverbed.llm.target_sampling.SORTED_ROWS", 50)
    rng = random.Random(7)
    values = [int(rng.gauss(0, 300)) for _ in range(5000)] + [10] * 2000 + [-(10**12), 10**12]
    scores = spark.createDataFrame([(v,) for v in values], "score long").repartition(3).cache()
    ordered = sorted(values, reverse=True)
    for count in (1, 2, 40, 2500, 3000, 4800, 7001, 7002):
        assert cutoff(scores, count) == ordered[count - 1]


def test_odd_rows(spark, docs_of):
    empty, words = docs_of([]), " ".join(map(str, range(20)))
    assert sample_like_target(empty, empty).count() == 0
    got = sample_like_target(docs_of([words, None]), empty, percent=100).collect()
    assert [(r.doc_id, r.n_features, r.rank) for r in sorted(got)] == [(0, 20, 1), (1, 0, None)]
    twice = spark.createDataFrame([(None, words), (None, words), (5, words), (5, words)], "doc_id long, text string")
    assert sorted(r.rank for r in sample_like_target(twice, empty, percent=100).collect()) == [1, 2, 3, 4]
