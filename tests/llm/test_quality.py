from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from riverbed.llm.quality import RatioModel, fit_ratio, resample


def made_up(rng, rude):
    words = [rng.choice(["the", "of", f"w{rng.randint(0, 3000)}"]) for _ in range(rng.randint(5, 300))]
    for _ in range(3 * rude):
        words.insert(rng.randrange(len(words)), rng.choice(["grumble", "snarl", "hiss!!"]))
    return " ".join(words)


def test_held_out_accuracy(spark, docs_of):
    rng = random.Random(3)
    rude = [rng.random() < 0.2 for _ in range(1200)]
    docs = docs_of([made_up(rng, r) for r in rude] + [None, ""])
    labels = spark.createDataFrame([(i, not r) for i, r in enumerate(rude[:600])] + [(None, True), (3, None)], "doc_id long, good boolean")
    model = fit_ratio(docs, labels)
    kept = {r.doc_id for r in resample(docs, model).collect()}
    held_out = range(600, 1200)
    assert sum(i in kept for i in held_out if rude[i]) <= 0.03 * sum(rude)
    assert sum(i not in kept for i in held_out if not rude[i]) <= 0.02 * 1200
    assert resample(docs, model, keep=100).count() == 100 and resample(docs, model, keep=0).count() == 0


def test_unlabelled_source_is_raw_text(spark, docs_of):
    """Made-up listings of a kind that no label covers are told from the target by their number."""
    rng = random.Random(4)
    prose = [made_up(rng, False) for _ in range(600)]
    listings = [" ".join(rng.choice(["sku", "qty", "lot", "bin"]) for _ in range(40)) for _ in range(400)]
    docs = docs_of(prose + listings)
    labels = spark.createDataFrame([(i, True) for i in range(300)], "doc_id long, good boolean")
    kept = {r.doc_id for r in resample(docs, fit_ratio(docs, labels)).collect()}
    assert len(kept & set(range(600))) >= 590 and not kept & set(range(600, 1000))


def test_odd_tables(spark, docs_of):
    none = spark.createDataFrame([], "doc_id long, good boolean")
    docs = spark.createDataFrame([(None, "a"), (1, None), (1, "b"), (1, "b")], "doc_id long, text string").selectExpr("*", "1 as log_ratio", "2 as key")
    assert resample(docs, fit_ratio(docs, none)).count() == 4
    assert resample(docs_of([]), fit_ratio(docs_of([]), none)).count() == 0


def test_scores_are_floats():
    assert RatioModel([1], [0.5]).score(pa.array(["a b", None])).dtype == np.float64
