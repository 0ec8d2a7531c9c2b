from __future__ import annotations

import collections
import hashlib
import random
import re

from riverbed.llm.repeats import remove_repeats, repeated_passages


def brute(texts, window):
    docs = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = collections.Counter(tuple(w[i : i + window]) for w in docs for i in range(len(w) - window + 1))
    out = []
    for words in docs:
        cut = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i : i + window])] > 1:
                cut |= set(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(words) if i not in cut)
        out.append((len(words), len(cut), hashlib.sha256(kept.encode()).hexdigest()))
    return out


def test_equals_brute_force(docs_of):
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "of", "été", "x,", "고양이", "and so", f"w{rng.randint(0, 400)}"])
    line = lambda n: [word() for _ in range(n)]
    shared = [line(n) for n in (35, 36, 50, 90, 34)]
    texts = []
    for _ in range(60):
        words = line(rng.randint(0, 80))
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            cut = rng.randint(0, 8)
            at = rng.randint(0, len(words))
            words[at:at] = passage[cut : len(passage) - rng.randint(0, 8)]
        texts.append(rng.choice([" ", "\n", "  \t"]).join(words))
    texts += [None, "", "   ", "ha " * 200, "ha " * 35, "ho " * 36, texts[0], texts[0], " lead " + texts[1]]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages(docs_of(texts)).collect()}
    assert got == dict(enumerate(brute(texts, 35)))


def test_repeated_rows_null_ids_and_spans(spark):
    text = " ".join(f"w{i}" for i in range(12))
    rows = [(None, text), (1, text), (1, text), (1, "a b c"), (2, "a b w3 w4 w5 w6 w7 c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as doc", "3 as n_words")
    out = remove_repeats(docs, window=5, phrase=2).collect()
    assert sorted((r.id or 0, r.n_removed, r.text) for r in out) == [(0, 12, ""), (1, 0, "a b c"), (1, 12, ""), (1, 12, ""), (2, 5, "a b c")]
    assert [(f.word, f.length) for r in out if r.id == 2 for f in r.factors] == [(2, 5)]
    assert remove_repeats(docs.limit(0)).count() == 0
