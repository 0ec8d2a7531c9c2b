from __future__ import annotations

import hashlib
import random
import re

import pytest

from riverbed.llm.decontaminate import benchmark_hits, build_index, find_benchmark_text


def split(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(texts, items, size=10):
    rows = []
    for text in texts:
        words, hit, names = split(text), set(), set()
        for name, item in items:
            terms = split(item)
            width = min(size, len(terms))
            for at in range(len(terms) - width + 1 if width else 0):
                for begin in range(len(words) - width + 1):
                    if words[begin : begin + width] == terms[at : at + width]:
                        hit |= set(range(begin, begin + width))
                        names.add("" if name is None else str(name))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        rows.append((len(words), len(hit), len(names), digest, bool(hit)))
    return rows


def test_equals_brute_force(spark, docs_of):
    rng = random.Random(5)
    vocabulary = ["The", "of", "été", "x1", "zwölf", "고양이", "And"]
    line = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, line(rng.randint(8, 16))) for i in range(12)] + [(99, "été, x1!"), (None, "zwölf of-of-of"), (5, None), (6, "..")]
    texts = [line(rng.randint(0, 60)) for _ in range(40)]
    texts += [f"{line(9)} -- {items[k][1].upper()} {line(5)}" for k in range(6)] + [None, "", "!!", items[3][1], items[3][1]]
    out = benchmark_hits(docs_of(texts), spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in out.collect()}
    assert got == dict(enumerate(brute(texts, items)))


@pytest.mark.parametrize("pass_words", [1, 1_000_000])
def test_passes_and_proximity(spark, docs_of, pass_words):
    item = "one two three four five six seven eight nine ten"
    shuffled = "two one three four x five six seven eight ten nine"
    far = "one two three four five six seven eight nine " + "x " * 40 + "ten"
    index = build_index(docs_of([item, shuffled, far]))
    benchmark = spark.createDataFrame([(1, item), (2, "x five six")], "item_id long, text string")
    rows = {r.id: r for r in find_benchmark_text(index, benchmark, pass_words=pass_words).collect()}
    assert (rows[0]["items"], rows[0].near_items) == (["1"], [])
    assert (rows[1]["items"], rows[1].near_items) == (["2"], ["1"])
    assert rows[2]["items"] == []


def test_empty_tables(spark, docs_of):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in benchmark_hits(docs_of(["a b"]), none).collect()] == [0]
    assert benchmark_hits(docs_of([]), none).count() == 0


def test_search_keeps_one_worker_per_task(spark, docs_of, capsys):
    """Each Python step in a row would hold a worker of its own, however many passes there are."""
    benchmark = spark.createDataFrame([(1, "one two three"), (2, "four five")], "item_id long, text string")
    find_benchmark_text(build_index(docs_of(["one two three"])), benchmark, pass_words=1).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
