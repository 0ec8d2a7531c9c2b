from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from riverbed.llm.token_counts import CACHE_SCHEMA, token_counts
from riverbed.session import work_dir


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def _texts():
    """Made-up mixtures, among them texts that differ in the mark for a space only."""
    rng = random.Random(4)
    parts = ["the", " ", "  ", "▁", "Été", "\n", "고양이", "12", "<s>", "<|endoftext|>", "😀", "word"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.choice([1, 2, 5, 40]))) for _ in range(300)]
    return texts + [t.replace(" ", "▁") for t in texts] + [None, "", " ", "x " * 20_000, *["again and again"] * 50]


def _count(path):
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text or ""))
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"])
def test_equals_the_tokenizer(spark, docs_of, folder, name):
    path, texts = os.path.join(folder, name), _texts()
    count = _count(path)
    rows = token_counts(docs_of(texts), path, work_dir(spark, "test-cache")).collect()
    assert sorted(map(tuple, rows)) == [(n, len((t or "").encode()), count(t)) for n, t in enumerate(texts)]


def test_only_new_texts_are_encoded(spark, docs_of, folder):
    cache = work_dir(spark, "test-cache")
    models = [os.path.join(folder, name) for name in ("piece_bpe_32k.model", "byte_bpe_50k.json")]

    def held():
        return spark.read.schema(CACHE_SCHEMA).parquet(cache)

    token_counts(docs_of(["a b", "a b", "a▁b", "c"]), models[0], cache)
    assert held().count() == 2
    # A made-up count shows that the second run reads the cache.
    held().withColumn("n_tokens", F.lit(77).cast("long")).write.mode("append").partitionBy("version").parquet(cache)
    rows = token_counts(docs_of(["a b", "d", "c"]), models[0], cache).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {0: 77, 1: 1, 2: 77}
    assert held().count() == 5
    rows = token_counts(docs_of(["a b"]), models[1], cache).collect()
    assert [r.n_tokens for r in rows] == [2] and held().count() == 6


def test_odd_rows(spark, folder):
    path = os.path.join(folder, "piece_bpe_32k.model")
    rows = [(None, "a", 1), (None, None, 2), (3, "a", 3), (3, "a", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    got = token_counts(docs, path, work_dir(spark, "test-cache")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in got) == [(0, 0, 0), (0, 1, 1), (3, 1, 1), (3, 1, 1)]
    assert token_counts(docs.limit(0), path, work_dir(spark, "test-cache")).count() == 0
