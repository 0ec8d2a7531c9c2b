from __future__ import annotations

import os
import random
from collections import Counter
from functools import cache
from hashlib import sha256

import pytest

from riverbed.llm.alignment import align_tokenizers, default_tokenizers


@pytest.fixture(scope="module")
def tokenizers():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return default_tokenizers()


@cache
def _byte_level(token):
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return bytes(ord(c) if ord(c) in shown else hidden[ord(c) - 256] for c in token)


def _piece(piece):
    return bytes([int(piece[3:5], 16)]) if piece.startswith("<0x") else piece.replace("▁", " ").encode()


def plain_alignment(texts, paths):
    """Text by text and token by token, with the libraries' own encoders."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_side, b_side = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a_side.encode_special_tokens = True
    found = []
    for text in texts:
        if not text:
            found.append(([], []))
            continue
        a = [(i, _byte_level(a_side.id_to_token(i))) for i in a_side.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, _piece(b_side.id_to_piece(i))) for i in b_side.encode(text)]
        whole = (" " + text).encode()
        same = b"".join(t for _, t in a) == b"".join(t for _, t in b) == whole
        found.append((a, b) if same else ([], []))
    links, groups = [], []
    for a, b in found:
        ends = []
        for side in (a, b):
            at, own = 0, []
            for i, token in side:
                own.append((at, at + len(token), i))
                at += len(token)
            ends.append(own)
        a, b = ends
        links.append([])
        low = 0
        for start, end, i in a:
            while low < len(b) and b[low][1] <= start:
                low += 1
            for n in range(low, len(b)):
                if b[n][0] >= end:
                    break
                links[-1].append((i, b[n][2]))
        both, made, start = sorted({e for _, e, _ in a} & {e for _, e, _ in b}), [], 0
        sides = [iter(a), iter(b)]
        for end in both:
            cut = []
            for side in sides:
                cut.append([])
                for _, e, i in side:
                    cut[-1].append(str(i))
                    if e == end:
                        break
            made.append("|".join(map(",".join, cut)))
        groups.append(made)
    count = Counter(pair for own in links for pair in own)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    for (a, b), own, made in zip(found, links, groups):
        digest = sha256(";".join(made).encode()).hexdigest() if made else ""
        yield len(a), len(b), len(made), len(own), sum(count[p] == most[p[1]] for p in own), sum(count[p] for p in own), digest


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def _texts():
    """Made-up mixtures of words, marks and control strings."""
    rng = random.Random(3)
    parts = ["the", "Été", "  ", "\n", "\t", "고양이", "2024", "'s", "<|endoftext|>", "<s>", "<unk>", "😀", "\r\n", "unbelievable", " ", "ﬁ", "\x00"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.choice([1, 7, 60, 900]))) for _ in range(150)]
    return texts + [None, "", " ", "   ", "a ", " a", "a▁b", "▁", "x" * 3000, "the cat", "the cat", "the cat"]


def test_equals_plain_alignment(spark, docs_of, tokenizers):
    texts = _texts()
    rows = align_tokenizers(docs_of(texts).withColumnRenamed("source", "pairs"), *tokenizers).collect()
    want = Counter((n, *row) for n, row in enumerate(plain_alignment(texts, tokenizers)))
    assert Counter((r.doc_id, *(r[c] for c in COLUMNS)) for r in rows) == want


def test_rare_pairs_are_shuffled(spark, docs_of, tokenizers, monkeypatch):
    monkeypatch.setattr("riverbed.llm.alignment.FREQUENT", 0.01)
    texts = _texts()
    rows = align_tokenizers(docs_of(texts), *tokenizers).collect()
    want = Counter((n, *row) for n, row in enumerate(plain_alignment(texts, tokenizers)))
    assert Counter((r.doc_id, *(r[c] for c in COLUMNS)) for r in rows) == want


def test_repeated_and_missing_ids(spark, tokenizers):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, None)], "doc_id long, text string")
    rows = align_tokenizers(docs, *tokenizers).collect()
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in rows) == [(0, 2, 6), (1, 2, 6), (1, 2, 6), (2, 0, 0)]
    assert align_tokenizers(docs.limit(0), *tokenizers).count() == 0
