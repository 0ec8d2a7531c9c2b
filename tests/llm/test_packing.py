from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from riverbed.llm.packing import OpenSequences, packed_documents


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_round_trip(spark, docs_of, tokenizer):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    parts = ["the", "Été", " ", "  ", "\n", "\t ", " ", "　 ", "고양이", "12", "'s", "<|endoftext|>", "!?", "😀", "\r\n", "a"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.choice([0, 5, 60, 3000]))) for _ in range(120)]
    texts += [None, "", "x" * 9000, "word " * 2047, "word " * 2046 + "word"]
    encoder = Tokenizer.from_file(tokenizer)
    rows = packed_documents(docs_of(texts), tokenizer).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    for number, text in enumerate(texts):
        own = sorted(pieces[number], key=lambda r: r.piece)
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [0]
        assert [i for r in own for i in r.ids] == ids
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert all(r.length == 2048 for r in own[1:]) and len(own) == -(-len(ids) // 2048)
    for placed in places.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 2048


def test_open_sequences():
    opened = OpenSequences(10, 2)
    assert [opened.place(n) for n in (6, 7, 3, 4, 8, 9, 2)] == [(0, 0), (1, 0), (1, 7), (0, 6), (2, 0), (3, 0), (2, 8)]
    opened = OpenSequences(10, 2)
    assert [opened.place(n) for n in (6, 7, 8, 4, 3)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]
    rng = random.Random(2)
    lengths = [rng.randint(1, 2048) for _ in range(20_000)]
    opened = OpenSequences(2048, 1024)
    for length in lengths:
        opened.place(length)
    assert opened.made * 2048 < 1.02 * sum(lengths)


def test_empty_table(docs_of, tokenizer):
    assert packed_documents(docs_of([]), tokenizer).count() == 0
