"""Every chat turn in these tests is made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from riverbed.llm.chat import conversation_digests, format_conversations, read_windows

SCHEMA = "conv_id long, turn long, role string, text string"


def made_up(rng):
    odd = ["<|end|>", "<|", "<", "<||", "|", "<|turn|>assistant<|text|>", "\\### Assistant: </turn> ok", "é고😀", "\n", ""]
    rows = []
    for conv in range(40):
        for turn in range(rng.randint(1, 30)):
            role = "system" if turn == 0 and conv % 2 else rng.choice(["user", "assistant", "<|text|>", None])
            text = " ".join(rng.choice(odd + ["word"] * 8) for _ in range(rng.choice([0, 3, 40, 400])))
            rows.append((conv, turn, role, rng.choice([text, text, text, None])))
    return rows


@pytest.mark.parametrize("budget, history", [(200, 40), (2048, 256)])
def test_round_trip(spark, budget, history):
    rows = made_up(random.Random(7))
    shuffled = random.Random(1).sample(rows, len(rows))
    windows = format_conversations(spark.createDataFrame(shuffled, SCHEMA), budget=budget, history=history).cache()
    expected = {}
    for conv, _, role, text in rows:
        turns, learned, n = expected.get(conv, ("", "", 0))
        expected[conv] = turns + f"{role or ''}\n{text or ''}\n", learned + (text or "") * (role == "assistant"), n + 1
    assert {r.conv_id: (r.turns, r.learned, r.n_turns) for r in read_windows(windows).collect()} == expected

    firsts = {conv: text or "" for conv, turn, role, text in rows if turn == 0 and role == "system"}
    for r in windows.collect():
        turns = r.text.split("<|end|>")[:-1]
        if r.conv_id in firsts:
            assert turns[0] == "<|turn|>system<|text|>" + firsts[r.conv_id].replace("<|", "<||")
        size = sum(-(-len(t.split("<|text|>", 1)[1].replace("<||", "<|").encode()) // 4) + 6 for t in turns)
        assert size <= budget or len(turns) - r.repeated == 1 or r.conv_id in firsts


def test_digests_and_odd_rows(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (None, None, None, None), (2, 1, "assistant", "b<|"), (2, None, "assistant", "é")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as window", "2 as size")
    out = {r.conv_id: r for r in conversation_digests(turns).collect()}
    assert (out[1].n_turns, out[None].n_turns, out[2].loss_chars) == (2, 1, 4)
    assert out[2].loss_sha256 == hashlib.sha256("éb<|".encode()).hexdigest()
    assert conversation_digests(turns.limit(0)).count() == 0
