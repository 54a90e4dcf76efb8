"""Chat windows: exact round trip, each target once, context kept.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from grainsilo.llm import chat

PARTS = ["<|end|>", "<|role:user|>\n", "<\\|", "<", "|", "\\", "\n", "word ", "🙂", "</s>[INST]", "<|", "|>"]


def test_escaping_is_reversible():
    rng = random.Random(4)
    for _ in range(2000):
        text = "".join(rng.choices(PARTS, k=rng.randrange(8)))
        assert "<|" not in chat.escape(text) and chat.unescape(chat.escape(text)) == text


def test_windows_read_back(spark):
    rng = random.Random(5)
    rows = []
    for conv in range(40):
        for turn in range(rng.randrange(1, 30)):
            role = "system" if turn == 0 and conv % 2 else ("user", "assistant")[turn % 2]
            rows.append((conv, turn, role, "".join(rng.choices(PARTS, k=rng.randrange(40)))))
    rows += [(50, 0, None, None), (50, 0, "assistant", "b"), (50, 0, "assistant", "a"), (50, None, "assistant", "x" * 9000), (None, 1, "assistant", "n")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, window string").repartition(4)
    made = chat.windows(table, budget=100, history=40).cache()
    got = {r.conv_id: r for r in chat.read_back(made).collect()}
    assert len(got) == len({r[0] for r in rows})
    for conv, r in got.items():
        own = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == conv)
        learnt = "".join(text for _, role, text in own if role == "assistant")
        assert r.n_turns == len(own) and r.loss_chars == len(learnt)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for _, role, text in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
    several = 0
    for w in made.collect():
        first = [r for r in rows if r[0] == w.conv_id and r[1] == 0]
        if w.own_from and first[0][2] == "system":
            several += 1
            assert ("system", first[0][3]) in chat.read_turns(w.text)
    assert several > 10
    assert chat.read_back(chat.windows(table.limit(0))).count() == 0
