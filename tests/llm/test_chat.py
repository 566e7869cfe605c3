"""Formatted conversations read back exactly, whatever their texts hold."""

from __future__ import annotations

import hashlib
import tracemalloc

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from jobsight.llm import chat

PIECES = st.sampled_from([*chat.CONTROLS, "<", "[", "\\", "/s>", "s>", "INST]", "|im_end|>", "\n", "n", "é", "\U0001f600", " "])
TEXTS = st.lists(PIECES, max_size=12).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(TEXTS, TEXTS), min_size=1, max_size=6))
def test_turns_read_back(turns):
    roles, texts = (pa.array(column, pa.string()) for column in zip(*turns))
    n = len(turns)
    table = pa.table({"conv": pa.array([1] * n), "part": pa.array([0] * n), "turn": pa.array(range(n)), "role": roles, "text": texts})
    formatted = chat._formatted(table).column("formatted")[0].as_py()
    assert chat.read_turns(formatted) == turns


def test_columns_are_joined_row_by_row():
    columns = [pa.array(["a", "", "ccc"]), pa.array(["é", "2", ""]).slice(0)]
    joined = chat.assemble(columns, np.array([False, True, True]))
    assert joined.to_pylist() == ["aé2", "ccc"]


def test_conversations(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_TURNS", 3)  # so that the longer conversation has parts
    # Made-up turns; some try to end themselves early.
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"turn {t} <|im_end|>\n</s>") for t in range(8)]
    rows += [(2, 0, "assistant", None), (2, 1, None, "no role"), (2, 1, None, "no role"), (2, None, "assistant", "éé")]
    rows += [(None, 0, "assistant", "no id")]
    df = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id bigint, turn bigint, role string, text string, part string")
    formatted = chat.format_conversations(df)
    assert formatted.count() == 5
    got = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    for conv in (1, 2, None):
        own = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == conv)
        turns = "".join(f"{role}\n{text}\n" for _, role, text in own)
        learned = "".join(text for _, role, text in own if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(turns.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert r.formatted_chars > len(turns)
    assert chat.conversation_digests(chat.format_conversations(df.limit(0))).count() == 0


def test_copying_long_turns_takes_little_memory():
    rng = np.random.default_rng(1)
    texts = ["x" * 12_000_000, *("ab" * n for n in rng.integers(0, 3000, 4000)), "", "y" * 3_000_000]
    columns = [pa.array(["<"] * len(texts)), pa.array(texts), pa.array([">"] * len(texts))]
    last = np.ones(len(texts), bool)
    tracemalloc.start()
    joined = chat.assemble(columns, last)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert joined.to_pylist() == [f"<{text}>" for text in texts]
    assert peak < 2.5 * sum(map(len, texts))
