"""Packing keeps every token once, in order, in full windows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from jobsight.llm import packing
from llm_helpers import documents, words
from tokenizers import Tokenizer

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


def test_ids_equal_the_tokenizers_library(library):
    own = packing.ByteTokenizer(VOCABULARY)
    texts = [
        "",
        " ",
        "  ",
        "a  b",
        " a",
        "a ",
        "\n\n a",
        "a \n b\n",
        "don't  stop\t\tnow ",
        "x<|endoftext|>y z",
        "<|endoftext|>",
        "é 日本 語　c  d \x1c e",
        "12 345's \U0001f600\U0001f600",
    ]
    for text in texts * 2:  # the second time from remembered pieces
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_every_token_once(spark, library):
    rows = [(i, words(i, i + 37 * i % 900)) for i in range(60)] + [(60, None), (61, ""), (None, "a b"), (5, "again"), (62, words(0, 9000))]
    got = packing.pack_documents(documents(spark, rows).repartition(3)).collect()
    texts = sorted((t or "" for _, t in rows), key=lambda t: (len(t), t))
    want = sorted([*library.encode(t, add_special_tokens=False).ids, packing.END] for t in texts)
    pieces = {}
    for r in got:
        pieces.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        assert r.length == len(r.ids) // 4
    assert sorted(sum((ids for _, ids in sorted(p)), []) for p in pieces.values()) == want
    windows = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert windows.get(r.sequence_id, 0) == r.offset
        windows[r.sequence_id] = r.offset + r.length
    assert all(size & (size - 1) == 0 and size <= packing.WINDOW for size in windows.values())
    assert sum(size < packing.WINDOW for size in windows.values()) <= 3 * 10
    assert packing.pack_documents(documents(spark, [])).count() == 0


def test_piece_enters_the_level_with_the_least_sum_of_squares():
    window = 16
    packer = packing.SumOfSquaresPacker(window)
    rng = np.random.default_rng(5)
    for number in range(500):
        size = int(rng.integers(1, window))
        before = packer.counts.copy()
        costs = {}
        for level in range(window - size + 1):
            if level == 0 or before[level]:
                after = before.copy()
                after[level] -= level > 0
                after[level + size] += level + size < window
                costs[level] = int((after**2).sum())
        packer.add((number, 0, np.zeros(size, np.uint32), size))
        assert (packer.counts**2).sum() == min(costs.values())
        assert [len(level) for level in packer.levels] == packer.counts.tolist()


def test_long_words_are_not_kept(library):
    own = packing.ByteTokenizer(VOCABULARY)
    text = "a " + " ".join("知识" * 500 + str(i) for i in range(50)) + " b b"
    assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
    assert set(own.pieces) == {"b"}
