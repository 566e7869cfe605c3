"""Unigram encoding is the best of all cuts, and decoding restores every text."""

from __future__ import annotations

import functools
import random

import pytest
from jobsight.llm import sentencepiece_codec as sp
from llm_helpers import documents, words

MARK = sp.MARK


@pytest.fixture(scope="module")
def small():
    rng = random.Random(8)
    texts = {MARK, MARK + "a", MARK * 2} | {"".join(rng.choice("abcé") for _ in range(rng.randrange(1, 5))) for _ in range(40)}
    pieces = [f"<0x{b:02X}>" for b in range(256)] + sorted(texts)
    scores = [None] * 256 + [-1 - 9 * rng.random() for _ in texts]
    return sp.UnigramCodec(pieces, scores, list(range(256)))


def best_score(codec, text):
    """Highest total over all ways to cut a text, tried one by one."""
    score = {codec.text_of[i].decode(): s for i, s in zip(codec.ids, codec.scores)}

    @functools.cache
    def rest(at):
        if at == len(text):
            return 0.0
        options = [score[text[at:end]] + rest(end) for end in range(at + 1, len(text) + 1) if text[at:end] in score]
        if text[at] not in score:
            options.append(codec.unknown + rest(at + 1))
        return max(options)

    return rest(0)


def test_encoding_has_the_best_score(small):
    rng = random.Random(9)
    texts = ["".join(rng.choice("abcéz  ") for _ in range(rng.randrange(1, 14))) for _ in range(300)]
    score = dict(zip(small.ids.tolist(), small.scores))
    for text, ids in zip(texts, small.encode(texts)):
        lone = sum(c == "z" or c == "é" and "é".encode() not in small.text_of[256:] for c in text)
        total = sum(score.get(i, 0.0) for i in ids.tolist()) + lone * small.unknown
        assert total == pytest.approx(best_score(small, " " + text))
        assert small.decode(ids) == text


def test_pieces_across_words_are_refused():
    with pytest.raises(ValueError):
        sp.UnigramCodec(["a", f"a{MARK}b"], [-1.0, -2.0], [0] * 256)


def test_documents_restore(spark):
    texts = ["", None, " ", "  two  spaces ", f"a {MARK} marker{MARK}", "tab\tline\n\n", "日本 \U0001f600 \x00", "x" * 3000, words(0, 5000)]
    rows = [*enumerate(texts), (3, "again"), (None, "no id")]
    got = sp.encode_documents(documents(spark, rows)).collect()
    assert len(got) == len(rows) and all(r.restored and r.n_pieces == len(r.ids) for r in got)
    assert {r.doc_id: r.n_pieces for r in got}[1] == 0
    assert sp.encode_documents(documents(spark, [])).count() == 0


def test_long_words_are_not_kept(small):
    text = "abcé" * 5000
    (ids,) = small.encode([text + " ab"])
    assert small.decode(ids) == text + " ab"
    assert max(map(len, small.words)) <= sp.CACHED_LENGTH
