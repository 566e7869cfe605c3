"""Repeated passages are removed word for word as a search over all windows finds them."""

from __future__ import annotations

import random

import numpy as np
import pytest
from jobsight.llm import substring_dedup as dedup
from llm_helpers import documents, words


def expected(rows, length):
    """Kept words of each text, by comparing every window with all earlier documents."""
    split = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i, w in split.items():
        for k in range(len(w) - length + 1):
            key = tuple(w[k : k + length])
            first[key] = min(first.get(key, i), i)
    kept = {}
    for i, w in split.items():
        gone = set()
        for k in range(len(w) - length + 1):
            if first[tuple(w[k : k + length])] < i:
                gone.update(range(k, k + length))
        kept[i] = [x.decode() for k, x in enumerate(w) if k not in gone]
    return kept


def result(df, length):
    done = dedup.remove_repeated_passages(df, length).select("row.doc_id", "row.text", "n_words", "n_removed")
    return {r.doc_id: r for r in done.collect()}


@pytest.mark.parametrize("period", dedup.DIFFERENCE_COVERS)
def test_covers_hold_every_difference(period):
    members = dedup.DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in members for b in members} == set(range(period))


def test_passages_at_all_alignments(spark):
    rows = [(0, words(0, 200))]
    for i in range(1, 62):  # each copy starts elsewhere and is one word longer or shorter
        rows.append((i, f"{words(1000 * i, 1000 * i + i)} {words(i, i + 49 + i % 3)} {words(1000 * i + 500, 1000 * i + 520)}"))
    got = result(documents(spark, rows), 50)
    want = expected(rows, 50)
    assert {i: r.text.split() for i, r in got.items()} == want
    assert got[3].n_removed == 0 and got[1].n_removed == 50 and got[2].n_removed == 51


@pytest.mark.parametrize("length", [1, 5, 24])
def test_random_texts(spark, monkeypatch, length):
    monkeypatch.setattr(dedup, "CHUNK_BYTES", 300)
    rng = random.Random(length)
    base = [rng.choice("ab") + str(rng.randrange(4 if length > 1 else 400)) for _ in range(400)]
    rows = []
    for i in range(40):
        start = rng.randrange(300)
        rows.append((i, " ".join(base[start : start + rng.randrange(100)] + [rng.choice("xyz") for _ in range(9)])))
    got = result(documents(spark, rows), length)
    assert {i: r.text.split() for i, r in got.items()} == expected(rows, length)


def test_odd_rows(spark):
    long = words(0, 60)
    rows = [(None, long), (1, long), (2, None), (3, ""), (4, " \n"), (5, long), (5, long), (6, "short\n\ntext ")]
    done = dedup.remove_repeated_passages(documents(spark, rows)).select("row.*", "n_removed").collect()
    found = sorted(((r.doc_id or 0, r.text, r.n_removed) for r in done), key=str)
    assert found == sorted(
        [(0, long, 0), (1, long, 0), (2, None, 0), (3, "", 0), (4, " \n", 0), (5, "", 60), (5, "", 60), (6, "short\n\ntext ", 0)],
        key=str,
    )
    assert {(r.score, r.chunk, r.row) for r in done} == {("extra", 5, None)}
    assert dedup.remove_repeated_passages(documents(spark, [])).count() == 0


def test_white_space_of_kept_words_stays():
    text = b"one\ntwo  three\tfour five\n"
    removed = np.array([False, False, True, False, False])
    assert dedup._without(text, removed) == b"one\ntwo  four five"


def test_texts_with_equal_rolling_hashes_stay(spark):
    """A Thue-Morse word and its complement have the same polynomial hash, whatever its base."""
    odd = [i.bit_count() % 2 for i in range(1024)]
    rows = [(i, f"{words(0, 25)} {''.join('ab'[bit ^ i] for bit in odd)} {words(25, 49)}") for i in range(2)]
    windows = dedup.WordWindows([text.encode().split() for _, text in rows])
    at = np.array([0, 50])
    assert len(set(windows.hashes(at, 50).tolist())) == 1 and len(set(windows.checks(at, 50).tolist())) == 2
    rows.append((2, rows[1][1]))
    got = result(documents(spark, rows), 50)
    assert [got[i].n_removed for i in range(3)] == [0, 0, 50]


def test_very_long_text(spark):
    rows = [(1, words(0, 400_000)), (2, "new " + words(100_000, 300_000) + " end"), (3, "x" * 3_000_000)]
    got = result(documents(spark, rows), 50)
    assert [(got[i].n_words, got[i].n_removed) for i in (1, 2, 3)] == [(400_000, 0), (200_002, 200_000), (1, 0)]
    assert got[2].text.split() == ["new", "end"]
