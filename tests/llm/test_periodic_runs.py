"""Periodic runs equal those found by trying every period at every word."""

from __future__ import annotations

import hashlib
import random

import pytest
from jobsight.llm import periodic_runs as runs
from jobsight.llm.jobs import run_digests
from llm_helpers import documents, words


def plain_runs(symbols, least, repeats):
    """For each period, every stretch in which symbols that far apart are equal."""
    found = {}
    for period in range(1, len(symbols) // repeats + 1):
        start = 0
        for i in range(len(symbols) - period + 1):
            if i + period == len(symbols) or symbols[i] != symbols[i + period]:
                if i + period - start >= max(least, repeats * period):
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((*span, period) for span, period in found.items())


@pytest.mark.parametrize("least,repeats", [(24, 3), (6, 3), (8, 4)])
def test_runs_equal_plain_search(least, repeats):
    rng = random.Random(least)
    for _ in range(400):
        symbols = [rng.randint(1, rng.randint(1, 3)) for _ in range(rng.randint(0, 50))]
        start = rng.randint(0, len(symbols))
        period = rng.randint(1, 9)
        for i in range(start + period, len(symbols)):
            symbols[i] = symbols[i - period]
        want = plain_runs(symbols, least, repeats)
        assert list(map(tuple, runs.runs_of(symbols, least, repeats).tolist())) == want
        texts = [[b"%d" % s for s in own] for own in (symbols[:20], symbols, symbols)]
        for found in runs.runs_in_texts(texts, least, repeats)[1:]:
            assert sorted(map(tuple, found.tolist())) == want


def test_digests_of_a_text_with_two_runs(spark):
    text = "go " * 24 + "then " + "one two three " * 8 + "one end"
    row = run_digests(documents(spark, [(1, text)])).first()
    assert row[:6] == (1, 2, 0, 24, 1, 24_000)
    assert row.runs_sha256 == hashlib.sha256(b"0,24,1\n25,25,3\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(b"go then one two three end").hexdigest()


def test_equally_strong_runs_go_to_the_earlier(spark):
    row = run_digests(documents(spark, [(1, "a b " * 12 + "c d " * 12)])).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 0, 24, 2, 12_000)


def test_odd_rows(spark):
    long = words(0, 30_000) + " again" * 20_000
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "x " * 30), (4, "x " * 30), (None, "x " * 30), (5, long)]
    docs = documents(spark, rows)
    got = {(r.doc_id, len(r.runs)): r for r in runs.periodic_runs(docs).collect()}
    assert set(got) == {(1, 0), (2, 0), (3, 0), (4, 1), (None, 1), (5, 1)}
    assert got[1, 0].collapsed == got[3, 0].collapsed == "" and got[4, 1].collapsed == "x"
    assert got[5, 1].collapsed == words(0, 30_000) + " again"
    assert runs.periodic_runs(docs).count() == len(rows)
    assert runs.periodic_runs(docs.limit(0)).count() == 0
