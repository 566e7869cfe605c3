"""Near-duplicate groups against fingerprints and links computed pair by pair."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from jobsight.llm import simhash
from jobsight.operators.components import connected_components
from llm_helpers import documents, words


def grouped(codes, distance):
    """Smallest reachable position of each code, from all pairs."""
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= distance
    root = np.arange(len(codes))
    while True:
        lower = np.array([root[row].min() for row in near])
        if (lower == root).all():
            return root
        root = lower


@pytest.mark.parametrize("size", [1, 2, 9, 400])
@pytest.mark.parametrize("flips", [1, 4, 12])
def test_index_links_all_near_codes(size, flips):
    rng = np.random.default_rng(size * flips)
    codes = np.repeat(rng.integers(0, 1 << 63, size // 40 + 1, dtype=np.uint64), 40)[:size]
    for _ in range(flips):
        codes = codes ^ (np.uint64(1) << rng.integers(0, 64, len(codes), dtype=np.uint64))
    codes = np.unique(codes)
    roots = simhash.GrayIndex(codes).link(3)
    want = grouped(codes, 3)
    assert len(set(zip(roots.tolist(), want.tolist()))) == len(set(roots.tolist())) == len(set(want.tolist()))


def test_fingerprint_counts_repeated_shingles():
    text = "The cat sat the CAT sat the cat"
    w = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]), 42) for i in range(len(w) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode(), 3) == want
    assert simhash.fingerprint(b"One two", 3) == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(b" \n", 3) == 0


def test_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "INDEX_ROWS", 8)
    rng = random.Random(3)
    rows = []
    for i in range(150):
        text = words(1000 * (i % 20), 1000 * (i % 20) + 400).split()
        for _ in range(rng.randrange(4)):
            text[rng.randrange(400)] = f"x{rng.random()}"
        rows.append((i, " ".join(text)))
    got = sorted(simhash.near_duplicate_groups(documents(spark, rows)).collect())
    codes = np.array([simhash.fingerprint(t.encode(), 3) for _, t in rows], np.uint64)
    assert [r.fingerprint for r in got] == [f"{int(c):016x}" for c in codes]
    assert [r.component_id for r in got] == grouped(codes, 3).tolist()


@pytest.mark.parametrize("fixed", [1, 2, 3])
def test_near_codes_agree_under_a_bit_pattern(fixed):
    rng = random.Random(fixed)
    masks = simhash.bit_patterns(3, fixed)
    for _ in range(300):
        differing = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(differing & mask == 0 for mask in masks)


def test_crowded_groups_are_split_and_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "INDEX_ROWS", 16)
    dealt = []
    deal = simhash._dealt
    monkeypatch.setattr(simhash, "_dealt", lambda *args: dealt.append(args[2]) or deal(*args))
    rng = np.random.default_rng(2)
    codes = np.repeat(rng.integers(0, 1 << 48, 300, dtype=np.uint64), 3)  # all agree in their upper 16 bits
    for _ in range(3):
        codes = codes ^ (np.uint64(1) << rng.integers(0, 48, len(codes), dtype=np.uint64))
    codes = np.unique(codes)
    rows = list(enumerate(codes.view(np.int64).tolist()))
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "node bigint, fingerprint bigint"), 3)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert [roots.get(i, i) for i in range(len(codes))] == grouped(codes, 3).tolist()
    assert len(dealt) > 1


def test_odd_rows(spark):
    text = words(0, 80)
    rows = [(4, None), (3, ""), (7, text), (7, text), (9, text), (None, "alone"), (None, text)]
    got = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted(((r.doc_id, r.component_id) for r in got), key=str) == sorted(
        [(4, 3), (3, 3), (7, 7), (7, 7), (9, 7), (None, None), (None, 7)], key=str
    )
    kept = simhash.drop_near_duplicates(documents(spark, rows))
    assert kept.columns == ["doc_id", "text", "score", "chunk", "row"]
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [3, 7, 7, None, None]
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(200, 200), (301, 300)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 120)} | {300: 300, 301: 300}
