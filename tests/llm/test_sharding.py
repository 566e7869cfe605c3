"""Shards are even and keep equal texts together; bins are the tightest that fit."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from jobsight.llm import sharding
from llm_helpers import documents


def test_tightest_bin_in_a_balanced_tree():
    rng, tree, held = random.Random(1), sharding.CapacityTree(), []
    for label in range(3000):
        if rng.random() < 0.6:
            room = rng.randrange(500)
            tree.add(room, label)
            held.append((room, label))
        else:
            size = rng.randrange(500)
            want = min((b for b in held if b[0] >= size), default=None)
            assert tree.take(size) == want
            if want:
                held.remove(want)
    assert tree.root[3] <= 1.45 * len(held).bit_length() + 1


def test_best_fit_decreasing():
    assert sharding.best_fit_decreasing([7, 6, 4, 3], 10) == [0, 1, 1, 0]
    assert sharding.best_fit_decreasing([7, 6, 4, 3], 10, 1) is None
    assert sharding.best_fit_decreasing([11], 10) is None


def test_oversized_item_has_its_own_shard():
    placed = sharding.even_shards([100, *[1] * 30], 4)
    assert placed[0] not in placed[1:]
    assert sorted(Counter(placed[1:]).values()) == [10, 10, 10]
    assert sharding.even_shards([], 4) == []
    assert sharding.even_shards([3, 2], 4) == [0, 1]


def test_shards(spark, monkeypatch):
    monkeypatch.setattr(sharding, "UNITS", 64)  # most groups are placed by the unit they fall in
    monkeypatch.setattr(sharding, "SLOT_ROWS", 50)
    rng = random.Random(2)
    rows = [(i, f"text {rng.randrange(600)}" * rng.randrange(1, 9)) for i in range(1500)]
    rows += [(1500, None), (1501, ""), (1502, None), (None, "x"), (7, "again"), (7, "again"), (1503, "é" * 40)]
    got = sharding.shard_by_bytes(documents(spark, rows), 4).collect()
    texts = defaultdict(list)
    for i, t in rows:
        texts[i].append(t)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows
    )
    homes = defaultdict(set)
    for r in got:
        if len(texts[r.doc_id]) == 1:
            homes[texts[r.doc_id][0]].add(r.shard)
    assert all(len(shards) == 1 for shards in homes.values())
    sizes, slots = Counter(), defaultdict(list)
    for r in got:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert set(sizes) == set(range(4)) and max(sizes.values()) <= 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_by_bytes(documents(spark, [])).count() == 0
