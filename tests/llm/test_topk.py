"""Exact search against all inner products."""

from __future__ import annotations

import numpy as np
import pytest
from jobsight.llm import topk
from pyspark.sql import functions as F


def best(ids, vectors, query, k):
    scores = vectors @ vectors[query]
    order = [i for i in np.lexsort((ids, -scores)) if i != query][:k]
    return [(int(ids[i]), int(scores[i])) for i in order]


@pytest.mark.parametrize("kind", ["mixed", "positive", "negative", "sparse", "equal"])
def test_search_finds_the_best(kind, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(len(kind))
    vectors = rng.integers(-40, 40, (700, 16))
    if kind == "positive":
        vectors = abs(vectors) ** 2
    elif kind == "negative":
        vectors[1::2] = -abs(vectors[1::2])
        vectors[::2] = abs(vectors[::2])
    elif kind == "sparse":
        vectors *= rng.random(vectors.shape) < 0.1
    elif kind == "equal":
        vectors[100:] = vectors[100]
    ids = rng.permutation(700)
    queries = np.arange(0, 700, 35)
    found = topk.PostingIndex(ids, vectors).search(ids[queries], vectors[queries], 10)
    for query, (near, scores) in zip(queries, found):
        assert list(zip(near.tolist(), scores.tolist())) == best(ids, vectors, query, 10)


def test_repeated_ids_never_match_each_other():
    ids = np.array([1, 1, 1, 2, 3])
    vectors = np.array([[9, 9], [9, 9], [9, 8], [1, 1], [2, 0]])
    ((near, scores),) = topk.PostingIndex(ids, vectors).search(ids[:1], vectors[:1], 2)
    assert (near.tolist(), scores.tolist()) == ([2, 3], [18, 18])


def test_shards_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 30)
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=8).tolist(), "extra") for i in range(200)]
    bad = [[None, *[1.0] * 7], [float("nan")] * 8, [float("inf")] * 8, None]
    rows += [(200 + i, v, "extra") for i, v in enumerate(bad)] + [(None, [1.0] * 8, "extra")]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, score string")
    got = topk.top_k(df, F.col("vec_id") % 20 == 0, 5).collect()
    vectors = np.floor(1024 * np.array([v for _, v, _ in rows[:200]])).astype(np.int64)
    want = [
        (q, rank, i, s) for q in range(0, 200, 20) for rank, (i, s) in enumerate(best(np.arange(200), vectors, q, 5), start=1)
    ]
    assert sorted(tuple(r) for r in got) == want
    assert topk.top_k(df.limit(0), F.lit(True)).count() == 0
    assert topk.top_k(df.where("vec_id < 3"), F.lit(True)).count() == 6
