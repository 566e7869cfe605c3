"""Exact top-k search by inner product with the MaxScore method.

Vectors become whole numbers and each shard of them an inverted index: a dimension is a term, and
its posting list holds the vectors' components there, cut into blocks of vectors. Each block knows
the largest and smallest component of every term, and so the most that a term can add.

A block is skipped if all terms of a query together can't lift its vectors over the k-th best score
so far. Otherwise the terms that add least are not essential there. Essential lists are traversed
for many queries at once, which is a matrix product; the other terms are looked up only for vectors
that can still compete. Every block raises the score to beat in the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SCALE = 1024
#: Vectors in one inverted index.
SHARD_ROWS = 1 << 14
#: Vectors in one block of the posting lists, and queries that pass through it together.
BLOCK_ROWS = 2048
QUERIES_AT_ONCE = 256
#: What the terms that aren't essential can add together, as a share of the score to beat.
SPARED = 0.1


class PostingIndex:
    """Posting lists over one shard's whole-number vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lists = vectors.astype(np.float64)
        self.starts = np.arange(0, len(ids), BLOCK_ROWS)
        self.high, self.low = np.maximum.reduceat(self.lists, self.starts), np.minimum.reduceat(self.lists, self.starts)
        self.largest = np.abs(self.lists).max(0)

    def search(self, own: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and scores of the ``k`` best vectors but those of its own id.

        Ties go to smaller ids. Products in floating point only rule vectors out, with room for
        their rounding; scores are whole-number products.
        """
        asked = queries.astype(np.float64)
        rounding = asked.shape[1] * np.finfo(float).eps * (np.abs(asked) @ self.largest)
        best = [(own[:0], own[:0])] * len(own)
        beaten = np.full(len(own), -np.inf)  # the k-th best score so far
        for start, high, low in zip(self.starts, self.high, self.low):
            bounds = np.maximum(np.maximum(asked * high, asked * low), 0)
            order = np.argsort(bounds, axis=1)
            lift = np.cumsum(np.take_along_axis(bounds, order, 1), axis=1)
            alive = np.flatnonzero(lift[:, -1] >= beaten - rounding)
            essential = np.empty(bounds.shape, bool)
            np.put_along_axis(essential, order, lift >= SPARED * beaten[:, None], 1)
            rest = np.where(essential, 0, bounds).sum(1)
            rows = slice(start, start + BLOCK_ROWS)
            most = self.lists[rows] @ np.where(essential, asked, 0)[alive].T + (rest + rounding)[alive]
            most[self.ids[rows, None] == own[alive]] = -np.inf
            least = beaten[alive]
            if len(most) > k and start == 0:  # all terms are essential in the first block
                least = np.partition(most, -k, axis=0)[-k] - 2 * rounding[alive]
            vector, asker = np.nonzero(most >= np.maximum(least, np.finfo(float).min))
            order = np.argsort(asker, kind="stable")
            edges = np.searchsorted(asker[order], np.arange(len(alive) + 1))
            for query, low_edge, high_edge in zip(alive, edges, edges[1:]):
                if low_edge < high_edge:
                    found = start + vector[order[low_edge:high_edge]]
                    ids = np.concatenate((best[query][0], self.ids[found]))
                    scores = np.concatenate((best[query][1], self.vectors[found] @ queries[query]))
                    top = np.lexsort((ids, -scores))[:k]
                    best[query] = ids[top], scores[top]
                    if len(top) == k:
                        beaten[query] = scores[top[-1]]
        return best


def _whole(column: pa.Array) -> np.ndarray:
    """Vectors times ``SCALE``, rounded down; shorter ones are filled up with zeros."""
    lengths = pc.list_value_length(column).to_numpy()
    flat = np.floor(SCALE * column.flatten().to_numpy().astype(np.float64)).astype(np.int64)
    out = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = flat
    return out


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` highest inner products of each query vector with all other vectors.

    Components count as ``floor(1024 * component)``. Rows for which ``is_query`` holds are the
    queries. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``, and a query has fewer rows if there are fewer other vectors.

    Rows with a null id, a null vector or a null or non-finite component take no part. Rows
    that share an id never match each other. An empty table gives an empty table, and other
    columns are ignored. Scores have to fit in 64 bits.

    Vectors are dealt into shards of about ``SHARD_ROWS``; the queries go to every shard and
    pass through it in batches, so a task holds one shard at a time.
    """
    numbers = F.col(vector_col).cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).cast("bigint").alias("id"), numbers.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    shards = -(-rows.count() // SHARD_ROWS) or 1
    held = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("asks"), "id", "vector")
    asked = rows.where("asks").select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("asks"), "id", "vector"
    )
    dealt = held.union(asked).repartitionById(shards, "shard").sortWithinPartitions("shard", "asks", "id")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, index = None, [], None
        for batch in batches:
            keys = 2 * batch.column(0).to_numpy() + batch.column(1).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                ids, values = batch.column(2)[start:end].to_numpy(), _whole(batch.column(3)[start:end])
                if keys[start] // 2 != shard:
                    shard, parts, index = keys[start] // 2, [], None
                if keys[start] % 2 == 0:
                    parts.append((ids, values))
                    continue
                if not parts and index is None:
                    continue
                if index is None:
                    width = max(v.shape[1] for _, v in parts)
                    filled = [np.pad(v, ((0, 0), (0, width - v.shape[1]))) for _, v in parts]
                    index, parts = PostingIndex(np.concatenate([i for i, _ in parts]), np.concatenate(filled)), []
                width = index.vectors.shape[1]
                values = np.pad(values, ((0, 0), (0, max(0, width - values.shape[1]))))[:, :width]
                parts_of = range(0, len(ids), QUERIES_AT_ONCE)
                found = [own for i in parts_of for own in index.search(ids[i : i + QUERIES_AT_ONCE], values[i : i + QUERIES_AT_ONCE], k)]
                yield pa.record_batch(
                    [
                        pa.array(np.repeat(ids, [len(i) for i, _ in found])),
                        pa.array(np.concatenate([i for i, _ in found])),
                        pa.array(np.concatenate([s for _, s in found])),
                    ],
                    names=["query_id", "vec_id", "score"],
                )

    best = dealt.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
