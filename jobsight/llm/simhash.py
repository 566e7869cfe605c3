"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Distinct fingerprints are compared through a hierarchical index: sorted by Gray rank,
neighbours differ in few bits, so consecutive fingerprints share long masked bit patterns.
Upper nodes hold the shared part, and the differences that two nodes accumulate on the way
down rule out whole groups at once.

Two fingerprints that differ in at most ``d`` bits agree in one of ``d + 1`` blocks of bits.
Spark deals the fingerprints out by the hash of a block's bits, one index is built for each
group, and each group returns a tree of links instead of all its pairs. Groups that are too
large for one index are split by the bits of further blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.config import stored
from jobsight.llm.text import utf8
from jobsight.operators.components import connected_components

SEED = 42
FANOUT = 8
#: Fingerprints that one index holds on average.
INDEX_ROWS = 4096
#: A group of this many times the average is dealt out again.
CROWDED = 8
#: Pairs of index nodes that are compared at a time; bounds the memory of a task.
PAIRS_AT_ONCE = 1 << 15


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash over the shingles of a text; 0 if the text has no word.

    A bit is set if it is set in over half of the shingles' hashes. ASCII letters are
    lower-cased; a text with fewer words than a shingle has one shingle of all its words.
    """
    words = text.lower().split()
    if not words:
        return 0
    grams = [words] if len(words) < shingle else zip(*(words[i:] for i in range(shingle)))
    joined = list(map(b" ".join, grams))
    counts = np.zeros(64, np.int64)
    for start in range(0, len(joined), 1 << 16):
        part = joined[start : start + (1 << 16)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, part, repeat(SEED)), np.uint64, len(part))
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(joined), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint with the 64 bits) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t, shingle) for t in utf8(batch.column(1))], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(codes.view(np.int64))], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, fingerprint bigint")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the order in which successive codes differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Fingerprints in Gray order under levels of nodes that hold their shared bits."""

    def __init__(self, codes: np.ndarray):
        self.order = np.argsort(gray_rank(codes), kind="stable")
        level = codes[self.order]
        self.values, self.masks = [level], [np.full(len(level), ~np.uint64(0))]
        while len(self.values[-1]) > 1:
            value, mask = self.values[-1], self.masks[-1]
            starts = np.arange(0, len(value), FANOUT)
            first = np.repeat(value[starts], FANOUT)[: len(value)]
            self.values.append(value[starts])
            self.masks.append(np.bitwise_and.reduceat(mask & ~(value ^ first), starts))
        self.parent = np.arange(len(level))

    def _join(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Merge the trees of linked leaves; true if any two trees became one."""
        merged = False
        while True:
            ra, rb = self.parent[a], self.parent[b]
            apart = ra != rb
            if not apart.any():
                return merged
            merged = True
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.parent, np.maximum(ra, rb), np.minimum(ra, rb))
            while (up := self.parent[self.parent]).tobytes() != self.parent.tobytes():
                self.parent = up

    def _roots(self) -> list[np.ndarray]:
        """For each level, the tree that holds all leaves of a node, or -1."""
        levels = [self.parent]
        for _ in self.values[1:]:
            below = levels[-1]
            starts = np.arange(0, len(below), FANOUT)
            low, high = np.minimum.reduceat(below, starts), np.maximum.reduceat(below, starts)
            levels.append(np.where(low == high, low, -1))
        return levels

    def link(self, distance: int) -> np.ndarray:
        """Root position of each fingerprint once all within ``distance`` bits are linked."""
        leaves = self.values[0]
        near = np.flatnonzero(np.bitwise_count(leaves[1:] ^ leaves[:-1]) <= distance)
        self._join(near, near + 1)
        roots = self._roots()
        top = np.zeros(1, np.int64)
        stack = [(len(self.values) - 1, top, top, np.zeros(1, np.uint8), np.zeros(1, np.uint64))]
        while stack:
            level, a, b, differing, seen = stack.pop()
            if len(a) > PAIRS_AT_ONCE:
                half = len(a) // 2
                stack.append((level, a[:half], b[:half], differing[:half], seen[:half]))
                stack.append((level, a[half:], b[half:], differing[half:], seen[half:]))
                continue
            open_ = (roots[level][a] != roots[level][b]) | (roots[level][a] < 0)
            a, b, differing, seen = a[open_], b[open_], differing[open_], seen[open_]
            if level == 0:
                if self._join(a, b):
                    roots = self._roots()
                continue
            level -= 1
            size = len(self.values[level])
            child = np.arange(FANOUT)
            a = np.repeat(a * FANOUT, FANOUT * FANOUT) + np.tile(np.repeat(child, FANOUT), len(a))
            b = np.repeat(b * FANOUT, FANOUT * FANOUT) + np.tile(np.tile(child, FANOUT), len(b))
            keep = (a <= b) & (b < size) if level else (a < b) & (b < size)
            a, b = a[keep], b[keep]
            differing, seen = (np.repeat(x, FANOUT * FANOUT)[keep] for x in (differing, seen))
            value, mask = self.values[level], self.masks[level]
            shared = mask[a] & mask[b]
            differing = differing + np.bitwise_count((value[a] ^ value[b]) & shared & ~seen)
            keep = differing <= distance
            stack.append((level, a[keep], b[keep], differing[keep], shared[keep]))
        linked = np.empty(len(leaves), np.int64)
        linked[self.order] = self.order[self.parent]
        return linked


def bit_patterns(distance: int, fixed: int) -> list[int]:
    """Masks of 64 bits such that codes within ``distance`` bits agree under one of them.

    The bits are cut into ``distance + fixed`` blocks; each mask holds ``fixed`` of them.
    """
    count = distance + fixed
    edges = [64 * i // count for i in range(count + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(some) for some in combinations(blocks, fixed)]


def _dealt(codes: DataFrame, distance: int, fixed: int) -> DataFrame:
    """Every code once for each bit pattern, with the group that it belongs to there."""
    groups = codes.count() // INDEX_ROWS + 1
    signed = np.array(bit_patterns(distance, fixed), np.uint64).view(np.int64).tolist()
    keys = F.array(
        *(
            F.struct(
                F.lit(i).alias("pattern"),
                F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(F.lit(mask).cast("bigint"))), F.lit(groups)).alias("part"),
            )
            for i, mask in enumerate(signed)
        )
    )
    return codes.select("node", "fingerprint", F.explode(keys).alias("key")).select("node", "fingerprint", "key.*")


def fingerprint_links(codes: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all nodes whose codes differ in ``distance`` bits or fewer.

    ``codes`` has distinct ``fingerprint`` values, each with its ``node``. The links form a
    tree within each group, so there are fewer than one for each code and bit pattern.

    Where very many codes agree under a pattern, as those of filled-in forms do, their group
    is not searched as it is. Its codes are dealt out again under patterns of more bits, until
    no group is crowded.
    """

    def link(group: pa.Table) -> pa.Table:
        nodes = group.column("node").to_numpy()
        roots = GrayIndex(group.column("fingerprint").to_numpy().view(np.uint64)).link(distance)
        tied = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table({"a": nodes[tied], "b": nodes[roots[tied]]})

    key, found = ["pattern", "part"], []
    for fixed in range(1, max(1, 64 - distance) + 1):
        dealt = _dealt(codes, distance, fixed)
        crowded = stored(dealt.groupBy(key).count().where(F.col("count") > CROWDED * INDEX_ROWS).select(key))
        if crowded.isEmpty():
            break
        found.append(dealt.join(crowded, key, "left_anti").groupBy(key).applyInArrow(link, "a bigint, b bigint"))
        codes = stored(dealt.join(crowded, key, "left_semi").select("node", "fingerprint").distinct())
    found.append(dealt.groupBy(key).applyInArrow(link, "a bigint, b bigint"))
    return reduce(DataFrame.union, found)


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    ``doc_id`` of the group, for every row of ``docs``.

    Null and blank texts have fingerprint zero, which links like any other. Repeated rows
    are repeated in the result. A null id takes part in no group and keeps a null
    ``component_id`` unless another document of the same fingerprint names one. An empty
    table gives an empty table; other columns of ``docs`` are ignored.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col))
    codes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    links = fingerprint_links(codes.where("node is not null"), distance)
    roots = connected_components(links)
    groups = codes.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    All columns of ``docs`` stay. Rows that share an id are one document and stay or go
    together; rows with a null id have no group and stay.
    """
    groups = near_duplicate_groups(docs, shingle, distance, id_col, text_col)
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)
