"""Periodic runs: stretches of a text in which the same words come round again and again.

A run is found from its Lyndon root, the rotation of its repeated words that sorts first. The
longest Lyndon word at a position ends where the next smaller suffix starts (the next greater one
for the reverse order), so each position names two candidates. A candidate is extended as far as
the words agree, to the right and to the left. How far two positions agree is the depth of the
lowest common ancestor of their leaves in a suffix tree: of the text for the right side, of its
reversal for the left.

Within a run every short window of words occurs again nearby. Only stretches made up of such
windows get suffix trees; elsewhere there can't be a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.llm.text import slices, utf8


class SuffixTree:
    """Ukkonen's suffix tree of whole numbers from 1 on, ready for constant-time comparisons."""

    def __init__(self, symbols: list[int]):
        self.width = max(symbols, default=0) + 1
        self._build([*symbols, 0])
        self._tour(len(symbols) + 1)

    def _build(self, text: list[int]) -> None:
        """Add the symbols one by one; a suffix that the tree holds already waits until it differs."""
        size, width = len(text), self.width
        edges, begin, end, link, suffix = {}, [0], [0], [0], [-1]
        node = edge = length = waiting = 0
        for i, symbol in enumerate(text):
            unlinked, waiting = 0, waiting + 1
            while waiting:
                if not length:
                    edge = i
                key = node * width + text[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(begin)
                    inner = node
                else:
                    span = end[child] - begin[child]
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    at = begin[child] + length
                    if text[at] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    inner = len(begin)
                    begin.append(begin[child])
                    end.append(at)
                    link.append(0)
                    suffix.append(-1)
                    begin[child] = at
                    edges[key] = inner
                    edges[inner * width + text[at]] = child
                    edges[inner * width + symbol] = len(begin)
                begin.append(i)
                end.append(size)
                link.append(0)
                suffix.append(i - waiting + 1)
                if unlinked:
                    link[unlinked] = inner
                unlinked = inner
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        self.edges, self.spans, self.suffix = edges, np.subtract(end, begin), suffix

    def _tour(self, leaves: int) -> None:
        """Walk the tree in order. Between two leaves, note the least depth that was passed."""
        keys = np.fromiter(self.edges, np.int64, len(self.edges))
        children = np.fromiter(self.edges.values(), np.int64, len(self.edges))
        order = np.argsort(keys)[::-1]  # the last child is put on the stack first
        parents, children = keys[order] // self.width, children[order].tolist()
        nodes = np.arange(len(self.suffix))
        first, last = (np.searchsorted(-parents, -nodes, side).tolist() for side in ("left", "right"))
        spans, suffix = self.spans.tolist(), self.suffix
        depth, above = [0] * len(suffix), [0] * len(suffix)
        order, passed, low = [], [], 0
        stack = [0]
        while stack:
            node = stack.pop()
            low = min(low, above[node])
            if suffix[node] >= 0:
                order.append(suffix[node])
                passed.append(low)
                low = leaves
                continue
            down = depth[node]
            own = children[first[node] : last[node]]
            for child in own:
                above[child] = down
                depth[child] = down + spans[child]
            stack += own
        self.rank = np.empty(leaves, np.int64)
        self.rank[order] = np.arange(leaves)
        self.least = [np.array(passed, np.int32)]
        for step in (1 << k for k in range(leaves.bit_length() - 1)):
            below = self.least[-1]
            self.least.append(np.minimum(below[:-step], below[step:]))
        del self.edges, self.spans, self.suffix

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of symbols for which the suffixes at ``a`` and ``b`` agree; ``a`` differs from ``b``."""
        ranks = np.sort((self.rank[a], self.rank[b]), axis=0)
        low, high = ranks[0] + 1, ranks[1] + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            own = level == k
            found[own] = np.minimum(self.least[k][low[own]], self.least[k][high[own] - (1 << k)])
        return found


def _next_past(rank: list[int]) -> Iterator[tuple[int, int]]:
    """Each position with the next one of smaller rank, if there is one."""
    stack = []
    for i, own in enumerate(rank):
        while stack and rank[stack[-1]] > own:
            yield stack.pop(), i
        stack.append(i)


def runs_of(symbols: list[int], least: int = 24, repeats: int = 3) -> np.ndarray:
    """All runs of a sequence: rows of start, length and smallest period, in that order.

    A run has ``least`` symbols and ``repeats`` periods at least (3 or more), and neither
    neighbour continues it.
    """
    size = len(symbols)
    if size < least:
        return np.zeros((0, 3), np.int64)
    tree = SuffixTree(symbols)
    rank = tree.rank.tolist()
    found = [*_next_past(rank), *_next_past([-r for r in rank])]
    at, after = np.array(found, np.int64).reshape(-1, 2).T
    root = (after - at) * repeats <= size
    at, after = at[root], after[root]
    end = after + tree.agreement(at, after)
    del tree
    start = at - SuffixTree(symbols[::-1]).agreement(size - at, size - after)
    period = after - at
    long = end - start >= np.maximum(least, repeats * period)
    return np.unique(np.stack((start, end - start, period), axis=1)[long], axis=0)


def recurring(codes: np.ndarray, text: np.ndarray, words: int) -> list[tuple[int, int]]:
    """Stretches in which every window of ``words`` words occurs twice or more in its text.

    ``codes`` are the words of several texts as numbers, ``text`` the text that each belongs to.
    A window has two words or more, so that stretches of neighbouring texts can't touch.
    """
    starts = len(codes) - words + 1
    if starts < 1:
        return []
    mixed = np.random.default_rng(5).integers(1, 1 << 63, int(codes.max()) + 1, dtype=np.uint64)[codes]
    hashes = text[:starts].astype(np.uint64)
    for i in range(words):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + mixed[i : i + starts]
    inside = np.flatnonzero(text[:starts] == text[words - 1 :])
    order = inside[np.argsort(hashes[inside])]
    equal = hashes[order[1:]] == hashes[order[:-1]]
    again = np.zeros(starts + 2, np.int8)
    again[order[1:][equal] + 1] = again[order[:-1][equal] + 1] = 1
    edges = np.diff(again)
    return list(zip(np.flatnonzero(edges == 1).tolist(), (np.flatnonzero(edges == -1) + words - 1).tolist()))


def runs_in_texts(texts: list[list[bytes]], least: int = 24, repeats: int = 3) -> list[np.ndarray]:
    """The runs of each text, given as lists of words; see ``runs_of``."""
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(word, len(numbers) + 1) for words in texts for word in words], np.int64)
    counts = np.array([len(words) for words in texts], np.int64)
    text, edges = np.repeat(np.arange(len(texts)), counts), np.cumsum(counts) - counts
    found = [[np.zeros((0, 3), np.int64)] for _ in texts]
    # In a run of L words and period q <= L / repeats, each window of up to L - 2q + 1 words occurs again.
    for start, end in recurring(codes, text, least * (repeats - 2) // repeats + 1):
        if end - start >= least:
            _, symbols = np.unique(codes[start:end], return_inverse=True)
            own = text[start]
            found[own].append(runs_of((symbols + 1).tolist(), least, repeats) + [start - edges[own], 0, 0])
    return [np.concatenate(runs) for runs in found]


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, with one period left of each run."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    return b" ".join(word for word, stays in zip(words, kept.tolist()) if stays)


def periodic_runs(
    docs: DataFrame, least: int = 24, repeats: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find the periodic runs of every text.

    Returns for every row ``doc_id``, ``runs`` (start, length and smallest period, counted in
    words from 0, sorted by start and period) and ``collapsed``: the words, joined by one space,
    of which each run keeps its first period only.

    Null and blank texts have no runs and collapse to an empty text. Repeated rows and null ids are
    treated like any others. An empty table gives an empty table; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [text.split() for text in utf8(part.column("text"))]
                found = [runs[np.lexsort((runs[:, 2], runs[:, 0]))] for runs in runs_in_texts(texts, least, repeats)]
                rows = [[dict(zip(("start", "length", "period"), run)) for run in runs.tolist()] for runs in found]
                kept = [collapsed(words, runs) if len(runs) else b" ".join(words) for words, runs in zip(texts, found)]
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(rows, kind), pa.array(kept, pa.binary()).cast(pa.string())],
                    names=["doc_id", "runs", "collapsed"],
                )

    named = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return named.mapInArrow(run, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
