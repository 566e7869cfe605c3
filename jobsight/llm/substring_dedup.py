"""Removal of long passages that an earlier document already holds.

A passage counts as repeated when a window of ``words`` consecutive words also starts in a
document with a smaller id. Hashing every window would move the whole corpus several times
over, so the search runs in two steps:

1. Shorter anchors are hashed only where a word's position modulo a period lies in a
   difference cover. Whatever two positions a repeated window has, both of its copies hold an
   anchor at the same distance from their start, so no repeat is missed.
2. Around anchors that occur in several documents, the match is extended to whole windows,
   whose hashes decide.

Documents are dealt into chunks. A chunk sends each distinct hash once, packed into one
binary value for each hash bucket, so a passage shared by very many documents stays small.

Rolling hashes find the candidates. They have 64 bits, and some different texts share them, so a
second hash of another kind is taken of each candidate's words. Only windows that agree in both,
128 bits together, count as equal.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsight.llm.text import utf8

#: Perfect difference covers: every distance modulo the period is the difference of two members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
}
#: Text that a chunk holds on average.
CHUNK_BYTES = 8 << 20
SLICE_BYTES = 1 << 20
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def cover_for(words: int) -> tuple[int, np.ndarray]:
    """Period and its cover for windows of ``words`` words: the longest that leaves long anchors."""
    period = max(p for p in DIFFERENCE_COVERS if p == 1 or 8 * p <= 5 * words)
    return period, np.isin(np.arange(period), DIFFERENCE_COVERS[period])


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    return tuple(
        np.concatenate(([np.uint64(1)], np.cumprod(np.full(size, base, np.uint64))))
        for base in (_BASE, pow(_BASE, -1, 1 << 64))
    )


class WordWindows:
    """Hashes of windows of words over a run of texts; a window lies within one text."""

    def __init__(self, texts: list[list[bytes]]):
        self.counts = np.array([len(t) for t in texts], np.int64)
        self.joined = memoryview(b" ".join(b" ".join(t) for t in texts if t) + b" ")
        data = np.frombuffer(self.joined, np.uint8)
        self.ends = np.flatnonzero(data == 32)[: self.counts.sum()]
        self.starts = np.concatenate(([0], self.ends[:-1] + 1)) if len(self.ends) else self.ends
        powers, self.inverse = _powers(1 << max(20, len(data).bit_length()))
        terms = _BYTE_CODES[data] * powers[: len(data)]
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(terms, dtype=np.uint64)))
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        first = np.cumsum(self.counts) - self.counts
        self.position = np.arange(len(self.text)) - first[self.text]
        self.left = self.counts[self.text] - self.position

    def hashes(self, at: np.ndarray, words: int) -> np.ndarray:
        """Hash of the ``words`` words from each word index in ``at``, which must fit its text."""
        start, end = self.starts[at], self.ends[at + words - 1]
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def checks(self, at: np.ndarray, words: int) -> np.ndarray:
        """A second, independent hash of the same windows, taken of each one's bytes."""
        spans = zip(self.starts[at].tolist(), self.ends[at + words - 1].tolist())
        return np.fromiter((xxhash.xxh3_64_intdigest(self.joined[a:b]) for a, b in spans), np.uint64, len(at))

    def anchors(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Word indexes and hashes of the anchors of windows of ``words`` words."""
        period, cover = cover_for(words)
        length = words - period + 1
        at = np.flatnonzero(cover[self.position % period] & (self.left >= length))
        return at, self.hashes(at, length)

    def around(self, anchors: np.ndarray, words: int) -> np.ndarray:
        """Word indexes at which a window that holds one of the anchors starts."""
        period, _ = cover_for(words)
        change = np.zeros(len(self.text) + 1, np.int64)
        np.add.at(change, np.maximum(anchors - period + 1, anchors - self.position[anchors]), 1)
        np.add.at(change, anchors + 1, -1)
        return np.flatnonzero((np.cumsum(change[:-1]) > 0) & (self.left >= words))


def _runs(texts: list[bytes]) -> Iterator[tuple[int, list[list[bytes]]]]:
    """Texts as lists of words, in runs of about ``SLICE_BYTES``, each with its first index."""
    run, size, first = [], 0, 0
    for i, text in enumerate(texts):
        if run and size + len(text) > SLICE_BYTES:
            yield first, run
            run, size, first = [], 0, i
        run.append(text.split())
        size += len(text)
    if run:
        yield first, run


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal keys together, and where in it each group starts."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    return order, np.flatnonzero(new)


def _distinct(keys: list[np.ndarray], ids: np.ndarray) -> list[np.ndarray]:
    """Distinct keys, the smallest id of each, and whether it has others."""
    order, starts = _groups(*keys)
    if not len(starts):
        return [*keys, ids, np.zeros(0, np.uint8)]
    own = ids[order]
    low = np.minimum.reduceat(own, starts)
    return [*(key[order[starts]] for key in keys), low, (low < np.maximum.reduceat(own, starts)).astype(np.uint8)]


#: What is sent, packed: the two hashes of distinct windows, the smallest id, and if there are others.
_KINDS = {"hashes": np.uint64, "checks": np.uint64, "low": np.int64, "several": np.uint8}
_ANCHORS, _TOLD_ANCHORS = ("bucket", "chunk", "hashes", "several"), ("chunk", "hashes")
_WINDOWS, _TOLD_WINDOWS = ("bucket", "chunk", *_KINDS), ("chunk", "hashes", "checks", "low")


def _schema(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} {'binary' if name in _KINDS else 'int'}" for name in names)


def _packed(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    """A table of numbers followed by packed arrays."""
    columns = list(zip(*rows)) or [()] * len(names)
    kinds = [pa.binary() if name in _KINDS else pa.int32() for name in names]
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, kinds)], names=names)


def _unpacked(table: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), _KINDS[name])


def _sent(chunk: int, columns: list[np.ndarray], buckets: int, names: tuple[str, ...]) -> pa.Table:
    """One row for each bucket with what the chunk has there, packed."""
    bucket = ((columns[0] >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    parts = [(b, order[edges[b] : edges[b + 1]]) for b in np.flatnonzero(edges[1:] > edges[:-1]).tolist()]
    return _packed([(b, chunk, *(values[part].tobytes() for values in columns)) for b, part in parts], names)


def _told(group: pa.Table, chosen: np.ndarray, columns: list[np.ndarray], names: tuple[str, ...]) -> pa.Table:
    """Send the chosen entries of a bucket back to the chunks that they came from."""
    edges = np.cumsum([0, *(len(x) // 8 for x in group.column("hashes").to_pylist())])
    rows = []
    for chunk, start, end in zip(group.column("chunk").to_pylist(), edges, edges[1:]):
        hit = start + np.flatnonzero(chosen[start:end])
        if len(hit):
            rows.append((chunk, *(values[hit].tobytes() for values in columns)))
    return _packed(rows, names)


def _shared_anchors(group: pa.Table) -> pa.Table:
    """Tell chunks which of their anchors several documents hold, here or in other chunks."""
    hashes, several = _unpacked(group, "hashes"), _unpacked(group, "several")
    _, where, chunks = np.unique(hashes, return_inverse=True, return_counts=True)
    return _told(group, (chunks[where] > 1) | (several > 0), [hashes], _TOLD_ANCHORS)


def _earlier_windows(group: pa.Table) -> pa.Table:
    """Tell chunks which of their windows a document with a smaller id has, and the smallest id."""
    hashes, checks, low, several = (_unpacked(group, name) for name in _KINDS)
    order, starts = _groups(hashes, checks)
    smallest = np.empty(len(order), np.int64)
    smallest[order] = np.repeat(np.minimum.reduceat(low[order], starts), np.diff(np.append(starts, len(order))))
    return _told(group, (smallest < low) | (several > 0), [hashes, checks, smallest], _TOLD_WINDOWS)


def _found(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are in a sorted table, and where it first has them."""
    if not len(table):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return table[at] == values, at


def _smallest_ids(windows: WordWindows, words: int, answers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Word indexes at which a repeated window starts, and the smallest id that has it."""
    hashes, checks, low = answers  # sorted by the first
    at = np.flatnonzero(windows.left >= words)
    found, where = _found(windows.hashes(at, words), hashes)
    at, where = at[found], where[found]
    own = windows.checks(at, words)
    starts, ids = [at[:0]], [low[:0]]
    while len(at):
        equal = checks[where] == own
        starts.append(at[equal])
        ids.append(low[where[equal]])
        # Different windows can share the first hash; theirs follow each other in the table.
        more = ~equal & (where + 1 < len(hashes))
        more[more] = hashes[where[more] + 1] == hashes[where[more]]
        at, own, where = at[more], own[more], where[more] + 1
    return np.concatenate(starts), np.concatenate(ids)


def _without(text: bytes, removed: np.ndarray) -> bytes:
    """The text without the words marked; what stays keeps its own white space."""
    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    change = np.flatnonzero(np.diff(np.concatenate(([True], removed, [True])).astype(np.int8)))
    return b"".join(text[starts[a] : starts[b]] for a, b in zip(change[::2], change[1::2])).rstrip(b"\t\n\x0b\x0c\r ")


def remove_repeated_passages(docs: DataFrame, words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word that a window also found in a document with a smaller id covers.

    Returns ``row``, a struct of all columns of ``docs`` in which the text lacks those words,
    with ``n_words`` and ``n_removed`` (bigint). Windows are judged on the texts as given.
    A text that loses nothing stays as it was, null included.

    Texts of fewer than ``words`` words stay whole. Rows that share an id don't count as
    repeats of each other; rows with a null id stay whole and make nothing else a repeat. An
    empty table gives an empty table.
    """
    chunks = -(-(docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // CHUNK_BYTES) or 1
    buckets = -(-chunks // 4)
    chunk = F.pmod(F.xxhash64(id_col, text_col), F.lit(chunks)).cast("int")  # rows without an id spread too
    rows = docs.select(chunk.alias("chunk"), F.col(id_col).cast("bigint").alias("id"), F.struct("*").alias("row"))

    def known(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        ids = table.column("id")
        texts = pa.chunked_array([part.field(text_col) for part in table.column("row").chunks], pa.string())
        return ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(), utf8(texts)

    def gather(table: pa.Table, pick) -> list[np.ndarray]:
        ids, valid, texts = known(table)
        keys, owners = [], []
        for first, run in _runs(texts):
            windows = WordWindows(run)
            at, *own = pick(windows)
            document = first + windows.text[at]
            keys.append([key[valid[document]] for key in own])
            owners.append(ids[document][valid[document]])
        return _distinct([np.concatenate(parts) for parts in zip(*keys)], np.concatenate(owners))

    def send_anchors(table: pa.Table) -> pa.Table:
        hashes, _, several = gather(table, lambda windows: windows.anchors(words))
        return _sent(table.column("chunk")[0].as_py(), [hashes, several], buckets, _ANCHORS)

    def send_windows(table: pa.Table, told: pa.Table) -> pa.Table:
        repeated = np.sort(_unpacked(told, "hashes"))

        def pick(windows: WordWindows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            at, hashes = windows.anchors(words)
            at = windows.around(at[_found(hashes, repeated)[0]], words)
            return at, windows.hashes(at, words), windows.checks(at, words)

        if not len(repeated) or not len(table):
            return _packed([], _WINDOWS)
        return _sent(table.column("chunk")[0].as_py(), gather(table, pick), buckets, _WINDOWS)

    def cut(table: pa.Table, told: pa.Table) -> pa.Table:
        repeated = [_unpacked(told, name) for name in ("hashes", "checks", "low")]
        order = np.argsort(repeated[0])
        repeated = [values[order] for values in repeated]
        ids, valid, texts = known(table)
        counts, removed, kept = [], [], [t if t else None for t in texts]
        for first, run in _runs(texts):
            counts += map(len, run)
            if not len(repeated[0]):
                removed += [0] * len(run)
                continue
            windows = WordWindows(run)
            at, smallest = _smallest_ids(windows, words, repeated)
            own = first + windows.text[at]
            at = at[valid[own] & (smallest < ids[own])]
            change = np.zeros(len(windows.text) + 1, np.int64)
            change[at] += 1
            change[at + words] -= 1
            gone = np.cumsum(change[:-1]) > 0
            lost = np.bincount(windows.text[gone], minlength=len(run))
            removed += lost.tolist()
            edges = np.cumsum(windows.counts)
            for i in np.flatnonzero(lost):
                kept[first + i] = _without(texts[first + i], gone[edges[i] - windows.counts[i] : edges[i]])
        changed = np.array(removed, np.int64) > 0
        cut_texts = pa.array([k if c else None for k, c in zip(kept, changed)], pa.binary()).cast(pa.string())
        return pa.table(
            [table.column("row"), cut_texts, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
            names=["row", "cut", "n_words", "n_removed"],
        )

    by_chunk = rows.groupBy("chunk")
    anchors = by_chunk.applyInArrow(send_anchors, _schema(_ANCHORS))
    shared = anchors.groupBy("bucket").applyInArrow(_shared_anchors, _schema(_TOLD_ANCHORS))
    windows = by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(send_windows, _schema(_WINDOWS))
    repeats = windows.groupBy("bucket").applyInArrow(_earlier_windows, _schema(_TOLD_WINDOWS))
    result = T.StructType(
        [rows.schema["row"], T.StructField("cut", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    )
    done = by_chunk.cogroup(repeats.groupBy("chunk")).applyInArrow(cut, result)
    text = F.when(F.col("n_removed") > 0, F.col("cut")).otherwise(F.col("row")[text_col])
    return done.select(F.col("row").withField(f"`{text_col}`", text).alias("row"), "n_words", "n_removed")

