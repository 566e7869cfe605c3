"""Packing of tokenised documents into fixed windows with the sum-of-squares rule.

Whole windows are cut off each document first. What remains is placed online: of all fill
levels that leave room, it enters the one after which the squared counts of partly filled
windows add up to the least. That keeps the levels varied, so that later remainders find a
fitting one. A level array holds the counts, whatever the number of documents.

Windows still open at the end of a task are poured together, and the last tokens go into
windows whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import itertools
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 1024
END = 0
#: Longer pieces seldom recur and aren't kept, so the cache has a size limit too.
CACHED_LENGTH = 32
CACHED_PIECES = 600_000
#: Spark numbers tasks and windows within a task; together they name a window.
TASK_BITS = 33


def _byte_level() -> dict[str, int]:
    """Characters by which byte-level vocabularies write the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteTokenizer:
    """Encodes texts with a byte-level BPE vocabulary file of the ``tokenizers`` library.

    A text is cut where a single space follows and precedes other characters. The vocabulary's
    own split pattern always starts a token there, so pieces can be encoded once and reused.
    """

    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        letters = _byte_level()
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.special_ids = special
        self.pieces: dict[str, bytes] = {}

    def _plain(self, text: str) -> np.ndarray:
        encode, pieces = self.encoding.encode_ordinary, self.pieces
        first, *rest = text.split(" ")
        parts = [array("I", encode(first)).tobytes()]
        whole = not rest or (first and not first[-1].isspace())
        for piece in rest:
            ids = pieces.get(piece)
            if ids is None:
                if not piece or piece[0].isspace() or piece[-1].isspace():
                    whole = whole and piece is rest[-1] and piece and not piece[0].isspace()
                    if not whole:  # runs of white space: the pattern has to see the whole text
                        return np.array(encode(text), np.uint32)
                    parts.append(array("I", encode(" " + piece)).tobytes())
                    continue
                ids = array("I", encode(" " + piece)).tobytes()
                if len(piece) <= CACHED_LENGTH:
                    pieces[piece] = ids
            parts.append(ids)
        return np.frombuffer(b"".join(parts), np.uint32) if whole else np.array(encode(text), np.uint32)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; strings of special tokens give their ids."""
        if len(self.pieces) > CACHED_PIECES:
            self.pieces.clear()
        found = list(self.special.finditer(text))
        if not found:
            return self._plain(text)
        parts, at = [], 0
        for match in found:
            parts += [self._plain(text[at : match.start()]), np.array([self.special_ids[match[0]]], np.uint32)]
            at = match.end()
        return np.concatenate([*parts, self._plain(text[at:])])


_TOKENIZERS: dict[str, ByteTokenizer] = {}


def tokenizer(path: str) -> ByteTokenizer:
    """The process's tokenizer for a vocabulary file, loaded once."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = ByteTokenizer(path)
    return _TOKENIZERS[path]


class SumOfSquaresPacker:
    """Places pieces (document, start, ids, document's tokens) into windows."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)
        self.levels: list[list[list]] = [[] for _ in range(window + 1)]

    def add(self, piece: tuple) -> list | None:
        """Place a piece shorter than the window; returns the window's pieces once it is full."""
        size = len(piece[2])
        room = self.window - size
        # Change of the sum of squares if the piece enters each level from 0 (a new window) on.
        change = 2 * self.counts[size:] + 1
        change[-1] = 0
        change[1:] -= 2 * self.counts[1 : room + 1] - 1
        change[1:][self.counts[1 : room + 1] == 0] = np.iinfo(np.int64).max
        best = room - int(np.argmin(change[::-1]))
        opened = self.levels[best].pop() if best else []
        opened.append(piece)
        if best:
            self.counts[best] -= 1
        if best == room:
            return opened
        self.levels[best + size].append(opened)
        self.counts[best + size] += 1
        return None

    def rest(self) -> Iterator[list]:
        """Pour the open windows together; the last one is cut into powers of two."""
        left = [piece for level in reversed(self.levels) for opened in level for piece in opened]
        total = sum(len(piece[2]) for piece in left)
        sizes = [self.window] * (total // self.window)
        sizes += [1 << bit for bit in reversed(range(self.window.bit_length())) if total % self.window >> bit & 1]
        left.reverse()
        for size in sizes:
            filled = []
            while size:
                doc, start, ids, tokens = left.pop()
                if len(ids) > size:
                    left.append((doc, start + size, ids[size:], tokens))
                    ids = ids[:size]
                filled.append((doc, start, ids, tokens))
                size -= len(ids)
            yield filled


def pack_documents(
    docs: DataFrame, vocabulary: str | None = None, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenise documents and pack them into windows of ``window`` tokens (a power of two).

    ``vocabulary`` is a byte-level BPE file of the ``tokenizers`` library; by default
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names. A document's ids end
    with id 0. Returns a row for each piece: ``doc_id``; ``start``, the document's ids before
    it; ``length``; ``ids``, as little-endian unsigned 32-bit numbers; ``doc_tokens``; ``sequence_id`` and ``offset``, its place in the
    window.

    Null and empty texts are a single end id. Repeated rows and null ids are packed like any
    others, long texts span several windows, an empty table gives an empty table, and other
    columns are ignored.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encode = tokenizer(path).encode
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(END))
                for start in range(0, len(ids), window):
                    yield doc, start, ids[start : start + window], len(ids)

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        packer = SumOfSquaresPacker(window)
        for piece in pieces(batches):
            done = [piece] if len(piece[2]) == window else packer.add(piece)
            if done:
                yield done
        yield from packer.rest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbered = enumerate(filled(batches), TaskContext.get().partitionId() << TASK_BITS)
        while some := list(itertools.islice(numbered, 1024)):
            rows = []
            for sequence, pieces_in in some:
                offset = 0
                for doc, start, ids, tokens in pieces_in:
                    rows.append((doc, start, len(ids), ids, tokens, sequence, offset))
                    offset += len(ids)
            doc, start, length, ids, tokens, sequence, offset = zip(*rows)
            edges = pa.py_buffer(np.cumsum((0, *length), dtype=np.int32) * np.int32(4))
            packed = pa.Array.from_buffers(pa.binary(), len(rows), [None, edges, pa.py_buffer(np.concatenate(ids).astype("<u4"))])
            longs = [pa.array(x, pa.int64()) for x in (doc, start, length, tokens, sequence, offset)]
            yield pa.record_batch([*longs[:3], packed, *longs[3:]], names=names)

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return rows.mapInArrow(run, schema)

