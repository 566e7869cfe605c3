"""Small text helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: A word is a run of characters other than space, tab, newline, vertical tab, form feed
#: and carriage return. ``bytes.split()`` separates UTF-8 text in just this way.
WORD_SEPARATORS = "\t\n\x0b\x0c\r "


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The column's texts as UTF-8 bytes; null becomes empty."""
    return [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``max_bytes`` of text, one row at least."""
    lengths = [value or 0 for value in pc.binary_length(batch.column(column)).to_pylist()]
    start = size = 0
    for row, length in enumerate(lengths):
        if row > start and size + length > max_bytes:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length
    if len(lengths) > start:
        yield batch.slice(start)
