"""Chat formatting: turns of conversations as one marked-up training text.

A turn is written as its role's header, its text and a footer. Control strings that occur in a
text get a backslash after their first character, which reading back takes out again, so no
text can end its turn early.

A batch of turns is assembled column by column: segment lengths give cumulative offsets, and
all headers, texts and footers are copied into one preallocated buffer that Arrow then reads as
strings, without a Python string per turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEADER, MIDDLE, FOOTER = "<|im_start|>", "\n", "<|im_end|>\n"
#: Control strings of this template and of other common ones.
CONTROLS = ["<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
LEARNED_ROLE = "assistant"
#: Turns of a conversation that one row holds; a longer conversation has several parts.
PART_TURNS = 1024
#: Bytes that are copied with one set of scatter indices.
COPIED_BYTES = 1 << 20
_RESTS = "|".join(re.escape(c[1:]) for c in CONTROLS)
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_RESTS})")
_TURN = re.compile(rf"{re.escape(HEADER)}(.*?){MIDDLE}(.*?){re.escape(FOOTER)}", re.DOTALL)


def escape(texts: pa.Array) -> pa.Array:
    """Add a backslash after the first character of every control string."""
    return pc.replace_substring_regex(texts, rf"([<\[])(\\*)({_RESTS})", r"\1\\\2\3")


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1\2\3", text)


def escape_roles(roles: pa.Array) -> pa.Array:
    """Escape roles, which also may not hold a line break."""
    return escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def unescape_role(role: str) -> str:
    """Undo ``escape_roles``."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def assemble(columns: list[pa.Array], last: np.ndarray) -> pa.Array:
    """Write columns of strings row after row; each row marked in ``last`` ends a string."""
    lengths, sources = [], []
    for column in columns:
        column = column.cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        lengths.append(np.diff(offsets))
        sources.append(data[offsets[0] : offsets[-1]])
    sizes = np.stack(lengths, 1)
    ends = np.cumsum(sizes).reshape(sizes.shape)
    out = np.empty(int(sizes.sum()), np.uint8)
    for data, size, end in zip(sources, lengths, ends.T):
        read = np.cumsum(size)
        shift = end - read
        # Scatter indices take eight bytes for each one copied, so they are made for a slice at a time.
        full = np.searchsorted(read, np.arange(0, len(data), COPIED_BYTES))
        cuts = np.unique(np.concatenate(([0], full, full + 1, [len(size)])))
        for first, after in zip(cuts, cuts[1:]):
            start, stop = read[first] - size[first], read[after - 1]
            if after - first == 1:
                out[start + shift[first] : stop + shift[first]] = data[start:stop]
            else:
                out[np.arange(start, stop) + np.repeat(shift[first:after], size[first:after])] = data[start:stop]
    edges = np.concatenate(([0], ends[last, -1]))
    return pa.Array.from_buffers(pa.large_string(), int(last.sum()), [None, pa.py_buffer(edges), pa.py_buffer(out)])


def _formatted(turns: pa.Table) -> pa.RecordBatch:
    """Training texts of whole parts, from their turns in order."""
    turns = turns.combine_chunks()
    conv, part = (turns.column(i).combine_chunks() for i in (0, 1))
    raw_role, role, text = (turns.column(i).combine_chunks() for i in (3, 3, 4))
    role, text = escape_roles(role), escape(text)
    rows = len(turns)
    key = np.stack([conv.fill_null(0).to_numpy(), conv.is_valid().to_numpy(zero_copy_only=False), part.to_numpy()])
    last = np.append((key[:, 1:] != key[:, :-1]).any(0), True)
    same = lambda value: pa.repeat(pa.scalar(value), rows)
    formatted = assemble([same(HEADER), role, same(MIDDLE), text, same(FOOTER)], last)
    role_chars, text_chars = (pc.utf8_length(x).to_numpy().astype(np.int64) for x in (role, text))
    chars = np.cumsum(role_chars + text_chars + len(HEADER + MIDDLE + FOOTER))
    closed = np.flatnonzero(last)
    before = np.repeat(np.concatenate(([0], chars[closed[:-1]])), np.diff(closed, prepend=-1))
    start = chars - before - text_chars - len(FOOTER)
    learned = pc.equal(raw_role, LEARNED_ROLE).to_numpy(zero_copy_only=False)
    spans = pa.StructArray.from_arrays([pa.array(start[learned]), pa.array(text_chars[learned])], ["start", "length"])
    edges = np.concatenate(([0], np.cumsum(learned)[closed])).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(edges), spans)
    return pa.record_batch(
        [conv.take(pa.array(closed)), part.take(pa.array(closed)), formatted.cast(pa.string()), lists],
        names=["conv_id", "part", "formatted", "loss_spans"],
    )


def format_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Join the turns of each conversation into one training text with its loss spans.

    Returns ``conv_id``, ``part``, ``formatted`` and ``loss_spans``: ``start`` and ``length``,
    in characters, of each assistant text in it, which is what training learns from. ``part``
    is 0 but for conversations of over 1,024 turns, whose parts can be joined as they are.

    Turns stand in order of their number, a null one first; ties go by role and text, so
    repeated rows are repeated. Null roles and texts count as empty, and rows with a null
    ``conv_id`` form one conversation. An empty table gives an empty table; other columns are
    ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held else table
            final = table.slice(len(table) - 1, 1).select([0, 1]).to_pylist()[0]
            conv, part = (table.column(i) for i in (0, 1))
            own = pc.equal(part, final["part"])
            own = pc.and_(own, pc.is_null(conv) if final["conv_id"] is None else pc.fill_null(pc.equal(conv, final["conv_id"]), False))
            first = pc.index(own, True).as_py()  # its turns may go on in the next batch
            if first:
                yield _formatted(table.slice(0, first))
            held = table.slice(first)
        if held:
            yield _formatted(held)

    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    turn = F.col(turn_col).cast("bigint")
    rows = turns.select(
        F.col(id_col).cast("bigint").alias("conv_id"),
        F.coalesce(F.floor(turn / PART_TURNS), F.lit(0)).cast("bigint").alias("part"),
        turn.alias("turn"),
        filled(role_col).alias("role"),
        filled(text_col).alias("text"),
    )
    dealt = rows.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "turn", "role", "text")
    spans = "array<struct<start: bigint, length: bigint>>"
    return dealt.mapInArrow(run, f"conv_id bigint, part bigint, formatted string, loss_spans {spans}")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn, read back from a training text."""
    return [(unescape_role(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of the turns and of the learned text, read back from formatted conversations.

    Returns for each conversation ``conv_id``; ``n_turns``; ``turns_sha256``, over role, line
    break, text and line break of each turn; ``loss_chars`` and ``loss_sha256``, over the text
    within the loss spans; and ``formatted_chars``. Parts are read in order, one at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, open_ = [], None
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

        def closed() -> tuple:
            conv, turns, digest, chars, learned, size = open_
            return conv, turns, digest.hexdigest(), chars, learned.hexdigest(), size

        def batch_of(some: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*some), kinds)], names=names)

        for batch in batches:
            for row in batch.to_pylist():
                if open_ is None or open_[0] != row["conv_id"]:
                    if open_:
                        rows.append(closed())
                    open_ = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = row["formatted"]
                for role, said in read_turns(text):
                    open_[1] += 1
                    open_[2].update(f"{role}\n{said}\n".encode())
                for span in row["loss_spans"]:
                    learned = unescape(text[span["start"] : span["start"] + span["length"]])
                    open_[3] += len(learned)
                    open_[4].update(learned.encode())
                open_[5] += len(text)
            if rows:
                yield batch_of(rows)
                rows = []
        if open_:
            yield batch_of([closed()])

    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return conversations.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(run, schema)
