"""SentencePiece encoding and decoding with a unigram model.

The pieces lie in a double-array trie. Of all ways to cut a text into pieces, the Viterbi
search takes the one with the highest sum of log scores. A character that no piece covers is
written as its UTF-8 bytes, so decoding gives back every text exactly.

Pieces never cross the start of a word, so words are cut on their own. A batch's new words are
searched together, all positions at once, and remembered for the texts that follow.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.llm.text import slices

MARK = "\u2581"
#: What a character without a piece costs beyond the least likely piece.
UNKNOWN_PENALTY = 10.0
#: Longer words seldom recur and aren't kept, so the cache has a size limit too.
CACHED_LENGTH = 32
CACHED_WORDS = 600_000
_WORD = re.compile(r" +[^ ]*|[^ ]+")


class DoubleArrayTrie:
    """Byte strings in two arrays: a state's child for byte ``b`` is ``base + b + 1`` if that
    slot names the state in ``check``. ``value`` holds a string's number, or -1."""

    def __init__(self, keys: list[bytes]):
        children: list[dict[int, int]] = [{}]
        ends = {}
        for number, key in enumerate(keys):
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends.setdefault(node, number)
        size = 2 * len(children) + 1024
        self.base, self.check, self.value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        taken = bytearray(size)
        taken[0] = 1
        free, wide, queue = 257, 257, [(0, 0)]  # from here on, any code leaves a base of 0 or more
        for node, slot in queue:
            self.value[slot] = ends.get(node, -1)
            codes = sorted(b + 1 for b in children[node])
            if not codes:
                continue
            while taken[free]:
                free += 1
            # An only child takes the first free slot; siblings are sought from the last such place on.
            base = (free if len(codes) == 1 else max(free, wide)) - codes[0]
            while any(taken[base + c] for c in codes):
                base += 1
                if base + 300 > len(taken):
                    more = len(taken)
                    taken.extend(bytes(more))
                    self.base, self.check, self.value = (
                        np.concatenate((x, np.full(more, fill, np.int32))) for x, fill in ((self.base, 0), (self.check, -1), (self.value, -1))
                    )
            if len(codes) > 1:
                wide = base + codes[0]
            self.base[slot] = base
            for code in codes:
                taken[base + code] = 1
                self.check[base + code] = slot
                queue.append((children[node][code - 1], base + code))

    def matches(self, data: np.ndarray, limit: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """All keys in ``data``: start, end and number, in order of length.

        Keys are sought from every position at once and end before ``limit`` of their start.
        """
        start = np.arange(len(data))
        state, end = np.zeros(len(data), np.int64), start
        while len(start):
            going = end < limit[start]
            start, state, end = start[going], state[going], end[going]
            step = self.base[state] + data[end] + 1
            found = self.check[np.minimum(step, len(self.check) - 1)] == state
            start, state, end = start[found], step[found].astype(np.int64), end[found] + 1
            number = self.value[state]
            whole = number >= 0
            yield start[whole], end[whole], number[whole]


class UnigramCodec:
    """Encoder and decoder for a list of pieces with log scores.

    ``pieces`` are written with the white-space marker; ``byte_ids`` gives the ids of the 256
    byte pieces. Pieces with a null score (control pieces, bytes) match no text.
    """

    def __init__(self, pieces: list[str], scores: list[float | None], byte_ids: list[int]):
        crossing = [p for p, s in zip(pieces, scores) if s is not None and re.search(f"[^{MARK}]{MARK}", p)]
        if crossing:
            raise ValueError(f"pieces that cross the start of a word: {crossing[:3]}")
        self.ids = np.array([i for i, s in enumerate(scores) if s is not None], np.int64)
        self.scores = np.array([scores[i] for i in self.ids], np.float64)
        texts = [pieces[i].replace(MARK, " ").encode() for i in self.ids]
        self.trie = DoubleArrayTrie(texts)
        self.unknown = float(self.scores.min()) - UNKNOWN_PENALTY
        self.byte_ids = np.array(byte_ids, np.int64)
        self.text_of = [b""] * len(pieces)
        for i, text in zip(self.ids, texts):
            self.text_of[i] = text
        for byte, i in enumerate(byte_ids):
            self.text_of[i] = bytes([byte])
        self.words: dict[str, bytes] = {}

    def _search(self, words: list[str]) -> list[bytes]:
        """Best cut of each word, as packed 32-bit ids."""
        coded = [w.encode() for w in words]
        sizes = np.array([len(w) for w in coded], np.int64)
        data = np.frombuffer(b"".join(coded), np.uint8).astype(np.int64)
        limit = np.repeat(np.cumsum(sizes), sizes)
        first = limit - np.repeat(sizes, sizes)
        found = list(self.trie.matches(data, limit))
        start, end, piece = (np.concatenate(x) for x in zip(*found))
        score = self.scores[piece]
        heads = np.flatnonzero((data & 0xC0) != 0x80)
        width = np.diff(np.append(heads, len(data)))
        covered = np.zeros(len(data) + 1, bool)
        single = np.zeros(len(data), np.int64)
        single[heads] = width
        covered[start[end - start == single[start]]] = True
        lone = ~covered[heads]
        start = np.concatenate((start, heads[lone]))
        end = np.concatenate((end, heads[lone] + width[lone]))
        piece = np.concatenate((piece, np.full(lone.sum(), -1)))
        score = np.concatenate((score, np.full(lone.sum(), self.unknown)))
        # A word of n bytes has n + 1 places. Edges that end equally far into their words settle
        # those places together.
        word = np.repeat(np.arange(len(words)), sizes)[start]
        source, target, depth = start + word, end + word, end - first[start]
        order = np.argsort(depth.astype(np.uint16) if depth.max(initial=0) < 1 << 16 else depth, kind="stable")
        best, back = np.full(len(data) + len(words), -np.inf), np.zeros(len(data) + len(words), np.int64)
        closing = np.cumsum(sizes + 1) - 1
        opening = np.zeros(len(best), bool)
        opening[closing - sizes] = True
        best[opening] = 0
        edges = np.concatenate(([0], np.cumsum(np.bincount(depth))))
        for low, high in zip(edges[1:], edges[2:]):
            edge = order[low:high]
            total, into = best[source[edge]] + score[edge], target[edge]
            np.maximum.at(best, into, total)
            won = total == best[into]
            back[into[won]] = edge[won]  # ties: the longest last piece, as edges come by length
        place, chosen = closing[sizes > 0], []
        while len(place):
            chosen.append(back[place])
            place = source[chosen[-1]]
            place = place[~opening[place]]
        chosen = np.concatenate(chosen or [closing[:0]])
        chosen = chosen[np.argsort(start[chosen])]
        lone = piece[chosen] < 0
        written = np.where(lone, (end - start)[chosen], 1)
        ids, owner = np.repeat(self.ids[piece[chosen]], written).astype(np.int32), np.repeat(word[chosen], written)
        if lone.any():
            spelled = np.repeat(lone, written)
            ids[spelled] = self.byte_ids[data[np.concatenate([np.arange(start[e], end[e]) for e in chosen[lone]])]]
        packed, cuts = ids.tobytes(), 4 * np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(words)))))
        return [packed[low:high] for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text. A space is put before the text, as the marker of its first word."""
        cut = [_WORD.findall(" " + text) if text else [] for text in texts]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        new = list({word for words in cut for word in words if word not in self.words})
        if new:
            self.words.update(zip(new, self._search(new)))
        ids = [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in cut]
        for word in new:
            if len(word) > CACHED_LENGTH:
                del self.words[word]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids: markers become spaces, and the first one goes."""
        return b"".join(map(self.text_of.__getitem__, ids.tolist())).decode(errors="replace")[1:]


def load_codec(path: str) -> UnigramCodec:
    """Codec for a SentencePiece model file.

    A unigram model's scores are log probabilities and stay. A merge model scores a piece by
    its rank in order of frequency; its log probability is then taken from Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    pieces = [model.id_to_piece(i) for i in ids]
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in ids]
    scores = np.array([model.get_score(i) for i in ids])
    known = scores[plain]
    if (known == np.round(known)).all():
        chances = 1 / (1 - scores)
        scores = np.log(chances / chances[plain].sum())
    return UnigramCodec(pieces, [float(s) if p else None for s, p in zip(scores, plain)], byte_ids)


_CODECS: dict[str, UnigramCodec] = {}


def codec(path: str) -> UnigramCodec:
    """The process's codec for a model file, loaded once."""
    if path not in _CODECS:
        _CODECS[path] = load_codec(path)
    return _CODECS[path]


def encode_documents(docs: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece ids of every text, and whether decoding them gives the text back.

    ``model`` is a SentencePiece model file with byte pieces; by default ``piece_bpe_32k.model``
    in the folder that ``TOKENIZER_DIR`` names. Returns ``doc_id``, ``ids``, ``n_pieces`` and
    ``restored``.

    A null or empty text has no ids; decoding gives an empty text. Repeated rows and null ids
    are kept as they are, an empty table gives an empty table, and other columns are ignored.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for whole in batches:
            for batch in slices(whole, "text"):
                texts = batch.column(1).to_pylist()
                ids = own.encode(texts)
                counts = np.array([len(x) for x in ids], np.int64)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(np.concatenate(ids))
                )
                restored = pa.array([own.decode(x) == text for x, text in zip(ids, texts)])
                yield pa.record_batch(
                    [batch.column(0), lists, pa.array(counts), restored], names=["doc_id", "ids", "n_pieces", "restored"]
                )

    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text)
    return rows.mapInArrow(run, "doc_id bigint, ids array<int>, n_pieces bigint, restored boolean")
