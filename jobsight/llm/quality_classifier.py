"""Quality classifier: an additive model of text features with pairwise interactions.

Shallow trees are boosted on one feature at a time, in turns, and then on the pairs of features
that explain most of what is left. All trees of a feature add up to one lookup table over its
bins, so a text's score is a sum of looked-up values, and each table shows what its feature does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.llm.labels import HELD_OUT, fold, labelled_sample
from jobsight.llm.text import utf8

#: Labelled documents to learn from, at most.
TRAINING_ROWS = 20_000
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 150, 50, 8
RATE, SHRINKAGE = 0.1, 5.0

_CLASSES = {
    "symbols": b"#*$%&|<>",
    "stops": b".!?",
    "exclamations": b"!",
    "commas": b",;:",
    "upper": bytes(range(65, 91)),
    "lower": bytes(range(97, 123)),
    "digits": bytes(range(48, 58)),
    "lines": b"\n",
    "other": bytes(range(128, 256)),
}
_MEMBERS = np.array([[byte in members for members in _CLASSES.values()] for byte in range(256)], np.float64)
FEATURES = [*_CLASSES, "words", "word_length", "distinct_words", "short_words", "repeated_lines", "line_length"]


def features(text: bytes) -> list[float]:
    """Features of a text, mostly as shares of its bytes or words; an empty one has zeros."""
    words, lines = text.split(), text.split(b"\n")
    size, n = max(1, len(text)), max(1, len(words))
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _MEMBERS / size
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return [
        *shares.tolist(),
        np.log1p(len(words)),
        lengths.sum() / n,
        len(set(words)) / n**0.8,
        np.count_nonzero(lengths <= 3) / n,
        1 - len(set(lines)) / len(lines),
        np.log1p(size / len(lines)),
    ]


def _leaves(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Step for each bin from a tree of ``depth`` levels over a histogram."""
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    total_g, total_w = gradient.sum(), weight.sum()
    value = total_g / (total_w + SHRINKAGE)
    if depth and len(g):
        gain = g**2 / (w + SHRINKAGE) + (total_g - g) ** 2 / (total_w - w + SHRINKAGE)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > total_g * value + 1e-9:
            return np.concatenate((_leaves(gradient[:cut], weight[:cut], depth - 1), _leaves(gradient[cut:], weight[cut:], depth - 1)))
    return np.full(len(gradient), value)


def _pair_leaves(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Steps of a tree that cuts one feature and then, on each side, the other; also its gain."""
    best, gained = np.zeros_like(gradient), -1.0
    for turned in (False, True):
        g, w = (gradient.T, weight.T) if turned else (gradient, weight)
        for cut in range(1, len(g)):
            sides = [_leaves(g[part].sum(0), w[part].sum(0), 1) for part in (slice(cut), slice(cut, None))]
            steps = np.concatenate([np.tile(s, (n, 1)) for s, n in zip(sides, (cut, len(g) - cut))])
            gain = float((steps * g).sum())
            if gain > gained:
                best, gained = (steps.T if turned else steps), gain
    return best, gained


@dataclass
class AdditiveModel:
    """Lookup tables over feature bins: one for each feature and one for each chosen pair."""

    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.base)
        for column, edges, table in zip(x.T, self.edges, self.tables):
            total += table[np.searchsorted(edges, column)]
        if self.pairs:
            coarse = [np.searchsorted(edges, column) for column, edges in zip(x.T, self.pair_edges)]
            for (a, b), table in self.pairs.items():
                total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Boost an additive model on features ``x`` and labels ``y`` (0 or 1).

    With no rows the model says 0.5; with one label only, close to that label.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    quantiles = lambda column, bins: np.unique(np.quantile(column, np.arange(1, bins) / bins)) if len(column) else np.zeros(0)
    edges, pair_edges = ([quantiles(column, bins) for column in x.T] for bins in (BINS, PAIR_BINS))
    model = AdditiveModel(edges, pair_edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges], {})
    if not 0 < y.sum() < len(y):
        return model
    total = np.full(len(y), model.base)
    slope = lambda: (y - (p := 1 / (1 + np.exp(-total))), p * (1 - p))
    bins = [np.searchsorted(e, column) for e, column in zip(edges, x.T)]
    for _ in range(ROUNDS):
        for own, table in zip(bins, model.tables):
            step = RATE * _leaves(*(np.bincount(own, s, len(table)) for s in slope()))
            table += step
            total += step[own]
    coarse = [np.searchsorted(e, column) for e, column in zip(pair_edges, x.T)]

    def histogram(a: int, b: int) -> list[np.ndarray]:
        shape = len(pair_edges[a]) + 1, len(pair_edges[b]) + 1
        return [np.bincount(coarse[a] * shape[1] + coarse[b], s, shape[0] * shape[1]).reshape(shape) for s in slope()]

    gains = {pair: _pair_leaves(*histogram(*pair))[1] for pair in combinations(range(x.shape[1]), 2)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pairs = {pair: np.zeros([len(pair_edges[i]) + 1 for i in pair]) for pair in chosen}
    for _ in range(PAIR_ROUNDS):
        for (a, b), table in model.pairs.items():
            step = RATE * _pair_leaves(*histogram(a, b))[0]
            table += step
            total += step[coarse[a], coarse[b]]
    return model


def _features_of(column: pa.Array) -> np.ndarray:
    return np.array([features(text) for text in utf8(column)], np.float64).reshape(-1, len(FEATURES))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit the model on a bounded sample of labelled documents; only features reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _features_of(batch.column("text"))
            values = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))
            yield pa.record_batch([batch.column("doc_id"), values, batch.column("label")], names=["doc_id", "x", "y"])

    sample = labelled_sample(docs, labels, label, rows).select("doc_id", "text", "label")
    found = sorted(sample.mapInArrow(run, "doc_id bigint, x array<double>, y int").collect())
    return fit(np.array([r.x for r in found]).reshape(-1, len(FEATURES)), np.array([r.y for r in found], np.float64))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Quality of every text: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``.

    The model learns from at most ``TRAINING_ROWS`` labelled documents that aren't held out.
    ``predicted`` is 1 from a score of 0.5 on.

    Null and empty texts have the features of an empty text. Repeated rows and null ids are
    scored like any others; an empty table gives an empty table; other columns are ignored.
    """
    named = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    model = train(named, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(_features_of(batch.column("text")))
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    scored = named.mapInArrow(run, "doc_id bigint, score double")
    held_out = F.coalesce(fold() == HELD_OUT, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose texts score ``least`` or more, with all their columns.

    Null and empty texts are scored as empty, repeated rows and null ids like any others. An empty
    table gives an empty table.
    """
    model = train(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(_features_of(batch.column(text_col))) >= least))

    return docs.mapInArrow(run, docs.schema)
