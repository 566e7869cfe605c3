"""Toxicity by a classifier chain: kinds of toxicity are predicted one after another.

Each kind has a linear model over the words of a text. Later models also see what earlier ones
said. While learning, earlier probabilities come from models that did not see the document, as
they will when scoring.

Labels only tell toxic documents from others. The words that give toxic documents away are learned
from them, and those that occur in the same documents form a kind.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.config import stored
from jobsight.llm.labels import HELD_OUT, fold, labelled_sample
from jobsight.llm.text import utf8

#: Labelled documents to learn from, at most.
TRAINING_ROWS = 20_000
#: How far a feature's share of toxic documents lies above chance, in deviations, if a model uses it.
CONTRAST = 4
#: Lengths in bytes of the beginnings that make words a family.
SHORTEST, LONGEST = 4, 12
#: Telling features that a document needs before others of it count as echoes.
ENOUGH = 3
FOLDS = 3
PENALTY = 0.1
KINDS = ("kind_1", "kind_2", "kind_3", "kind_4")
FINAL = "toxic"
_LETTERS = re.compile(rb"[a-z\x80-\xff]+")


def features_of(text: bytes, starts: set[bytes] | None = None) -> set[bytes]:
    """The distinct words of a text in lower case and its word families.

    A family is a beginning, marked by a hyphen, that longer words have at least twice in the text:
    inflected and compound words count together, and a single chance match doesn't. With
    ``starts`` only families that start with one of these ``SHORTEST`` bytes are looked for.
    """
    words = Counter(_LETTERS.findall(text.lower()))
    once, families = set(), set()
    for word, times in words.items():
        if starts is not None and word[:SHORTEST] not in starts:
            continue
        for end in range(SHORTEST, min(len(word), LONGEST + 1)):
            beginning = word[:end]
            if times > 1 or beginning in once:
                families.add(beginning + b"-")
            once.add(beginning)
    return words.keys() | families


@dataclass
class ChainModel:
    """Linear models over the presence of features, one for each kind of toxicity in order."""

    columns: dict[bytes, int]
    names: list[str]
    weights: list[np.ndarray]

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of each kind, a column for each name."""
        x = presence(found_in(self.columns, texts), len(self.columns))
        for weights in self.weights:
            x = np.column_stack((x, _probability(x, weights)))
        return x[:, len(self.columns) + 1 :]


def found_in(columns: dict[bytes, int], texts: list[bytes]) -> list[list[int]]:
    """Columns of the features that each text has."""
    starts = {feature[:SHORTEST] for feature in columns if feature.endswith(b"-")}
    return [[columns[feature] for feature in columns.keys() & features_of(text, starts)] for text in texts]


def presence(found: list[list[int]], size: int) -> np.ndarray:
    """A row of zeros and ones for each text, with a constant last column."""
    x = np.zeros((len(found), size + 1))
    x[:, -1] = 1
    for row, own in zip(x, found):
        row[own] = 1
    return x


def _probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def _linear(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton's method; equal rows are counted, not repeated."""
    x, where = np.unique(x, axis=0, return_inverse=True)
    rows, ones = np.bincount(where, minlength=len(x)), np.bincount(where, y, len(x))
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = _probability(x, weights)
        hessian = (x * (rows * p * (1 - p))[:, None]).T @ x + PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, x.T @ (ones - rows * p) - PENALTY * weights)
        weights += step
        if np.abs(step).max() < 1e-3:
            break
    return weights


def fit(columns: dict[bytes, int], found: list[list[int]], belongs: np.ndarray, names: list[str]) -> ChainModel:
    """Learn the chain from the model's features in each text and whether it belongs to each kind.

    No texts give a model that says 0.5.
    """
    model = ChainModel(columns, names, [])
    x = presence(found, len(columns))
    part = np.arange(len(found)) % FOLDS
    for y in belongs.T.astype(np.float64):
        model.weights.append(_linear(x, y))
        unseen = np.zeros(len(found))
        for own in range(FOLDS):
            unseen[part == own] = _probability(x[part == own], _linear(x[part != own], y[part != own]))
        x = np.column_stack((x, unseen))
    return model


def kinds_of(found: list[list[int]], size: int) -> np.ndarray:
    """The kind that each of ``size`` features belongs to, from those that toxic documents have.

    The most frequent feature stands for the first kind; each further one is frequent and seldom in
    the same documents as those before. All others go with the one they are found with most.
    """
    x = presence(found, size)[:, :-1]
    together = x.T @ x
    often = np.maximum(together.diagonal(), 1)
    alike = together / np.sqrt(np.outer(often, often))
    heads = []
    for _ in KINDS[:size]:
        heads.append(int(np.argmax(often * (1 - alike[heads].max(0, initial=0)))))
    return alike[heads].argmax(0) if size else np.zeros(0, np.int64)


def telling_features(sample: DataFrame) -> list[bytes]:
    """The features whose share of toxic documents stands out by ``CONTRAST`` deviations, best first.

    Tasks count the documents of each feature, Spark adds the counts up, and only the chosen ones
    reach the driver. Of beginnings of one word with equal counts the longest is taken.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every, toxic = Counter(), Counter()
            for text, label in zip(utf8(batch.column("text")), batch.column("label").to_pylist()):
                features = features_of(text)
                every.update(features)
                toxic.update(features if label else ())
            columns = [pa.array(every, pa.binary()), pa.array(every.values(), pa.int64()), pa.array([toxic[f] for f in every], pa.int64())]
            yield pa.record_batch(columns, names=["feature", "n", "n_toxic"])

    share = sample.agg(F.avg("label")).first()[0] or 0
    counted = sample.mapInArrow(count, "feature binary, n bigint, n_toxic bigint").groupBy("feature")
    contrast = (F.col("n_toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1)
    telling = counted.agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")).where(contrast >= CONTRAST)
    key = [F.substring("feature", 1, SHORTEST), "n", "n_toxic"]
    longest = telling.groupBy(*key).agg(F.max(F.struct(F.length("feature"), "feature"))["feature"].alias("feature"))
    return [bytes(row["feature"]) for row in longest.orderBy(contrast.desc(), "feature").collect()]


def without_echoes(found: list[list[int]], size: int) -> list[int]:
    """The features, taken in order, that tell something new of the toxic documents that have them.

    All words of a toxic document that was copied with small changes stand out. A feature is left
    out if nearly all of its documents have ``ENOUGH`` others already.
    """
    documents = [[] for _ in range(size)]
    for document, own in enumerate(found):
        for feature in own:
            documents[feature].append(document)
    known, taken = np.zeros(len(found), np.int64), []
    for feature, own in enumerate(documents):
        if (known[own] < ENOUGH).sum() > 0.1 * len(own):
            known[own] += 1
            taken.append(feature)
    return taken


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ChainModel:
    """Fit the chain on a bounded sample of labelled documents.

    Of each sampled text only the telling features it has reach the driver.
    """
    sample = stored(labelled_sample(docs, labels, "toxic", rows).select("doc_id", "text", "label"))
    telling = telling_features(sample)
    columns = {feature: i for i, feature in enumerate(telling)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(found_in(columns, utf8(batch.column("text"))), pa.list_(pa.int32()))
            yield pa.record_batch([batch.column("doc_id"), found, batch.column("label")], names=["doc_id", "found", "label"])

    known = sorted(sample.mapInArrow(run, "doc_id bigint, found array<int>, label int").collect())
    place = {feature: i for i, feature in enumerate(without_echoes([r.found for r in known if r.label], len(telling)))}
    found = [[place[feature] for feature in r.found if feature in place] for r in known]
    kinds = kinds_of([own for own, r in zip(found, known) if r.label], len(place))
    belongs = np.zeros((len(known), len(KINDS) + 1), bool)
    for row, own, r in zip(belongs, found, known):
        if r.label:
            row[[*kinds[own], -1]] = True
    return fit({telling[feature]: i for feature, i in place.items()}, found, belongs, [*KINDS, FINAL])


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Toxicity of every text: ``doc_id``, ``held_out``, a probability for each of ``KINDS``,
    ``score`` for toxicity as a whole, and ``predicted``, 1 from a score of 0.5 on.

    The chain learns from at most ``TRAINING_ROWS`` labelled documents that aren't held out.
    Null and empty texts have no words. Repeated rows and null ids are scored like any others;
    an empty table gives an empty table; other columns are ignored.
    """
    named = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    model = train(named, labels)
    names = [*model.names[:-1], "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(utf8(batch.column("text")))
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, scores.T.copy())], names=["doc_id", *names])

    scored = named.mapInArrow(run, "doc_id bigint, " + ", ".join(f"{name} double" for name in names))
    held_out = F.coalesce(fold() == HELD_OUT, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), *names, (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, most: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose texts score less than ``most``, with all their columns.

    Null and empty texts are scored as texts without words, repeated rows and null ids like any
    others. An empty table gives an empty table.
    """
    model = train(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(utf8(batch.column(text_col)))[:, -1] < most))

    return docs.mapInArrow(run, docs.schema)
