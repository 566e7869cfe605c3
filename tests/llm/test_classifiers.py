"""Both classifiers predict labels they have not seen, and stay defined on odd rows."""

from __future__ import annotations

import os

import numpy as np
from jobsight.llm import quality_classifier as quality
from jobsight.llm import toxicity
from llm_helpers import documents, words


def stored(spark, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", f"{name}.parquet"))


def held_out(scored, labels, label):
    """Predictions and labels of the documents the model did not learn from."""
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    assert len(rows) > 500
    return np.array(rows).T


def test_quality_of_held_out_documents(spark):
    labels = stored(spark, "labels")
    predicted, actual = held_out(quality.score_quality(stored(spark, "documents"), labels), labels, "quality")
    assert (predicted == actual).mean() > 0.97


def test_toxicity_of_held_out_documents(spark):
    labels = stored(spark, "labels")
    predicted, actual = held_out(toxicity.score_toxicity(stored(spark, "documents"), labels), labels, "toxic")
    assert predicted[actual == 1].mean() >= 0.9
    assert actual[predicted == 1].mean() >= 0.97


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4000, 4))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype(float)
    model = quality.fit(x[:3000], y[:3000])
    assert (0, 1) in model.pairs
    assert ((model.score(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.9


def test_additive_score_is_the_sum_of_its_tables():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 3))
    model = quality.fit(x, (x[:, 0] * x[:, 1] > 0).astype(float))
    assert np.allclose(model.score(x), [plain_score(model, row) for row in x])


def plain_score(model, row):
    """The additive model, one lookup after another."""
    place = lambda value, edges: sum(edge < value for edge in edges)
    total = model.base + sum(table[place(value, edges)] for value, edges, table in zip(row, model.edges, model.tables))
    for (a, b), table in model.pairs.items():
        total += table[place(row[a], model.pair_edges[a]), place(row[b], model.pair_edges[b])]
    return 1 / (1 + np.exp(-total))


def test_chain_equals_models_fitted_one_after_another():
    """The chain written plainly: each model is fitted by gradient steps on what the others said."""
    rng = np.random.default_rng(3)
    found = [[i for i in range(3) if rng.random() < 0.3] for _ in range(300)]
    belongs = np.array([[0 in own, 0 in own or 1 in own and rng.random() < 0.8] for own in found])

    def fitted(x, y):
        weights = np.zeros(x.shape[1])
        for _ in range(6000):
            weights -= 0.02 * (x.T @ (1 / (1 + np.exp(-x @ weights)) - y) + toxicity.PENALTY * weights)
        return weights

    x = np.array([[*(i in own for i in range(3)), 1] for own in found], float)
    model = toxicity.fit({b"a": 0, b"b": 1, b"c": 2}, found, belongs, ["kind", "toxic"])
    assert np.allclose(model.weights[0], fitted(x, belongs[:, 0]), atol=0.02)
    part = np.arange(300) % toxicity.FOLDS
    unseen = np.zeros(300)
    for own in range(toxicity.FOLDS):
        unseen[part == own] = 1 / (1 + np.exp(-x[part == own] @ fitted(x[part != own], belongs[part != own, 0])))
    assert np.allclose(model.weights[1], fitted(np.column_stack((x, unseen)), belongs[:, 1]), atol=0.02)


def test_features_are_words_and_families():
    got = toxicity.features_of(b"Hatefully hateful, hat. Lovely")
    assert got == {b"hatefully", b"hateful", b"hat", b"lovely", b"hate-", b"hatef-", b"hatefu-"}
    assert toxicity.features_of(b"Hatefully hateful", {b"love"}) == {b"hatefully", b"hateful"}


def test_kinds_are_features_of_the_same_documents():
    kinds = toxicity.kinds_of([[0, 1], [2, 3], [4, 5], [6]] * 3 + [[0, 2]], 7).tolist()
    assert kinds[0:6:2] == kinds[1:6:2] and len({*kinds}) == 4
    assert toxicity.kinds_of([], 0).tolist() == []


def test_echoes_of_copies_are_left_out():
    copied = [list(range(10))] * 5
    assert toxicity.without_echoes(copied + [[9], [9]], 10) == [0, 1, 2, 9]


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a word"), (3, "a word"), (None, "a word"), (4, words(0, 50_000))]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(1, 0, 0), (2, None, None), (3, 1, 1), (4, 1, 0)], "doc_id bigint, quality int, toxic int")
    for score, keep in ((quality.score_quality, quality.keep_quality), (toxicity.score_toxicity, toxicity.drop_toxic)):
        got = score(docs, labels).collect()
        assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
        assert keep(docs, labels).schema == docs.schema
        assert score(docs.limit(0), labels).count() == 0
        assert score(docs, labels.limit(0)).count() == len(rows)
        assert keep(docs.limit(0), labels).count() == 0
