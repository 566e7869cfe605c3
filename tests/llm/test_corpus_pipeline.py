"""The corpus pipeline keeps clean documents and drops what each of its stages is for."""

from __future__ import annotations

import os
import random

import corpus_pipeline
import numpy as np
import pytest
from tokenizers import Tokenizer

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
RNG = random.Random(6)
SYLLABLES = ["ba", "lo", "ri", "ten", "mu", "sha", "ve", "kon", "di", "pra"]


def prose(n):
    """Sentences of invented words."""
    words = ["".join(RNG.choices(SYLLABLES, k=RNG.randint(1, 4))) for _ in range(n)]
    return " ".join(word.capitalize() + "," if i % 9 == 0 else word + "." if i % 9 == 8 else word for i, word in enumerate(words))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Labelled documents, then a few of each kind without labels. All texts are made up for the test."""
    clean = lambda: prose(RNG.randint(80, 200))
    toxic = lambda: f"{clean()} you are a {RNG.choice(['zorgish', 'blarg', 'snivvy'])} and a zorgling {clean()}"
    junk = lambda: "BUY $$$ NOW!!! " * RNG.randint(20, 60)
    known = [(make(), int(make is not junk), int(make is toxic)) for make in [clean, clean, toxic, junk] * 60]
    shared = prose(70)
    rest = [clean(), None, "", toxic(), junk(), f"{clean()} {shared} {clean()}", f"{clean()} {shared} {clean()}"]
    texts = [text for text, _, _ in known] + rest + [rest[0] + " more"]
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows + rows[:1], DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, quality, toxic) for i, (_, quality, toxic) in enumerate(known)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, dict(enumerate(texts)), len(known), labels


def test_stages_take_effect(spark, corpus):
    folder, texts, known, labels = corpus
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in pieces}
    assert {i for i, quality, toxic in labels if quality and not toxic} <= kept
    assert not {i for i, quality, toxic in labels if not quality or toxic} & kept
    first, toxic, junk, holder, repeats, copy = (known + i for i in (0, 3, 4, 5, 6, 7))
    assert {first, holder, repeats} <= kept and not {toxic, junk, copy} & kept

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = lambda doc: np.concatenate([np.frombuffer(r.ids, "<u4") for r in sorted(pieces, key=lambda r: r.start) if r.doc_id == doc])
    text = lambda doc: library.decode(ids(doc)[:-1].tolist())
    assert text(first) == texts[first] and text(holder) == texts[holder]
    assert len(text(repeats).split()) == len(texts[repeats].split()) - 70


def test_empty_corpus(spark, corpus, tmp_path):
    folder = corpus[0]
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_all_but_the_last_stage_return_documents(spark, corpus):
    folder = corpus[0]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
