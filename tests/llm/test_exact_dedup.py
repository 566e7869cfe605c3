"""Groups of equal texts, also where lengths and beginnings agree but texts don't."""

from __future__ import annotations

from jobsight.llm import exact_dedup
from llm_helpers import documents

LONG = "é" * exact_dedup.PREFIX


def groups(docs):
    return {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(docs).collect()}


def test_only_equal_texts_form_groups(spark):
    texts = ["one", "two", "one", "One", LONG + "a", LONG + "b", LONG + "a", LONG, "one "]
    assert groups(documents(spark, list(enumerate(texts)))) == {
        (0, 2, 2, False), (2, 2, 2, True), (1, 1, 1, True), (3, 3, 1, True),
        (4, 6, 2, False), (6, 6, 2, True), (5, 5, 1, True), (7, 7, 1, True), (8, 8, 1, True),
    }


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "x"), (3, "x"), (None, "x"), (None, "y"), (None, "y"), (4, "z " * 500_000)]
    docs = documents(spark, rows)
    assert groups(docs) == {
        (1, 2, 2, False), (2, 2, 2, True), (3, 3, 3, True), (None, 3, 3, False), (None, None, 2, True), (4, 4, 1, True),
    }
    assert exact_dedup.duplicate_groups(docs).count() == len(rows)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 0, 2, 3, 3, 4]
    assert exact_dedup.duplicate_groups(docs.limit(0)).count() == 0


def test_no_python_in_the_plan(spark):
    docs = documents(spark, [(1, "x"), (2, "x")])
    plan = exact_dedup.duplicate_groups(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
