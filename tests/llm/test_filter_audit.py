"""What filters remove in every order equals applying them one after another."""

from __future__ import annotations

import random
from itertools import permutations

from jobsight.llm import filter_audit
from llm_helpers import documents, words


def replayed(failed, order):
    """Kept, removed and redundant documents of each step, from applying the filters in turn."""
    left, rows = failed, []
    for letter in order:
        gone = [f for f in left if letter in f]
        left = [f for f in left if letter not in f]
        rows.append((len(left), len(gone), sum(letter in f for f in failed) - len(gone), failed.count(letter)))
    return rows


def test_audit_equals_applying_the_filters(spark):
    rng = random.Random(3)
    judged = [(i, rng.choice("xy"), "".join(c for c in "ABC" if rng.random() < 0.4)) for i in range(200)]
    bits = [(i, part, sum(1 << "ABC".index(c) for c in f)) for i, part, f in judged]
    labels = [(i, i % 3 % 2, int(i % 5 == 0)) for i in range(150)]
    got = filter_audit.audit(
        spark.createDataFrame(bits, "doc_id bigint, part string, failed int"),
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"),
        "ABC",
    ).collect()
    assert len(got) == 2 * 6 * 3
    found = {(r.part, r.filter_order, r.step): r for r in got}
    for part in "xy":
        own = [f for _, p, f in judged if p == part]
        removed = dict.fromkeys("ABC", 0)
        for order in permutations("ABC"):
            for step, want in enumerate(replayed(own, order), 1):
                row = found[part, "".join(order), step]
                assert (row.kept, row.removed, row.redundant, row.unique_fails) == want
                removed[order[step - 1]] += want[1]
        assert all(r.shapley == removed[r.filter_order[r.step - 1]] for r in got if r.part == part)
        first = found[part, "BAC", 1]
        assert first.good_lost == sum(i % 3 == 1 for i, p, f in judged if p == part and "B" in f and i < 150)
        assert first.toxic_lost == sum(i % 5 == 0 for i, p, f in judged if p == part and "B" in f and i < 150)


def test_conditions_at_their_limits():
    failed = lambda text: {c for i, c in enumerate("ABCD") if filter_audit.failures_of(text.encode()) >> i & 1}
    assert failed(words(0, 100)) == set() and failed(words(0, 99)) == {"A"}
    assert failed(words(0, 80) + " w1" * 20) == set() and failed(words(0, 79) + " w1" * 21) == {"B"}
    assert failed("A" + "é" * 9) == {"A"} and failed("A" + "é" * 8) == {"A", "C"}
    assert failed("a|b") == {"A", "D"} and failed("") == {"A"}


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "x"), (3, "x"), (4, "x"), (None, "x"), (5, words(0, 50_000)), (None, "alone")]
    docs = documents(spark, rows)
    got = sorted(filter_audit.document_failures(docs, part_col="row").collect(), key=str)
    assert {r.part for r in got} == {""}
    copies = [(r.doc_id, r.failed >> 4) for r in got]
    assert sorted(copies, key=str) == sorted([(1, 0), (2, 1), (3, 0), (3, 0), (4, 1), (None, 1), (5, 0), (None, 0)], key=str)
    labels = spark.createDataFrame([(1, None, 1), (1, 1, None), (9, 1, 1)], "doc_id bigint, quality int, toxic int")
    failures = filter_audit.document_failures(docs, part_col="row")
    audited = filter_audit.audit(failures, labels)
    assert audited.count() == 600
    assert audited.where("filter_order = 'ABCDE' and step = 1").first()[3:] == (1, 7, 0, 4, 1, 1, 4 * 120 + 3 * 60)
    assert filter_audit.audit(failures.limit(0), labels).count() == 0
