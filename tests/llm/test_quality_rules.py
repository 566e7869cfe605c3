"""Rule measurements against a plain count, and policies over stored failure bits."""

from __future__ import annotations

import re
from collections import Counter

from jobsight.llm import quality_rules as rules
from llm_helpers import documents, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    """The measurements by their definitions."""
    text = text or ""
    found = WORD.findall(text)
    grams = Counter(zip(found, found[1:], found[2:]))
    covered = {k + j for k in range(len(found) - 2) if grams[tuple(found[k : k + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(found),
        "word_chars": sum(map(len, found)),
        "n_symbols": sum(text.count(c) for c in rules.SYMBOLS),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "n_upper": len(re.findall("[A-Z]", text)),
    }


def test_measurements(spark):
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "one two",
        "a b c",
        "a b c a b c",
        "x a b c a b c y z a b c",
        "a a a a a",
        "# | $x\n\n# | $x\n#",
        " café   naïve\u0085 \U0001f600",
        "Same line\nSame line\r\nsame line",
        words(0, 3000) + " " + words(10, 2000),
    ]
    rows = list(enumerate(texts)) + [(None, "a b"), (3, "one")]
    got = rules.rule_ledger(documents(spark, rows)).collect()
    measured = [(r.doc_id, {name: r[name] for name in rules.MEASURES}) for r in got]
    assert sorted(measured, key=str) == sorted(((i, counted(t)) for i, t in rows), key=str)
    assert rules.rule_ledger(documents(spark, [])).count() == 0


def test_policies_and_ablation(spark):
    rows = [(1, words(0, 60)), (2, "a b c " * 20), (3, "# a b"), (4, "a b c a b c")]
    ledger = rules.rule_ledger(documents(spark, rows)).cache()
    kept = lambda policy: sorted(r.doc_id for r in ledger.where(rules.passes(policy)).collect())
    assert kept(rules.BASE) == [1]
    assert kept(rules.Policy("long", 1, ("few_words",))) == [1, 2]
    assert kept(rules.Policy("varied", 2, ("repeated_words",))) == [1, 3]
    got = {r.rule: (r.n_failed, r.n_only) for r in rules.ablation(ledger, rules.BASE).collect()}
    assert got == {"few_words": (2, 1), "repeated_words": (2, 1)}


def test_ledger_runs_no_python(spark):
    plan = rules.rule_ledger(documents(spark, [(1, "a")]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
