"""Repeated adverts against a search over all pairs; the adverts are made up."""

from __future__ import annotations

import random
from datetime import date

import pytest
from jobsight.operators.adverts import repeat_adverts


def valid(day):
    try:
        return date.fromisoformat(day) if day else None
    except ValueError:
        return None


def groups_by_pairs(rows):
    root = {r[0]: r[0] for r in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    periods = [(i, c.upper(), t.lower(), valid(s), valid(e)) for i, c, t, s, e in rows if c and t]
    periods = [p for p in periods if p[3] and p[4] and p[3] <= p[4]]
    for a in periods:
        for b in periods:
            if a[1:3] == b[1:3] and a[3] <= b[4] and b[3] <= a[4]:
                low, high = sorted((find(a[0]), find(b[0])))
                root[high] = low
    found = {i: find(i) for i in root}
    return {(i, g, sum(h == g for h in found.values())) for i, g in found.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_same_groups_as_all_pairs(spark, postings, seed):
    pick = random.Random(seed).choice
    days = [f"2024-01-{d:02d}" for d in range(1, 32)] * 3 + [None, "2024-02-30", "soon"]
    rows = [
        (f"J{pick(range(60)):02d}", pick(["Acme", "ACME", "Beta", None, ""]), pick(["Nurse", "nurse", "Clerk", None]), pick(days), None)
        for _ in range(90)
    ]
    # Short periods, a few of them in reverse order.
    rows = [(i, c, t, s, f"{s[:8]}{min(31, max(1, int(s[8:]) + pick([-1, 0, 0, 1]))):02d}" if valid(s) else s) for i, c, t, s, _ in rows]
    names = ["metadata_jobPostId", "postedCompany_name", "title", "metadata_originalPostingDate", "metadata_expiryDate"]
    df = postings({"metadata_jobPostId": None}, *[dict(zip(names, r)) for r in rows])
    assert {tuple(r) for r in repeat_adverts(df).collect()} == groups_by_pairs(rows)


def test_no_adverts(postings):
    assert repeat_adverts(postings({}).where("false")).count() == 0
