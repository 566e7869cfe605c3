"""Frequent category sets equal a count of all subsets."""

import random
from collections import Counter
from itertools import combinations
from math import prod

import pytest
from jobsight.operators import baskets

LINKS, NAMES = "job_id string, category_id int", "category_id int, category_name string"


def test_sets_equal_counting_all_subsets(spark):
    rng = random.Random(2)
    jobs = {f"j{i}": {c for c in range(6) if rng.random() < 0.3 + 0.4 * (c == i % 6)} for i in range(200)}
    jobs = {job: own for job, own in jobs.items() if own}
    links = [(job, c) for job, own in jobs.items() for c in own] + [(None, 1), (None, 2)]
    names = [(c, f"name {c}") for c in range(6)] + [(3, "a name")]
    counts = Counter(s for own in jobs.values() for k in range(1, 7) for s in combinations(sorted(own), k))
    least = counts[1, 2]  # a set that is just frequent enough is listed
    got = baskets.category_sets(spark.createDataFrame(links, LINKS), spark.createDataFrame(names, NAMES), least / len(jobs)).collect()
    assert {tuple(r.category_ids): r.n for r in got} == {s: n for s, n in counts.items() if len(s) > 1 and n >= least}
    for r in got:
        assert r.category_names == ["a name" if c == 3 else f"name {c}" for c in r.category_ids]
        assert r.share == pytest.approx(r.n / len(jobs))
        assert r.lift == pytest.approx(r.share / prod(counts[c,] / len(jobs) for c in r.category_ids))


def test_no_postings(spark):
    assert baskets.category_sets(spark.createDataFrame([], LINKS), spark.createDataFrame([], NAMES)).count() == 0
