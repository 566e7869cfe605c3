"""Salary quartiles from stored summaries stay within their error, however postings come in."""

import random

import pytest
from jobsight.operators import trend
from jobsight.plans import pipelines


def within(value, salaries, share):
    """Whether a salary's rank is as close to the given share as promised."""
    low, high = sum(s < value for s in salaries), sum(s <= value for s in salaries)
    allowed = max(1, 0.01 * len(salaries))
    return value in salaries and low - allowed <= share * len(salaries) <= high + allowed


@pytest.fixture(scope="module")
def months():
    rng = random.Random(5)
    return {f"{2022 + m // 12}-{m % 12 + 1:02d}": [rng.lognormvariate(8.5, 0.3) for _ in range(1500)] for m in (0, 1, 5, 14)}


def test_trend_within_its_error(postings, industries, months, tmp_path):
    rows = lambda names: postings(*({"metadata_newPostingDate": f"{m}-15", "average_salary": s} for m in names for s in months[m]))
    odd = postings(*({"metadata_newPostingDate": d} for d in (None, "2023-02-30", "2023-1-5", "soon")), {"metadata_newPostingDate": "2022-01-01", "average_salary": 60_000.0})
    at_once = pipelines.salary_trend(rows(months).union(odd), industries, f"{tmp_path}/once")["salary_trend"].collect()
    first, *later = months
    pipelines.salary_trend(rows([first]), industries, f"{tmp_path}/parts")
    for month in later:
        in_parts = pipelines.salary_trend(rows([month]), industries, f"{tmp_path}/parts", add=True)["salary_trend"]
    names = [f"{2022 + m // 12}-{m % 12 + 1:02d}" for m in range(15)]
    for got in (at_once, in_parts.collect()):
        assert sorted(r.month for r in got) == names
        for r in got:
            at = names.index(r.month)
            own = [s for m in names[max(0, at - 11) : at + 1] for s in months.get(m, ())]
            assert (r.industry, r.n) == ("Law", len(own))
            assert all(within(value, own, share) for value, share in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)))


def test_other_filters_use_the_same_summaries(postings, industries, tmp_path):
    date = {"metadata_newPostingDate": "2024-01-01"}
    rows = [date | {"average_salary": s, "status_jobStatus": status} for s, status in ((2000.0, "Open"), (3000.0, "Open"), (4000.0, "Open"), (9000.0, "Closed"))]
    summaries = pipelines.salary_trend(postings(*rows), industries, str(tmp_path))["salary_summaries"]
    assert summaries.count() == 2
    got = trend.salary_quartiles(summaries.where("status_jobStatus = 'Open'")).first()
    assert (got.n, got.median) == (3, 3000.0)


def test_no_postings(postings, industries, tmp_path):
    assert pipelines.salary_trend(postings({"average_salary": None}), industries, str(tmp_path))["salary_trend"].count() == 0
