"""Salary estimates; the postings are made up."""

from __future__ import annotations

from jobsight.operators import estimates
from jobsight.plans import pipelines
from pyspark.sql import functions as F


def test_estimates_beat_level_means(postings, industries, tmp_path):
    # Pay depends on the title, and one id holds a third of the rows.
    rows = [
        {"metadata_jobPostId": f"J{max(0, i - 400)}", "title": ("Nurse", "Clerk")[i % 2], "average_salary": (6000.0, 4000.0)[i % 2] + i % 7}
        for i in range(1200)
    ]
    odd = [{"average_salary": None, "title": None}, {"average_salary": 1e9}, {"metadata_jobPostId": None}]
    out = pipelines.salary_estimates(postings(*rows, *odd), industries, str(tmp_path))
    got = out["salary_estimates"]
    parts = {r.part: r["count"] for r in got.groupBy("part").count().collect()}
    assert parts["apply"] == 2 and 0.15 < parts["test"] / 1201 < 0.25
    assert got.where("estimated_salary is null or isnan(estimated_salary) or estimated_salary <= 0").count() == 0
    assert got.groupBy("metadata_jobPostId").agg(F.count_distinct(F.when(F.col("part") != "apply", F.col("part"))).alias("n")).where("n > 1").count() == 0
    error = out["salary_model_error"].first()
    assert error.rmse < error.level_rmse / 2


def test_nothing_to_learn_from(postings, industries, tmp_path):
    got = pipelines.salary_estimates(postings({"average_salary": None}), industries, str(tmp_path))["salary_estimates"].collect()
    assert [(r.part, r.estimated_salary) for r in got] == [("apply", estimates.REALISTIC_MIN)]
