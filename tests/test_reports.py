"""Profiles and reports over a few made-up rows, with expectations worked out by hand."""

from __future__ import annotations

import pytest
from jobsight.operators import cleaning, dashboard, quality, salary
from jobsight.plans import pipelines

NAN = float("nan")


@pytest.fixture
def flawed(postings):
    """A good row, one with nearly everything missing, and one whose salaries contradict."""
    return postings(
        {},
        {"metadata_jobPostId": None, "title": " ", "categories": None, "average_salary": NAN},
        {"postedCompany_name": "acme", "salary_minimum": 7000.0},
    )


def by_column(df, value):
    return {r.column_name: r[value] for r in df.collect()}


def test_column_profiles(flawed):
    blank = by_column(quality.blank_flags(flawed), "has_blank")
    assert {c for c in ("metadata_jobPostId", "title", "categories", "average_salary", "occupationId") if blank[c]} == {
        "metadata_jobPostId", "title", "categories", "average_salary", "occupationId"
    }
    assert not blank["postedCompany_name"] and not blank["salary_minimum"]
    assert tuple(quality.blank_count(flawed).first()) == (1, 3)
    filled = by_column(quality.non_null_counts(flawed), "n_non_null")
    assert (filled["title"], filled["metadata_jobPostId"], filled["average_salary"], filled["occupationId"]) == (3, 2, 2, 0)
    distinct = by_column(quality.distinct_counts(flawed, "postings"), "n_distinct")
    assert (distinct["title"], distinct["metadata_jobPostId"], distinct["postedCompany_name"]) == (2, 1, 2)
    assert (distinct["average_salary"], distinct["occupationId"]) == (1, 0)
    shapes = quality.table_shapes({"two": flawed.select("title", "categories")}).first()
    assert tuple(shapes) == ("two", 3, 2, ["title", "categories"])


def test_names_and_description(flawed, spark):
    assert sorted(tuple(r) for r in quality.company_names(flawed).collect()) == [("Acme", 1, "ACME"), ("acme", 2, "ACME")]
    values = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (NAN,), (None,)], "pay double")
    got = quality.describe_columns(values, ["pay"]).first()
    assert tuple(got)[:2] == ("pay", 4)
    assert tuple(got)[2:] == pytest.approx((2.5, 1.2909944, 1.0, 1.75, 2.5, 3.25, 4.0))


def test_row_rules(postings):
    df = postings({}, {"categories": " "}, {"employmentTypes": "permanent"}, {"employmentTypes": None}, {"employmentTypes": "Contract"})
    assert sorted(r.part for r in cleaning.split_blank_categories(df).collect()) == ["blank", "kept", "kept", "kept", "kept"]
    assert sorted(r.employmentTypes for r in cleaning.employment_filter(df).collect()) == ["Contract", "Permanent", "Permanent"]
    assert set(df.columns) - set(cleaning.drop_uninformative(df).columns) == {"occupationId", "status_id", "salary_type"}
    paid = postings(*[{"average_salary": v} for v in (2999.99, 3000.0, 400_000.0, 400_000.01, NAN, None)])
    assert sorted(r.average_salary for r in cleaning.salary_floor(paid).collect()) == [3000.0, 400_000.0, 400_000.01]
    assert sorted(r.average_salary for r in cleaning.salary_cap(paid).collect()) == [2999.99, 3000.0, 400_000.0]


@pytest.fixture
def staged(spark):
    every = ["original", "realistic", "iqr"]
    rows = [
        ("A", 1, "0-2 years", "Law", 1000.0, every),
        ("B", 2, "0-2 years", "Law", 3000.0, every),
        ("C", 3, "3-5 years", "Care", 5000.0, every),
        ("D", 4, "3-5 years", "Care", 90_000.0, ["original"]),
    ]
    schema = (
        "metadata_jobPostId string, minimumYearsExperience int, experience_level string, industry_category string, "
        "average_salary double, stages array<string>"
    )
    return spark.createDataFrame(rows, schema)


def test_stage_reports(staged):
    stacked = salary.stage_union(staged)
    assert {r.stage: r["count"] for r in stacked.groupBy("stage").count().collect()} == {"original": 4, "realistic": 3, "iqr": 3}
    overview = {r.stage: tuple(r)[1:] for r in salary.salary_overview(stacked).collect()}
    assert overview["original"] == (4, 24_750.0, 4000.0, 1000.0, 90_000.0)
    assert overview["iqr"] == (3, 3000.0, 3000.0, 1000.0, 5000.0)
    means = {(r.stage, r.experience_level): r["mean"] for r in salary.stage_mean_salary(stacked).collect()}
    assert means[("original", "3-5 years")] == 47_500.0 and means[("iqr", "3-5 years")] == 5000.0
    assert len(means) == 6
    assert {r.experience_level: r.pct for r in salary.retention_by_experience(staged).collect()} == {"0-2 years": 100.0, "3-5 years": 50.0}
    spread = salary.salary_range_by_experience(salary.stage_rows(staged, "iqr"))
    assert {r.experience_level: r.spread for r in spread.collect()} == {"0-2 years": 2000.0, "3-5 years": 0.0}


def test_whiskers_never_lie_inside_the_box(spark):
    # The lower fence is 37.5, and the smallest value above it exceeds the first quartile.
    values = spark.createDataFrame([(v,) for v in (0.0, 100.0, 100.0, 100.0, None)], "average_salary double")
    box = salary.salary_box_stats(values.selectExpr("'iqr' stage", "'0-2 years' experience_level", "*")).first()
    assert (box.n, box.q1, box.q3, box.lower_whisker, box.upper_whisker, box.n_outliers) == (4, 75.0, 100.0, 75.0, 100.0, 1)


def test_industry_reports(staged):
    iqr = salary.stage_rows(staged, "iqr")
    stats = salary.industry_salary_stats(iqr, min_rows=1)
    rows = {r.industry_category: tuple(r)[1:] for r in stats.collect()}
    assert rows == {
        "Care": (1, 5000.0, 5000.0, 5000.0, 5000.0, None, 1),
        "Law": (2, 2000.0, 2000.0, 1000.0, 3000.0, 1414.21, 2),
    }
    assert [r.industry_category for r in salary.top_industries(stats, 1).collect()] == ["Care"]
    assert [(r.industry_category, r.salary_rank) for r in salary.bottom_industries(stats, 1).collect()] == [("Law", 2)]
    frequent = salary.frequent_industries(iqr, 1)
    assert [tuple(r) for r in frequent.collect()] == [("Law", 2, 1)]
    top = salary.top_industry_rows(iqr, frequent)
    assert sorted(r.metadata_jobPostId for r in top.collect()) == ["A", "B"]
    pivot = salary.industry_experience_pivot(iqr)
    assert len(pivot.columns) == 11
    assert {r[0]: [v for v in r[1:] if v is not None] for r in pivot.collect()} == {"Law": [2000.0], "Care": [5000.0]}
    assert tuple(salary.industry_insights(stats, large=1).first()) == ("Care", 5000.0, "Law", 2000.0, 2, 1)
    assert salary.industry_insights(stats.where("false")).count() == 0


def test_status_and_sector_lists(spark):
    jobs = spark.createDataFrame([("Open",), ("Open",), ("Closed",), (None,)], "status_jobStatus string")
    assert {tuple(r) for r in dashboard.status_share(jobs).collect()} == {("Open", 2, 0.5), ("Closed", 1, 0.25), (None, 1, 0.25)}
    rows = [(1, "Legal", "B"), (2, "Audit", "B"), (3, "Care", "A")]
    mapping = spark.createDataFrame(rows, "category_id int, category_name string, industry string")
    assert {tuple(r) for r in dashboard.sector_category_list(mapping).collect()} == {("A", "Care", 1), ("B", "Audit, Legal", 2)}
    assert sorted(tuple(r) for r in dashboard.category_listing(mapping).collect()) == [("A", "Care", 1), ("B", "Audit", 2), ("B", "Legal", 3)]


def test_pipelines_by_hand(postings, industries, tmp_path):
    two = '[{"id": 3, "category": "Legal"}, {"id": 4, "category": "Other"}]'
    df = postings({}, {"metadata_jobPostId": "JOB-2", "categories": two, "status_jobStatus": "Closed", "average_salary": 90_000.0})
    sizes = pipelines.normalized_tables(df, str(tmp_path))["sizes"]
    assert {tuple(r) for r in sizes.collect()} == {("jobs", 2, 20), ("categories", 2, 2), ("job_categories", 3, 3)}
    metrics = pipelines.build_dashboard(df, industries, str(tmp_path))["key_metrics"].first()
    assert (metrics.total_postings, metrics.n_sectors, metrics.n_categories, metrics.open_n, metrics.closed_share) == (2, 2, 2, 1, 0.5)
    out = pipelines.salary_analysis(df, industries, str(tmp_path))
    assert {r.stage: r.n_rows for r in out["salary_overview"].collect()} == {"original": 2, "realistic": 1, "iqr": 1}
    assert [(r.metadata_jobPostId, r.industry_category) for r in out["model_export"].collect()] == [("JOB-1", "Law")]
