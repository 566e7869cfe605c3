"""Salary thresholds, IQR fences and box-plot figures."""

from pyspark.sql import functions as F

from jobsight.operators import cleaning, outliers
from jobsight.operators import salary as S


def _rows(spark, salaries, level="3-5 years"):
    return spark.createDataFrame([(level, float(s) if s is not None else None) for s in salaries], "experience_level string, average_salary double")


def test_inclusive_thresholds_drop_null_and_nan(spark):
    df = spark.createDataFrame(
        [(400000.0, 40), (3000.0, 40), (1000.0, 41), (50000.0, None), (None, 1), (float("nan"), 1)],
        "average_salary double, minimumYearsExperience int",
    )
    assert cleaning.salary_cap(df).count() == 4
    assert cleaning.salary_floor(df).count() == 3
    assert cleaning.experience_cap(df).count() == 4
    assert outliers.realistic_salary(df).count() == 3


def test_fences(spark):
    salaries = list(range(3000, 3801, 100)) + [20000]
    fences = outliers.quartile_fences(_rows(spark, salaries)).collect()[0]
    assert (fences["q1"], fences["q3"], fences["lo"], fences["hi"]) == (3225.0, 3675.0, 2550.0, 4350.0)
    kept = [r["average_salary"] for r in outliers.iqr_filter(_rows(spark, salaries)).collect()]
    assert sorted(kept) == [float(s) for s in range(3000, 3801, 100)]


def test_small_group_passes(spark):
    salaries = list(range(3100, 3801, 100)) + [20000]
    assert outliers.iqr_filter(_rows(spark, salaries)).count() == 9


def test_zero_iqr(spark):
    kept = outliers.iqr_filter(_rows(spark, [5000] * 9 + [5001])).collect()
    assert sorted(r["average_salary"] for r in kept) == [5000.0] * 9


def test_floor_applies_to_lower_fence(spark):
    salaries = [1000, 1100, 1200, 5000, 5100, 5200, 5300, 5400, 5500, 5600]
    fences = outliers.quartile_fences(_rows(spark, salaries)).collect()[0]
    assert fences["lo"] == 1000.0


def test_empty_input(spark):
    assert outliers.iqr_filter(_rows(spark, [])).count() == 0


def test_box_stats_whiskers_are_observations(spark):
    stacked = _rows(spark, list(range(3000, 3801, 100)) + [20000, None]).withColumn("stage", F.lit("iqr"))
    b = S.salary_box_stats(stacked).collect()[0]
    assert b["n"] == 10 and b["stage_n"] == 10
    assert (b["lower_whisker"], b["upper_whisker"], b["n_outliers"]) == (3000.0, 3800.0, 1)


def test_constant_column_gives_null_correlation(spark):
    df = spark.createDataFrame([(3.0, 1000.0 + i) for i in range(5)], "minimumYearsExperience double, average_salary double")
    got = {(r["x"], r["y"]): r["r"] for r in S.experience_salary_corr(df).collect()}
    assert got[("minimumYearsExperience", "average_salary")] is None
    assert got[("average_salary", "average_salary")] == 1.0
    assert got[("minimumYearsExperience", "minimumYearsExperience")] is None


def test_industry_minimum_rows(spark):
    rows = [("A", 5000.0)] * 9 + [("B", 4000.0)] * 10
    df = spark.createDataFrame(rows, "industry_category string, average_salary double")
    got = [r["industry_category"] for r in S.industry_salary_stats(df).collect()]
    assert got == ["B"]


def test_salary_by_experience_lists_all_levels(spark):
    stacked = _rows(spark, [1000, 2000]).withColumn("stage", F.lit("iqr"))
    got = S.salary_by_experience(stacked).collect()
    assert len(got) == 30
    row = [r for r in got if r["stage"] == "iqr" and r["experience_level"] == "3-5 years"][0]
    assert (row["n"], row["mean"], row["median"]) == (2, 1500.0, 1500.0)
    empty = [r for r in got if r["stage"] == "original" and r["experience_level"] == "Unknown"][0]
    assert empty["n"] == 0 and empty["mean"] is None
