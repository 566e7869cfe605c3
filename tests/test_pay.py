"""Salaries put on a monthly footing, and what words in titles pay."""

import pytest
from jobsight.operators import pay

LEVELLED = "metadata_jobPostId string, experience_level string, average_salary double"


def test_units_of_salaries(spark):
    typical = [("t", "a", s) for s in (4000.0, 5000.0, 6000.0)]
    rows = [("year", "a", 60000.0), ("hour", "a", 26.0), ("month", "a", 12000.0), ("none", "a", 900.0), ("null", "a", None),
            ("tie", "b", 24000.0), ("far", "b", 100000.0)]
    got = {r.metadata_jobPostId: r for r in pay.salary_units(spark.createDataFrame(typical + rows, LEVELLED)).collect()}
    assert (got["year"].salary_unit, got["year"].monthly_salary) == ("year", 5000.0)
    assert (got["hour"].salary_unit, got["hour"].monthly_salary) == ("hour", pytest.approx(26 * 44 * 52 / 12))
    assert (got["month"].salary_unit, got["month"].monthly_salary) == ("month", 12000.0)
    assert got["none"].salary_unit is got["none"].monthly_salary is got["null"].salary_unit is None
    assert got["tie"].salary_unit == "month"
    assert (got["far"].salary_unit, got["far"].monthly_salary) == ("year", pytest.approx(100000 / 12))


def test_units_without_a_typical_salary(spark):
    got = pay.salary_units(spark.createDataFrame([("x", "a", 60000.0)], LEVELLED)).first()
    assert (got.salary_unit, got.monthly_salary) == ("year", 5000.0)


def test_terms_of_titles(spark):
    rows = [("Senior  Nurse", "a", 3000.0), ("senior nurse senior NURSE", "b", 8000.0), ("Sr.Nurse", "a", 1000.0), ("Cook", "b", 4000.0),
            (None, "a", 1000.0), ("***", "a", 2000.0)]
    iqr = spark.createDataFrame(rows, "title string, experience_level string, average_salary double")
    got = {r.term: tuple(r)[1:] for r in pay.title_term_salaries(iqr, min_rows=2).collect()}
    # Levels: a has a median of 1,500, b of 6,000.
    assert got == {
        "nurse": (3, 4000.0, 3000.0, pytest.approx((2 + 8 / 6 + 2 / 3) / 3 - 1)),
        "senior": (2, 5500.0, 5500.0, pytest.approx((2 + 8 / 6) / 2 - 1)),
        "senior nurse": (2, 5500.0, 5500.0, pytest.approx((2 + 8 / 6) / 2 - 1)),
    }
