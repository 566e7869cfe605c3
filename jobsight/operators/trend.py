"""Salary quartiles over time and for any filter, from small mergeable summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.operators.adverts import iso_day
from jobsight.operators.outliers import realistic_salary
from jobsight.schema import SALARY_AVG

#: What a summary is about; any of these can select or group them later.
SUMMARY_KEYS = ("month", "industry", "experience_level", "status_jobStatus")
#: Size of a quantile sketch. With 800 a rank is off by under half a percent of the rows.
SKETCH_SIZE = 800
TREND_MONTHS = 12


def salary_summaries(jobs: DataFrame, date_col: str = "metadata_newPostingDate") -> DataFrame:
    """One row for each posting month, industry, level and status with ``n`` and a quantile sketch.

    Only realistic salaries of postings with a valid date count. ``jobs`` has an
    ``industry_category`` and an ``experience_level``.
    """
    day = iso_day(F.col(date_col))
    dated = realistic_salary(jobs).where(day.isNotNull()).withColumns({"month": F.date_format(day, "yyyy-MM"), "industry": F.col("industry_category")})
    return dated.groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(F.col(SALARY_AVG).cast("double"), SKETCH_SIZE).alias("salaries")
    )


def salary_quartiles(summaries: DataFrame, *by: str) -> DataFrame:
    """``n``, ``q1``, ``median`` and ``q3`` of the salaries behind ``summaries``, for each value of ``by``.

    The quartiles are salaries that occur. Filter the summaries by ``SUMMARY_KEYS`` first to ask
    about some postings only.
    """
    merged = summaries.groupBy(*by).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("salaries", SKETCH_SIZE).alias("salaries"))
    quartile = lambda rank: F.kll_sketch_get_quantile_double("salaries", F.lit(rank))
    return merged.select(*by, "n", quartile(0.25).alias("q1"), quartile(0.5).alias("median"), quartile(0.75).alias("q3"))


def salary_trend(summaries: DataFrame, months: int = TREND_MONTHS) -> DataFrame:
    """Quartiles per month and industry over the ``months`` months that end with it.

    Early months use what there is; a month without postings still reports on those before it, up
    to the latest month of all.
    """
    first = F.to_date(F.concat("month", F.lit("-01")))
    latest = summaries.agg(F.max(first)).scalar()
    until = F.least(F.add_months(first, months - 1), latest)
    spread = summaries.withColumn("month", F.explode(F.sequence(first, until, F.expr("interval 1 month"))))
    return salary_quartiles(spread.withColumn("month", F.date_format("month", "yyyy-MM")), "month", "industry")
