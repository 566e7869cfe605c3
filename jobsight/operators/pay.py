"""What postings pay: the unit a salary was entered in, and the worth of words in titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.functions.text import clean_text
from jobsight.operators.outliers import REALISTIC_MAX, REALISTIC_MIN, realistic_salary
from jobsight.schema import JOB_ID, SALARY_AVG, TITLE

WEEKLY_HOURS = 44


def _level_medians(rows: DataFrame) -> DataFrame:
    """``experience_level`` and its median salary ``typical``: one row for each level."""
    return rows.groupBy("experience_level").agg(F.median(SALARY_AVG).alias("typical"))


def salary_units(levelled: DataFrame, lo: float = REALISTIC_MIN, hi: float = REALISTIC_MAX) -> DataFrame:
    """Each posting's salary with the unit it was most likely entered in, and as a monthly amount.

    A salary can be per month, year or hour. Of the readings between ``lo`` and ``hi`` a month, the
    one nearest to what the experience level typically pays counts; without one both are null.
    """
    salary = F.col(SALARY_AVG)
    readings = {"month": salary, "year": salary / 12, "hour": salary * WEEKLY_HOURS * 52 / 12}
    ratio = lambda amount: F.when(F.col("typical").isNotNull(), F.greatest(amount, "typical") / F.least(amount, "typical"))
    reading = lambda place, unit, amount: F.struct(ratio(amount), F.lit(place), F.lit(unit).alias("unit"), amount.alias("amount"))
    credible = [F.when(amount.between(lo, hi), reading(i, unit, amount)) for i, (unit, amount) in enumerate(readings.items())]
    typical = _level_medians(realistic_salary(levelled, lo, hi))
    rows = levelled.join(F.broadcast(typical), "experience_level", "left").withColumn("best", F.array_min(F.array(*credible)))
    return rows.select(JOB_ID, "experience_level", SALARY_AVG, F.col("best.unit").alias("salary_unit"), F.col("best.amount").alias("monthly_salary"))


def title_term_salaries(iqr: DataFrame, min_rows: int = 10) -> DataFrame:
    """Salary per word and two-word phrase in titles, for terms in at least ``min_rows`` rows.

    ``premium`` is how far the term's postings lie above the median of their experience level, on
    average. A term counts once for each row.
    """
    words = F.filter(F.split(F.translate(F.lower(clean_text(F.col(TITLE))), ".", " "), " "), lambda word: word != "")
    phrases = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda word, after: F.concat(word, F.lit(" "), after))
    terms = F.array_distinct(F.concat("words", F.array_compact(phrases)))
    above = (F.col(SALARY_AVG) / F.col("typical")).alias("above")
    rows = iqr.join(F.broadcast(_level_medians(iqr)), "experience_level").select(SALARY_AVG, above, words.alias("words")).where(F.size("words") > 0)
    found = rows.select(SALARY_AVG, "above", F.explode(terms).alias("term")).groupBy("term")
    return found.agg(
        F.count("*").alias("n"),
        F.avg(SALARY_AVG).alias("mean_salary"),
        F.median(SALARY_AVG).alias("median_salary"),
        (F.avg("above") - 1).alias("premium"),
    ).where(F.col("n") >= min_rows)
