"""Salary outlier rules: the realistic band and the per-level IQR fences.

Fences are one aggregate per experience level (at most ten rows, a bound fixed by
the level vocabulary), broadcast back to the rows; no window over the levels, which
would put each level's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.schema import SALARY_AVG

REALISTIC_MIN = 1_000
REALISTIC_MAX = 50_000


def realistic_salary(df: DataFrame, lo: float = REALISTIC_MIN, hi: float = REALISTIC_MAX, col: str = SALARY_AVG) -> DataFrame:
    """Rows with lo <= salary <= hi; null and NaN dropped; no salary column passes unchanged."""
    if col not in df.columns:
        return df
    s = F.col(col)
    return df.where(s.between(lo, hi) & ~F.isnan(s))


def quartile_fences(
    df: DataFrame,
    group: str = "experience_level",
    col: str = SALARY_AVG,
    k: float = 1.5,
    floor: float = REALISTIC_MIN,
    min_size: int = 10,
    approx: bool = False,
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group: (n, q1, q3, lo, hi, small). ``small`` groups keep every row.

    Exact quartiles interpolate linearly; the aggregation buffer holds one entry per
    distinct salary of a group (partial aggregation merges them map-side), so it is
    bounded by the distinct salaries, not the rows. ``approx`` uses
    ``percentile_approx`` (a fixed-size sketch, rank error 1/accuracy).
    """
    s = F.when(~F.isnan(F.col(col)), F.col(col))
    if approx:
        q = F.percentile_approx(s, [0.25, 0.75], accuracy)
    else:
        q = F.percentile(s, [0.25, 0.75])
    stats = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), q.alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    iqr = q3 - q1
    return stats.select(
        group,
        F.col("_n").alias("n"),
        q1.alias("q1"),
        q3.alias("q3"),
        F.greatest(q1 - F.lit(k) * iqr, F.lit(float(floor))).alias("lo"),
        (q3 + F.lit(k) * iqr).alias("hi"),
        (F.col("_n") < min_size).alias("small"),
    )


def iqr_keep(col: str = SALARY_AVG):
    s = F.col(col)
    return F.coalesce(F.col("small"), F.lit(False)) | F.coalesce(s.between(F.col("lo"), F.col("hi")), F.lit(False))


def iqr_filter(
    df: DataFrame,
    group: str = "experience_level",
    col: str = SALARY_AVG,
    k: float = 1.5,
    floor: float = REALISTIC_MIN,
    min_size: int = 10,
    approx: bool = False,
    accuracy: int = 10_000,
) -> DataFrame:
    """Keep rows within their group's fences [max(Q1 - k IQR, floor), Q3 + k IQR], one pass.

    Groups with fewer than ``min_size`` rows pass untouched; an input without the
    salary column passes unchanged.
    """
    if col not in df.columns:
        return df
    fences = quartile_fences(df, group, col, k, floor, min_size, approx, accuracy)
    joined = df.join(F.broadcast(fences.select(group, "lo", "hi", "small")), group, "left")
    return joined.where(iqr_keep(col)).select(*df.columns)
