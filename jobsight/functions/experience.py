"""Experience scales: the ten analysis levels and the five-year dashboard bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsight.schema import EXPERIENCE_LEVELS

# Right-closed bins of minimum years: (upper edge, label); the lower edge of the
# first bin is -1 and anything above the last edge is '30+ years'.
LEVEL_EDGES = (
    (0, "No experience"),
    (2, "0-2 years"),
    (5, "3-5 years"),
    (8, "6-8 years"),
    (10, "9-10 years"),
    (15, "11-15 years"),
    (20, "16-20 years"),
    (30, "21-30 years"),
)

# Inclusive dashboard bands of minimum years; everything else is '40+'.
BANDS = (
    (0, 5, "0-5"),
    (6, 10, "6-10"),
    (11, 15, "11-15"),
    (16, 20, "16-20"),
    (21, 25, "21-25"),
    (26, 30, "26-30"),
    (31, 35, "31-35"),
    (36, 40, "36-40"),
)
OPEN_BAND = "40+"


def experience_level(years: Column) -> Column:
    """The analysis level of a number of years; null or <= -1 is 'Unknown'."""
    y = years.cast("double")
    expr = F.when(y.isNull() | F.isnan(y) | (y <= -1), F.lit("Unknown"))
    for edge, label in LEVEL_EDGES:
        expr = expr.when(y <= edge, F.lit(label))
    return expr.otherwise(F.lit("30+ years"))


def level_rank(level: Column) -> Column:
    """1-based position of a level in report order."""
    return F.array_position(F.array(*[F.lit(v) for v in EXPERIENCE_LEVELS]), level).cast("int")


def experience_band(years: Column) -> Column:
    """The dashboard band of a number of years, bounds inclusive; the rest is '40+'."""
    expr = None
    for lo, hi, label in BANDS:
        cond = years.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OPEN_BAND))
