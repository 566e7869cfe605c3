"""Cleaning rules of the postings export and the three nested tiers.

Every rule is a row-local predicate or projection, so the whole chain fuses into one
scan stage with no shuffle; the deny list is a broadcast anti join of a small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobsight.functions.text import clean_text, is_blank, is_excluded_title, standardise_company
from jobsight.schema import (
    CATEGORIES,
    COMPANY,
    EMPLOYMENT,
    EXPERIENCE,
    JOB_ID,
    KEPT_EMPLOYMENT_TYPES,
    SALARY_AVG,
    TITLE,
    UNINFORMATIVE_COLUMNS,
)

SALARY_CAP = 400_000
EXPERIENCE_CAP = 40
SALARY_FLOOR = 3_000


def blank_categories(col: str = CATEGORIES) -> Column:
    return is_blank(F.col(col))


def split_blank_categories(df: DataFrame, col: str = CATEGORIES) -> DataFrame:
    """Tag each row ``part`` = 'blank' (null or whitespace-only categories) or 'kept'."""
    return df.withColumn("part", F.when(blank_categories(col), "blank").otherwise("kept"))


def non_blank_categories(df: DataFrame, col: str = CATEGORIES) -> DataFrame:
    return df.where(~blank_categories(col))


def drop_uninformative(df: DataFrame, columns=UNINFORMATIVE_COLUMNS) -> DataFrame:
    return df.drop(*columns)


def clean_names(df: DataFrame) -> DataFrame:
    """Titles cleaned, company names cleaned and upper-cased."""
    return df.withColumns({TITLE: clean_text(F.col(TITLE)), COMPANY: standardise_company(F.col(COMPANY))})


def employment_filter(df: DataFrame, kept=KEPT_EMPLOYMENT_TYPES, col: str = EMPLOYMENT) -> DataFrame:
    """Rows whose employment type equals one of ``kept`` exactly; null is dropped."""
    return df.where(F.col(col).isin(list(kept)))


def title_flags(df: DataFrame, title: str = TITLE) -> DataFrame:
    """Add ``clean_title`` and ``excluded``."""
    return df.withColumn("clean_title", clean_text(F.col(title))).withColumn(
        "excluded", is_excluded_title(F.col("clean_title"))
    )


def title_exclusion(df: DataFrame, title: str = TITLE, cleaned: bool = False) -> DataFrame:
    """Rows whose (cleaned) title is not excluded; null titles stay."""
    t = F.col(title) if cleaned else clean_text(F.col(title))
    return df.where(~is_excluded_title(t))


def salary_cap(df: DataFrame, cap: float = SALARY_CAP, col: str = SALARY_AVG) -> DataFrame:
    """average_salary <= cap; null and NaN are dropped."""
    return df.where((F.col(col) <= cap) & ~F.isnan(F.col(col)))


def salary_floor(df: DataFrame, floor: float = SALARY_FLOOR, col: str = SALARY_AVG) -> DataFrame:
    """average_salary >= floor; null and NaN are dropped."""
    return df.where((F.col(col) >= floor) & ~F.isnan(F.col(col)))


def experience_cap(df: DataFrame, cap: float = EXPERIENCE_CAP, col: str = EXPERIENCE) -> DataFrame:
    """minimumYearsExperience <= cap; null is dropped."""
    c = F.col(col).cast("double")
    return df.where((c <= cap) & ~F.isnan(c))


def id_denylist(df: DataFrame, denied: DataFrame, col: str = JOB_ID, denied_col: str = "job_post_id") -> DataFrame:
    """Rows whose id is not on the deny list; a null id is kept.

    A left anti join against the distinct denied ids. Null ids never match, so they are kept.
    """
    ids = denied.select(F.col(denied_col).alias("_denied_id")).where(F.col("_denied_id").isNotNull()).distinct()
    return df.join(ids, F.col(col) == F.col("_denied_id"), "left_anti")


def tier_a(df: DataFrame, denied: DataFrame) -> DataFrame:
    """All cleaning rules: blanks, columns, text, employment type, titles, cap, deny list."""
    out = non_blank_categories(df)
    out = drop_uninformative(out)
    out = clean_names(out)
    out = employment_filter(out)
    out = title_exclusion(out, cleaned=True)
    out = salary_cap(out)
    return id_denylist(out, denied)


def in_tier_b() -> Column:
    c = F.col(EXPERIENCE).cast("double")
    return F.coalesce((c <= EXPERIENCE_CAP) & ~F.isnan(c), F.lit(False))


def in_tier_c() -> Column:
    s = F.col(SALARY_AVG)
    return in_tier_b() & F.coalesce((s >= SALARY_FLOOR) & ~F.isnan(s), F.lit(False))


def cleaned_tiers(df: DataFrame, denied: DataFrame) -> DataFrame:
    """Tier a, b and c rows tagged by ``tier``; a row of c is also listed in b and a.

    One pass. The cheap rules stay filters, so they reach the scan. The title rule
    needs the cleaned title: it empties the row's tier list instead of filtering, and
    the list is exploded with ``explode_outer``. A filter on the cleaned title would be
    pushed below the cleaning projection, and each title would be cleaned twice.
    """
    base = non_blank_categories(df)
    base = drop_uninformative(base)
    base = employment_filter(base)
    base = salary_cap(base)
    base = id_denylist(base, denied)
    cleaned = clean_names(base)
    kept = F.filter(
        F.array(F.lit("a"), F.when(in_tier_b(), "b"), F.when(in_tier_c(), "c")), lambda t: t.isNotNull()
    )
    tiers = F.when(is_excluded_title(F.col(TITLE)), F.array().cast("array<string>")).otherwise(kept)
    return (
        cleaned.select(F.explode_outer(tiers).alias("tier"), *cleaned.columns)
        .where(F.col("tier").isNotNull())
    )


FUNNEL_STEPS = (
    "raw",
    "non_blank_categories",
    "employment_type",
    "title_exclusion",
    "salary_cap",
    "deny_list",
    "experience_cap",
    "salary_floor",
)


def cleaning_funnel(df: DataFrame, denied: DataFrame) -> DataFrame:
    """Rows remaining after each cleaning step, from one scan and one aggregate.

    Each row is given the number of consecutive steps it passes (the deny list as a
    left join flag); a single aggregation counts rows per depth.
    """
    ids = denied.select(F.col("job_post_id").alias("_denied_id")).where(F.col("_denied_id").isNotNull()).distinct()
    flagged = df.join(ids, F.col(JOB_ID) == F.col("_denied_id"), "left")
    s = F.col(SALARY_AVG)
    checks = [
        ~blank_categories(),
        F.coalesce(F.col(EMPLOYMENT).isin(list(KEPT_EMPLOYMENT_TYPES)), F.lit(False)),
        ~is_excluded_title(clean_text(F.col(TITLE))),
        F.coalesce((s <= SALARY_CAP) & ~F.isnan(s), F.lit(False)),
        F.col("_denied_id").isNull(),
        in_tier_b(),
        in_tier_c(),
    ]
    depth = F.lit(0)
    passed = F.lit(True)
    for chk in checks:
        passed = passed & chk
        depth = depth + F.when(passed, 1).otherwise(0)
    counts = flagged.agg(
        *[F.count_if(depth >= i).alias(f"s{i}") for i in range(len(FUNNEL_STEPS))]
    )
    stack = ", ".join(f"{i}, '{name}', s{i}" for i, name in enumerate(FUNNEL_STEPS))
    long = counts.selectExpr(f"stack({len(FUNNEL_STEPS)}, {stack}) as (step_no, step, n_rows)")
    prev = F.lag("n_rows").over(Window.orderBy("step_no"))  # eight aggregated rows
    return long.select(
        F.col("step_no").cast("int"),
        "step",
        F.col("n_rows").cast("bigint"),
        F.coalesce(prev - F.col("n_rows"), F.lit(0)).cast("bigint").alias("removed"),
    )
