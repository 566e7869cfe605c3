"""Cleaning jobs: single rules, the three nested tiers and the cleaning funnel.

Each function takes (spark, data_dir) with the stored tables in ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.config import output_root
from jobsight.functions.text import clean_text as clean, is_hourly_rate, standardise_company as std_company
from jobsight.jobs.reference_sql import (
    EXCLUDED_SQL,
    HOURLY_SQL,
    POSTING_COLUMNS,
    POSTINGS_CTE,
    TIER_COLUMNS,
    TIERS_CTE,
    clean_sql,
)
from jobsight.operators import cleaning as C
from jobsight.operators import quality as Q
from jobsight.operators.dashboard import share_of_total
from jobsight.plans.derived import Inputs
from jobsight.plans.pipelines import clean_tiers
from jobsight.sources.tables import write_table


def split_blank_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting tagged 'blank' or 'kept'; the blank rows are also written apart."""
    tagged = C.split_blank_categories(Inputs(spark, data_dir).postings)
    root = output_root(spark)
    out = write_table(tagged, root, "postings_split")
    write_table(out.where(F.col("part") == "blank").drop("part"), root, "blank_category_postings")
    return out


def employment_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings whose employment type is exactly Permanent, Full Time or Contract."""
    return C.employment_filter(Inputs(spark, data_dir).postings)


def title_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting with its cleaned title and exclusion flag; excluded rows are written apart."""
    p = Inputs(spark, data_dir).postings
    flagged = C.title_flags(p.select("metadata_jobPostId", "title"))
    out = write_table(flagged, output_root(spark), "title_flags")
    write_table(out.where("excluded"), output_root(spark), "excluded_titles")
    return out


def hourly_rate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting with its cleaned title and whether it states an hourly rate."""
    p = Inputs(spark, data_dir).postings
    t = clean(F.col("title"))
    return p.select("metadata_jobPostId", "title", t.alias("clean_title"), is_hourly_rate(t).alias("is_hourly"))


def salary_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings with an average salary of at most 400,000."""
    return C.salary_cap(Inputs(spark, data_dir).postings)


def id_denylist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings whose id is not on the deny list."""
    i = Inputs(spark, data_dir)
    return C.id_denylist(i.postings, i.denied)


def experience_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings asking at most 40 years of experience."""
    return C.experience_cap(Inputs(spark, data_dir).postings)


def salary_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings with an average salary of at least 3,000."""
    return C.salary_floor(Inputs(spark, data_dir).postings)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned titles and company names of every posting."""
    p = Inputs(spark, data_dir).postings
    return p.select(
        "metadata_jobPostId",
        "title",
        "postedCompany_name",
        clean(F.col("title")).alias("clean_title"),
        clean(F.col("postedCompany_name")).alias("clean_company"),
    )


def standardise_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised (cleaned, upper-cased) company names of every posting."""
    p = Inputs(spark, data_dir).postings
    return p.select("metadata_jobPostId", "postedCompany_name", std_company(F.col("postedCompany_name")).alias("company_std"))


def cleaned_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write tiers a, b and c and the input checks; return the tagged tier rows."""
    i = Inputs(spark, data_dir)
    return clean_tiers(i.postings, i.denied)["cleaned_tiers"]


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per cleaned tier; a tier without rows gives 0."""
    i = Inputs(spark, data_dir)
    tiers = C.cleaned_tiers(i.postings, i.denied)
    counts = tiers.agg(*[F.count_if(F.col("tier") == t).alias(t) for t in ("a", "b", "c")])
    return counts.selectExpr("stack(3, 'a', a, 'b', b, 'c', c) as (tier, n)").select("tier", F.col("n").cast("bigint"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows remaining after each cleaning step, from raw postings to tier c."""
    i = Inputs(spark, data_dir)
    return C.cleaning_funnel(i.postings, i.denied)


def employment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per employment type and their percentage, after blank categories are removed."""
    base = C.non_blank_categories(Inputs(spark, data_dir).postings)
    counts = base.groupBy("employmentTypes").agg(F.count(F.lit(1)).alias("n"))
    return (
        share_of_total(counts, name="pct", scale=100.0)
        .where(F.col("employmentTypes").isNotNull())
        .select("employmentTypes", "n", "pct")
    )


def company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw company names, ranked, with their upper-case forms."""
    return Q.company_names(Inputs(spark, data_dir).postings)


def salary_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary column statistics before and after the salary cap and deny list."""
    i = Inputs(spark, data_dir)
    p = i.postings
    before = C.title_exclusion(C.employment_filter(C.clean_names(C.drop_uninformative(C.non_blank_categories(p)))), cleaned=True)
    after = C.id_denylist(C.salary_cap(before), i.denied)
    cols = ("salary_minimum", "salary_maximum", "average_salary")
    b = Q.describe_columns(before, cols).select(F.lit("before").alias("stage"), "*")
    a = Q.describe_columns(after, cols).select(F.lit("after").alias("stage"), "*")
    return b.unionByName(a)


_BLANK = "(categories IS NULL OR regexp_matches(categories, '^[\\t-\\r\\x1c-\\x1f\\x85\\p{Z}]*$'))"

SPLIT_BLANK_CATEGORIES_SQL = f"""
SELECT {POSTING_COLUMNS}, CASE WHEN {_BLANK} THEN 'blank' ELSE 'kept' END AS part FROM postings"""

EMPLOYMENT_FILTER_SQL = f"""
SELECT {POSTING_COLUMNS} FROM postings WHERE employmentTypes IN ('Permanent', 'Full Time', 'Contract')"""

TITLE_EXCLUSION_SQL = f"""
SELECT metadata_jobPostId, title, {clean_sql('title')} AS clean_title,
       coalesce(regexp_matches({clean_sql('title')}, '(?i){EXCLUDED_SQL}'), false) AS excluded
FROM postings"""

HOURLY_RATE_TITLES_SQL = f"""
SELECT metadata_jobPostId, title, {clean_sql('title')} AS clean_title,
       coalesce(regexp_matches({clean_sql('title')}, '(?i){HOURLY_SQL}'), false) AS is_hourly
FROM postings"""

SALARY_CAP_SQL = f"SELECT {POSTING_COLUMNS} FROM postings WHERE average_salary <= 400000 AND NOT isnan(average_salary)"

SALARY_FLOOR_SQL = f"SELECT {POSTING_COLUMNS} FROM postings WHERE average_salary >= 3000 AND NOT isnan(average_salary)"

EXPERIENCE_CAP_SQL = f"SELECT {POSTING_COLUMNS} FROM postings WHERE minimumYearsExperience <= 40"

ID_DENYLIST_SQL = f"""
SELECT {POSTING_COLUMNS} FROM postings
WHERE metadata_jobPostId IS NULL
   OR metadata_jobPostId NOT IN (SELECT job_post_id FROM denied_postings WHERE job_post_id IS NOT NULL)"""

CLEAN_TEXT_SQL = f"""
SELECT metadata_jobPostId, title, postedCompany_name,
       {clean_sql('title')} AS clean_title, {clean_sql('postedCompany_name')} AS clean_company
FROM postings"""

STANDARDISE_COMPANY_SQL = f"""
SELECT metadata_jobPostId, postedCompany_name, upper({clean_sql('postedCompany_name')}) AS company_std FROM postings"""

CLEANED_TIERS_SQL = "WITH " + TIERS_CTE.lstrip() + f"""
SELECT 'a' AS tier, {TIER_COLUMNS} FROM tier_a
UNION ALL SELECT 'b', * FROM tier_b
UNION ALL SELECT 'c', * FROM tier_c"""

TIER_COUNTS_SQL = "WITH " + TIERS_CTE.lstrip() + """
SELECT 'a' AS tier, CAST(count(*) AS BIGINT) AS n FROM tier_a
UNION ALL SELECT 'b', CAST(count(*) AS BIGINT) FROM tier_b
UNION ALL SELECT 'c', CAST(count(*) AS BIGINT) FROM tier_c"""

CLEANING_FUNNEL_SQL = "WITH " + TIERS_CTE.lstrip() + """,
s1 AS (SELECT * FROM p WHERE NOT is_blank),
s2 AS (SELECT * FROM s1 WHERE employmentTypes IN ('Permanent', 'Full Time', 'Contract')),
f AS (
  SELECT 0 AS step_no, 'raw' AS step, (SELECT count(*) FROM p) AS n_rows
  UNION ALL SELECT 1, 'non_blank_categories', (SELECT count(*) FROM s1)
  UNION ALL SELECT 2, 'employment_type', (SELECT count(*) FROM s2)
  UNION ALL SELECT 3, 'title_exclusion', (SELECT count(*) FROM pre2)
  UNION ALL SELECT 4, 'salary_cap', (SELECT count(*) FROM pre2 WHERE average_salary <= 400000 AND NOT isnan(average_salary))
  UNION ALL SELECT 5, 'deny_list', (SELECT count(*) FROM tier_a)
  UNION ALL SELECT 6, 'experience_cap', (SELECT count(*) FROM tier_b)
  UNION ALL SELECT 7, 'salary_floor', (SELECT count(*) FROM tier_c)
)
SELECT CAST(step_no AS INTEGER) AS step_no, step, CAST(n_rows AS BIGINT) AS n_rows,
       CAST(coalesce(lag(n_rows) OVER (ORDER BY step_no) - n_rows, 0) AS BIGINT) AS removed
FROM f"""

EMPLOYMENT_SHARE_SQL = "WITH " + POSTINGS_CTE.lstrip() + """,
nb AS (SELECT * FROM p WHERE NOT is_blank)
SELECT employmentTypes, CAST(count(*) AS BIGINT) AS n, 100.0 * count(*) / (SELECT count(*) FROM nb) AS pct
FROM nb WHERE employmentTypes IS NOT NULL GROUP BY employmentTypes"""

COMPANY_NAMES_SQL = "WITH " + POSTINGS_CTE.lstrip() + """,
d AS (SELECT DISTINCT postedCompany_name AS raw_name FROM p WHERE NOT is_blank AND postedCompany_name IS NOT NULL)
SELECT raw_name, CAST(row_number() OVER (ORDER BY raw_name COLLATE "C") AS INTEGER) AS name_rank, upper(raw_name) AS upper_name
FROM d"""

_DESCRIBE_ONE = """
SELECT '{stage}' AS stage, '{col}' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN NOT isnan({col}) THEN {col} END AS v FROM {table})"""

SALARY_DESCRIBE_SQL = "WITH " + TIERS_CTE.lstrip() + "\n" + "\nUNION ALL\n".join(
    _DESCRIBE_ONE.format(stage=stage, col=col, table=table)
    for stage, table in (("before", "pre2"), ("after", "tier_a"))
    for col in ("salary_minimum", "salary_maximum", "average_salary")
)
