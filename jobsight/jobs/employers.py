"""Employer jobs: spellings of one employer's name, and employers that sectors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsight.jobs.cleaning import STANDARDISE_COMPANY_SQL
from jobsight.jobs.reference_sql import MAPPING_CTE
from jobsight.operators import employers
from jobsight.plans import derived
from jobsight.plans.derived import Inputs


def company_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a company name with its common employer name."""
    return employers.company_variants(Inputs(spark, data_dir).postings)


def shared_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employers that recruit in both of two sectors, for every pair of sectors."""
    i = Inputs(spark, data_dir)
    return employers.shared_employers(i.postings, derived.sector_links(i.postings, i.industry_map))


# Compares every two names, then follows the matches.
COMPANY_VARIANTS_SQL = rf"""
WITH RECURSIVE names AS (
  SELECT company_std, count(*) AS n,
         replace(regexp_replace(replace(company_std, '.', ' '), '\b(PTE|LTD|PRIVATE|LIMITED|LLP|CO|AND|S)\b', '', 'g'), ' ', '') AS core
  FROM ({STANDARDISE_COMPANY_SQL}) WHERE company_std <> '' GROUP BY ALL
),
matches AS (
  SELECT x.company_std AS a, y.company_std AS b FROM names x JOIN names y
  ON x.core <> '' AND (x.core = y.core OR length(x.core) >= 10 AND length(y.core) >= 10 AND levenshtein(x.core, y.core) = 1
     AND regexp_replace(x.core, '[A-Z]', '', 'g') = regexp_replace(y.core, '[A-Z]', '', 'g'))
),
reached AS (
  SELECT company_std AS a, company_std AS b FROM names UNION SELECT r.a, m.b FROM reached r JOIN matches m ON r.b = m.a
),
grouped AS (SELECT company_std, n, min(b) AS root FROM names JOIN reached ON company_std = a GROUP BY ALL)
SELECT company_std, n, first_value(company_std) OVER (PARTITION BY root ORDER BY n DESC, company_std) AS employer,
       CAST(sum(n) OVER (PARTITION BY root) AS BIGINT) AS employer_n
FROM grouped"""

SHARED_EMPLOYERS_SQL = "WITH " + MAPPING_CTE.lstrip() + f""",
active AS (
  SELECT DISTINCT company_std, sector FROM ({STANDARDISE_COMPANY_SQL}) JOIN sector_links ON job_id = metadata_jobPostId
  WHERE company_std <> ''
)
SELECT *, n_both / (n_a + n_b - n_both) AS overlap
FROM (
  SELECT a.sector AS sector_a, b.sector AS sector_b, (SELECT count(*) FROM active WHERE sector = a.sector) AS n_a,
         (SELECT count(*) FROM active WHERE sector = b.sector) AS n_b, count(*) AS n_both
  FROM active a JOIN active b ON a.company_std = b.company_std AND a.sector < b.sector
  GROUP BY a.sector, b.sector
)"""
