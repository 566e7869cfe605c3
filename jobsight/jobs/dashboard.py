"""Dashboard jobs: status, sector and experience-band reports over the normalised postings.

Each function takes (spark, data_dir) with the stored tables in ``data_dir`` and
returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.functions.experience import experience_band as band
from jobsight.functions.experience import experience_level
from jobsight.jobs.normalization import PRIMARY_INDUSTRY_SQL
from jobsight.jobs.reference_sql import LEVEL_SQL, MAPPING_CTE, clean_sql
from jobsight.operators import dashboard as D
from jobsight.operators import enrich, normalize
from jobsight.plans import derived
from jobsight.plans.derived import Inputs
from jobsight.plans.pipelines import build_dashboard


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per status and their share of all postings."""
    return D.status_share(normalize.jobs_table(Inputs(spark, data_dir).postings))


def sector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting-category links with the sector of their category."""
    i = Inputs(spark, data_dir)
    return derived.sector_links(i.postings, i.industry_map)


def sector_job_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector links with the status of every postings row of the link's job."""
    i = Inputs(spark, data_dir)
    return D.sector_job_links(derived.sector_links(i.postings, i.industry_map), normalize.jobs_table(i.postings))


def sector_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category links per sector and their share of all links."""
    i = Inputs(spark, data_dir)
    return D.sector_share(derived.sector_links(i.postings, i.industry_map))


def sector_category_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sector's category names in name order, joined by ', '."""
    i = Inputs(spark, data_dir)
    return D.sector_category_list(derived.mapping(i.postings, i.industry_map))


def category_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category with its sector, ranked by sector then name."""
    i = Inputs(spark, data_dir)
    return D.category_listing(derived.mapping(i.postings, i.industry_map))


def sector_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category links per sector and posting status."""
    i = Inputs(spark, data_dir)
    return derived.sector_status_counts(i.postings, i.industry_map)


def sector_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sector with link counts for Open, Closed and Re-open."""
    i = Inputs(spark, data_dir)
    return D.sector_status_pivot(derived.sector_status_counts(i.postings, i.industry_map))


def sector_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector: link count and share, and each status's count and within-sector rate."""
    i = Inputs(spark, data_dir)
    return derived.sector_status_report(i.postings, i.industry_map)


def experience_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting with its five-year experience band."""
    p = Inputs(spark, data_dir).postings
    return p.select("metadata_jobPostId", "minimumYearsExperience", band(F.col("minimumYearsExperience")).alias("band"))


def experience_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per experience band and exact years."""
    return D.experience_year_counts(normalize.jobs_table(Inputs(spark, data_dir).postings))


def band_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per band, numbered in order of their smallest year."""
    return D.band_sequence(D.experience_year_counts(normalize.jobs_table(Inputs(spark, data_dir).postings)))


def key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the dashboard."""
    i = Inputs(spark, data_dir)
    return D.key_metrics(normalize.jobs_table(i.postings), derived.mapping(i.postings, i.industry_map))


def dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every dashboard table and return the key-metrics row."""
    i = Inputs(spark, data_dir)
    return build_dashboard(i.postings, i.industry_map)["key_metrics"]


_BAND = """CASE
    WHEN minimumYearsExperience BETWEEN 0 AND 5 THEN '0-5' WHEN minimumYearsExperience BETWEEN 6 AND 10 THEN '6-10'
    WHEN minimumYearsExperience BETWEEN 11 AND 15 THEN '11-15' WHEN minimumYearsExperience BETWEEN 16 AND 20 THEN '16-20'
    WHEN minimumYearsExperience BETWEEN 21 AND 25 THEN '21-25' WHEN minimumYearsExperience BETWEEN 26 AND 30 THEN '26-30'
    WHEN minimumYearsExperience BETWEEN 31 AND 35 THEN '31-35' WHEN minimumYearsExperience BETWEEN 36 AND 40 THEN '36-40'
    ELSE '40+' END"""

# Status counts and shares over all postings rows.
STATUS_SHARE_SQL = """
SELECT status_jobStatus, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM postings GROUP BY status_jobStatus"""

SECTOR_LINKS_SQL = "WITH " + MAPPING_CTE.lstrip() + "\nSELECT * FROM sector_links"

SECTOR_JOB_LINKS_SQL = "WITH " + MAPPING_CTE.lstrip() + "\nSELECT * FROM sector_job_links"

SECTOR_SHARE_SQL = "WITH " + MAPPING_CTE.lstrip() + """
SELECT sector, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share, CAST(count(*) AS BIGINT) AS n
FROM sector_links GROUP BY sector"""

SECTOR_CATEGORY_LIST_SQL = "WITH " + MAPPING_CTE.lstrip() + """
SELECT industry AS sector, string_agg(category_name, ', ' ORDER BY category_name COLLATE "C") AS category_names,
       CAST(count(*) AS BIGINT) AS n_categories
FROM mapping WHERE industry IS NOT NULL GROUP BY industry"""

SECTOR_STATUS_COUNTS_SQL = "WITH " + MAPPING_CTE.lstrip() + """
SELECT sector, status_jobStatus, CAST(count(*) AS BIGINT) AS n FROM sector_job_links GROUP BY ALL"""

SECTOR_STATUS_PIVOT_SQL = "WITH " + MAPPING_CTE.lstrip() + """,
c AS (SELECT sector, status_jobStatus, count(*) AS n FROM sector_job_links GROUP BY ALL)
SELECT sector,
       CAST(sum(n) FILTER (WHERE status_jobStatus = 'Open') AS BIGINT) AS open_n,
       CAST(sum(n) FILTER (WHERE status_jobStatus = 'Closed') AS BIGINT) AS closed_n,
       CAST(sum(n) FILTER (WHERE status_jobStatus = 'Re-open') AS BIGINT) AS reopen_n
FROM c GROUP BY sector"""

SECTOR_STATUS_REPORT_SQL = "WITH " + MAPPING_CTE.lstrip() + """,
share AS (SELECT sector, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share, count(*) AS total
          FROM sector_links GROUP BY sector),
piv AS (SELECT sector,
               CAST(count(*) FILTER (WHERE status_jobStatus = 'Open') AS BIGINT) AS o,
               CAST(count(*) FILTER (WHERE status_jobStatus = 'Closed') AS BIGINT) AS c,
               CAST(count(*) FILTER (WHERE status_jobStatus = 'Re-open') AS BIGINT) AS r
        FROM sector_job_links GROUP BY sector)
SELECT s.sector, s.share, CAST(s.total AS BIGINT) AS total,
       nullif(o, 0) AS open_n, nullif(o, 0) / s.total AS open_rate,
       nullif(c, 0) AS closed_n, nullif(c, 0) / s.total AS closed_rate,
       nullif(r, 0) AS reopen_n, nullif(r, 0) / s.total AS reopen_rate
FROM share s JOIN piv p ON s.sector IS NOT DISTINCT FROM p.sector"""

CATEGORY_LISTING_SQL = "WITH " + MAPPING_CTE.lstrip() + """
SELECT industry AS sector, category_name,
       CAST(row_number() OVER (ORDER BY industry COLLATE "C" NULLS LAST, category_name COLLATE "C" NULLS LAST) AS INTEGER) AS listing_rank
FROM mapping"""

EXPERIENCE_BAND_SQL = f"SELECT metadata_jobPostId, minimumYearsExperience, {_BAND} AS band FROM postings"

EXPERIENCE_YEAR_COUNTS_SQL = f"""
SELECT {_BAND} AS band, minimumYearsExperience, CAST(count(*) AS BIGINT) AS n FROM postings GROUP BY ALL"""

BAND_SEQUENCE_SQL = f"""
WITH y AS (SELECT {_BAND} AS band, minimumYearsExperience, count(*) AS n FROM postings GROUP BY ALL),
b AS (SELECT band, CAST(sum(n) AS BIGINT) AS n, CAST(min(minimumYearsExperience) AS INTEGER) AS min_years FROM y GROUP BY band)
SELECT band, n, min_years, CAST(row_number() OVER (ORDER BY min_years NULLS LAST, band) - 1 AS INTEGER) AS sequence FROM b"""

KEY_METRICS_SQL = "WITH " + MAPPING_CTE.lstrip() + """,
j AS (SELECT count(*) AS t,
             count(*) FILTER (WHERE status_jobStatus = 'Open') AS o,
             count(*) FILTER (WHERE status_jobStatus = 'Closed') AS c,
             count(*) FILTER (WHERE status_jobStatus = 'Re-open') AS r FROM postings),
d AS (SELECT count(DISTINCT industry) AS s, count(*) AS k FROM mapping)
SELECT CAST(t AS BIGINT) AS total_postings, CAST(s AS BIGINT) AS n_sectors, CAST(k AS BIGINT) AS n_categories,
       CAST(o AS BIGINT) AS open_n, coalesce(o / nullif(t, 0), 0) AS open_share,
       CAST(c AS BIGINT) AS closed_n, coalesce(c / nullif(t, 0), 0) AS closed_share,
       CAST(r AS BIGINT) AS reopen_n, coalesce(r / nullif(t, 0), 0) AS reopen_share
FROM j, d"""

DASHBOARD_TABLES_SQL = KEY_METRICS_SQL


def posting_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per posting month and status, with each status's share of the month."""
    return D.posting_month_counts(normalize.jobs_table(Inputs(spark, data_dir).postings))


def company_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per standardised company, their share and rank."""
    return D.company_postings(Inputs(spark, data_dir).postings)


POSTING_MONTH_COUNTS_SQL = """
WITH c AS (
  SELECT CASE WHEN regexp_matches(metadata_newPostingDate, '^[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{2}$')
              THEN substr(metadata_newPostingDate, 1, 7) END AS month,
         status_jobStatus, count(*) AS n
  FROM postings GROUP BY ALL
)
SELECT month, status_jobStatus, CAST(n AS BIGINT) AS n, n / sum(n) OVER (PARTITION BY month) AS month_share FROM c"""

COMPANY_POSTINGS_SQL = f"""
WITH c AS (SELECT upper({clean_sql('postedCompany_name')}) AS company_std, count(*) AS n FROM postings GROUP BY 1),
s AS (SELECT company_std, n, n / sum(n) OVER () AS share FROM c)
SELECT company_std, CAST(n AS BIGINT) AS n, share,
       CAST(row_number() OVER (ORDER BY n DESC, company_std COLLATE "C") AS INTEGER) AS company_rank
FROM s WHERE company_std IS NOT NULL"""


def posting_month_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per month and experience level."""
    return D.posting_month_levels(Inputs(spark, data_dir).postings)


def repost_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and applications per repost count and status."""
    return D.repost_activity(Inputs(spark, data_dir).postings)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings, attention and pay for every combination of the dashboard's filters, with subtotals."""
    i = Inputs(spark, data_dir)
    levelled = i.postings.withColumn("experience_level", experience_level(F.col("minimumYearsExperience")))
    named = enrich.with_industry(levelled.drop("categories"), derived.primary(i.postings, i.industry_map))
    return D.dashboard_cube(named.withColumnRenamed("industry_category", "industry"))


DASHBOARD_CUBE_SQL = f"""
WITH rows AS (
  SELECT coalesce(industry, 'Unknown') AS industry, experience_level, status_jobStatus, employmentTypes,
         metadata_totalNumberOfView AS v, metadata_totalNumberJobApplication AS a, CASE WHEN NOT isnan(average_salary) THEN average_salary END AS s
  FROM (SELECT *, CAST(minimumYearsExperience AS DOUBLE) AS y, {LEVEL_SQL} AS experience_level FROM postings)
  LEFT JOIN ({PRIMARY_INDUSTRY_SQL}) ON job_id = metadata_jobPostId
)
SELECT concat_ws(',', CASE WHEN grouping(industry) = 0 THEN 'industry' END, CASE WHEN grouping(experience_level) = 0 THEN 'experience_level' END,
                 CASE WHEN grouping(status_jobStatus) = 0 THEN 'status_jobStatus' END,
                 CASE WHEN grouping(employmentTypes) = 0 THEN 'employmentTypes' END) AS grouped_by,
       industry, experience_level, status_jobStatus, employmentTypes, count(*) AS n, CAST(sum(v) AS BIGINT) AS views,
       CAST(sum(a) AS BIGINT) AS applications, median(s) AS median_salary
FROM rows GROUP BY CUBE (industry, experience_level, status_jobStatus, employmentTypes)"""
