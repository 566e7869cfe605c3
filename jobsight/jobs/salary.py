"""Salary-analysis jobs: enrichment, the realistic and IQR stages, and their reports.

Each function takes (spark, data_dir) with the stored tables in ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.functions.experience import level_rank
from jobsight.jobs.reference_sql import LEVEL_SQL, MAPPING_CTE, clean_sql
from jobsight.operators import enrich, outliers, pay
from jobsight.operators import salary as S
from jobsight.plans import derived, pipelines
from jobsight.plans.derived import Inputs
from jobsight.sources.tables import read_table


def _levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged postings for the reports that need no industries."""
    return derived.staged_levels(Inputs(spark, data_dir).postings)


def _iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return derived.stage(i.postings, i.industry_map, "iqr")


def prepare_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings without the unused columns, experience and salary as doubles."""
    return enrich.prepare_jobs(read_table(spark, data_dir, "postings"))


def experience_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting's experience level and its rank."""
    p = enrich.levelled_jobs(Inputs(spark, data_dir).postings)
    return p.select(
        "metadata_jobPostId", "minimumYearsExperience", "experience_level", level_rank(F.col("experience_level")).alias("level_rank")
    )


def enrich_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per posting with level and primary industry."""
    i = Inputs(spark, data_dir)
    return derived.enriched(i.postings, i.industry_map)


def realistic_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched postings with 1,000 <= average salary <= 50,000."""
    return outliers.realistic_salary(enrich_jobs(spark, data_dir))


def _filtered(spark: SparkSession, data_dir: str, approx: bool = False) -> DataFrame:
    i = Inputs(spark, data_dir)
    realistic = outliers.realistic_salary(enrich.levelled_jobs(i.postings))
    return enrich.with_industry(outliers.iqr_filter(realistic, approx=approx), derived.primary(i.postings, i.industry_map))


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realistic postings within their level's IQR fences."""
    return _filtered(spark, data_dir)


def approx_iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The IQR filter with fences from approximate quartiles (fixed-size sketches)."""
    return _filtered(spark, data_dir, approx=True)


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of salary per level over the realistic stage; n is exact."""
    r = outliers.realistic_salary(enrich.levelled_jobs(Inputs(spark, data_dir).postings))
    s = F.when(~F.isnan("average_salary"), F.col("average_salary"))
    q = F.percentile_approx(s, [0.25, 0.5, 0.75], 10_000)
    return (
        r.groupBy("experience_level")
        .agg(F.count(s).alias("n"), q.alias("_q"))
        .where(F.col("n") > 0)
        .select("experience_level", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    )


def downcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched postings narrowed to compact export types."""
    return enrich.downcast(enrich_jobs(spark, data_dir), Inputs(spark, data_dir).postings)


def stage_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the three stages, labelled by stage."""
    i = Inputs(spark, data_dir)
    return S.stage_union(derived.staged(i.postings, i.industry_map))


def salary_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and salary mean, median, min and max per stage."""
    return S.salary_overview(S.stage_union(_levels(spark, data_dir)))


def salary_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary count, mean, median and std per stage and each of the ten levels."""
    return S.salary_by_experience(S.stage_union(_levels(spark, data_dir)))


def salary_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures per stage and level."""
    return S.salary_box_stats(S.stage_union(_levels(spark, data_dir)))


def stage_mean_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary per stage and level."""
    return S.stage_mean_salary(S.stage_union(_levels(spark, data_dir)))


def retention_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per level, the percentage of original postings that reach the IQR stage."""
    return S.retention_by_experience(_levels(spark, data_dir))


def salary_range_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary spread per level after outlier removal."""
    return S.salary_range_by_experience(S.stage_rows(_levels(spark, data_dir), "iqr"))


def experience_salary_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of experience and salary after outlier removal."""
    return S.experience_salary_corr(S.stage_rows(_levels(spark, data_dir), "iqr"))


def industry_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary statistics per industry (>= 10 rows) over the IQR stage, ranked."""
    return S.industry_salary_stats(_iqr(spark, data_dir))


def top_industries(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best-paid industries."""
    return S.top_industries(industry_salary_stats(spark, data_dir), k)


def bottom_industries(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k lowest-paid industries, still ranked highest first."""
    return S.bottom_industries(industry_salary_stats(spark, data_dir), k)


def frequent_industries(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """The k industries with most IQR-stage postings."""
    return S.frequent_industries(_iqr(spark, data_dir), k)


def top_industry_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR-stage postings of the eight most frequent industries."""
    iqr = _iqr(spark, data_dir)
    return S.top_industry_rows(iqr, S.frequent_industries(iqr))


def industry_experience_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary by industry and level for the eight most frequent industries."""
    return S.industry_experience_pivot(top_industry_rows(spark, data_dir))


def industry_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline industry facts from the industry statistics."""
    return S.industry_insights(industry_salary_stats(spark, data_dir))


def format_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels for the industry statistics."""
    return S.format_metrics(industry_salary_stats(spark, data_dir))


def model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the modelling CSV of the IQR stage; return the rows written."""
    return pipelines.export_model(_iqr(spark, data_dir))[0]


def salary_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimated monthly salary for every posting, learned from the credible ones."""
    i = Inputs(spark, data_dir)
    estimated = pipelines.salary_estimates(i.postings, i.industry_map)["salary_estimates"]
    return estimated.select("metadata_jobPostId", "average_salary", "part", "estimated_salary")


def salary_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting's salary as a monthly amount, with the unit it was entered in."""
    return pay.salary_units(enrich.levelled_jobs(Inputs(spark, data_dir).postings))


def salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary quartiles over the latest twelve months, for every month and industry."""
    i = Inputs(spark, data_dir)
    return pipelines.salary_trend(i.postings, i.industry_map)["salary_trend"]


def title_term_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """What words and two-word phrases in titles pay, and how far above others of the same level."""
    return pay.title_term_salaries(S.stage_rows(_levels(spark, data_dir), "iqr"))


def salary_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole salary analysis, write its reports and export; return the export rows."""
    i = Inputs(spark, data_dir)
    return pipelines.salary_analysis(i.postings, i.industry_map)["model_export"]


_LEVELS = ("No experience", "0-2 years", "3-5 years", "6-8 years", "9-10 years", "11-15 years", "16-20 years",
           "21-30 years", "30+ years", "Unknown")

_LEVEL_RANK = "CASE experience_level " + " ".join(f"WHEN '{lv}' THEN {i + 1}" for i, lv in enumerate(_LEVELS)) + " END"

# Enriched postings and the three analysis stages.
STAGES_CTE = MAPPING_CTE + f""",
prim AS (
  SELECT b.job_id, arg_min(m.industry, (b.category_pos, b.category_id, m.industry)) AS industry
  FROM bridge b JOIN mapping m ON b.category_id = m.category_id
  WHERE b.job_id IS NOT NULL AND m.industry IS NOT NULL GROUP BY b.job_id
),
prepared AS (
  SELECT metadata_jobPostId, title, postedCompany_name, status_jobStatus,
         CAST(minimumYearsExperience AS DOUBLE) AS minimumYearsExperience,
         CASE WHEN NOT isnan(average_salary) THEN average_salary END AS average_salary,
         metadata_totalNumberOfView, metadata_totalNumberJobApplication
  FROM postings
),
original AS (
  SELECT pr.*, (SELECT {LEVEL_SQL} FROM (SELECT pr.minimumYearsExperience AS y)) AS experience_level,
         coalesce(pi.industry, 'Unknown') AS industry_category
  FROM prepared pr LEFT JOIN prim pi ON pr.metadata_jobPostId = pi.job_id
),
realistic AS (SELECT * FROM original WHERE average_salary BETWEEN 1000 AND 50000),
fences AS (
  SELECT experience_level, count(*) AS n, quantile_cont(average_salary, 0.25) AS q1, quantile_cont(average_salary, 0.75) AS q3
  FROM realistic GROUP BY experience_level
),
iqr AS (
  SELECT r.* FROM realistic r JOIN fences f USING (experience_level)
  WHERE f.n < 10 OR r.average_salary BETWEEN greatest(f.q1 - 1.5 * (f.q3 - f.q1), 1000) AND f.q3 + 1.5 * (f.q3 - f.q1)
),
stacked AS (
  SELECT 'original' AS stage, * FROM original UNION ALL SELECT 'realistic', * FROM realistic
  UNION ALL SELECT 'iqr', * FROM iqr
),
istats AS (
  SELECT industry_category, CAST(count(*) AS BIGINT) AS n,
         round_even(avg(average_salary) * 100, 0) / 100 AS mean, round_even(median(average_salary) * 100, 0) / 100 AS median,
         round_even(min(average_salary) * 100, 0) / 100 AS min, round_even(max(average_salary) * 100, 0) / 100 AS max,
         round_even(stddev_samp(average_salary) * 100, 0) / 100 AS std
  FROM iqr GROUP BY industry_category HAVING count(*) >= 10
),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY mean DESC NULLS LAST, industry_category COLLATE "C") AS INTEGER) AS salary_rank
  FROM istats
),
freq AS (
  SELECT industry_category, CAST(count(*) AS BIGINT) AS n,
         CAST(row_number() OVER (ORDER BY count(*) DESC, industry_category COLLATE "C") AS INTEGER) AS freq_rank
  FROM iqr GROUP BY industry_category
)"""

_W = "WITH " + STAGES_CTE.lstrip()

PREPARE_JOBS_SQL = _W + "\nSELECT * FROM prepared"

EXPERIENCE_LEVEL_SQL = _W + f"""
SELECT metadata_jobPostId, minimumYearsExperience, experience_level, CAST({_LEVEL_RANK} AS INTEGER) AS level_rank FROM original"""

ENRICH_JOBS_SQL = _W + "\nSELECT * FROM original"

REALISTIC_SALARY_SQL = _W + "\nSELECT * FROM realistic"

IQR_FILTER_SQL = _W + "\nSELECT * FROM iqr"

DOWNCAST_SQL = _W + """
SELECT metadata_jobPostId, title, postedCompany_name, status_jobStatus, CAST(minimumYearsExperience AS FLOAT) AS minimumYearsExperience,
       CAST(average_salary AS FLOAT) AS average_salary, try_cast(metadata_totalNumberOfView AS INTEGER) AS metadata_totalNumberOfView,
       try_cast(metadata_totalNumberJobApplication AS INTEGER) AS metadata_totalNumberJobApplication, experience_level, industry_category
FROM original"""

STAGE_UNION_SQL = _W + "\nSELECT * FROM stacked"

SALARY_OVERVIEW_SQL = _W + """
SELECT stage, CAST(count(*) AS BIGINT) AS n_rows, avg(average_salary) AS mean, median(average_salary) AS median,
       min(average_salary) AS min, max(average_salary) AS max
FROM stacked GROUP BY stage"""

SALARY_BY_EXPERIENCE_SQL = _W + """,
grid AS (SELECT s.stage, l.lv AS experience_level, CAST(l.r AS INTEGER) AS level_rank
         FROM (VALUES ('original'), ('realistic'), ('iqr')) s(stage),
              (VALUES """ + ", ".join(f"('{lv}', {i + 1})" for i, lv in enumerate(_LEVELS)) + """) l(lv, r)),
st AS (SELECT stage, experience_level, count(average_salary) AS n, avg(average_salary) AS mean,
              median(average_salary) AS median, stddev_samp(average_salary) AS std
       FROM stacked GROUP BY ALL)
SELECT g.stage, g.experience_level, g.level_rank, CAST(coalesce(st.n, 0) AS BIGINT) AS n,
       round_even(st.mean * 100, 0) / 100 AS mean, round_even(st.median * 100, 0) / 100 AS median,
       round_even(st.std * 100, 0) / 100 AS std
FROM grid g LEFT JOIN st USING (stage, experience_level)"""

SALARY_BOX_STATS_SQL = _W + """,
v AS (SELECT stage, experience_level, average_salary AS x FROM stacked WHERE average_salary IS NOT NULL),
q AS (SELECT stage, experience_level, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY ALL),
b AS (
  SELECT v.stage, v.experience_level, CAST(count(*) AS BIGINT) AS n, q.q1, q.median, q.q3,
         least(min(x) FILTER (WHERE x >= q.q1 - 1.5 * (q.q3 - q.q1)), q.q1) AS lower_whisker,
         greatest(max(x) FILTER (WHERE x <= q.q3 + 1.5 * (q.q3 - q.q1)), q.q3) AS upper_whisker,
         CAST(count(*) FILTER (WHERE x < q.q1 - 1.5 * (q.q3 - q.q1) OR x > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS n_outliers
  FROM v JOIN q USING (stage, experience_level) GROUP BY v.stage, v.experience_level, q.q1, q.median, q.q3
)
SELECT *, CAST(sum(n) OVER (PARTITION BY stage) AS BIGINT) AS stage_n FROM b"""

STAGE_MEAN_SALARY_SQL = _W + """
SELECT stage, experience_level, avg(average_salary) AS mean FROM stacked GROUP BY ALL HAVING avg(average_salary) IS NOT NULL"""

RETENTION_BY_EXPERIENCE_SQL = _W + """,
o AS (SELECT experience_level, count(*) AS n FROM original GROUP BY ALL),
i AS (SELECT experience_level, count(*) AS n FROM iqr GROUP BY ALL)
SELECT o.experience_level, 100.0 * coalesce(i.n, 0) / o.n AS pct FROM o LEFT JOIN i USING (experience_level)"""

SALARY_RANGE_BY_EXPERIENCE_SQL = _W + """
SELECT experience_level, max(average_salary) - min(average_salary) AS spread FROM iqr GROUP BY ALL"""

EXPERIENCE_SALARY_CORR_SQL = _W + """,
c AS (SELECT minimumYearsExperience AS x, average_salary AS y FROM iqr WHERE minimumYearsExperience IS NOT NULL AND average_salary IS NOT NULL),
m AS (SELECT stddev_samp(x) AS sx, stddev_samp(y) AS sy, covar_samp(x, y) AS cxy FROM c),
r AS (SELECT sx, sy, CASE WHEN sx > 0 AND sy > 0 THEN greatest(least(cxy / (sx * sy), 1.0), -1.0) END AS rxy FROM m)
SELECT 'minimumYearsExperience' AS x, 'minimumYearsExperience' AS y, CASE WHEN sx > 0 THEN 1.0 END AS r FROM r
UNION ALL SELECT 'minimumYearsExperience', 'average_salary', rxy FROM r
UNION ALL SELECT 'average_salary', 'minimumYearsExperience', rxy FROM r
UNION ALL SELECT 'average_salary', 'average_salary', CASE WHEN sy > 0 THEN 1.0 END FROM r"""

INDUSTRY_SALARY_STATS_SQL = _W + "\nSELECT * FROM ranked"

TOP_INDUSTRIES_SQL = _W + "\nSELECT * FROM ranked WHERE salary_rank <= 10"

BOTTOM_INDUSTRIES_SQL = _W + "\nSELECT * FROM ranked WHERE salary_rank > (SELECT count(*) FROM ranked) - 10"

FREQUENT_INDUSTRIES_SQL = _W + "\nSELECT * FROM freq WHERE freq_rank <= 8"

TOP_INDUSTRY_ROWS_SQL = _W + "\nSELECT * FROM iqr WHERE industry_category IN (SELECT industry_category FROM freq WHERE freq_rank <= 8)"

INDUSTRY_EXPERIENCE_PIVOT_SQL = _W + """,
t AS (SELECT * FROM iqr WHERE industry_category IN (SELECT industry_category FROM freq WHERE freq_rank <= 8))
SELECT industry_category, """ + ", ".join(
    f"avg(average_salary) FILTER (WHERE experience_level = '{lv}') AS {col}"
    for lv, col in zip(
        _LEVELS, ("no_experience", "y0_2", "y3_5", "y6_8", "y9_10", "y11_15", "y16_20", "y21_30", "y30_plus", "unknown")
    )
) + "\nFROM t GROUP BY industry_category"

INDUSTRY_INSIGHTS_SQL = _W + """
SELECT arg_min(industry_category, salary_rank) AS top_industry, arg_min(mean, salary_rank) AS top_mean,
       arg_max(industry_category, salary_rank) AS bottom_industry, arg_max(mean, salary_rank) AS bottom_mean,
       CAST(count(*) AS BIGINT) AS n_industries, CAST(count(*) FILTER (WHERE n > 1000) AS BIGINT) AS n_large
FROM ranked HAVING count(*) > 0"""

FORMAT_METRICS_SQL = _W + """
SELECT industry_category, '$' || format('{:,.2f}', mean) AS mean_label, '$' || format('{:,.2f}', median) AS median_label,
       format('{:,}', n) AS n_label
FROM ranked"""

MODEL_EXPORT_SQL = _W + """
SELECT metadata_jobPostId, title, postedCompany_name, CAST(minimumYearsExperience AS FLOAT) AS minimumYearsExperience,
       experience_level, CAST(average_salary AS FLOAT) AS average_salary, industry_category, status_jobStatus
FROM iqr"""

SALARY_ANALYSIS_SQL = MODEL_EXPORT_SQL

SALARY_UNITS_SQL = _W + """,
typical AS (SELECT experience_level, median(average_salary) AS t FROM realistic GROUP BY ALL),
readings AS (
  SELECT o.row, unit, place, amount, greatest(amount, t) / least(amount, t) AS ratio
  FROM (SELECT *, row_number() OVER () AS row FROM original) o LEFT JOIN typical USING (experience_level),
       LATERAL (VALUES ('month', 1, average_salary), ('year', 2, average_salary / 12), ('hour', 3, average_salary * 44 * 52 / 12)) r(unit, place, amount)
  WHERE amount BETWEEN 1000 AND 50000
)
SELECT metadata_jobPostId, experience_level, average_salary, unit AS salary_unit, amount AS monthly_salary
FROM (SELECT *, row_number() OVER () AS row FROM original)
LEFT JOIN (SELECT DISTINCT ON (row) * FROM readings ORDER BY row, ratio, place) USING (row)"""

TITLE_TERM_SALARIES_SQL = _W + f""",
typical AS (SELECT experience_level, median(average_salary) AS t FROM iqr GROUP BY ALL),
titles AS (
  SELECT average_salary AS s, average_salary / t AS above,
         list_filter(string_split(replace(lower({clean_sql('title')}), '.', ' '), ' '), lambda w: w <> '') AS words
  FROM iqr JOIN typical USING (experience_level)
),
terms AS (
  SELECT s, above, unnest(list_distinct(words || list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1]))) AS term
  FROM titles
)
SELECT term, count(*) AS n, avg(s) AS mean_salary, median(s) AS median_salary, avg(above) - 1 AS premium
FROM terms GROUP BY term HAVING count(*) >= 10"""
