"""Status-feed jobs: merge the latest event of each posting into the postings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsight.config import output_root
from jobsight.jobs.normalization import PRIMARY_INDUSTRY_SQL
from jobsight.operators import updates as U
from jobsight.plans import derived
from jobsight.plans.derived import Inputs
from jobsight.sources.tables import write_table


def status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting id its latest status, repost count and expiry date.

    Writes the updated postings table and the events naming no posting, and returns
    one row per distinct non-null posting id.
    """
    i = Inputs(spark, data_dir)
    root = output_root(spark)
    latest = write_table(U.latest_events(i.updates), root, "latest_status_events")
    write_table(U.apply_latest(i.postings, latest), root, "postings_current")
    current, orphans = U.status_upsert(i.postings, i.updates, latest)
    write_table(orphans, root, "orphan_updates")
    return current


# Latest event per posting among postings that have events (postings without events
# keep one of their own rows, which is not fixed when their rows disagree).
STATUS_UPSERT_WITH_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT ON (update_id) * FROM posting_updates),
ids AS (SELECT DISTINCT metadata_jobPostId FROM postings WHERE metadata_jobPostId IS NOT NULL),
lat AS (
  SELECT job_post_id, arg_max_null(status_jobStatus, (event_time, update_id)) AS status_jobStatus,
         arg_max_null(metadata_repostCount, (event_time, update_id)) AS metadata_repostCount,
         arg_max_null(metadata_expiryDate, (event_time, update_id)) AS metadata_expiryDate,
         max(event_time) AS last_event_time, CAST(count(*) AS BIGINT) AS n_events
  FROM ev GROUP BY job_post_id
)
SELECT i.metadata_jobPostId, l.status_jobStatus, l.metadata_repostCount, l.metadata_expiryDate, l.last_event_time, l.n_events
FROM ids i JOIN lat l ON i.metadata_jobPostId = l.job_post_id"""

STATUS_UPSERT_STREAM_SQL = """
WITH ev AS (SELECT DISTINCT ON (update_id) * FROM posting_updates)
SELECT job_post_id, arg_max_null(status_jobStatus, (event_time, update_id)) AS status_jobStatus,
       arg_max_null(metadata_repostCount, (event_time, update_id)) AS metadata_repostCount,
       arg_max_null(metadata_expiryDate, (event_time, update_id)) AS metadata_expiryDate,
       max(event_time) AS last_event_time, CAST(count(*) AS BIGINT) AS n_events
FROM ev GROUP BY job_post_id"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (previous status, new status) steps in the status feed."""
    return U.status_transitions(Inputs(spark, data_dir).updates)


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which each posting kept one status."""
    return U.status_history(Inputs(spark, data_dir).updates)


def status_by_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings standing in each status at every month's end, per industry."""
    i = Inputs(spark, data_dir)
    return U.status_by_month_end(i.postings, i.updates, derived.primary(i.postings, i.industry_map))


STATUS_BY_MONTH_END_SQL = f"""
WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(event_time)), date_trunc('month', max(event_time)), INTERVAL 1 MONTH)) AS m
  FROM posting_updates
),
standing AS (
  SELECT m, job_post_id, arg_max_null(status_jobStatus, (event_time, update_id)) AS status_jobStatus
  FROM months JOIN posting_updates ON event_time < m + INTERVAL 1 MONTH
  WHERE job_post_id IN (SELECT metadata_jobPostId FROM postings)
  GROUP BY m, job_post_id
)
SELECT strftime(m, '%Y-%m') AS month, coalesce(industry, 'Unknown') AS industry, status_jobStatus, count(*) AS n
FROM standing LEFT JOIN ({PRIMARY_INDUSTRY_SQL}) ON job_id = job_post_id
GROUP BY ALL"""


def time_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per industry, the share of postings still open after each number of days."""
    i = Inputs(spark, data_dir)
    return U.time_to_close(i.updates, derived.primary(i.postings, i.industry_map))


TIME_TO_CLOSE_SQL = f"""
WITH events AS (
  SELECT *, lag(status_jobStatus) OVER (PARTITION BY job_post_id ORDER BY event_time, update_id) AS before,
         min(CASE WHEN status_jobStatus = 'Closed' THEN event_time END) OVER (
           PARTITION BY job_post_id ORDER BY event_time, update_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS closed_at
  FROM (SELECT DISTINCT ON (update_id) * FROM posting_updates WHERE status_jobStatus IN ('Open', 'Re-open', 'Closed'))
),
spells AS (
  SELECT coalesce(industry, 'Unknown') AS industry, closed_at IS NOT NULL AS ended,
         CAST(floor(epoch_us(coalesce(closed_at, (SELECT max(event_time) FROM posting_updates)) - event_time) / 86400000000) AS INTEGER) AS days
  FROM events LEFT JOIN ({PRIMARY_INDUSTRY_SQL}) ON job_id = job_post_id
  WHERE status_jobStatus <> 'Closed' AND (before IS NULL OR before = 'Closed')
),
counts AS (
  SELECT a.industry, a.days, (SELECT count(*) FROM spells b WHERE b.industry = a.industry AND b.days >= a.days) AS at_risk, count(*) AS closed
  FROM spells a WHERE ended GROUP BY a.industry, a.days
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY industry ORDER BY days) AS open_share FROM counts"""
