"""Declared schemas, column lists and fixed vocabularies of the postings domain."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw postings export as landed from the portal's CSV, in file order.
POSTINGS_SCHEMA = T.StructType(
    [
        T.StructField("metadata_jobPostId", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("postedCompany_name", T.StringType()),
        T.StructField("categories", T.StringType()),
        T.StructField("employmentTypes", T.StringType()),
        T.StructField("status_jobStatus", T.StringType()),
        T.StructField("minimumYearsExperience", T.IntegerType()),
        T.StructField("salary_minimum", T.DoubleType()),
        T.StructField("salary_maximum", T.DoubleType()),
        T.StructField("average_salary", T.DoubleType()),
        T.StructField("salary_type", T.StringType()),
        T.StructField("occupationId", T.StringType()),
        T.StructField("status_id", T.IntegerType()),
        T.StructField("positionLevels", T.StringType()),
        T.StructField("metadata_expiryDate", T.StringType()),
        T.StructField("metadata_newPostingDate", T.StringType()),
        T.StructField("metadata_originalPostingDate", T.StringType()),
        T.StructField("metadata_isPostedOnBehalf", T.BooleanType()),
        T.StructField("metadata_repostCount", T.IntegerType()),
        T.StructField("metadata_totalNumberOfView", T.LongType()),
        T.StructField("metadata_totalNumberJobApplication", T.LongType()),
    ]
)

# The status change feed.
UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("job_post_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("status_jobStatus", T.StringType()),
        T.StructField("metadata_repostCount", T.IntegerType()),
        T.StructField("metadata_expiryDate", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

JOB_ID = "metadata_jobPostId"
TITLE = "title"
COMPANY = "postedCompany_name"
CATEGORIES = "categories"
EMPLOYMENT = "employmentTypes"
STATUS = "status_jobStatus"
EXPERIENCE = "minimumYearsExperience"
SALARY_MIN = "salary_minimum"
SALARY_MAX = "salary_maximum"
SALARY_AVG = "average_salary"
SALARY_COLUMNS = (SALARY_MIN, SALARY_MAX, SALARY_AVG)

# Columns that carry no information in the export and leave the cleaned tiers.
UNINFORMATIVE_COLUMNS = ("occupationId", "status_id", "salary_type")

# Columns the salary analysis drops before it starts (when present).
SALARY_ANALYSIS_DROPS = (
    "categories",
    "occupationId",
    "status_id",
    "salary_type",
    "salary_maximum",
    "salary_minimum",
    "employmentTypes",
    "metadata_expiryDate",
    "metadata_isPostedOnBehalf",
    "metadata_newPostingDate",
    "metadata_originalPostingDate",
    "metadata_repostCount",
    "positionLevels",
)

# Employment types the cleaned tiers keep, compared exactly.
KEPT_EMPLOYMENT_TYPES = ("Permanent", "Full Time", "Contract")

# Posting statuses reported by the dashboard, with their column prefixes.
STATUSES = (("Open", "open"), ("Closed", "closed"), ("Re-open", "reopen"))

# Experience levels in report order, and the column name each takes in wide reports.
EXPERIENCE_LEVELS = (
    "No experience",
    "0-2 years",
    "3-5 years",
    "6-8 years",
    "9-10 years",
    "11-15 years",
    "16-20 years",
    "21-30 years",
    "30+ years",
    "Unknown",
)
LEVEL_COLUMNS = (
    "no_experience",
    "y0_2",
    "y3_5",
    "y6_8",
    "y9_10",
    "y11_15",
    "y16_20",
    "y21_30",
    "y30_plus",
    "unknown",
)

UNKNOWN_INDUSTRY = "Unknown"
DEFAULT_INDUSTRY = "Other / Miscellaneous"

# Analysis stages of the salary pipeline, in order.
STAGES = ("original", "realistic", "iqr")
