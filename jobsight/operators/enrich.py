"""Industry mapping, first-category industry and the enriched one-row-per-posting table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.functions.experience import experience_level
from jobsight.functions.numeric import to_double
from jobsight.operators.skew import spread_null_key
from jobsight.schema import (
    DEFAULT_INDUSTRY,
    EXPERIENCE,
    JOB_ID,
    SALARY_ANALYSIS_DROPS,
    SALARY_AVG,
    UNKNOWN_INDUSTRY,
)


def industry_mapping(
    dimension: DataFrame, industry_map: DataFrame, default: str = DEFAULT_INDUSTRY
) -> DataFrame:
    """Attach an industry to each (category_id, category_name) by exact name match.

    Names missing from the lookup get ``default``. A ``sector`` column already on the
    dimension wins over the lookup.
    """
    lookup = industry_map.select("category_name", F.col("industry").alias("_industry"))
    joined = dimension.join(lookup, "category_name", "left")
    industry = F.coalesce(F.col("_industry"), F.lit(default))
    if "sector" in dimension.columns:
        industry = F.coalesce(F.col("sector"), industry)
    return joined.select("category_id", "category_name", industry.alias("industry"))


def link_industry(bridge: DataFrame, mapping: DataFrame) -> DataFrame:
    """Left join of links to the mapped dimension on category_id.

    The dimension is small by nature (one row per category spelling), so it is sent to
    the links; dealt out by category, all links of a frequent one would meet in one task.
    """
    return bridge.join(F.broadcast(mapping), "category_id", "left").select(
        "job_id", "category_id", "category_pos", "category_name", "industry"
    )


def primary_industry(linked: DataFrame, mapping: DataFrame | None = None) -> DataFrame:
    """Each non-null job's industry of its first-listed category.

    Ordered by category_pos, then category_id, then industry, so it is the first
    category in the posting's JSON, not the lowest id. The (position, id) order is
    packed into one 64-bit key, so the per-job minimum is a fixed-width hash
    aggregate with map-side combining; the industry (the smallest one when an id has
    two spellings) then comes from a per-category table, one row per category id,
    taken from ``mapping`` (the mapped dimension) when given, else from the links.
    """
    rows = linked.where(F.col("job_id").isNotNull() & F.col("industry").isNotNull())
    key = F.col("category_pos").cast("long") * F.lit(1 << 32) + (F.col("category_id").cast("long") + F.lit(1 << 31))
    first = rows.groupBy("job_id").agg(F.min(key).alias("_key"))
    first = first.withColumn("category_id", ((F.col("_key") % F.lit(1 << 32)) - F.lit(1 << 31)).cast("int"))
    source = mapping if mapping is not None else rows
    per_category = source.where(F.col("industry").isNotNull()).groupBy("category_id").agg(F.min("industry").alias("industry"))
    return first.join(F.broadcast(per_category), "category_id").select("job_id", "industry")


def prepare_jobs(df: DataFrame, drops=SALARY_ANALYSIS_DROPS) -> DataFrame:
    """Drop the columns the salary analysis does not use; experience and salary to double."""
    out = df.drop(*[c for c in drops if c in df.columns])
    casts = {
        c: to_double(F.col(c), df.schema[c].dataType) for c in (EXPERIENCE, SALARY_AVG) if c in out.columns
    }
    return out.withColumns(casts)


def with_experience_level(df: DataFrame, years: str = EXPERIENCE) -> DataFrame:
    """Add ``experience_level``; without an experience column every level is 'Unknown'."""
    if years in df.columns:
        return df.withColumn("experience_level", experience_level(F.col(years)))
    return df.withColumn("experience_level", F.lit("Unknown"))


def levelled_jobs(postings: DataFrame) -> DataFrame:
    """Every postings row with numeric experience and salary and its experience level."""
    return with_experience_level(prepare_jobs(postings))


def with_industry(jobs: DataFrame, primary: DataFrame, job_id: str = JOB_ID, unknown: str = UNKNOWN_INDUSTRY) -> DataFrame:
    """Add each row's primary industry as ``industry_category``.

    A posting with no parsed category or a null id gets ``unknown``. The join is on
    the job id: null ids are spread over many tasks by a never-matching key, and a
    heavily repeated id is split by adaptive skew-join handling.
    """
    keyed = jobs.withColumn("_jk", spread_null_key(F.col(job_id), *[F.col(f"`{c}`") for c in jobs.columns]))
    right = primary.select(F.col("job_id").alias("_jk"), F.col("industry").alias("industry_category"))
    joined = keyed.join(right, "_jk", "left").drop("_jk")
    return joined.withColumn("industry_category", F.coalesce(F.col("industry_category"), F.lit(unknown)))


def enrich_jobs(postings: DataFrame, primary: DataFrame) -> DataFrame:
    """One row per postings row: numeric experience and salary, level and primary industry."""
    return with_industry(levelled_jobs(postings), primary)


COUNTS = ("metadata_totalNumberOfView", "metadata_totalNumberJobApplication")
INT_RANGE = (-(1 << 31), (1 << 31) - 1)


def downcast(df: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Compact export types: years and salary to float, counts to int.

    A count column stays as it is if any of its values needs more than 32 bits. The ranges are
    read from ``counted``, a table with the same counts that is cheaper to scan, or from ``df``.
    """
    casts = {}
    for c in (EXPERIENCE, SALARY_AVG):
        if c in df.columns:
            casts[c] = F.when(~F.isnan(F.col(c)), F.col(c)).cast("float")
    counts = [c for c in COUNTS if c in df.columns]
    if counts:
        fits = lambda c: F.coalesce(F.min(c) >= INT_RANGE[0], F.lit(True)) & F.coalesce(F.max(c) <= INT_RANGE[1], F.lit(True))
        narrow = (df if counted is None else counted).agg(*(fits(c).alias(c) for c in counts)).first()
        casts |= {c: F.col(c).cast("int") for c in counts if narrow[c]}
    return df.withColumns(casts)
