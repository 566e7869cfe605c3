"""Normalisation of the categories JSON into a category dimension and a bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.functions.categories import json_elements, pairs_from_elements
from jobsight.schema import CATEGORIES, JOB_ID


def with_parsed_categories(df: DataFrame, source: str = CATEGORIES, target: str = "parsed") -> DataFrame:
    """Add the parsed (category_id, category_name) list of each row.

    The JSON text is parsed once into its own projection; the element checks then read
    that column. Spark does not merge the two projections, because the parse is not
    cheap and the second one refers to it three times.
    """
    tmp = f"_{target}_elements"
    return (
        df.withColumn(tmp, json_elements(F.col(source)))
        .withColumn(target, pairs_from_elements(F.col(tmp)))
        .drop(tmp)
    )


def explode_categories(df: DataFrame, job_id: str = JOB_ID) -> DataFrame:
    """One row per parsed category: (job id, category_pos, category_id, category_name).

    ``category_pos`` is the 0-based position in the parsed list; an empty list gives
    no row.
    """
    parsed = with_parsed_categories(df.select(job_id, CATEGORIES)).select(job_id, "parsed")
    # The outer form keeps Spark from inferring a filter on the parsed list, which it
    # would push below the parse and so evaluate the parse twice.
    return parsed.select(
        job_id, F.posexplode_outer("parsed").alias("category_pos", "c")
    ).where(F.col("c").isNotNull()).select(
        job_id,
        F.col("category_pos").cast("int").alias("category_pos"),
        F.col("c.category_id").alias("category_id"),
        F.col("c.category_name").alias("category_name"),
    )


def category_dimension(links: DataFrame) -> DataFrame:
    """Distinct (category_id, category_name) pairs; one id under two spellings gives two rows."""
    return links.select("category_id", "category_name").distinct()


def job_category_bridge(links: DataFrame, job_id: str = JOB_ID) -> DataFrame:
    """Distinct (job_id, category_id) links with the earliest position each was listed at.

    A null job id is its own group. Partial aggregation collapses repeats map-side,
    so a job listed many times costs one row per partition before the shuffle.
    """
    return links.groupBy(F.col(job_id).alias("job_id"), "category_id").agg(
        F.min("category_pos").alias("category_pos")
    )


def jobs_table(postings: DataFrame) -> DataFrame:
    """Every postings row without the categories column."""
    if CATEGORIES not in postings.columns:
        raise ValueError("postings has no categories column")
    return postings.drop(CATEGORIES)


def normalize(postings: DataFrame, job_id: str = JOB_ID) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(jobs, categories, job_categories) from raw postings; one parse feeds both tables."""
    jobs = jobs_table(postings)
    links = explode_categories(postings, job_id)
    return jobs, category_dimension(links), job_category_bridge(links, job_id)


def named_links(links: DataFrame, job_id: str = JOB_ID) -> DataFrame:
    """Distinct (job_id, category_id, category_name) with the smallest position.

    Both the bridge and the dimension follow from it (``bridge_from_named``,
    ``dimension_from_named``), so a pipeline that stores it parses the JSON once.
    """
    return links.groupBy(F.col(job_id).alias("job_id"), "category_id", "category_name").agg(
        F.min("category_pos").alias("category_pos")
    )


def bridge_from_named(named: DataFrame) -> DataFrame:
    return named.groupBy("job_id", "category_id").agg(F.min("category_pos").alias("category_pos"))


def dimension_from_named(named: DataFrame) -> DataFrame:
    return named.select("category_id", "category_name").distinct()
