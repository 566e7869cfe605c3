"""Derived tables shared by many reports, built lazily from the stored inputs.

Each function takes DataFrames and returns a DataFrame. Reports that need both the category
dimension and the links build them from one stored table of parsed links, so the JSON is
parsed once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from jobsight.config import stored
from jobsight.operators import dashboard, enrich, normalize, salary
from jobsight.sources.tables import read_postings, read_table


@dataclass
class Inputs:
    """The stored tables of one data folder, read on first use."""

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict)

    def _get(self, name, reader):
        if name not in self._cache:
            self._cache[name] = reader()
        return self._cache[name]

    @property
    def postings(self) -> DataFrame:
        return self._get("postings", lambda: read_postings(self.spark, self.data_dir))

    @property
    def industry_map(self) -> DataFrame:
        return self._get("industry_map", lambda: read_table(self.spark, self.data_dir, "industry_map"))

    @property
    def denied(self) -> DataFrame:
        return self._get("denied_postings", lambda: read_table(self.spark, self.data_dir, "denied_postings"))

    @property
    def updates(self) -> DataFrame:
        return self._get("posting_updates", lambda: read_table(self.spark, self.data_dir, "posting_updates"))


def links(postings: DataFrame) -> DataFrame:
    return normalize.explode_categories(postings)


def bridge(postings: DataFrame) -> DataFrame:
    return normalize.job_category_bridge(links(postings))


def dimension(postings: DataFrame) -> DataFrame:
    return normalize.category_dimension(links(postings))


def mapping(postings: DataFrame, industry_map: DataFrame) -> DataFrame:
    return enrich.industry_mapping(dimension(postings), industry_map)


def mapped_links(postings: DataFrame, industry_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bridge, mapped dimension) from one parse of the categories."""
    named = stored(normalize.named_links(links(postings)))
    return normalize.bridge_from_named(named), enrich.industry_mapping(normalize.dimension_from_named(named), industry_map)


def linked(postings: DataFrame, industry_map: DataFrame) -> DataFrame:
    return enrich.link_industry(*mapped_links(postings, industry_map))


def primary(postings: DataFrame, industry_map: DataFrame) -> DataFrame:
    own, mapped = mapped_links(postings, industry_map)
    return enrich.primary_industry(enrich.link_industry(own, mapped), mapped)


def enriched(postings: DataFrame, industry_map: DataFrame) -> DataFrame:
    return enrich.enrich_jobs(postings, primary(postings, industry_map))


def staged_levels(postings: DataFrame) -> DataFrame:
    """Every posting with its level and analysis stages; categories aren't read."""
    return salary.with_stages(enrich.levelled_jobs(postings))


def staged(postings: DataFrame, industry_map: DataFrame) -> DataFrame:
    """``staged_levels`` with industries, which are joined once the stages are known."""
    return enrich.with_industry(staged_levels(postings), primary(postings, industry_map))


def stage(postings: DataFrame, industry_map: DataFrame, name: str) -> DataFrame:
    """The rows of one analysis stage with their industries."""
    return enrich.with_industry(salary.stage_rows(staged_levels(postings), name), primary(postings, industry_map))


def industry_stats(postings: DataFrame, industry_map: DataFrame) -> DataFrame:
    return salary.industry_salary_stats(stage(postings, industry_map, "iqr"))


def sector_links(postings: DataFrame, industry_map: DataFrame) -> DataFrame:
    return dashboard.sector_links(*mapped_links(postings, industry_map))


def sector_status_counts(postings: DataFrame, industry_map: DataFrame) -> DataFrame:
    return dashboard.sector_status_counts(sector_links(postings, industry_map), normalize.jobs_table(postings))


def sector_status_report(postings: DataFrame, industry_map: DataFrame) -> DataFrame:
    own = sector_links(postings, industry_map)
    counts = dashboard.sector_status_counts(own, normalize.jobs_table(postings))
    return dashboard.sector_status_report(dashboard.sector_share(own), dashboard.sector_status_pivot(counts))
