"""Small tables for the tests of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id bigint, text string, score string, chunk int, row string"


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "extra", 5, None) for i, t in rows], DOCS)


def words(start: int, stop: int) -> str:
    """Distinct words w<start> to w<stop - 1>."""
    return " ".join(f"w{i}" for i in range(start, stop))
