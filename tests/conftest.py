"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from helpers import data_root
from jobsight.schema import POSTINGS_SCHEMA
from pyspark.sql import SparkSession

GOOD = {
    "metadata_jobPostId": "JOB-1",
    "title": "Nurse",
    "postedCompany_name": "Acme",
    "categories": '[{"id": 3, "category": "Legal"}]',
    "employmentTypes": "Permanent",
    "status_jobStatus": "Open",
    "minimumYearsExperience": 4,
    "salary_minimum": 4000.0,
    "salary_maximum": 6000.0,
    "average_salary": 5000.0,
}


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="jobsight-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("jobsight-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.jobsight.outputDir", f"{scratch}/out")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture
def postings(spark):
    """Builds postings that are like GOOD but for the values given."""

    def build(*rows):
        full = [{f.name: None for f in POSTINGS_SCHEMA.fields} | GOOD | row for row in rows]
        return spark.createDataFrame(full, POSTINGS_SCHEMA)

    return build


@pytest.fixture
def denied(spark):
    return spark.createDataFrame([("JOB-9",), ("JOB-9",), (None,)], "job_post_id string")


@pytest.fixture
def industries(spark):
    return spark.createDataFrame([("Legal", "Law")], "category_name string, industry string")
