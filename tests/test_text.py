"""Text cleaning, blank detection and title exclusion on hand-built rows."""

import pytest
from pyspark.sql import functions as F

from jobsight.functions.text import clean_text, is_blank, is_excluded_title, is_hourly_rate, standardise_company

# Made-up titles for the test, with expected cleaned form and exclusion flag.
TITLES = [
    ("  R&D   Engineer (Sr.) ", "RandD Engineer Sr.", False),
    ("Part-Time Clerk", "PartTime Clerk", True),
    ("Packer $12.50/hr", "Packer 12.50hr", True),
    ("Internal Auditor", "Internal Auditor", True),
    ("2 HR Executives", "2 HR Executives", True),
    ("HR Manager", "HR Manager", False),
    ("Café\tLead", "Caf Lead", False),
    ("***", "", False),
    ("Cook 15 per hour", "Cook 15 per hour", True),
    ("Temporary Staff", "Temporary Staff", True),
    ("Line 　Lead ", "Line Lead", False),
    (None, None, False),
]


@pytest.fixture(scope="module")
def titles(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TITLES], "title string")
    return df.select(
        "title",
        clean_text(F.col("title")).alias("clean"),
        is_excluded_title(clean_text(F.col("title"))).alias("excluded"),
    ).collect()


def test_clean_text(titles):
    assert [r["clean"] for r in titles] == [c for _, c, _ in TITLES]


def test_exclusion_after_cleaning(titles):
    assert [r["excluded"] for r in titles] == [e for _, _, e in TITLES]


def test_clean_text_is_idempotent(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TITLES], "title string")
    once = df.select(clean_text(F.col("title")).alias("c"))
    twice = once.select(clean_text(F.col("c")).alias("c"))
    assert once.collect() == twice.collect()


def test_hourly_rates(spark):
    rows = ["12.50hr", "11 hour", "9.50 hr", "15 per hour", "per hour", "HR 12", None]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = [r[0] for r in df.select(is_hourly_rate(F.col("t"))).collect()]
    assert got == [True, True, True, True, False, False, False]


def test_company_standardised_regardless_of_case(spark):
    rows = ["Acme & Co Pte. Ltd.", "ACME and co  pte. ltd.", " acme & CO Pte. Ltd. "]
    df = spark.createDataFrame([(r,) for r in rows], "c string")
    got = {r[0] for r in df.select(standardise_company(F.col("c"))).collect()}
    assert got == {"ACME AND CO PTE. LTD."}


def test_blank(spark):
    rows = [None, "", "   ", "\t\n", " 　", "[]", "x", " [ ] "]
    df = spark.createDataFrame([(r,) for r in rows], "c string")
    got = [r[0] for r in df.select(is_blank(F.col("c"))).collect()]
    assert got == [True, True, True, True, True, False, False, False]
