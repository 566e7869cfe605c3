"""What jobs write: complete, replaced by later runs, and defined when nothing is left."""

from __future__ import annotations

import pytest
from jobsight.operators import cleaning, dashboard, enrich, salary
from jobsight.operators.ranking import global_row_number
from jobsight.plans import pipelines
from jobsight.sources.csv import read_csv, write_csv
from jobsight.sources.tables import current_version, read_written
from pyspark.sql import functions as F


def ids(df):
    return sorted(r.metadata_jobPostId or "" for r in df.collect())


def test_tiers_by_hand(postings, denied, tmp_path):
    df = postings(
        {},
        {"metadata_jobPostId": "JOB-2", "minimumYearsExperience": 41},
        {"metadata_jobPostId": "JOB-3", "average_salary": 2999.0},
        {"metadata_jobPostId": "JOB-4", "title": "Part-Time Nurse"},
        {"metadata_jobPostId": "JOB-5", "average_salary": 400_001.0},
        {"metadata_jobPostId": "JOB-6", "employmentTypes": "Temporary"},
        {"metadata_jobPostId": "JOB-7", "categories": " "},
        {"metadata_jobPostId": "JOB-9"},
        {"metadata_jobPostId": None},
    )
    got = pipelines.clean_tiers(df, denied, str(tmp_path))
    assert ids(got["tier_a"]) == ["", "JOB-1", "JOB-2", "JOB-3"]
    assert ids(got["tier_b"]) == ["", "JOB-1", "JOB-3"]
    assert ids(got["tier_c"]) == ["", "JOB-1"]
    funnel = {r.step: r.n_rows for r in cleaning.cleaning_funnel(df, denied).collect()}
    assert funnel == {
        "raw": 9,
        "non_blank_categories": 8,
        "employment_type": 7,
        "title_exclusion": 6,
        "salary_cap": 5,
        "deny_list": 4,
        "experience_cap": 3,
        "salary_floor": 2,
    }
    assert ids(cleaning.id_denylist(df, denied)) == sorted(set(ids(df)) - {"JOB-9"})


@pytest.mark.parametrize("salary_avg", [1.0, 1e9])
def test_tiers_without_rows(postings, denied, tmp_path, salary_avg):
    rows = postings({"average_salary": salary_avg})
    got = pipelines.clean_tiers(rows, denied, str(tmp_path))
    assert got["tier_c"].count() == 0
    assert got["tier_a"].count() == (salary_avg == 1.0)
    for tier in ("tier_a", "tier_b", "tier_c"):
        assert ids(read_written(rows.sparkSession.newSession(), str(tmp_path), tier)) == ids(got[tier])


def test_later_run_replaces_tables(spark, postings, industries, tmp_path):
    root = str(tmp_path)
    pipelines.normalized_tables(postings({}, {}), root)
    pipelines.normalized_tables(postings({"title": "Second"}), root)
    pipelines.dashboard_named_tables(postings({}), industries, root)
    fresh = spark.newSession()
    assert [r.title for r in read_written(fresh, root, "jobs").collect()] == ["Second"]
    with pytest.raises(FileNotFoundError):
        read_written(fresh, root, "never_written")
    assert spark.sql("SELECT category_id FROM categories").count() == 1
    assert spark.sql("SELECT Cat_ID FROM jobcategories").count() == 1


def test_sector_of_the_caller_wins(spark, postings, industries, tmp_path):
    two = postings({}, {"categories": '[{"id": 4, "category": "Other"}, {"id": 3, "category": "Legal"}]'})
    sectors = spark.createDataFrame([("Legal", "Mine")], "category_name string, sector string")
    named = pipelines.dashboard_named_tables(two, industries, str(tmp_path), sectors)
    assert {r.Cat_Name: r.Sector for r in named["Categories"].collect()} == {"Legal": "Mine", "Other": "Other / Miscellaneous"}


def test_export_keeps_texts_that_read_like_null(spark, postings, tmp_path):
    rows = postings({"title": "NA", "postedCompany_name": "null"})
    enriched = enrich.with_experience_level(rows).withColumn("industry_category", F.lit("Law"))
    back, _ = pipelines.export_model(enriched, str(tmp_path))
    assert [(r.title, r.postedCompany_name) for r in back.collect()] == [("NA", "null")]
    assert read_written(spark, str(tmp_path), "model_export_report").collect()[0].asDict() == {"rows_written": 1, "columns_written": 8}


def test_large_counts_stay(postings):
    views = "metadata_totalNumberOfView"
    assert dict(enrich.downcast(postings({views: 5})).dtypes)[views] == "int"
    large = enrich.downcast(postings({views: 5}, {views: 3_000_000_000}))
    assert sorted(r[views] for r in large.collect()) == [5, 3_000_000_000]


def test_stage_without_rows_is_listed(spark):
    stacked = spark.createDataFrame([("original", 5.0)], "stage string, average_salary double")
    got = {r.stage: (r.n_rows, r["mean"]) for r in salary.salary_overview(stacked).collect()}
    assert got == {"original": (1, 5.0), "realistic": (0, None), "iqr": (0, None)}


def test_text_that_is_no_number_becomes_null(spark):
    df = spark.createDataFrame([("four", "5000.5"), ("4", "n/a")], "minimumYearsExperience string, average_salary string")
    got = [tuple(r) for r in enrich.prepare_jobs(df).collect()]
    assert got == [(None, 5000.5), (4.0, None)]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_with_a_computed_column(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.range(7000).select(F.xxhash64("id").alias("name"), (F.col("id") / 7).alias("share"))
        got = [r["rank"] for r in global_row_number(df, [F.col("name")], "rank").orderBy("name").collect()]
        assert got == list(range(1, 7001))
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_company_ranks(postings):
    df = postings({}, {"postedCompany_name": "ACME"}, {"postedCompany_name": "Beta"}, {"postedCompany_name": None})
    got = sorted((r.company_rank, r.company_std, r.n, r.share) for r in dashboard.company_postings(df).collect())
    assert got == [(1, "ACME", 2, 0.5), (2, "BETA", 1, 0.25)]


def test_csv_export_to_dashboard(spark, postings, denied, industries, tmp_path):
    write_csv(postings({}, {"metadata_jobPostId": "JOB-2", "status_jobStatus": "Closed"}, {"average_salary": 1e9}), f"{tmp_path}/in", bom=True)
    got = pipelines.csv_to_dashboard(spark, f"{tmp_path}/in", denied, industries, root=str(tmp_path))
    report = got["sector_status_report"].collect()
    assert [(r.sector, r.total, r.open_n, r.closed_n) for r in report] == [("Law", 2, 1, 1)]


def test_csv_export_to_salary_report(spark, postings, denied, industries, tmp_path):
    rows = [{"metadata_jobPostId": f"JOB-1{i}", "average_salary": 4000.0 + i, "title": "Nurse N/A"} for i in range(9)]
    low = {"metadata_jobPostId": "JOB-20", "average_salary": 2000.0, "title": "N/A-Clerk"}
    write_csv(postings(*rows, low, {"average_salary": 1e9}), f"{tmp_path}/in", bom=True)
    got = {t: pipelines.csv_to_salary_report(spark, f"{tmp_path}/in", denied, industries, t, f"{tmp_path}/{t}") for t in ("a", "c")}
    assert {t: (len(ids(made["model_export"])), "JOB-20" in ids(made["model_export"])) for t, made in got.items()} == {"a": (9, False), "c": (9, False)}
    overview = {t: {r.stage: r.n_rows for r in made["salary_overview"].collect()} for t, made in got.items()}
    assert overview == {"a": {"original": 10, "realistic": 10, "iqr": 9}, "c": {"original": 9, "realistic": 9, "iqr": 9}}
    assert {r.industry_category for r in got["a"]["model_export"].collect()} == {"Law"}
    exported = read_csv(spark, current_version(spark, f"{tmp_path}/a/exports/tier_a"))
    assert all(name.endswith(".csv.gz") for name in exported.inputFiles() + got["a"]["model_export"].inputFiles())
    assert exported.where("metadata_jobPostId = 'JOB-20'").first().title == "NAClerk"
    assert read_written(spark, f"{tmp_path}/c", "jobs").count() == 9


def test_import_reads_the_export_once(spark, postings, denied, tmp_path, monkeypatch):
    write_csv(postings({}, {}), f"{tmp_path}/in")
    reads = []
    monkeypatch.setattr(pipelines, "read_csv", lambda *args: reads.append(args) or read_csv(*args))
    made = pipelines.import_tier(spark, f"{tmp_path}/in", denied, "b", str(tmp_path))
    assert len(reads) == 1
    assert all(f"{tmp_path}/in" not in name for df in made.values() for name in df.inputFiles())
