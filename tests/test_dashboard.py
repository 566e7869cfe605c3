"""Dashboard figures count links, not jobs; shares and null groups.

The postings below are made up for the tests.
"""

from datetime import datetime

from pyspark.sql import functions as F

from jobsight.operators import dashboard as D
from jobsight.operators import enrich, normalize
from jobsight.operators.dashboard import share_of_total


def test_links_not_jobs(spark):
    p = spark.createDataFrame(
        [("J1", '[{"id":6,"category":"Legal"},{"id":5,"category":"Insurance"},{"id":6,"category":"Legal"}]', "Open")],
        "metadata_jobPostId string, categories string, status_jobStatus string",
    )
    imap = spark.createDataFrame(
        [("Legal", "Business & Professional Services"), ("Insurance", "Business & Professional Services")],
        "category_name string, industry string",
    )
    jobs, dim, bridge = normalize.normalize(p)
    mapping = enrich.industry_mapping(dim, imap)
    links = D.sector_links(bridge, mapping)
    share = D.sector_share(links)
    report = D.sector_status_report(share, D.sector_status_pivot(D.sector_status_counts(links, jobs))).collect()[0]
    assert (report["total"], report["open_n"], report["open_rate"], report["closed_n"]) == (2, 2, 1.0, None)
    pairs = D.sector_job_links(links, jobs).count()
    assert pairs == 2


def test_repeated_job_rows_multiply_links(spark):
    p = spark.createDataFrame(
        [("J1", '[{"id":6,"category":"Legal"}]', "Open"), ("J1", '[{"id":6,"category":"Legal"}]', "Closed")],
        "metadata_jobPostId string, categories string, status_jobStatus string",
    )
    imap = spark.createDataFrame([("Legal", "B")], "category_name string, industry string")
    jobs, dim, bridge = normalize.normalize(p)
    links = D.sector_links(bridge, enrich.industry_mapping(dim, imap))
    counts = {(r["sector"], r["status_jobStatus"]): r["n"] for r in D.sector_status_counts(links, jobs).collect()}
    pairs = D.sector_job_links(links, jobs).groupBy("sector", "status_jobStatus").count()
    assert counts == {(r["sector"], r["status_jobStatus"]): r["count"] for r in pairs.collect()} == {("B", "Open"): 1, ("B", "Closed"): 1}


def test_employment_share_null_group(spark):
    df = spark.createDataFrame([("Permanent",), ("Permanent",), ("Contract",), (None,)], "employmentTypes string")
    counts = df.groupBy("employmentTypes").agg(F.count(F.lit(1)).alias("n"))
    got = {r["employmentTypes"]: r["pct"] for r in share_of_total(counts, name="pct", scale=100.0).where("employmentTypes is not null").collect()}
    assert got == {"Permanent": 50.0, "Contract": 25.0}


def test_band_sequence_numbers_present_bands(spark):
    jobs = spark.createDataFrame([(-1,), (0,), (7,), (None,)], "minimumYearsExperience int")
    seq = {r["band"]: (r["n"], r["min_years"], r["sequence"]) for r in D.band_sequence(D.experience_year_counts(jobs)).collect()}
    assert seq == {"40+": (2, -1, 0), "0-5": (1, 0, 1), "6-10": (1, 7, 2)}


def test_key_metrics_absent_status(spark):
    jobs = spark.createDataFrame([("J1", "Open"), ("J2", "Open")], "metadata_jobPostId string, status_jobStatus string")
    mapping = spark.createDataFrame([(1, "Legal", "B")], "category_id int, category_name string, industry string")
    m = D.key_metrics(jobs, mapping).collect()[0]
    assert (m["total_postings"], m["open_share"], m["reopen_n"], m["reopen_share"]) == (2, 1.0, 0, 0.0)


def test_duplicate_rows_treat_nan_and_null_as_equal(spark):
    from jobsight.operators.quality import duplicate_rows

    rows = [("J1", "[]", float("nan"), None), ("J1", "[]", float("nan"), None), ("J2", "[]", -0.0, 1), ("J2", "[]", 0.0, 1), ("J3", " ", 1.0, 1)]
    df = spark.createDataFrame(rows, "metadata_jobPostId string, categories string, average_salary double, status_id int")
    got = duplicate_rows(df).collect()[0]
    assert (got["n_rows"], got["n_duplicates"]) == (4, 2)


def test_duplicate_rows_compare_short_keys_of_whole_rows(spark):
    from jobsight.operators.quality import duplicate_rows, row_key

    day = datetime(2024, 1, 1)
    rows = [
        ("a", "bc", 0.0, 1, day, ["x, y"]),
        ("a", "bc", -0.0, 1, day, ["x, y"]),  # the only copy
        ("a", "bc", 0.0, 1, day, ["x", "y"]),
        ("a", "bc", 0.0, 1, datetime(2024, 1, 2), ["x, y"]),
        ("a", "b", 0.0, 1, day, ["x, y"]),
        ("ab", "c", 0.0, 1, day, ["x, y"]),
        ("abc", "", 0.0, 1, day, ["x, y"]),
        ("abc", None, 0.0, 1, day, ["x, y"]),
        (None, "abc", 0.0, 1, day, ["x, y"]),
        ("a1:b", "c" * 100_000, 0.0, 1, day, ["x, y"]),
        ("a", "1:b" + "c" * 100_000, 0.0, 1, day, ["x, y"]),
    ]
    df = spark.createDataFrame(rows, "title string, company string, pay double, years int, at timestamp, tags array<string>")
    df = df.selectExpr("'[]' AS categories", "*")
    assert duplicate_rows(df).first().asDict() == {"n_rows": 11, "n_duplicates": 1}
    assert {len(r.key.digest) for r in df.select(row_key(df).alias("key")).collect()} == {32}


def test_schema_narrowing_plan(spark):
    from jobsight.operators.quality import schema_narrowing

    # Made-up columns: a repetitive label, unique text, a wide integer and a double.
    rows = [("a", f"t{i}", 3_000_000_000 if i == 0 else i, 1.5, '[]') for i in range(10)]
    df = spark.createDataFrame(rows, "label string, text string, big bigint, x double, categories string")
    plan = {r["column_name"]: (r["source_type"], r["target_type"]) for r in schema_narrowing(df).collect()}
    assert plan == {
        "label": ("string", "category"),
        "text": ("string", "string"),
        "big": ("bigint", "bigint"),
        "x": ("double", "float"),
        "categories": ("string", "string"),
    }
    sampled = schema_narrowing(df, sample_fraction=0.5, seed=1).collect()
    assert len(sampled) == 5


def test_global_row_number_matches_a_sort(spark):
    from jobsight.operators.ranking import global_row_number

    # Made-up names in scrambled order, over several partitions.
    names = [f"n{(i * 7919) % 1000:04d}" for i in range(1000)]
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(7)
    got = {r["name"]: r["rank"] for r in global_row_number(df, [F.col("name")], "rank").collect()}
    assert got == {n: i + 1 for i, n in enumerate(sorted(names))}
    desc = {r["name"]: r["rank"] for r in global_row_number(df, [F.col("name").desc()], "rank").collect()}
    assert desc == {n: i + 1 for i, n in enumerate(sorted(names, reverse=True))}
