"""CSV sink and source round trips, and versioned table writes."""

import tempfile

from jobsight.sources import csv
from jobsight.sources.csv import read_csv, write_csv
from jobsight.sources.tables import write_table
from pyspark.sql import types as T

SCHEMA = T.StructType(
    [
        T.StructField("metadata_jobPostId", T.StringType()),
        T.StructField("categories", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("average_salary", T.DoubleType()),
        T.StructField("minimumYearsExperience", T.IntegerType()),
    ]
)

# Made-up postings with awkward cells: quotes, newlines, padding, tokens, NaN.
ROWS = [
    ("J1", '[{"id": 4, "category": "Care, \\"home\\" / Clinic"}]', "Line one\nline two", 4500.0, 3),
    ("J2", '[{"id": "7", "category": "He said \\"hi\\""}]', "  padded  ", float("nan"), None),
    ("J3", None, "NA", 1e7, 0),
    ("J4", "", "tab\there", 0.1 + 0.2, -1),
]


def test_csv_roundtrip_keeps_cells(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(df, path, bom=True)
    back = {r["metadata_jobPostId"]: r for r in read_csv(spark, path, SCHEMA).collect()}
    assert list(back["J1"].asDict().keys()) == [f.name for f in SCHEMA.fields]
    assert back["J1"]["categories"] == ROWS[0][1]
    assert back["J1"]["title"] == "Line one\nline two"
    assert back["J2"]["categories"] == ROWS[1][1]
    assert back["J2"]["title"] == "  padded  "
    assert back["J2"]["average_salary"] is None
    assert back["J3"]["title"] is None and back["J3"]["categories"] is None
    assert back["J3"]["average_salary"] == 1e7
    assert back["J4"]["categories"] == ""
    assert back["J4"]["average_salary"] == 0.1 + 0.2
    assert back["J4"]["title"] == "tab\there"


def test_unknown_columns_pass_as_text(spark):
    df = spark.createDataFrame([("J1", 5)], "metadata_jobPostId string, extra int")
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(df, path)
    back = read_csv(spark, path, SCHEMA)
    assert dict(back.dtypes)["extra"] == "string"
    assert back.collect()[0]["extra"] == "5"


def test_write_table_versions_and_view(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    write_table(spark.createDataFrame([(1,)], "x int"), root, "JobCategories")
    write_table(spark.createDataFrame([(2,), (3,)], "x int"), root, "JobCategories")
    assert spark.table("jobcategories").count() == 2


def test_adhoc_sql_over_written_tables(spark, sf0001):
    from jobsight.plans import pipelines
    from jobsight.plans.derived import Inputs

    root = tempfile.mkdtemp(prefix="tables-")
    i = Inputs(spark, sf0001)
    out = pipelines.dashboard_named_tables(i.postings, i.industry_map, root)
    n = spark.sql("SELECT count(*) AS n FROM jobcategories").collect()[0]["n"]
    assert n == out["JobCategories"].count()
    assert spark.sql("SELECT * FROM dashboard_categories").columns == ["Cat_ID", "Cat_Name", "Sector"]
    assert spark.sql("SELECT count(*) FROM dashboard_Jobs").collect()[0][0] == i.postings.count()


def test_csv_files_stay_small(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(csv, "FILE_ROWS", 2)
    write_csv(spark.createDataFrame(ROWS + ROWS[:1], SCHEMA).coalesce(1), f"{tmp_path}/out", bom=True, compression="gzip")
    back = read_csv(spark, f"{tmp_path}/out", SCHEMA)
    assert len(back.inputFiles()) == 3 and all(name.endswith(".csv.gz") for name in back.inputFiles())
    assert sorted(r["metadata_jobPostId"] for r in back.collect()) == ["J1", "J1", "J2", "J3", "J4"]
