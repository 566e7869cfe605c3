"""Tolerant parsing and normalisation of the categories JSON."""

from pyspark.sql import functions as F

from jobsight.operators import enrich, normalize

# Made-up category lists for the test, some deliberately malformed.
CASES = [
    ('[{"id":2,"category":" B "},{"id":1,"category":"A"}]', [(2, "B"), (1, "A")]),
    ('[7,null,{"id":1,"category":"A"}]', [(1, "A")]),
    ('[{"id":"13","category":"A"},{"id":13.7,"category":5}]', [(13, "A"), (13, "5")]),
    ('[{"id":1,"category":5.0},{"id":2,"category":0.25},{"id":3,"category":true}]', [(1, "5.0"), (2, "0.25"), (3, "true")]),
    ('[{"id":1,"category":12345678901234567890123}]', [(1, "12345678901234567890123")]),
    ('[{"id":null,"category":"A"},{"id":"x"},{"id":0,"category":""}]', [(0, "")]),
    ('[{"id":2,"category":"B"},{"id":"x","category":"A"}]', []),
    ('[{"id":2,"category":"B"},{"id":"21.0","category":"A"}]', []),
    ('[{"id":3000000000,"category":"B"}]', []),
    ('{"id":1,"category":"A"}', []),
    ("[{'id':1,'category':'A'}]", []),
    ('[{"id":1', []),
    ("[]", []),
    ("  ", []),
    (None, []),
]


def test_parse_cases(spark):
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(CASES)], "k int, categories string")
    got = {
        r["k"]: [(p["category_id"], p["category_name"]) for p in r["parsed"]]
        for r in normalize.with_parsed_categories(df).collect()
    }
    assert got == {i: want for i, (_, want) in enumerate(CASES)}


def _postings(spark, rows):
    return spark.createDataFrame(rows, "metadata_jobPostId string, categories string, status_jobStatus string")


def test_explode_positions_skip_removed_elements(spark):
    p = _postings(spark, [("J1", '[7,{"id":5,"category":"A"},{"id":"9","category":"B"}]', "Open")])
    got = [tuple(r) for r in normalize.explode_categories(p).collect()]
    assert got == [("J1", 0, 5, "A"), ("J1", 1, 9, "B")]


def test_bridge_keeps_earliest_position_and_null_ids(spark):
    p = _postings(
        spark,
        [
            ("J1", '[{"id":6,"category":"Legal"},{"id":5,"category":"Insurance"},{"id":6,"category":"Legal"}]', "Open"),
            ("J1", '[{"id":5,"category":"Insurance"}]', "Open"),
            (None, '[{"id":5,"category":"Insurance"}]', "Open"),
        ],
    )
    links = normalize.explode_categories(p)
    bridge = {(r["job_id"], r["category_id"]): r["category_pos"] for r in normalize.job_category_bridge(links).collect()}
    assert bridge == {("J1", 6): 0, ("J1", 5): 0, (None, 5): 0}
    dim = {tuple(r) for r in normalize.category_dimension(links).collect()}
    assert dim == {(6, "Legal"), (5, "Insurance")}


def test_first_listed_category_wins_not_lowest_id(spark):
    p = _postings(spark, [("J1", '[{"id":28,"category":"Design"},{"id":6,"category":"Legal"}]', "Open")])
    imap = spark.createDataFrame([("Design", "Creative & Design"), ("Legal", "Business & Professional Services")], "category_name string, industry string")
    jobs, dim, bridge = normalize.normalize(p)
    mapping = enrich.industry_mapping(dim, imap)
    primary = enrich.primary_industry(enrich.link_industry(bridge, mapping)).collect()
    assert [tuple(r) for r in primary] == [("J1", "Creative & Design")]


def test_fallback_industries(spark):
    p = _postings(spark, [("J1", "[]", "Open"), ("J2", '[{"id":44,"category":"Unlisted"}]', "Open"), (None, '[{"id":1,"category":"Legal"}]', "Open")])
    imap = spark.createDataFrame([("Legal", "Business & Professional Services")], "category_name string, industry string")
    jobs, dim, bridge = normalize.normalize(p)
    primary = enrich.primary_industry(enrich.link_industry(bridge, enrich.industry_mapping(dim, imap)))
    enriched = enrich.enrich_jobs(p.withColumn("minimumYearsExperience", F.lit(1)).withColumn("average_salary", F.lit(5000.0)), primary)
    got = sorted((r["metadata_jobPostId"] or "", r["industry_category"]) for r in enriched.collect())
    assert got == [("", "Unknown"), ("J1", "Unknown"), ("J2", "Other / Miscellaneous")]


def test_missing_categories_column_is_an_error(spark):
    import pytest

    df = spark.createDataFrame([("J1",)], "metadata_jobPostId string")
    with pytest.raises(ValueError):
        normalize.normalize(df)


def test_named_links_give_the_same_tables(spark):
    # Made-up postings: one id under two spellings, repeats and a null id.
    p = _postings(
        spark,
        [
            ("J1", '[{"id":6,"category":"Legal"},{"id":6,"category":"Legal "},{"id":5,"category":"Insurance"}]', "Open"),
            ("J1", '[{"id":5,"category":"Insurance"},{"id":6,"category":"legal"}]', "Open"),
            (None, '[{"id":5,"category":"Insurance"}]', "Closed"),
        ],
    )
    links = normalize.explode_categories(p)
    named = normalize.named_links(links)
    assert sorted(map(tuple, normalize.bridge_from_named(named).collect()), key=str) == sorted(
        map(tuple, normalize.job_category_bridge(links).collect()), key=str
    )
    assert sorted(map(tuple, normalize.dimension_from_named(named).collect())) == sorted(
        map(tuple, normalize.category_dimension(links).collect())
    )
