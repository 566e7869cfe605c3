"""The two experience scales and their boundaries."""

from pyspark.sql import functions as F

from jobsight.functions.experience import experience_band, experience_level, level_rank

CASES = [
    (None, "Unknown", "40+"),
    (-1.0, "Unknown", "40+"),
    (0.0, "No experience", "0-5"),
    (1.0, "0-2 years", "0-5"),
    (2.0, "0-2 years", "0-5"),
    (5.0, "3-5 years", "0-5"),
    (5.5, "6-8 years", "40+"),
    (10.0, "9-10 years", "6-10"),
    (30.0, "21-30 years", "26-30"),
    (40.0, "30+ years", "36-40"),
    (41.0, "30+ years", "40+"),
]


def test_levels_and_bands(spark):
    df = spark.createDataFrame([(y,) for y, _, _ in CASES], "y double")
    got = df.select(experience_level(F.col("y")).alias("l"), experience_band(F.col("y")).alias("b")).collect()
    assert [(r["l"], r["b"]) for r in got] == [(lv, b) for _, lv, b in CASES]


def test_level_rank_order(spark):
    df = spark.createDataFrame([("No experience",), ("30+ years",), ("Unknown",)], "l string")
    assert [r[0] for r in df.select(level_rank(F.col("l"))).collect()] == [1, 9, 10]


def test_level_order(spark):
    from jobsight.operators.salary import level_order

    df = spark.createDataFrame([("Unknown",), ("30+ years",), ("No experience",), ("3-5 years",)], "experience_level string")
    got = [r[0] for r in level_order(df).collect()]
    assert got == ["No experience", "3-5 years", "30+ years", "Unknown"]
