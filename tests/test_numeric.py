"""Coercion, half-to-even rounding and display labels."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsight.functions.numeric import count_label, money_label, percent_label, round_half_even, to_double


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (2.5,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"))).collect()]
    assert got == [0.12, 0.14, 2.5, None]


def test_labels(spark):
    df = spark.createDataFrame([(12345.505, 1204, 0.4375), (None, None, None)], "m double, n bigint, s double")
    got = df.select(money_label(F.col("m")), count_label(F.col("n")), percent_label(F.col("s"))).collect()
    assert tuple(got[0]) == ("$12,345.50", "1,204", "43.8%")
    assert tuple(got[1]) == (None, None, None)


def test_to_double_from_text(spark):
    df = spark.createDataFrame([(" 5 ",), ("5d",), ("1e3",), ("-2.5",), ("abc",), (None,)], "t string")
    got = [r[0] for r in df.select(to_double(F.col("t"), T.StringType())).collect()]
    assert got == [5.0, None, None, -2.5, None, None]


def test_to_double_nan(spark):
    df = spark.createDataFrame([(float("nan"),), (3.0,)], "x double")
    got = [r[0] for r in df.select(to_double(F.col("x"), T.DoubleType())).collect()]
    assert got == [None, 3.0]
