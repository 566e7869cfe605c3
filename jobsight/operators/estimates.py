"""Salary estimates from what comparable postings pay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.config import stored
from jobsight.functions.text import clean_text, standardise_company
from jobsight.operators.outliers import REALISTIC_MIN
from jobsight.schema import COMPANY, EXPERIENCE, JOB_ID, SALARY_AVG, TITLE

BUCKETS = 4096
TEST_SHARE = (0.18, 0.22)

# What an estimate adds up, in this order, each with its prior: a value's effect is its summed
# deviation over (postings + prior), so values with few postings count little.
PRIORS = {"level": 0, "years": 10, "industry": 50, "job": 50, "company": 50}

# Features with few values, whose effects are sent to the rows: dealt out by such a value, a large
# share of all rows would meet in one task.
FEW_VALUES = ("level", "years", "industry")


def _effects_of(name: str, effects: DataFrame) -> DataFrame:
    return F.broadcast(effects) if name in FEW_VALUES else effects


def with_parts(staged: DataFrame) -> DataFrame:
    """Add ``part``: 'train' or 'test' for rows of the iqr stage, 'apply' for all others.

    Ids are hashed into buckets, and whole buckets go to the test part until it holds about a
    fifth of the rows. A bucket that would overfill it, such as that of a very frequent id,
    stays in the training part. Rows without an id are spread by their other columns.
    """
    own = F.xxhash64(*[c for c in staged.columns if c not in ("stages", JOB_ID)])
    bucket = F.pmod(F.when(F.col(JOB_ID).isNull(), own).otherwise(F.xxhash64(JOB_ID)), F.lit(BUCKETS))
    learned = F.array_contains("stages", "iqr")
    sizes = staged.where(learned).groupBy(bucket.alias("bucket")).count().orderBy("bucket").collect()  # at most BUCKETS rows
    total, taken, test = sum(r["count"] for r in sizes), 0, []
    for r in sizes:
        if taken < TEST_SHARE[0] * total and taken + r["count"] <= TEST_SHARE[1] * total:
            taken += r["count"]
            test.append(r["bucket"])
    return staged.withColumn("part", F.when(~learned, "apply").when(bucket.isin(test), "test").otherwise("train"))


def _with_features(df: DataFrame) -> DataFrame:
    features = {
        "level": F.col("experience_level"),
        "years": F.col(EXPERIENCE).cast("string"),
        "industry": F.col("industry_category"),
        "job": F.lower(clean_text(F.regexp_replace(TITLE, r"[\[(#|].*", ""))),  # without references and tags
        "company": standardise_company(F.col(COMPANY)),
    }
    return df.withColumns({f"_{name}": F.coalesce(value, F.lit("")) for name, value in features.items()})


def fit(train: DataFrame) -> DataFrame:
    """The model, (feature, value, effect): the mean salary, then each feature's deviations.

    A feature's effects explain what those before it leave over. Without rows the mean is the
    lowest realistic salary.
    """
    mean = train.agg(F.avg(SALARY_AVG)).first()[0] or float(REALISTIC_MIN)
    rest = _with_features(train).select(*[f"_{name}" for name in PRIORS], (F.col(SALARY_AVG) - mean).alias("rest"))
    model = [train.sparkSession.createDataFrame([("mean", "", mean)], "feature string, value string, effect double")]
    for name, prior in PRIORS.items():
        effect = F.sum("rest") / (F.count(F.lit(1)) + prior)
        effects = stored(rest.groupBy(f"_{name}").agg(effect.alias("effect")))
        rest = rest.join(_effects_of(name, effects), f"_{name}").withColumn("rest", F.col("rest") - F.col("effect")).drop("effect")
        model.append(effects.select(F.lit(name).alias("feature"), F.col(f"_{name}").alias("value"), "effect"))
    return reduce(DataFrame.union, model)


def estimate(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``estimated_salary`` and ``level_mean``, the mean training salary of the row's level.

    Values that the model doesn't know add nothing. No estimate is below the lowest realistic
    salary.
    """
    mean = model.where("feature = 'mean'").first()["effect"]
    out = _with_features(rows)
    for name in PRIORS:
        effects = model.where(F.col("feature") == name).select(F.col("value").alias(f"_{name}"), F.col("effect").alias(f"_{name}_effect"))
        out = out.join(_effects_of(name, effects), f"_{name}", "left")
    known = {name: F.coalesce(f"_{name}_effect", F.lit(0.0)) for name in PRIORS}
    total = reduce(lambda a, b: a + b, known.values(), F.lit(mean))
    salary = F.greatest(total, F.lit(float(REALISTIC_MIN)))
    return out.select(*rows.columns, salary.alias("estimated_salary"), (F.lit(mean) + known["level"]).alias("level_mean"))


def estimate_errors(estimated: DataFrame) -> DataFrame:
    """(n_test, rmse, level_rmse): the error over the test part beside that of the level means."""
    error = lambda c: F.sqrt(F.avg(F.pow(F.col(c) - F.col(SALARY_AVG), 2)))
    return estimated.where("part = 'test'").agg(
        F.count(F.lit(1)).alias("n_test"), error("estimated_salary").alias("rmse"), error("level_mean").alias("level_rmse")
    )
