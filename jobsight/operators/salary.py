"""Salary analysis: three stages (original, realistic, iqr) and their reports.

The stages nest, so they are computed as flags on one enriched table: each row
carries the list of stages it belongs to. Reports over several stages explode that
list once instead of re-running three plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobsight.functions.experience import level_rank
from jobsight.functions.numeric import money_label, count_label, round_half_even
from jobsight.operators.outliers import REALISTIC_MAX, REALISTIC_MIN, iqr_keep, quartile_fences
from jobsight.schema import EXPERIENCE, EXPERIENCE_LEVELS, LEVEL_COLUMNS, SALARY_AVG, STAGES

LEVEL = "experience_level"
INDUSTRY = "industry_category"


def _salary():
    s = F.col(SALARY_AVG)
    return F.when(~F.isnan(s), s)


def with_stages(
    enriched: DataFrame,
    lo: float = REALISTIC_MIN,
    hi: float = REALISTIC_MAX,
    min_size: int = 10,
    approx: bool = False,
) -> DataFrame:
    """Add ``stages``: ['original'], plus 'realistic' and 'iqr' where the row survives them."""
    s = F.col(SALARY_AVG)
    realistic = F.coalesce(s.between(lo, hi) & ~F.isnan(s), F.lit(False))
    flagged = enriched.withColumn("_realistic", realistic)
    fences = quartile_fences(flagged.where("_realistic"), LEVEL, min_size=min_size, floor=lo, approx=approx)
    joined = flagged.join(F.broadcast(fences.select(LEVEL, "lo", "hi", "small")), LEVEL, "left")
    iqr = F.col("_realistic") & iqr_keep()
    stages = F.filter(
        F.array(F.lit("original"), F.when(F.col("_realistic"), "realistic"), F.when(iqr, "iqr")),
        lambda x: x.isNotNull(),
    )
    return joined.select(*enriched.columns, stages.alias("stages"))


def stage_union(staged: DataFrame) -> DataFrame:
    """Every row of every stage, with a ``stage`` column; an iqr row appears three times."""
    cols = [c for c in staged.columns if c != "stages"]
    return staged.select(F.explode("stages").alias("stage"), *cols)


def stage_rows(staged: DataFrame, stage: str) -> DataFrame:
    cols = [c for c in staged.columns if c != "stages"]
    return staged.where(F.array_contains("stages", stage)).select(*cols)


def salary_overview(stacked: DataFrame) -> DataFrame:
    """Per stage: rows (null salaries included), mean, median, min and max salary.

    A stage without rows has 0 rows and null figures.
    """
    s = _salary()
    figures = stacked.groupBy("stage").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(s).alias("mean"),
        F.median(s).alias("median"),
        F.min(s).alias("min"),
        F.max(s).alias("max"),
    )
    stages = stacked.sparkSession.createDataFrame([(stage,) for stage in STAGES], "stage string")
    return stages.join(figures, "stage", "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))


def _level_grid(spark, stages=STAGES) -> DataFrame:
    """The (stage, level, level_rank) grid: at most 3 x 10 rows, fixed by the vocabularies."""
    rows = [(st, lv, i + 1) for st in stages for i, lv in enumerate(EXPERIENCE_LEVELS)]
    return spark.createDataFrame(rows, "stage string, experience_level string, level_rank int")


def salary_by_experience(stacked: DataFrame) -> DataFrame:
    """Per stage and each of the ten levels: count, mean, median, std, to 2 decimals."""
    s = _salary()
    stats = stacked.groupBy("stage", LEVEL).agg(
        F.count(s).alias("n"), F.avg(s).alias("mean"), F.median(s).alias("median"), F.stddev_samp(s).alias("std")
    )
    grid = _level_grid(stacked.sparkSession)
    return grid.join(F.broadcast(stats), ["stage", LEVEL], "left").select(
        "stage",
        LEVEL,
        "level_rank",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        *[round_half_even(F.col(c)).alias(c) for c in ("mean", "median", "std")],
    )


def salary_box_stats(stacked: DataFrame) -> DataFrame:
    """Box-plot figures per (stage, level) over non-null salaries.

    Quartiles come from one aggregate; the whiskers (most extreme observations within
    1.5 IQR of the box, or the box's edge if they lie inside it) and outlier counts from a second aggregate after a broadcast
    of the at most 30 quartile rows.
    """
    s = _salary()
    base = stacked.select("stage", LEVEL, s.alias("_s")).where(F.col("_s").isNotNull())
    q = base.groupBy("stage", LEVEL).agg(F.percentile("_s", [0.25, 0.5, 0.75]).alias("_q"))
    q = q.select(
        "stage",
        LEVEL,
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    ).withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    j = base.join(F.broadcast(q), ["stage", LEVEL])
    x = F.col("_s")
    agg = j.groupBy("stage", LEVEL, "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"),
        F.least(F.min(F.when(x >= F.col("_lo"), x)), "q1").alias("lower_whisker"),
        F.greatest(F.max(F.when(x <= F.col("_hi"), x)), "q3").alias("upper_whisker"),
        F.count_if((x < F.col("_lo")) | (x > F.col("_hi"))).alias("n_outliers"),
    )
    w = Window.partitionBy("stage")  # over at most 30 aggregated rows
    return agg.select(
        "stage",
        LEVEL,
        "n",
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        F.col("n_outliers").cast("bigint"),
        F.sum("n").over(w).cast("bigint").alias("stage_n"),
    )


def stage_mean_salary(stacked: DataFrame) -> DataFrame:
    """Mean salary per (stage, level); levels with only null salaries are omitted."""
    return (
        stacked.groupBy("stage", LEVEL)
        .agg(F.avg(_salary()).alias("mean"))
        .where(F.col("mean").isNotNull())
    )


def retention_by_experience(staged: DataFrame) -> DataFrame:
    """Per level present originally: 100 x iqr rows / original rows (null salaries count)."""
    return staged.groupBy(LEVEL).agg(
        (100.0 * F.count_if(F.array_contains("stages", "iqr")) / F.count(F.lit(1))).alias("pct")
    )


def salary_range_by_experience(iqr: DataFrame) -> DataFrame:
    """max - min salary per level present."""
    s = _salary()
    return iqr.groupBy(LEVEL).agg((F.max(s) - F.min(s)).alias("spread"))


def experience_salary_corr(iqr: DataFrame, x: str = EXPERIENCE, y: str = SALARY_AVG) -> DataFrame:
    """2 x 2 Pearson matrix over complete pairs; null for a constant column or < 2 rows."""
    xs = F.when(~F.isnan(F.col(x)), F.col(x))
    ys = F.when(~F.isnan(F.col(y)), F.col(y))
    pairs = iqr.select(xs.alias("x"), ys.alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    m = pairs.agg(
        F.covar_samp("x", "y").alias("cxy"),
        F.stddev_samp("x").alias("sx"),
        F.stddev_samp("y").alias("sy"),
    )
    sx, sy = F.col("sx"), F.col("sy")
    ok = (sx > 0) & (sy > 0)
    rxy = F.when(ok, F.try_divide(F.col("cxy"), sx * sy))
    rxy = F.when(rxy > 1.0, 1.0).when(rxy < -1.0, -1.0).otherwise(rxy)
    return m.select(
        F.explode(
            F.array(
                F.struct(F.lit(x).alias("x"), F.lit(x).alias("y"), F.when(sx > 0, F.lit(1.0)).alias("r")),
                F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), rxy.alias("r")),
                F.struct(F.lit(y).alias("x"), F.lit(x).alias("y"), rxy.alias("r")),
                F.struct(F.lit(y).alias("x"), F.lit(y).alias("y"), F.when(sy > 0, F.lit(1.0)).alias("r")),
            )
        ).alias("m")
    ).select("m.x", "m.y", "m.r")


def industry_salary_stats(iqr: DataFrame, min_rows: int = 10) -> DataFrame:
    """Per industry with >= min_rows rows: n, mean, median, min, max, std (2 decimals), ranked.

    The rank is a window over one row per industry (a few dozen rows).
    """
    s = _salary()
    stats = (
        iqr.groupBy(INDUSTRY)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(s).alias("mean"),
            F.median(s).alias("median"),
            F.min(s).alias("min"),
            F.max(s).alias("max"),
            F.stddev_samp(s).alias("std"),
        )
        .where(F.col("n") >= min_rows)
        .select(INDUSTRY, "n", *[round_half_even(F.col(c)).alias(c) for c in ("mean", "median", "min", "max", "std")])
    )
    w = Window.orderBy(F.col("mean").desc_nulls_last(), F.col(INDUSTRY))
    return stats.withColumn("salary_rank", F.row_number().over(w).cast("int"))


def top_industries(stats: DataFrame, k: int = 10) -> DataFrame:
    return stats.where(F.col("salary_rank") <= k)


def bottom_industries(stats: DataFrame, k: int = 10) -> DataFrame:
    """The k largest ranks, still carrying their highest-first rank."""
    w = Window.orderBy(F.col("salary_rank").desc())
    return stats.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def frequent_industries(iqr: DataFrame, k: int = 8) -> DataFrame:
    """The k industries with most rows, ties by name; ranked 1..k."""
    counts = iqr.groupBy(INDUSTRY).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col(INDUSTRY))
    return counts.withColumn("freq_rank", F.row_number().over(w).cast("int")).where(F.col("freq_rank") <= k)


def top_industry_rows(iqr: DataFrame, frequent: DataFrame) -> DataFrame:
    """Rows of the frequent industries: a semi join against at most k names."""
    return iqr.join(F.broadcast(frequent.select(INDUSTRY)), INDUSTRY, "left_semi").select(*iqr.columns)


def industry_experience_pivot(rows: DataFrame) -> DataFrame:
    """Unrounded mean salary by industry and level; all ten level columns in level order."""
    p = rows.groupBy(INDUSTRY).pivot(LEVEL, list(EXPERIENCE_LEVELS)).agg(F.avg(_salary()))
    return p.select(INDUSTRY, *[F.col(f"`{lv}`").alias(col) for lv, col in zip(EXPERIENCE_LEVELS, LEVEL_COLUMNS)])


def industry_insights(stats: DataFrame, large: int = 1000) -> DataFrame:
    """One row of headline facts, or none when there are no industries."""
    return (
        stats.agg(
            F.min_by(INDUSTRY, "salary_rank").alias("top_industry"),
            F.min_by("mean", "salary_rank").alias("top_mean"),
            F.max_by(INDUSTRY, "salary_rank").alias("bottom_industry"),
            F.max_by("mean", "salary_rank").alias("bottom_mean"),
            F.count(F.lit(1)).alias("n_industries"),
            F.count_if(F.col("n") > large).cast("bigint").alias("n_large"),
        )
        .where(F.col("n_industries") > 0)
    )


def format_metrics(stats: DataFrame) -> DataFrame:
    """Display labels: '$12,345.50' for mean and median, '1,204' for n."""
    return stats.select(
        INDUSTRY,
        money_label(F.col("mean")).alias("mean_label"),
        money_label(F.col("median")).alias("median_label"),
        count_label(F.col("n")).alias("n_label"),
    )


def with_level_rank(df: DataFrame) -> DataFrame:
    return df.withColumn("level_rank", level_rank(F.col(LEVEL)))


def level_order(df: DataFrame) -> DataFrame:
    """Rows sorted by the fixed level order, 'Unknown' last; unlisted levels after it."""
    return df.orderBy(level_rank(F.col(LEVEL)).asc_nulls_last())
