"""Adverts that repeat one another, under the same or other ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobsight.functions.text import clean_text, standardise_company
from jobsight.operators.components import connected_components
from jobsight.schema import COMPANY, JOB_ID, TITLE


def iso_day(c: Column) -> Column:
    """The day that ``YYYY-MM-DD`` text names, or null."""
    return F.when(c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), c.try_cast("date"))


def repeat_adverts(postings: DataFrame) -> DataFrame:
    """(id, group_id, n_ids): each posting id with the smallest id of its group and its size.

    Rows repeat one another when they share the id, or when company and title are the same after
    cleaning and a day lies in both their periods. Chains count. Rows without a company, a title
    or a valid period join others only through their id.

    Overlapping periods of one company and title form runs. They are found from one row per
    first day, so the window holds at most as many rows as there are days, however often an
    advert is repeated. Each id is then linked to the smallest id of its runs.
    """
    ids = postings.where(F.col(JOB_ID).isNotNull())
    job = ["company", "job", "start"]
    periods = ids.select(
        F.col(JOB_ID).alias("id"),
        standardise_company(F.col(COMPANY)).alias("company"),
        F.lower(clean_text(F.col(TITLE))).alias("job"),
        iso_day(F.col("metadata_originalPostingDate")).alias("start"),
        iso_day(F.col("metadata_expiryDate")).alias("end"),
    ).where("company <> '' and job <> '' and start <= end")
    days = periods.groupBy(*job).agg(F.max("end").alias("end"), F.min("id").alias("first_id"))
    by_day = Window.partitionBy("company", "job").orderBy("start")
    before = F.max("end").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    runs = days.withColumn("new_run", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
    runs = runs.withColumn("run", F.sum("new_run").over(by_day))
    run_id = F.min("first_id").over(Window.partitionBy("company", "job", "run"))
    links = periods.select("id", *job).distinct().join(runs.select(*job, run_id.alias("run_id")), job)
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("run_id").alias("b")))
    grouped = ids.select(JOB_ID).distinct().join(groups, F.col(JOB_ID) == F.col("node"), "left")
    grouped = grouped.select(JOB_ID, F.coalesce("root", JOB_ID).alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_ids"))
    return grouped.join(sizes, "group_id").select(JOB_ID, "group_id", "n_ids")
