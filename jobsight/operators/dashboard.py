"""Dashboard report tables: statuses, sectors, experience bands and key figures.

Sector figures count category links, not jobs. Joins with the jobs table are done on
pre-aggregated sides (links per job and sector, rows per job and status), so a job
id that repeats many times never multiplies rows before the final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobsight.functions.experience import experience_band, experience_level, level_rank
from jobsight.functions.text import standardise_company
from jobsight.operators.ranking import combine_rows, global_row_number
from jobsight.schema import EMPLOYMENT, EXPERIENCE, JOB_ID, SALARY_AVG, STATUS, STATUSES


def share_of_total(counts: DataFrame, n: str = "n", name: str = "share", scale: float = 1.0) -> DataFrame:
    """Each group's count divided by the total; the window spans aggregated rows only."""
    total = F.sum(n).over(Window.partitionBy())
    return counts.withColumn(name, F.try_divide(F.col(n) * F.lit(scale), total.cast("double")))


def status_share(jobs: DataFrame) -> DataFrame:
    """(status, n, share) over every jobs row; null is its own group."""
    counts = jobs.groupBy(STATUS).agg(F.count(F.lit(1)).alias("n"))
    return share_of_total(counts).select(STATUS, "n", "share")


def sector_dimension(mapping: DataFrame) -> DataFrame:
    """The mapped dimension with the industry named ``sector``."""
    return mapping.select("category_id", "category_name", F.col("industry").alias("sector"))


def sector_links(bridge: DataFrame, mapping: DataFrame) -> DataFrame:
    """Links joined to the dimension on category_id; null job ids are kept."""
    return bridge.join(sector_dimension(mapping), "category_id").select("job_id", "category_id", "category_name", "sector")


def sector_job_links(links: DataFrame, jobs: DataFrame) -> DataFrame:
    """Sector links joined to every jobs row with the same id; the pairs are the output."""
    j = jobs.select(F.col(JOB_ID).alias("job_id"), STATUS)
    return links.join(j, "job_id").select("job_id", "category_id", "sector", STATUS)


def sector_share(links: DataFrame) -> DataFrame:
    """(sector, share, n): links per sector and their fraction of all links."""
    counts = links.groupBy("sector").agg(F.count(F.lit(1)).alias("n"))
    return share_of_total(counts).select("sector", "share", "n")


def sector_status_counts(links: DataFrame, jobs: DataFrame) -> DataFrame:
    """(sector, status, n) link counts, equal to grouping ``sector_job_links``.

    Both sides are first reduced to one row per (job, sector) and (job, status) with
    a count; the join then multiplies counts instead of rows.
    """
    per_job_sector = links.where(F.col("job_id").isNotNull()).groupBy("job_id", "sector").agg(F.count(F.lit(1)).alias("_l"))
    per_job_status = (
        jobs.where(F.col(JOB_ID).isNotNull())
        .groupBy(F.col(JOB_ID).alias("job_id"), STATUS)
        .agg(F.count(F.lit(1)).alias("_m"))
    )
    return (
        per_job_sector.join(per_job_status, "job_id")
        .groupBy("sector", STATUS)
        .agg(F.sum(F.col("_l") * F.col("_m")).cast("bigint").alias("n"))
    )


def sector_status_pivot(counts: DataFrame) -> DataFrame:
    """One row per sector with the link count of each reported status; missing is null."""
    values = [s for s, _ in STATUSES]
    p = counts.groupBy("sector").pivot(STATUS, values).agg(F.sum("n"))
    return p.select("sector", *[F.col(f"`{s}`").cast("bigint").alias(f"{prefix}_n") for s, prefix in STATUSES])


def sector_status_report(share: DataFrame, pivot: DataFrame) -> DataFrame:
    """Sector share and total with each status's count and within-sector rate."""
    pv = pivot.withColumnRenamed("sector", "_psector")
    j = share.join(pv, F.col("sector").eqNullSafe(F.col("_psector")))
    cols = [F.col("sector"), F.col("share"), F.col("n").alias("total")]
    for _, prefix in STATUSES:
        cols.append(F.col(f"{prefix}_n"))
        cols.append(F.try_divide(F.col(f"{prefix}_n").cast("double"), F.col("n").cast("double")).alias(f"{prefix}_rate"))
    return j.select(*cols)


def sector_category_list(mapping: DataFrame) -> DataFrame:
    """Per non-null sector: its category names sorted and joined by ', ', and their number."""
    d = sector_dimension(mapping).where(F.col("sector").isNotNull())
    return d.groupBy("sector").agg(
        F.array_join(F.array_sort(F.collect_list("category_name")), ", ").alias("category_names"),
        F.count(F.lit(1)).alias("n_categories"),
    )


def category_listing(mapping: DataFrame) -> DataFrame:
    """Every dimension row with its sector, ranked by sector then name (code-point order)."""
    d = sector_dimension(mapping).select("sector", "category_name", "category_id")
    order = [F.col("sector").asc_nulls_last(), F.col("category_name").asc_nulls_last(), F.col("category_id")]
    return global_row_number(d, order, "listing_rank").select("sector", "category_name", "listing_rank")


def experience_year_counts(jobs: DataFrame, years: str = EXPERIENCE) -> DataFrame:
    """Rows per (band, exact years); null years form their own group in '40+'."""
    return jobs.groupBy(experience_band(F.col(years)).alias("band"), F.col(years)).agg(F.count(F.lit(1)).alias("n"))


def band_sequence(year_counts: DataFrame, years: str = EXPERIENCE) -> DataFrame:
    """Bands summed, numbered from 0 by smallest year (nulls last)."""
    bands = year_counts.groupBy("band").agg(F.sum("n").cast("bigint").alias("n"), F.min(years).cast("int").alias("min_years"))
    w = Window.orderBy(F.col("min_years").asc_nulls_last(), F.col("band"))  # at most nine rows
    return bands.withColumn("sequence", (F.row_number().over(w) - 1).cast("int"))


def key_metrics(jobs: DataFrame, mapping: DataFrame) -> DataFrame:
    """Headline figures: postings, sectors, categories, and each status's count and share."""
    j = jobs.agg(
        F.count(F.lit(1)).alias("total_postings"),
        *[F.count_if(F.col(STATUS) == s).cast("bigint").alias(f"{p}_n") for s, p in STATUSES],
    )
    d = sector_dimension(mapping).agg(
        F.count_distinct("sector").alias("n_sectors"), F.count(F.lit(1)).alias("n_categories")
    )
    row = combine_rows(j, d)
    cols = [F.col("total_postings"), F.col("n_sectors"), F.col("n_categories")]
    for _, p in STATUSES:
        cols.append(F.col(f"{p}_n"))
        cols.append(
            F.coalesce(F.try_divide(F.col(f"{p}_n").cast("double"), F.col("total_postings").cast("double")), F.lit(0.0)).alias(
                f"{p}_share"
            )
        )
    return row.select(*cols)


# A posting date as landed: four-digit year, month, day.
ISO_DATE = r"^[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{2}$"


def posting_month_counts(jobs: DataFrame, date_col: str = "metadata_newPostingDate") -> DataFrame:
    """Rows per (posting month, status) and each status's share of its month.

    The month is the 'YYYY-MM' prefix of a well-formed posting date, null otherwise;
    null months and statuses are their own groups. The share window spans aggregated
    rows of one month only.
    """
    d = F.col(date_col)
    month = F.when(d.rlike(ISO_DATE), F.substring(d, 1, 7))
    counts = jobs.groupBy(month.alias("month"), STATUS).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("month"))
    return counts.withColumn("month_share", F.col("n") / total.cast("double"))


def company_postings(postings: DataFrame, company_col: str = "postedCompany_name") -> DataFrame:
    """Rows per standardised company, their share of all rows, and a rank by rows.

    Companies are compared after cleaning and upper-casing, so case and spacing
    variants of one name count together; a null name is left out of the ranking but
    counted in the share's denominator. The rank is a distributed sort (rows
    descending, then name), because the number of companies grows with the data.
    """
    std = standardise_company(F.col(company_col))
    counts = postings.groupBy(std.alias("company_std")).agg(F.count(F.lit(1)).alias("n"))
    total = F.broadcast(postings.agg(F.count(F.lit(1)).cast("double").alias("_total")))  # one row
    shared = counts.where(F.col("company_std").isNotNull()).join(total, F.lit(True)).withColumn("share", F.col("n") / F.col("_total"))
    ranked = global_row_number(shared, [F.col("n").desc(), F.col("company_std")], "company_rank")
    return ranked.select("company_std", "n", "share", "company_rank")


def posting_month_levels(jobs: DataFrame, date_col: str = "metadata_newPostingDate") -> DataFrame:
    """Rows per posting month and experience level, for a chart over time stacked by level.

    A date that is null or no valid day written ``YYYY-MM-DD`` gives a null month.
    """
    d = F.col(date_col)
    month = F.when(d.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & d.try_cast("date").isNotNull(), F.substring(d, 1, 7))
    counts = jobs.groupBy(month.alias("month"), experience_level(F.col(EXPERIENCE)).alias("experience_level")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.select("month", "experience_level", level_rank(F.col("experience_level")).alias("level_rank"), "n")


def repost_activity(jobs: DataFrame) -> DataFrame:
    """Views and applications per repost count and status: does reposting bring attention?

    Sums and means leave out nulls; a figure without values, or a rate over no views, is null.
    """
    views, applications = F.col("metadata_totalNumberOfView"), F.col("metadata_totalNumberJobApplication")
    return (
        jobs.groupBy("metadata_repostCount", STATUS)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(views).alias("views"),
            F.sum(applications).alias("applications"),
            F.avg(views).alias("mean_views"),
            F.avg(applications).alias("mean_applications"),
        )
        .withColumn("application_rate", F.try_divide("applications", "views"))
    )


#: What the dashboard's filters select by, in the order in which subtotals name them.
CUBE_ATTRIBUTES = ("industry", "experience_level", STATUS, EMPLOYMENT)


def dashboard_cube(jobs: DataFrame) -> DataFrame:
    """Postings, attention and median salary for every combination of filters, with all subtotals.

    ``jobs`` has ``CUBE_ATTRIBUTES``, the two counts and the salary. ``grouped_by`` names the
    attributes a row is about, joined by commas; the others are null. A null in a named attribute is
    a value of its own.

    Rows are first added up for each combination and salary, so that what is repeated for the 16
    groupings is far smaller than the postings.
    """
    views, applications = "metadata_totalNumberOfView", "metadata_totalNumberJobApplication"
    salary = F.when(~F.isnan(SALARY_AVG), F.col(SALARY_AVG)).alias("salary")
    summed = jobs.groupBy(*CUBE_ATTRIBUTES, salary).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(views).alias("views"), F.sum(applications).alias("applications")
    )
    named = F.array_join(F.array_compact(F.array(*(F.when(F.grouping(name) == 0, name) for name in CUBE_ATTRIBUTES))), ",")
    cube = summed.cube(*CUBE_ATTRIBUTES).agg(
        named.alias("grouped_by"),
        F.sum("rows").alias("n"),
        F.sum("views").alias("views"),
        F.sum("applications").alias("applications"),
        F.percentile("salary", 0.5, F.col("rows")).alias("median_salary"),
    )
    return cube.select("grouped_by", *CUBE_ATTRIBUTES, "n", "views", "applications", "median_salary")
