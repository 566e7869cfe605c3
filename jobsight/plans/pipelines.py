"""End-to-end pipelines: each builds its tables lazily and writes them once.

Outputs land under the session's output root (see ``jobsight.config``), each write in
a fresh version folder, and are re-read from storage so that downstream reports do not
recompute the upstream plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.config import new_version, output_root
from jobsight.operators import cleaning, dashboard as D, enrich, estimates, normalize, quality, salary as S, trend
from jobsight.plans import derived
from jobsight.sources.csv import read_csv, write_csv
from jobsight.sources.tables import read_written, table_sizes, write_table, write_tables

MODEL_COLUMNS = (
    "metadata_jobPostId",
    "title",
    "postedCompany_name",
    "minimumYearsExperience",
    "experience_level",
    "average_salary",
    "industry_category",
    "status_jobStatus",
)


def _root(df: DataFrame, root: str | None) -> str:
    return root or output_root(df.sparkSession)


def checks_report(postings: DataFrame) -> DataFrame:
    """Blank, salary-consistency and duplicate checks of the input."""
    return quality.quality_report(postings)


TIERS = ("a", "b", "c")


def clean_tiers(postings: DataFrame, denied: DataFrame, root: str | None = None) -> dict[str, DataFrame]:
    """Write the tables ``tier_a``, ``tier_b`` and ``tier_c`` and the input checks.

    The postings are cleaned once; the further tiers are read from the first. Returns the tables,
    the rows of all three tagged with their ``tier``, and the checks report.
    """
    root = _root(postings, root)
    tier_a = write_table(cleaning.cleaned_tiers(postings, denied).where("tier = 'a'").drop("tier"), root, "tier_a")
    tier_b = cleaning.experience_cap(tier_a)
    rest = {"tier_b": tier_b, "tier_c": cleaning.salary_floor(tier_b), "input_checks": checks_report(postings)}
    out = {"tier_a": tier_a} | write_tables(rest, root)
    out["checks"] = out.pop("input_checks")
    tagged = [out[f"tier_{t}"].select(F.lit(t).alias("tier"), "*") for t in TIERS]
    out["cleaned_tiers"] = tagged[0].union(tagged[1]).union(tagged[2])
    return out


def normalize_once(postings: DataFrame, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(jobs, categories, job_categories) with the category JSON parsed once.

    The links, reduced to one row per (job, id, name), are written as an intermediate
    table of this run; the dimension and the bridge are then read from it. Raises
    ``ValueError`` before writing anything when categories is missing.
    """
    jobs = normalize.jobs_table(postings)
    named = write_table(normalize.named_links(normalize.explode_categories(postings)), root, "category_links")
    return jobs, normalize.dimension_from_named(named), normalize.bridge_from_named(named)


def validate_normalized(sizes: DataFrame, postings: DataFrame) -> None:
    """Check the written shapes: jobs keeps every row and drops one column."""
    got = {r["table_name"]: (r["row_count"], r["column_count"]) for r in sizes.collect()}
    rows = postings.count()
    expected_cols = {"jobs": len(postings.columns) - 1, "categories": 2, "job_categories": 3}
    if got["jobs"][0] != rows:
        raise ValueError(f"jobs has {got['jobs'][0]} rows, postings {rows}")
    for name, cols in expected_cols.items():
        if got[name][1] != cols:
            raise ValueError(f"{name} has {got[name][1]} columns, expected {cols}")


def normalized_tables(postings: DataFrame, root: str | None = None) -> dict[str, DataFrame]:
    """Write jobs, categories and job_categories; validate shapes and distinct counts.

    Raises ``ValueError`` before writing anything when categories is missing.
    """
    root = _root(postings, root)
    jobs, dim, bridge = normalize_once(postings, root)
    written = {
        "jobs": write_table(jobs, root, "jobs"),
        "categories": write_table(dim, root, "categories"),
        "job_categories": write_table(bridge, root, "job_categories"),
    }
    sizes = table_sizes(written)
    validate_normalized(sizes, postings)
    shapes = quality.table_shapes({"postings": postings, **written})
    distinct = quality.distinct_counts(written["jobs"], "jobs")
    for name in ("categories", "job_categories"):
        distinct = distinct.unionByName(quality.distinct_counts(written[name], name))
    return {
        **written,
        "sizes": sizes,
        "shapes": write_table(shapes, root, "table_shapes"),
        "distinct_counts": write_table(distinct, root, "distinct_counts"),
    }


def with_sectors(dimension: DataFrame, sectors: DataFrame | None) -> DataFrame:
    """Add the caller's ``sector`` of each ``category_name``, if a table of them is given."""
    if sectors is None:
        return dimension
    named = sectors.groupBy("category_name").agg(F.min("sector").alias("sector"))
    return dimension.join(named, "category_name", "left")


def dashboard_named_tables(
    postings: DataFrame, industry_map: DataFrame, root: str | None = None, sectors: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Write Jobs, Categories (with Sector) and JobCategories under the dashboard's names.

    ``sectors`` (``category_name``, ``sector``) wins over the industry lookup. The views are
    ``dashboard_Jobs``, ``dashboard_Categories`` and ``JobCategories``, so that they don't hide
    those of ``normalized_tables``.
    """
    root = _root(postings, root)
    jobs, dim, bridge = normalize_once(postings, root)
    cats = enrich.industry_mapping(with_sectors(dim, sectors), industry_map).select(
        F.col("category_id").alias("Cat_ID"), F.col("category_name").alias("Cat_Name"), F.col("industry").alias("Sector")
    )
    jc = bridge.select(F.col("job_id").alias("metadata_jobPostId"), F.col("category_id").alias("Cat_ID"))
    return {
        "Jobs": write_table(jobs, root, "Jobs", view="dashboard_Jobs"),
        "Categories": write_table(cats, root, "Categories", view="dashboard_Categories"),
        "JobCategories": write_table(jc, root, "JobCategories"),
    }


def build_dashboard(
    postings: DataFrame, industry_map: DataFrame, root: str | None = None, sectors: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Write every dashboard table; the normalised tables are written first and re-read.

    ``sectors`` is as for ``dashboard_named_tables``.
    """
    root = _root(postings, root)
    jobs, dim, bridge = normalize_once(postings, root)
    jobs = write_table(jobs.select("metadata_jobPostId", "status_jobStatus", "minimumYearsExperience"), root, "dashboard_job_status")
    return dashboard_reports(jobs, dim, write_table(bridge, root, "dashboard_bridge"), industry_map, root, sectors)


def dashboard_reports(
    jobs: DataFrame, categories: DataFrame, job_categories: DataFrame, industry_map: DataFrame, root: str, sectors: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Write the dashboard's reports from normalised tables."""
    mapping = write_table(enrich.industry_mapping(with_sectors(categories, sectors), industry_map), root, "dashboard_mapping")
    links = D.sector_links(job_categories, mapping)
    share = D.sector_share(links)
    counts = D.sector_status_counts(links, jobs)
    years = D.experience_year_counts(jobs)
    return write_tables(
        {
            "status_share": D.status_share(jobs),
            "sector_category_list": D.sector_category_list(mapping),
            "category_listing": D.category_listing(mapping),
            "sector_share": share,
            "sector_status_report": D.sector_status_report(share, D.sector_status_pivot(counts)),
            "experience_year_counts": years,
            "band_sequence": D.band_sequence(years),
            "key_metrics": D.key_metrics(jobs, mapping),
        },
        root,
    )


def import_tier(spark: SparkSession, csv_path: str, denied: DataFrame, tier: str, root: str) -> dict[str, DataFrame]:
    """Take in the portal's CSV export and normalise one of its cleaned tiers.

    A CSV file with line breaks in its cells can't be split, so it is read once, into the table
    ``imported_postings``. Writes the checks of the export, its tiers, and the chosen tier's
    ``jobs``, ``categories`` and ``job_categories``. Returns all of them.
    """
    imported = write_table(read_csv(spark, csv_path), root, "imported_postings")
    tiers = clean_tiers(imported, denied, root)
    return tiers | normalized_tables(tiers[f"tier_{tier}"], root)


def csv_to_dashboard(
    spark: SparkSession,
    csv_path: str,
    denied: DataFrame,
    industry_map: DataFrame,
    tier: str = "a",
    sectors: DataFrame | None = None,
    root: str | None = None,
) -> dict[str, DataFrame]:
    """From the portal's CSV export to the dashboard's tables, for one cleaned tier.

    ``sectors`` is as for ``dashboard_named_tables``. Returns the dashboard's tables; see
    ``import_tier`` for what else is written.
    """
    root = root or output_root(spark)
    made = import_tier(spark, csv_path, denied, tier, root)
    return dashboard_reports(made["jobs"], made["categories"], made["job_categories"], industry_map, root, sectors)


def csv_to_salary_report(
    spark: SparkSession, csv_path: str, denied: DataFrame, industry_map: DataFrame, tier: str = "a", root: str | None = None
) -> dict[str, DataFrame]:
    """From the portal's CSV export to the salary analysis of one cleaned tier.

    Also writes the three tiers as header CSV files, ``exports/tier_a`` and so on. Its CSV files are
    gzipped. Returns what ``salary_analysis`` does; see ``import_tier`` for what else is written.
    """
    root = root or output_root(spark)
    made = import_tier(spark, csv_path, denied, tier, root)
    for name in TIERS:
        write_csv(made[f"tier_{name}"], f"{root}/exports/tier_{name}/{new_version()}", bom=True, compression="gzip")
    mapping = enrich.industry_mapping(made["categories"], industry_map)
    primary = enrich.primary_industry(enrich.link_industry(made["job_categories"], mapping), mapping)
    return salary_reports(enrich.with_industry(derived.staged_levels(made["jobs"]), primary), root, compression="gzip")


def model_export_frame(iqr: DataFrame, columns=MODEL_COLUMNS) -> DataFrame:
    """The modelling columns present in ``iqr``, years and salary as single precision."""
    present = [c for c in columns if c in iqr.columns]
    return enrich.downcast(iqr.select(*present)).select(*present)


def export_model(iqr: DataFrame, root: str | None = None, compression: str = "none") -> tuple[DataFrame, DataFrame]:
    """Write the modelling CSV; returns (rows read back, one-row rows/columns report)."""
    root = _root(iqr, root)
    frame = model_export_frame(iqr)
    path = f"{root}/exports/model_dataset/{new_version()}"
    write_csv(frame, path, bom=True, compression=compression)
    back = read_csv(iqr.sparkSession, path, schema=frame.schema, null_tokens=())
    report = back.agg(F.count(F.lit(1)).alias("rows_written")).withColumn("columns_written", F.lit(len(frame.columns)))
    return back, write_table(report, root, "model_export_report")


def salary_analysis(postings: DataFrame, industry_map: DataFrame, root: str | None = None) -> dict[str, DataFrame]:
    """Enrich, filter in two stages, report each stage and export the final rows."""
    return salary_reports(derived.staged(postings, industry_map), _root(postings, root))


def salary_reports(staged: DataFrame, root: str, compression: str = "none") -> dict[str, DataFrame]:
    """Write the salary reports and the modelling export of staged postings.

    The staged table (every enriched row with its stage list) is written once; all
    reports read it back instead of re-running the joins and the fences.
    """
    staged = write_table(staged, root, "salary_stages")
    stacked = S.stage_union(staged)
    iqr = S.stage_rows(staged, "iqr")
    stats = S.industry_salary_stats(iqr)
    frequent = S.frequent_industries(iqr)
    top_rows = S.top_industry_rows(iqr, frequent)
    reports = {
        "salary_overview": S.salary_overview(stacked),
        "salary_by_experience": S.salary_by_experience(stacked),
        "salary_box_stats": S.salary_box_stats(stacked),
        "stage_mean_salary": S.stage_mean_salary(stacked),
        "retention_by_experience": S.retention_by_experience(staged),
        "salary_range_by_experience": S.salary_range_by_experience(iqr),
        "experience_salary_corr": S.experience_salary_corr(iqr),
        "industry_salary_stats": stats,
        "top_industries": S.top_industries(stats, 10),
        "top_industries_chart": S.top_industries(stats, 15),
        "bottom_industries": S.bottom_industries(stats, 10),
        "industry_experience_pivot": S.industry_experience_pivot(top_rows),
        "industry_insights": S.industry_insights(stats),
    }
    out = write_tables(reports, root)
    exported, report = export_model(iqr, root, compression)
    out["model_export"] = exported
    out["model_export_report"] = report
    return out


def salary_estimates(postings: DataFrame, industry_map: DataFrame, root: str | None = None) -> dict[str, DataFrame]:
    """Learn what postings pay and estimate a salary for each, also without a credible one.

    Writes the model and its test error beside that of the experience levels' means.
    """
    root = _root(postings, root)
    parted = estimates.with_parts(write_table(derived.staged(postings, industry_map), root, "salary_stages"))
    model = write_table(estimates.fit(parted.where("part = 'train'")), root, "salary_model")
    estimated = write_table(estimates.estimate(parted, model), root, "salary_estimates")
    return {
        "salary_estimates": estimated,
        "salary_model": model,
        "salary_model_error": write_table(estimates.estimate_errors(estimated), root, "salary_model_error"),
    }


def salary_trend(
    postings: DataFrame, industry_map: DataFrame, root: str | None = None, add: bool = False
) -> dict[str, DataFrame]:
    """Store salary summaries of the postings and report quartiles over time from them.

    With ``add`` the postings come on top of those summarised before, whose stored summaries are
    taken over as they are. Otherwise they replace them.
    """
    root = _root(postings, root)
    dated = enrich.with_experience_level(postings.drop("categories"))
    summaries = trend.salary_summaries(enrich.with_industry(dated, derived.primary(postings, industry_map)))
    if add:
        summaries = summaries.unionByName(read_written(postings.sparkSession, root, "salary_summaries"))
    stored_summaries = write_table(summaries, root, "salary_summaries")
    return {"salary_summaries": stored_summaries, "salary_trend": write_table(trend.salary_trend(stored_summaries), root, "salary_trend")}
