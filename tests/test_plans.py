"""Physical plans: no Python evaluation, pushed-down scans, broadcast lookups."""

from jobsight.jobs import cleaning, dashboard, salary
from jobsight.operators import enrich, estimates


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, sf0001):
    for fn in (dashboard.sector_status_report, cleaning.tier_counts, salary.industry_salary_stats):
        plan = _plan(fn(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns(spark, sf0001):
    plan = _plan(dashboard.status_share(spark, sf0001))
    assert "ReadSchema: struct<status_jobStatus:string>" in plan


def test_filters_reach_the_scan(spark, sf0001):
    plan = _plan(cleaning.salary_cap(spark, sf0001))
    assert "PushedFilters: [IsNotNull(average_salary), LessThanOrEqual(average_salary,400000.0)]" in plan


def test_lookups_are_broadcast(spark, sf0001):
    plan = _plan(cleaning.id_denylist(spark, sf0001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    plan = _plan(salary.iqr_filter(spark, sf0001))
    assert "BroadcastExchange" in plan


def test_tier_pass_has_no_hash_shuffle_and_cleans_titles_once(spark, sf0001):
    from jobsight.operators import cleaning as C
    from jobsight.plans.derived import Inputs

    i = Inputs(spark, sf0001)
    plan = _plan(C.cleaned_tiers(i.postings, i.denied))
    main = plan.split("BroadcastExchange")[0]  # the postings side, above the deny list
    assert "hashpartitioning" not in main
    assert main.count("regexp_replace(regexp_replace(title") == 1


def test_salary_reports_without_industries_leave_categories_alone(spark, sf0001):
    spark.sparkContext.setJobGroup("reports by level", "built, not run")
    reports = [fn(spark, sf0001) for fn in (salary.salary_box_stats, salary.salary_by_experience, salary.experience_salary_corr)]
    # Reading a table's schema is one job a table; nothing else runs before the result is asked for.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("reports by level")) <= len(reports)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    for report in reports:
        assert "categories" not in _plan(report)


def test_rows_are_not_dealt_out_by_a_few_values(spark):
    """However large the tables seem, the effects of levels, years and industries go to the rows."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.createDataFrame([], "experience_level string, minimumYearsExperience int, industry_category string, title string, postedCompany_name string")
        model = spark.createDataFrame([("mean", "", 5000.0)], "feature string, value string, effect double")
        assert _plan(estimates.estimate(rows, model)).count("BroadcastHashJoin") == 3
        links = spark.createDataFrame([], "job_id string, category_id int, category_pos int")
        mapping = spark.createDataFrame([], "category_id int, category_name string, industry string")
        assert "BroadcastHashJoin" in _plan(enrich.link_industry(links, mapping))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
