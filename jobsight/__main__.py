"""Command line.

``python -m jobsight list``
``python -m jobsight run NAME DATA_DIR [--out PATH] [--show N]``
``python -m jobsight import CSV DATA_DIR [--tier a|b|c] [--report dashboard|salaries] [--sectors CSV]``
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from jobsight.config import apply_cluster_settings
from jobsight.jobs.catalog import jobs
from jobsight.plans.derived import Inputs
from jobsight.plans.pipelines import csv_to_dashboard, csv_to_salary_report


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m jobsight", description="Run a jobsight job on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job over a data folder")
    run.add_argument("name")
    run.add_argument("data_dir", help="folder holding postings.parquet, posting_updates.parquet, ...")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    load = sub.add_parser("import", help="clean a CSV export, normalise one tier and write its reports")
    load.add_argument("csv", help="the export, a file or folder")
    load.add_argument("data_dir", help="folder holding industry_map.parquet and denied_postings.parquet")
    load.add_argument("--tier", choices=("a", "b", "c"), default="a")
    load.add_argument("--report", choices=("dashboard", "salaries"), default="dashboard")
    load.add_argument("--sectors", help="header CSV with category_name and sector, which the dashboard then uses")
    args = parser.parse_args(argv)

    catalog = jobs()
    if args.command == "list":
        for name in sorted(catalog):
            doc = (catalog[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.command == "import":
        spark = SparkSession.builder.appName("jobsight-import").getOrCreate()
        apply_cluster_settings(spark)
        inputs = Inputs(spark, args.data_dir)
        if args.report == "salaries":
            written = csv_to_salary_report(spark, args.csv, inputs.denied, inputs.industry_map, args.tier)
            written["salary_by_experience"].orderBy("stage", "level_rank").show(30, truncate=False)
            return 0
        sectors = spark.read.csv(args.sectors, header=True).select("category_name", "sector") if args.sectors else None
        written = csv_to_dashboard(spark, args.csv, inputs.denied, inputs.industry_map, args.tier, sectors)
        written["sector_status_report"].show(truncate=False)
        return 0
    if args.name not in catalog:
        parser.error(f"unknown job {args.name!r}; see 'list'")
    spark = SparkSession.builder.appName(f"jobsight-{args.name}").getOrCreate()
    apply_cluster_settings(spark)
    result = catalog[args.name](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
