"""Reading the stored tables and writing versioned output tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.config import new_version
from jobsight.schema import POSTINGS_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def conform(df: DataFrame, schema=POSTINGS_SCHEMA) -> DataFrame:
    """Cast the declared columns to their declared types; unknown columns pass through.

    Text that its declared type can't hold becomes null.
    """
    present = set(df.columns)
    casts = {
        f.name: F.col(f.name).try_cast(f.dataType)
        for f in schema.fields
        if f.name in present and df.schema[f.name].dataType != f.dataType
    }
    return df.withColumns(casts) if casts else df


def read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, "postings"))


def write_table(df: DataFrame, root: str, name: str, view: str | None = None) -> DataFrame:
    """Write ``df`` as the new version of table ``name`` under ``root``; returns it read back.

    Each write lands in its own version folder, so nothing earlier is deleted. From then on
    ``read_written`` gives the new version in every session, and in this one also the view
    ``view`` (by default ``name``), whatever the case of its letters.
    """
    path = f"{root}/tables/{name}/{new_version()}"
    df.write.parquet(path)
    out = df.sparkSession.read.parquet(path)
    out.createOrReplaceTempView(view or name)
    return out


def current_version(spark: SparkSession, folder: str) -> str:
    """The newest complete version under the folder of a written table or export.

    Spark writes a version's ``_SUCCESS`` file last, so a version counts as a whole or not at
    all. Raises ``FileNotFoundError`` if there is none.
    """
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/v=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    versions = sorted(mark.getPath().getParent().toString() for mark in found or [])
    if not versions:
        raise FileNotFoundError(folder)
    return versions[-1]


def read_written(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a table that ``write_table`` wrote, in this or another session."""
    return spark.read.parquet(current_version(spark, f"{root}/tables/{name}"))


def write_tables(tables: dict[str, DataFrame], root: str, parallelism: int = 4) -> dict[str, DataFrame]:
    """Write independent tables concurrently (one Spark job each); returns them read back.

    Small report tables each use only a few tasks, so submitting several jobs at once
    keeps the cluster busy instead of running them one after another.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(write_table, df, root, name) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, column_count) for named tables, one aggregate each."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
