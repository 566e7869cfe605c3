"""Distributed ranking and one-row combination helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobsight.config import stored


def global_row_number(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add a 1-based row number in ``order`` without moving all rows into one task.

    The rows are sorted over many partitions and stored once with their partition and place,
    so that the counts per partition and the rows they number can't drift apart. A running
    total over the counts (one row per partition) gives each partition's offset. ``order``
    should be a total order (unique keys) for the numbers to be reproducible.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = stored(
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    per_part = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    joined = sorted_rows.join(F.broadcast(offsets.select("_pid", "_first", "_offset")), "_pid")
    number = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int")
    return joined.withColumn(name, number).drop("_pid", "_mid", "_first", "_offset")


def combine_rows(*frames: DataFrame) -> DataFrame:
    """Merge one-row frames with disjoint columns into one row, without a cross join."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.max(F.col(f"`{c}`")).alias(c) for c in cols])
