"""Where jobs write: resolved from the Spark session, never from a fixed folder."""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.jobsight.outputDir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        return None


def output_root(spark: SparkSession) -> str:
    """Root folder for written tables and stream state.

    ``spark.jobsight.outputDir`` wins; otherwise a ``jobsight`` folder under the
    cluster's shared checkpoint folder. Raises ``ValueError`` when the session names
    neither, because a folder of one machine would not do.
    """
    value = spark.conf.get(OUTPUT_DIR_KEY, None)
    if value:
        return value.rstrip("/")
    cp = checkpoint_dir(spark)
    if cp:
        return cp.rstrip("/") + "/jobsight"
    raise ValueError(f"set {OUTPUT_DIR_KEY} or spark.checkpoint.dir to a folder that all executors share")


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back from the shared checkpoint folder.

    For results that several branches of a query need: each then sees the same rows in the
    same partitions, and a lost executor costs no more than reading them again.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir(df.sparkSession) or f"{output_root(df.sparkSession)}/checkpoints")
    return df.checkpoint()


def new_version() -> str:
    """A fresh, sortable version token for one write."""
    return f"v={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def source_token(*parts: str) -> str:
    """A short stable token naming a stream's source, for its state folders."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


# Session settings the jobs are planned for on a large cluster. Adaptive execution
# coalesces small shuffle partitions, splits skewed join partitions (a repeated job id)
# and turns joins with a small measured side into broadcast joins.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_cluster_settings(spark: SparkSession, overwrite: bool = False) -> None:
    """Set ``CLUSTER_SETTINGS`` on a session, keeping values it already has."""
    for key, value in CLUSTER_SETTINGS.items():
        if overwrite or spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
