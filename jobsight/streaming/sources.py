"""File-stream sources and the run helper for incremental jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def table_glob(data_dir: str, name: str) -> str:
    """A glob naming exactly the stored table ``name`` (a file or a folder of files).

    A file-stream source needs a folder or a glob; a one-character class keeps the
    pattern equal to the table's own name.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def file_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving under ``path`` (a folder or glob), read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def drain(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int) -> Iterator[None]:
    """Let each task write to so many partition folders at once.

    Otherwise Spark sorts a task's rows by folder first, which spills whole tables to disk.
    """
    before = spark.conf.get(CONCURRENT_WRITERS_KEY, None)
    spark.conf.set(CONCURRENT_WRITERS_KEY, str(folders + 1))  # on reaching this number, a task sorts its other rows
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CONCURRENT_WRITERS_KEY)
        else:
            spark.conf.set(CONCURRENT_WRITERS_KEY, before)


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def ensure_state_store(spark: SparkSession) -> None:
    """Use the RocksDB state store for stateful streams unless the session chose one.

    De-duplication and per-posting state grow with the distinct keys ever seen; RocksDB
    keeps them on local disk instead of the executor heap. A query records its provider
    in its checkpoint, so restarts keep whatever the first run used.
    """
    if spark.conf.get(STATE_STORE_KEY, None) is None:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)
