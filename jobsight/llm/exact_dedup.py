"""Exact duplicates by progressive refinement: texts are compared by ever more of their content.

Only texts of one length can be equal, and of those only texts that start alike. So lengths and
hashes of the first characters single out the few groups whose texts are hashed in full. Each
step counts its groups before rows move, so a group may hold any share of the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.config import output_root, stored

#: Characters at the start of a text that the second step compares.
PREFIX = 256


def _repeated(rows: DataFrame, *key: str) -> DataFrame:
    """The values of ``key`` that several rows have."""
    return rows.groupBy(*key).count().where("count > 1").select(*key)


def _written(rows: DataFrame) -> DataFrame:
    """``rows`` as a table. Spark then knows its size for joins, and can split large keys of the other side."""
    path = f"{output_root(rows.sparkSession)}/exact_dedup/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the group of equal texts that each row of ``docs`` belongs to.

    Returns ``doc_id``, ``keep_id`` (the group's largest id, whose row stays), ``group_size`` in
    rows and ``kept``, for every row.

    A null text equals an empty one. Rows that share an id and a text are kept or dropped
    together. A null id is never kept where a copy has an id; copies that all lack one are all
    kept. An empty table gives an empty table, and other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    start = F.xxhash64(F.substring(text, 1, PREFIX))
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text.alias("text")).select(
        "doc_id", "text", F.octet_length("text").alias("length"), start.alias("start")
    )
    heads = stored(texts.drop("text"))
    alike = heads.join(_written(_repeated(heads, "length")), "length", "left_semi")
    alike = _written(_repeated(alike, "length", "start"))

    key = ["length", "start"]
    hashed = stored(texts.join(alike, key, "left_semi").select("doc_id", F.unhex(F.sha2("text", 256)).alias("hash")))
    groups = _written(hashed.groupBy("hash").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    single = heads.join(alike, key, "left_anti").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"))
    found = single.union(hashed.join(groups, "hash").select("doc_id", "keep_id", "group_size"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text no row with a larger id has, with all their columns.

    Rows with a null id stay.
    """
    gone = duplicate_groups(docs, id_col, text_col).where("not kept").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)
