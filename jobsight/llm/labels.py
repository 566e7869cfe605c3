"""Bounded samples of labelled documents, from which the classifiers learn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT = 1


def fold(id_col: str = "doc_id") -> Column:
    """Remainder of the id's CRC-32 modulo 3; documents with remainder 1 are held out."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``rows`` labelled documents.

    Held-out documents and null labels are left out; which others are taken depends on the
    hash of their id only. The chosen ids are few enough to be sent to every task.
    """
    known = labels.where(F.col(label).isNotNull() & (fold() != HELD_OUT)).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")
