"""The text operators applied to the stored tables: one function per query.

Each takes the session and the folder that holds ``documents.parquet`` and the other tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.llm import (
    chat,
    exact_dedup,
    filter_audit,
    packing,
    periodic_runs,
    quality_classifier,
    quality_rules,
    sentencepiece_codec,
    sharding,
    simhash,
    substring_dedup,
    topk,
    toxicity,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality score of every document."""
    return quality_classifier.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, checked by decoding them again."""
    return sentencepiece_codec.encode_documents(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return topk.top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    done = substring_dedup.remove_repeated_passages(_table(spark, data_dir, "documents"))
    text = F.coalesce("row.text", F.lit(""))
    words = F.btrim(F.regexp_replace(text, "[\t\n\x0b\x0c\r ]+", " "), F.lit(" "))
    return done.select("row.doc_id", "n_words", "n_removed", F.sha2(F.encode(words, "UTF-8"), 256).alias("kept_sha256"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training and digest what reads back from the result."""
    return chat.conversation_digests(chat.format_conversations(turns))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as tokens in windows of 1,024, with a checksum for each piece."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of 16 shards of near equal size."""
    dealt = sharding.shard_by_bytes(_table(spark, data_dir, "documents"))
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by category and as a whole."""
    return toxicity.score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measurements of every document and the verdicts of the base and standard policies."""
    ledger = quality_rules.rule_ledger(_table(spark, data_dir, "documents"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(quality_rules.STANDARD).alias("kept"),
        "failed",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The most repetitive run of every document, and digests of its runs and of what they leave.

    The run with the greatest length in periods comes first; ties go to the earlier start, then to
    the smaller period.
    """

    def stronger(a: Column, b: Column) -> Column:
        more = b.length * a.period - a.length * b.period
        return F.when(more != 0, F.signum(more)).when(a.start != b.start, F.signum(a.start - b.start)).otherwise(F.signum(a.period - b.period)).cast("int")

    line = lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period)
    lines = F.array_join(F.transform("runs", line), "")
    found = periodic_runs.periodic_runs(docs).withColumn("top", F.get(F.array_sort("runs", stronger), F.lit(0)))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove from each language, in every order."""
    failures = filter_audit.document_failures(_table(spark, data_dir, "documents"))
    return filter_audit.audit(failures, _table(spark, data_dir, "labels"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to, with the digest of its text."""
    docs = _table(spark, data_dir, "documents")
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)
    return exact_dedup.duplicate_groups(docs).join(docs.select("doc_id", digest.alias("text_sha256")), "doc_id")
