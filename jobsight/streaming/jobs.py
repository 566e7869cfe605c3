"""Incremental (Structured Streaming) versions of the ingest, cleaning, normalisation
and status jobs.

Every query keeps its progress in a checkpoint folder, so a stop and restart at any
point resumes from the last committed batch. Append-only outputs use the file sink,
which commits each batch exactly once. Upserted tables (links keeping the smallest
position, latest status per posting) are written by ``foreachBatch`` as a log of per-batch
results whose merge rule (min or max) is idempotent, so a replayed batch changes nothing;
readers merge the log, which is compacted after every few batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.config import output_root, source_token, stored
from jobsight.operators import cleaning, dashboard, enrich, normalize
from jobsight.operators import updates as U
from jobsight.operators.updates import UPDATED_COLUMNS, apply_latest
from jobsight.schema import JOB_ID, POSTINGS_SCHEMA, UPDATES_SCHEMA
from jobsight.sources.tables import read_written, write_table
from jobsight.streaming.log import MergedLog
from jobsight.streaming.sources import drain, ensure_state_store, file_stream, unsorted_writes


@dataclass(frozen=True)
class StreamPaths:
    """State and output folders of one stream job over one source."""

    base: str

    def out(self, name: str) -> str:
        return f"{self.base}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.base}/_checkpoints/{name}"


def stream_paths(spark: SparkSession, job: str, source: str, root: str | None = None) -> StreamPaths:
    root = root or output_root(spark)
    return StreamPaths(f"{root}/streams/{job}/{source_token(source)}")


def _start_files(df: DataFrame, path: str, checkpoint: str, partition_by=None, available_now: bool = True):
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def cleaned_tiers_stream(
    spark: SparkSession, source: str, denied: DataFrame, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append each arriving postings row to the tiers it belongs to; return all tier rows.

    The cleaning rules are row-local and the deny list is a static broadcast table, so
    the query is stateless; the file sink records each batch once.
    """
    paths = stream_paths(spark, "cleaned_tiers", source, root)
    stream = file_stream(spark, source, POSTINGS_SCHEMA, max_files_per_trigger)
    tiers = cleaning.cleaned_tiers(stream, denied)
    with unsorted_writes(spark, folders=3):
        drain(_start_files(tiers, paths.out("tiers"), paths.checkpoint("tiers"), partition_by=["tier"]))
    out = spark.read.schema(tiers.schema).parquet(paths.out("tiers"))
    return out.select(*tiers.columns)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


LINK_SCHEMA = "job_id string, category_id int, category_pos int"
CATEGORY_SCHEMA = "category_id int, category_name string"


def normalize_stream(
    spark: SparkSession, source: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> dict[str, DataFrame]:
    """Maintain jobs, categories and job_categories as postings files arrive.

    jobs: every row without categories (file sink, exactly once). categories: each
    batch appends the (id, name) pairs not stored yet. job_categories: each batch
    appends its per-link smallest position; the table is the minimum per link, so
    replays and arrival order do not change it.
    """
    paths = stream_paths(spark, "normalize", source, root)
    stream = file_stream(spark, source, POSTINGS_SCHEMA, max_files_per_trigger)
    drain(_start_files(normalize.jobs_table(stream), paths.out("jobs"), paths.checkpoint("jobs")))

    log = MergedLog(spark, paths.out("link_log"), LINK_SCHEMA, read_link_log)
    cats_path = paths.out("categories")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        links = normalize.explode_categories(batch).persist()
        try:
            log.append(normalize.job_category_bridge(links), batch_id)
            seen = _read_or_empty(spark, cats_path, CATEGORY_SCHEMA)
            new = normalize.category_dimension(links).join(seen, ["category_id", "category_name"], "left_anti")
            new.write.mode("append").parquet(cats_path)
        finally:
            links.unpersist()

    q = (
        stream.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", paths.checkpoint("links"))
        .trigger(availableNow=True)
        .start()
    )
    drain(q)
    log.compact()
    return {
        "jobs": spark.read.parquet(paths.out("jobs")),
        "categories": _read_or_empty(spark, cats_path, CATEGORY_SCHEMA).distinct(),
        "job_categories": log.read(),
    }


def read_link_log(log: DataFrame) -> DataFrame:
    """One row per link of the log: smallest position per (job_id, category_id)."""
    return log.groupBy("job_id", "category_id").agg(F.min("category_pos").alias("category_pos"))


def postings_stream_ingest(
    spark: SparkSession, source: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> dict[str, DataFrame]:
    """One row per job id from arriving postings files; rows with a null id set apart.

    De-duplication keeps every id seen in the streaming state store (restored from the
    checkpoint on restart), so an id is written once however often it arrives.
    """
    ensure_state_store(spark)
    paths = stream_paths(spark, "postings_ingest", source, root)
    stream = file_stream(spark, source, POSTINGS_SCHEMA, max_files_per_trigger)
    unique = stream.where(F.col(JOB_ID).isNotNull()).dropDuplicates([JOB_ID])
    nulls = stream.where(F.col(JOB_ID).isNull())
    drain(_start_files(unique, paths.out("postings"), paths.checkpoint("postings")))
    drain(_start_files(nulls, paths.out("null_id"), paths.checkpoint("null_id")))
    return {"postings": spark.read.parquet(paths.out("postings")), "null_id": spark.read.parquet(paths.out("null_id"))}


STATE_SCHEMA = (
    "job_post_id string, last struct<event_time:timestamp,update_id:bigint,status_jobStatus:string,"
    "metadata_repostCount:int,metadata_expiryDate:string>, n_events bigint"
)


def status_upsert_stream(
    spark: SparkSession, source: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Latest status per posting from the status feed read as a stream.

    Re-delivered events are dropped by update_id in the state store; the per-posting
    aggregate (latest event by event_time then update_id, and the event count) is kept
    in state with no watermark, so no event is dropped for lateness. Each batch appends
    the updated rows to a state log; the table is the maximum per posting.
    """
    ensure_state_store(spark)
    paths = stream_paths(spark, "status_upsert", source, root)
    stream = file_stream(spark, source, UPDATES_SCHEMA, max_files_per_trigger)
    latest = (
        stream.dropDuplicates(["update_id"])
        .groupBy("job_post_id")
        .agg(
            F.max(F.struct("event_time", "update_id", *UPDATED_COLUMNS)).alias("last"),
            F.count(F.lit(1)).alias("n_events"),
        )
    )
    log = MergedLog(spark, paths.out("state_log"), STATE_SCHEMA, read_status_log)
    q = (
        latest.writeStream.outputMode("update")
        .foreachBatch(log.append)
        .option("checkpointLocation", paths.checkpoint("state"))
        .trigger(availableNow=True)
        .start()
    )
    drain(q)
    log.compact()
    return log.read().select(
        "job_post_id",
        *[F.col(f"last.{c}").alias(c) for c in UPDATED_COLUMNS],
        F.col("last.event_time").alias("last_event_time"),
        "n_events",
    )


def read_status_log(log: DataFrame) -> DataFrame:
    """One row per posting of the log: the greatest event and count."""
    return log.groupBy("job_post_id").agg(F.max("last").alias("last"), F.max("n_events").alias("n_events"))


def live_sector_report(
    spark: SparkSession,
    postings_source: str,
    updates_source: str,
    industry_map: DataFrame,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The sector and status report over all postings and status events that have arrived.

    Each call takes in what is new in both feeds and replaces the stored report, so a scheduler
    that repeats it keeps the report current. A posting's status is that of its latest event,
    whichever of the two came first; without events it is the posting's own.
    """
    root = root or output_root(spark)
    tables = normalize_stream(spark, postings_source, root, max_files_per_trigger)
    latest = status_upsert_stream(spark, updates_source, root, max_files_per_trigger)
    jobs = apply_latest(tables["jobs"].select(JOB_ID, *UPDATED_COLUMNS), latest)
    links = stored(dashboard.sector_links(tables["job_categories"], enrich.industry_mapping(tables["categories"], industry_map)))
    pivot = dashboard.sector_status_pivot(dashboard.sector_status_counts(links, jobs))
    return write_table(dashboard.sector_status_report(dashboard.sector_share(links), pivot), root, "live_sector_report")


EVENT_SCHEMA = "update_id bigint, job_post_id string, event_time timestamp, status_jobStatus string, metadata_expiryDate string"
OPEN_ROW_SCHEMA = "job_post_id string, metadata_expiryDate string"
ALERT_KEY = ["job_post_id", "expiry_date"]


def _logged(stream: DataFrame, log: MergedLog, checkpoint: str) -> DataFrame:
    """Add everything new in a stream to a log, and return the log's current table."""
    writer = stream.writeStream.foreachBatch(log.append).option("checkpointLocation", checkpoint)
    drain(writer.trigger(availableNow=True).start())
    log.compact()
    return log.read()


def overdue_alerts(
    spark: SparkSession, postings_source: str, updates_source: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> dict[str, DataFrame]:
    """Alerts for postings still open after their expiry date, kept current from both feeds.

    Each call takes in what is new and returns ``alerts``, all that hold, and ``changes``: alerts
    ``raised`` since the call before and those ``withdrawn``, because events that came late show
    the posting to have been closed or prolonged in time.

    The alerts become current with one write. A call that stops before it repeats the comparison
    with the same earlier alerts, so that no change is lost or reported by two complete calls.
    """
    root = root or output_root(spark)
    paths = stream_paths(spark, "overdue_alerts", f"{postings_source}|{updates_source}", root)
    postings = file_stream(spark, postings_source, POSTINGS_SCHEMA, max_files_per_trigger)
    updates = file_stream(spark, updates_source, UPDATES_SCHEMA, max_files_per_trigger)
    own = postings.where(F.col(JOB_ID).isNotNull() & F.col("status_jobStatus").isin("Open", "Re-open"))
    rows = own.select(F.col(JOB_ID).alias("job_post_id"), "metadata_expiryDate")
    events = updates.select(*(column.split()[0] for column in EVENT_SCHEMA.split(", ")))
    row_log = MergedLog(spark, paths.out("open_rows"), OPEN_ROW_SCHEMA, DataFrame.distinct)
    event_log = MergedLog(spark, paths.out("events"), EVENT_SCHEMA, U.distinct_events)
    open_rows = _logged(rows, row_log, paths.checkpoint("open_rows"))
    due = U.overdue_alerts(open_rows, stored(_logged(events, event_log, paths.checkpoint("events"))))

    try:
        before = read_written(spark, paths.base, "alerts").where("change <> 'withdrawn'").drop("change")
    except FileNotFoundError:
        before = spark.createDataFrame([], "job_post_id string, expiry_date string, overdue_since timestamp")
    earlier = before.withColumn("known", F.lit(True)).withColumnRenamed("overdue_since", "known_since")
    change = F.when(F.col("overdue_since").isNull(), "withdrawn").when(F.col("known"), "kept").otherwise("raised")
    compared = due.join(earlier, ALERT_KEY, "full").select(*ALERT_KEY, F.coalesce("overdue_since", "known_since").alias("overdue_since"), change.alias("change"))
    alerts = write_table(compared, paths.base, "alerts", view="overdue_alerts")
    return {"alerts": alerts.where("change <> 'withdrawn'").drop("change"), "changes": alerts.where("change <> 'kept'")}
