"""Merging the status feed into postings: the latest event per posting wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobsight.operators.adverts import iso_day
from jobsight.operators.skew import spread_null_key
from jobsight.schema import JOB_ID, UNKNOWN_INDUSTRY

UPDATED_COLUMNS = ("status_jobStatus", "metadata_repostCount", "metadata_expiryDate")


def distinct_events(updates: DataFrame) -> DataFrame:
    """One row per update_id; re-delivered copies repeat the whole row."""
    return updates.dropDuplicates(["update_id"])


def latest_events(updates: DataFrame) -> DataFrame:
    """Per job_post_id: the latest event (greatest event_time, then update_id) and counts.

    ``max`` of a struct ordered (event_time, update_id, ...) is a partial aggregate,
    so a posting with very many events costs one row per partition before the shuffle.
    """
    ev = distinct_events(updates)
    return ev.groupBy("job_post_id").agg(
        F.max(F.struct("event_time", "update_id", *UPDATED_COLUMNS)).alias("_last"),
        F.count(F.lit(1)).alias("n_events"),
    ).select(
        "job_post_id",
        *[F.col(f"_last.{c}").alias(c) for c in UPDATED_COLUMNS],
        F.col("_last.event_time").alias("last_event_time"),
        "n_events",
    )


def status_upsert(
    postings: DataFrame, updates: DataFrame, latest: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """(current, orphans): one row per non-null posting id with its latest status, and
    the events naming no posting.

    A posting without events keeps one of its own rows' values; n_events is 0.
    ``latest`` may pass an already computed (or stored) ``latest_events`` result.
    """
    ids = postings.where(F.col(JOB_ID).isNotNull())
    own = ids.groupBy(JOB_ID).agg(F.first(F.struct(*UPDATED_COLUMNS)).alias("_own"))
    latest = latest if latest is not None else latest_events(updates)
    current = own.join(latest, own[JOB_ID] == latest["job_post_id"], "left").select(
        JOB_ID,
        *[
            F.when(F.col("job_post_id").isNotNull(), latest[c]).otherwise(F.col(f"_own.{c}")).alias(c)
            for c in UPDATED_COLUMNS
        ],
        "last_event_time",
        F.coalesce(F.col("n_events"), F.lit(0)).cast("bigint").alias("n_events"),
    )
    orphans = updates.join(ids.select(F.col(JOB_ID).alias("job_post_id")).distinct(), "job_post_id", "left_anti")
    return current, orphans


def apply_latest(postings: DataFrame, latest: DataFrame) -> DataFrame:
    """Every postings row with status, repost count and expiry of its id's latest event.

    Rows without events keep their values. Re-applying the same events gives the same
    table, because the latest event per id does not change.
    """
    lat = latest.select(
        F.col("job_post_id").alias("_jk"), F.lit(True).alias("_hit"), *[F.col(c).alias(f"_new_{c}") for c in UPDATED_COLUMNS]
    )
    keyed = postings.withColumn("_jk", spread_null_key(F.col(JOB_ID), *[F.col(f"`{c}`") for c in postings.columns]))
    j = keyed.join(lat, "_jk", "left")
    cols = [
        F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in UPDATED_COLUMNS else F.col(f"`{c}`")
        for c in postings.columns
    ]
    return j.select(*cols)


def status_transitions(updates: DataFrame) -> DataFrame:
    """How often postings go from one status to the next, by event time.

    Re-delivered events count once; null is a status of its own. ``n_postings`` counts the
    postings with at least one such step.
    """
    order = Window.partitionBy("job_post_id").orderBy("event_time", "update_id")
    steps = distinct_events(updates).select(
        "job_post_id",
        F.lag(F.struct("status_jobStatus")).over(order).alias("before"),
        F.col("status_jobStatus").alias("new_status"),
    )
    pairs = steps.where("before is not null").groupBy(
        F.col("before.status_jobStatus").alias("previous_status"), "new_status", "job_post_id"
    )
    return (
        pairs.agg(F.count(F.lit(1)).alias("n"))
        .groupBy("previous_status", "new_status")
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_postings"))
    )


def status_history(updates: DataFrame) -> DataFrame:
    """Periods in which a posting kept one status, from the status feed.

    Of events at the same time the one with the greatest ``update_id`` counts. The last period
    of a posting is open: its ``valid_to`` is null.
    """
    events = (
        distinct_events(updates)
        .groupBy("job_post_id", "event_time")
        .agg(F.max(F.struct("update_id", "status_jobStatus")).alias("last"))
        .select("job_post_id", "event_time", F.col("last.status_jobStatus").alias("status_jobStatus"))
    )
    order = Window.partitionBy("job_post_id").orderBy("event_time")
    before = F.lag(F.struct("status_jobStatus")).over(order)
    changes = events.withColumn("before", before).where(
        F.col("before").isNull() | ~F.col("before.status_jobStatus").eqNullSafe(F.col("status_jobStatus"))
    )
    return changes.select(
        "job_post_id",
        F.row_number().over(order).alias("period_no"),
        "status_jobStatus",
        F.col("event_time").alias("valid_from"),
        F.lead("event_time").over(order).alias("valid_to"),
    )


def status_by_month_end(postings: DataFrame, updates: DataFrame, primary: DataFrame) -> DataFrame:
    """(month, industry, status, n): postings standing in each status at every month's end.

    A posting of ``postings`` has the status of its latest event so far, also in months without
    one; before its first event it isn't counted. ``primary`` gives each posting's industry.

    A posting adds one to its status in the month of an event and takes one off in the month of
    the next. The running totals and the filled months are computed from the sums of these steps,
    so no row is made per posting and month.
    """
    month = F.trunc("event_time", "month")
    last = updates.groupBy("job_post_id", month.alias("month")).agg(
        F.max(F.struct("event_time", "update_id", "status_jobStatus")).alias("last")
    )
    known = last.join(postings.select(F.col(JOB_ID).alias("job_post_id")), "job_post_id", "left_semi")
    by_month = Window.partitionBy("job_post_id").orderBy("month")
    stays = known.select("job_post_id", "month", "last.status_jobStatus", F.lead("month").over(by_month).alias("until"))
    named = stays.join(primary.withColumnRenamed("job_id", "job_post_id"), "job_post_id", "left")
    change = lambda at, step: F.struct(F.col(at).alias("month"), F.lit(step).alias("step"))
    step = F.inline(F.array(change("month", 1), change("until", -1)))
    group = ["industry", "status_jobStatus"]
    steps = named.select(F.coalesce("industry", F.lit(UNKNOWN_INDUSTRY)).alias("industry"), "status_jobStatus", step)
    steps = steps.where("month is not null").groupBy(*group, "month").agg(F.sum("step").alias("step"))
    in_group = Window.partitionBy(*group).orderBy("month")
    final_month = updates.agg(F.max(month)).scalar()
    through = F.coalesce(F.add_months(F.lead("month").over(in_group), -1), final_month)
    totals = steps.select(*group, "month", F.sum("step").over(in_group).alias("n"), through.alias("through"))
    filled = totals.where("n > 0").select(F.explode(F.expr("sequence(month, through, interval 1 month)")).alias("month"), *group, "n")
    return filled.withColumn("month", F.date_format("month", "yyyy-MM"))


def time_to_close(updates: DataFrame, primary: DataFrame) -> DataFrame:
    """Per industry, the share of postings still open after each number of days (Kaplan-Meier).

    A posting is open from an Open or Re-open event until its next Closed one; it can be open
    several times. Periods that haven't ended count as open up to the feed's latest event, so they
    lower no share but belong to those at risk. Returns a row for each ``industry`` and number of
    whole ``days`` after which a period ended; ``primary`` gives each posting's industry.

    Only the counts per industry and day, as many as the feed has days, are put in order.
    """
    events = distinct_events(updates).where(F.col("status_jobStatus").isin("Open", "Re-open", "Closed"))
    order = Window.partitionBy("job_post_id").orderBy("event_time", "update_id")
    is_open = F.col("status_jobStatus") != "Closed"
    changes = events.select("job_post_id", "event_time", "update_id", is_open.alias("is_open")).withColumn("before", F.lag("is_open").over(order))
    changes = changes.where("before is null or before <> is_open").withColumn("closed_at", F.lead("event_time").over(order))

    now = updates.agg(F.max("event_time")).scalar()
    seconds = F.timestamp_diff("SECOND", F.col("event_time"), F.coalesce("closed_at", now))
    days = F.floor(seconds / 86_400).cast("int")
    spells = changes.where("is_open").select("job_post_id", days.alias("days"), F.col("closed_at").isNotNull().alias("ended"))
    named = spells.join(primary.withColumnRenamed("job_id", "job_post_id"), "job_post_id", "left")
    counts = named.groupBy(F.coalesce("industry", F.lit(UNKNOWN_INDUSTRY)).alias("industry"), "days").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("closed")
    )
    by_days = Window.partitionBy("industry").orderBy("days")
    longer = F.sum("n").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    at_risk = counts.select("industry", "days", longer.alias("at_risk"), "closed").where("closed > 0")
    return at_risk.withColumn("open_share", F.product(1 - F.col("closed") / F.col("at_risk")).over(by_days))


def overdue_alerts(open_rows: DataFrame, updates: DataFrame) -> DataFrame:
    """(job_post_id, expiry_date, overdue_since): postings that were open after their expiry date.

    An event holds until the posting's next one, the last until the feed's latest event. It is
    overdue from the moment at which it holds and its expiry date has ended (UTC). Postings
    without any event are judged by ``open_rows``, their own open rows as ``job_post_id`` and
    ``metadata_expiryDate``. Dates that aren't written ``YYYY-MM-DD`` give nothing.
    """
    now = updates.agg(F.max("event_time")).scalar()
    ended = F.timestamp_seconds((F.unix_date(iso_day(F.col("metadata_expiryDate"))) + 1) * 86_400)
    order = Window.partitionBy("job_post_id").orderBy("event_time", "update_id")
    since = F.greatest(F.col("event_time").cast("timestamp"), ended)
    holding = distinct_events(updates).withColumn("until", F.lead("event_time").over(order)).where(
        F.col("status_jobStatus").isin("Open", "Re-open") & ended.isNotNull() & F.coalesce(since < F.col("until"), since <= now)
    )
    silent = open_rows.where(ended <= now).join(updates.select("job_post_id"), "job_post_id", "left_anti")
    late = holding.select("job_post_id", "metadata_expiryDate", since.alias("since")).union(silent.select("job_post_id", "metadata_expiryDate", ended))
    return late.groupBy("job_post_id", F.col("metadata_expiryDate").alias("expiry_date")).agg(F.min("since").alias("overdue_since"))
