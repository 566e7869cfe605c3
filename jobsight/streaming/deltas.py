"""The sector and status report kept current by what changes, not by counting again.

Each posting's categories, rows and latest status are kept in a log. New rows or events of a
posting give plus and minus counts per category, which are added to the stored ones. The
report then needs only the counts per category, however many postings there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.config import output_root
from jobsight.operators import dashboard, enrich, normalize
from jobsight.schema import JOB_ID, POSTINGS_SCHEMA, STATUS, UPDATES_SCHEMA
from jobsight.sources.tables import read_written, write_table
from jobsight.streaming.jobs import CATEGORY_SCHEMA, stream_paths
from jobsight.streaming.log import MergedLog
from jobsight.streaming.sources import drain, file_stream

#: Stands where a status would, for the number of links whatever their status.
LINKS = "links"
CHANGE_SCHEMA = "category_id int, counted string, n bigint"
#: ``at`` is the latest event's time in microseconds, ``status`` the status that it gave.
STATE = ["categories", "statuses", "rows", "at", "update_id", "status"]
STATE_SCHEMA = "key string, categories array<int>, statuses array<string>, rows array<bigint>, at bigint, update_id bigint, status string"
ARRIVAL = ["categories", "status", "at", "update_id"]
NEW = ([], [], [], None, None, None)


def counts_of(state: tuple) -> Counter:
    """What one posting adds to each (category, status) and to each category's links."""
    categories, statuses, rows, at, _, latest = state
    standing = Counter()
    for status, n in zip(statuses, rows):
        standing[latest if at is not None else status] += n
    counts = Counter({(c, status): n for c in categories for status, n in standing.items() if status is not None})
    counts.update((c, LINKS) for c in categories)
    return counts


def _missing(value: object) -> bool:
    return value is None or value != value


def with_arrivals(state: tuple, arrived: Mapping[str, Sequence]) -> tuple:
    """A posting's state after more of its rows and events; the latest event counts, whenever it comes."""
    categories, statuses, rows, *latest = state
    known, seen = set(categories), dict(zip(statuses, rows))
    for own, status, at, update_id in zip(*(arrived[name] for name in ARRIVAL)):
        status = None if _missing(status) else status
        if _missing(update_id):
            known.update(own)
            seen[status] = seen.get(status, 0) + 1
        elif latest[0] is None or (at, update_id) > (latest[0], latest[1]):
            latest = [at, int(update_id), status]
    return sorted(known), list(seen), list(seen.values()), *latest


def changes(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """New states of postings, and what they add to the counts or take away.

    Takes stored states and arrivals sorted by posting, a posting's state first. Gives rows with
    either a ``state`` or a ``change``; the changes are summed.
    """
    names = ["key", *STATE]
    state_type = pa.struct(list(zip(names, [pa.string(), pa.list_(pa.int32()), pa.list_(pa.string()), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string()])))
    change_type = pa.struct([("category_id", pa.int32()), ("counted", pa.string()), ("n", pa.int64())])
    alike: dict[tuple, int] = {}  # postings that count the same are counted once
    total = Counter()

    def add(state: tuple, n: int) -> None:
        categories, statuses, rows, at, _, status = state
        shape = tuple(categories), tuple(statuses), tuple(rows), None if at is None else 0, None, status
        alike[shape] = alike.get(shape, 0) + n

    def add_up() -> None:
        for shape, n in alike.items():
            for counted, one in counts_of(shape).items():
                total[counted] += n * one
        alike.clear()

    def states() -> Iterator[tuple]:
        rows = chain.from_iterable(zip(*(part[name].to_pylist() for name in names)) for part in parts)
        for key, own in groupby(rows, itemgetter(0)):
            first = next(own)
            known = first[3] is not None
            after = first[1:] if known else NEW
            if known:
                add(after, -1)
            for some in batched(own if known else chain([first], own), 1000):
                _, categories, _, _, at, update_id, status = zip(*some)
                after = with_arrivals(after, {"categories": categories, "status": status, "at": at, "update_id": update_id})
            add(after, 1)
            yield key, *after

    for some in batched(states(), 10_000):
        made = pa.StructArray.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*some), state_type)], fields=list(state_type))
        yield pa.record_batch({"state": made, "change": pa.nulls(len(made), change_type)})
        add_up()
    changed = pa.array([{"category_id": c, "counted": counted, "n": n} for (c, counted), n in total.items() if n], change_type)
    yield pa.record_batch({"state": pa.nulls(len(changed), state_type), "change": changed})


def latest_states(log: DataFrame) -> DataFrame:
    """One row per posting of the log: its state after the last batch that touched it."""
    return log.groupBy("key").agg(F.max_by(F.struct(*STATE, "batch"), "batch").alias("last")).select("key", "last.*")


def _arrivals(postings: DataFrame, updates: DataFrame) -> DataFrame:
    """Postings rows and status events in one stream, by posting.

    Rows without an id are no posting, but their categories count as links, once each.
    """
    parsed = normalize.with_parsed_categories(postings.select(JOB_ID, "categories", STATUS))
    ids = F.array_distinct("parsed.category_id")
    nothing = [F.lit(None).cast("bigint").alias("at"), F.lit(None).cast("bigint").alias("update_id")]
    own = parsed.where(F.col(JOB_ID).isNotNull()).select(F.col(JOB_ID).alias("key"), ids.alias("categories"), F.col(STATUS).alias("status"), *nothing)
    nameless = parsed.where(F.col(JOB_ID).isNull()).select(F.explode(ids).alias("category"))
    nameless = nameless.select(
        F.concat(F.lit("\0"), "category").alias("key"), F.array("category").alias("categories"), F.lit(None).cast("string").alias("status"), *nothing
    )
    events = updates.select(
        F.col("job_post_id").alias("key"),
        F.array().cast("array<int>").alias("categories"),
        F.col(STATUS).alias("status"),
        F.unix_micros("event_time").alias("at"),
        "update_id",
    )
    return own.union(nameless).union(events)


def add_up(log: DataFrame) -> DataFrame:
    """Sums of the log's changes. A batch that was written twice counts once."""
    summed = log.distinct().groupBy("category_id", "counted").agg(F.sum("n").alias("n"))
    return summed.select("category_id", "counted", "n", F.lit(-1).cast("bigint").alias("batch"))


def sector_report(counts: DataFrame, categories: DataFrame, industry_map: DataFrame) -> DataFrame:
    """The sector and status report from counts per category."""
    mapping = enrich.industry_mapping(categories, industry_map).select("category_id", F.col("industry").alias("sector"))
    figures = counts.join(mapping, "category_id").groupBy("sector", "counted").agg(F.sum("n").alias("n")).where("n > 0")
    total = F.col("counted") == LINKS
    share = dashboard.share_of_total(figures.where(total).select("sector", "n"))
    pivot = dashboard.sector_status_pivot(figures.where(~total).withColumnRenamed("counted", STATUS))
    missing = share.select("sector").join(pivot, "sector", "left")
    return dashboard.sector_status_report(share, missing)


def live_sector_deltas(
    spark: SparkSession,
    postings_source: str,
    updates_source: str,
    industry_map: DataFrame,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> dict[str, DataFrame]:
    """Take in what is new in both feeds; return the ``report`` and the sectors that ``changed``.

    The report is that of ``live_sector_report``. ``changed`` holds the rows of the report that
    differ from the run before, so that a dashboard can refresh just these.
    """
    root = root or output_root(spark)
    paths = stream_paths(spark, "sector_changes", f"{postings_source}|{updates_source}", root)
    postings = file_stream(spark, postings_source, POSTINGS_SCHEMA, max_files_per_trigger)
    updates = file_stream(spark, updates_source, UPDATES_SCHEMA, max_files_per_trigger)
    states = MergedLog(spark, paths.out("states"), f"{STATE_SCHEMA}, batch bigint", latest_states)
    counts = MergedLog(spark, paths.out("counts"), f"{CHANGE_SCHEMA}, batch bigint", add_up)
    categories = MergedLog(spark, paths.out("categories"), CATEGORY_SCHEMA, DataFrame.distinct)

    def add(arrived: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("bigint").alias("batch")
        known = states.read(before=batch_id).drop("batch")
        if batch_id:
            arrived = arrived.persist()
            known = known.join(arrived.select("key").distinct(), "key", "left_semi")
        rows = known.unionByName(arrived, allowMissingColumns=True)
        by_posting = rows.repartition("key").sortWithinPartitions("key", F.col("rows").isNull())
        made = by_posting.mapInArrow(changes, f"state struct<{STATE_SCHEMA}>, change struct<{CHANGE_SCHEMA}>").persist()
        try:
            states.append(made.where("state is not null").select("state.*", number), batch_id)
            summed = made.where("change is not null").groupBy("change.category_id", "change.counted").agg(F.sum("change.n").alias("n"))
            counts.append(summed.where("n <> 0").select("*", number), batch_id)
        finally:
            made.unpersist()
            arrived.unpersist()

    named = normalize.explode_categories(postings).select("category_id", "category_name")
    for stream, write, name in ((_arrivals(postings, updates), add, "counts"), (named, lambda batch, i: categories.append(batch.distinct(), i), "categories")):
        drain(stream.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint(name)).trigger(availableNow=True).start())
    states.compact()
    counts.compact()
    categories.compact()

    try:
        before = read_written(spark, paths.base, "report")
    except FileNotFoundError:
        before = None
    report = write_table(sector_report(counts.read(), categories.read(), industry_map), paths.base, "report", view="live_sector_deltas")
    return {"report": report, "changed": report if before is None else report.subtract(before)}
