"""Streaming jobs resume after a stop: results equal the batch jobs over all files."""

import os
import tempfile
from datetime import datetime

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobsight.operators import cleaning, normalize
from jobsight.operators.updates import apply_latest, latest_events
from jobsight.sources.tables import read_postings, read_table
from jobsight.plans import derived
from jobsight.schema import POSTINGS_SCHEMA, UPDATES_SCHEMA
from jobsight.streaming import deltas
from jobsight.streaming import jobs as S
from jobsight.streaming.sources import CONCURRENT_WRITERS_KEY, drain, table_glob


def _multiset(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def landing(spark, sf0001):
    """Postings and updates split into numbered files, landed in two waves."""
    base = tempfile.mkdtemp(prefix="landing-")
    postings = read_postings(spark, sf0001)
    updates = read_table(spark, sf0001, "posting_updates")
    parts = {}
    for name, df in (("postings", postings), ("updates", updates)):
        staged = f"{base}/staged_{name}"
        df.repartition(6).write.parquet(staged)
        files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
        parts[name] = (staged, files)
    return base, parts, postings, updates


def _land(base, parts, name, files):
    target = f"{base}/in_{name}"
    os.makedirs(target, exist_ok=True)
    staged, _ = parts[name]
    for f in files:
        os.link(f"{staged}/{f}", f"{target}/{f}")
    return target


def test_streams_resume(spark, sf0001, landing):
    base, parts, postings, updates = landing
    root = tempfile.mkdtemp(prefix="streams-")
    denied = read_table(spark, sf0001, "denied_postings")
    pf, uf = parts["postings"][1], parts["updates"][1]
    src_p = _land(base, parts, "postings", pf[:2])
    src_u = _land(base, parts, "updates", uf[:3])
    S.cleaned_tiers_stream(spark, src_p, denied, root, max_files_per_trigger=1)
    S.normalize_stream(spark, src_p, root, max_files_per_trigger=1)
    S.postings_stream_ingest(spark, src_p, root)
    S.status_upsert_stream(spark, src_u, root, max_files_per_trigger=1)
    industry_map = read_table(spark, sf0001, "industry_map")
    S.live_sector_report(spark, src_p, src_u, industry_map, root)
    deltas.live_sector_deltas(spark, src_p, src_u, industry_map, root, max_files_per_trigger=1)
    _land(base, parts, "postings", pf[2:])
    _land(base, parts, "updates", uf[3:])
    for again in range(2):  # a second run over the same files changes nothing
        tiers = S.cleaned_tiers_stream(spark, src_p, denied, root)
        norm = S.normalize_stream(spark, src_p, root)
        ingest = S.postings_stream_ingest(spark, src_p, root)
        status = S.status_upsert_stream(spark, src_u, root)
        assert _multiset(tiers) == _multiset(cleaning.cleaned_tiers(postings, denied))
        jobs, dim, bridge = normalize.normalize(postings)
        assert _multiset(norm["job_categories"].select("job_id", "category_id", "category_pos")) == _multiset(bridge)
        assert _multiset(norm["categories"]) == _multiset(dim)
        assert norm["jobs"].count() == postings.count()
        ids = postings.where(F.col("metadata_jobPostId").isNotNull()).select("metadata_jobPostId").distinct().count()
        assert ingest["postings"].count() == ids
        assert ingest["postings"].select("metadata_jobPostId").distinct().count() == ids
        assert ingest["null_id"].count() == postings.where(F.col("metadata_jobPostId").isNull()).count()
        assert _multiset(status) == _multiset(latest_events(updates))
        current = apply_latest(postings, latest_events(updates))
        live = S.live_sector_report(spark, src_p, src_u, industry_map, root)
        assert _multiset(live) == _multiset(derived.sector_status_report(current, industry_map))
        kept = deltas.live_sector_deltas(spark, src_p, src_u, industry_map, root)
        assert _multiset(kept["report"]) == _multiset(live)
        assert (kept["changed"].count() == 0) == bool(again)


def test_ingest_keeps_whole_input_rows(spark, sf0001):
    root = tempfile.mkdtemp(prefix="streams-")
    from jobsight.streaming.sources import table_glob

    out = S.postings_stream_ingest(spark, table_glob(sf0001, "postings"), root)["postings"]
    postings = read_postings(spark, sf0001)
    # every kept row equals some input row in every column (null-safe)
    cond = None
    for c in postings.columns:
        e = out[c].eqNullSafe(postings[c])
        cond = e if cond is None else cond & e
    matched = out.join(postings, cond, "left_semi")
    assert matched.count() == out.count()


def test_overdue_alerts_are_raised_and_withdrawn_once(spark, tmp_path):
    day = lambda d, hour=0: datetime(2024, 3, d, hour)

    def land(name, schema, rows, file):
        spark.createDataFrame([{f.name: None for f in schema.fields} | row for row in rows], schema).write.parquet(f"{tmp_path}/{file}")
        os.makedirs(f"{tmp_path}/{name}", exist_ok=True)
        for part in os.listdir(f"{tmp_path}/{file}"):
            if part.endswith(".parquet"):
                os.link(f"{tmp_path}/{file}/{part}", f"{tmp_path}/{name}/{file}-{part}")

    def event(update_id, job, at, status, expiry):
        return {"update_id": update_id, "job_post_id": job, "event_time": at, "status_jobStatus": status, "metadata_expiryDate": expiry}

    def posting(job, status, expiry):
        return {"metadata_jobPostId": job, "status_jobStatus": status, "metadata_expiryDate": expiry}

    def run():
        made = S.overdue_alerts(spark, f"{tmp_path}/postings", f"{tmp_path}/updates", f"{tmp_path}/out")
        rows = lambda df: sorted(tuple(r) for r in df.collect())
        return rows(made["alerts"]), rows(made["changes"].select("job_post_id", "change"))

    silent = [posting("quiet", "Open", "2024-03-05"), posting("quiet", "Open", "2024-03-05"), posting("shut", "Closed", "2024-03-01"),
              posting("odd", "Open", "2024-02-30"), posting(None, "Open", "2024-03-01"), posting("late", "Open", "2024-03-20")]
    land("postings", POSTINGS_SCHEMA, silent, "p1")
    first = [event(1, "a", day(1), "Open", "2024-03-04"), event(2, "b", day(7), "Re-open", "2024-03-04"), event(3, "c", day(1), "Open", "2024-03-09"),
             event(4, "d", day(2), "Open", "2024-03-03"), event(5, "d", day(4), "Closed", None), event(6, "e", day(9, 5), None, None)]
    land("updates", UPDATES_SCHEMA, first, "u1")
    a, b, quiet = ("a", "2024-03-04", day(5)), ("b", "2024-03-04", day(7)), ("quiet", "2024-03-05", day(6))
    assert run() == ([a, b, quiet], [("a", "raised"), ("b", "raised"), ("quiet", "raised")])
    assert run() == ([a, b, quiet], [])

    # An event that comes late shows that a was closed in time; time has passed for c.
    later = [event(7, "a", day(3), "Closed", None), event(2, "b", day(7), "Re-open", "2024-03-04"), event(8, "f", day(11), "Closed", None)]
    land("updates", UPDATES_SCHEMA, later, "u2")
    c = ("c", "2024-03-09", day(10))
    assert run() == ([b, c, quiet], [("a", "withdrawn"), ("c", "raised")])
    assert run() == ([b, c, quiet], [])


def test_late_events_of_a_posting_change_nothing():
    columns = ["categories", "status", "at", "update_id"]
    arrived = lambda *rows: pd.DataFrame(rows, columns=columns)
    state = deltas.with_arrivals(([], [], [], None, None, None), arrived([[3, 3], "Open", None, None], [[3, 4], None, None, None]))
    assert deltas.counts_of(state) == {(3, "links"): 1, (4, "links"): 1, (3, "Open"): 1, (4, "Open"): 1}
    at = lambda d: pd.Timestamp(2024, 1, d)
    state = deltas.with_arrivals(state, arrived([[], "Closed", at(5), 7], [[], "Open", at(2), 9]))
    assert deltas.counts_of(state)[3, "Closed"] == 2 and deltas.counts_of(state)[3, "Open"] == 0
    assert deltas.with_arrivals(state, arrived([[], "Open", at(4), 8])) == state
    assert deltas.counts_of(deltas.with_arrivals(state, arrived([[], None, at(5), 8]))) == {(3, "links"): 1, (4, "links"): 1}


def test_new_arrivals_change_the_counts_of_known_postings():
    names = ["key", *deltas.STATE]
    types = [pa.string(), pa.list_(pa.int32()), pa.list_(pa.string()), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string()]
    rows = [("known", [3], ["Open"], [1], None, None, None), ("known", [], None, None, 5, 7, "Closed")]
    rows += [(f"new-{i:05d}", [3, 4], None, None, None, None, "Open") for i in range(12_000)]
    batches = pa.Table.from_arrays([pa.array(values, of) for values, of in zip(zip(*rows), types)], names).to_batches(max_chunksize=1)
    made = [row for part in deltas.changes(iter(batches)) for row in part.to_pylist()]
    states = {row["state"]["key"]: row["state"] for row in made if row["state"]}
    assert len(states) == 12_001 and (states["known"]["at"], states["known"]["status"]) == (5, "Closed")
    changed = {(c["category_id"], c["counted"]): c["n"] for c in (row["change"] for row in made) if c}
    assert changed == {(3, "links"): 12_000, (4, "links"): 12_000, (3, "Open"): 11_999, (4, "Open"): 12_000, (3, "Closed"): 1}


def test_tiers_are_written_without_sorting(spark, sf0001, tmp_path, monkeypatch):
    writers = []
    monkeypatch.setattr(S, "drain", lambda query: writers.append(spark.conf.get(CONCURRENT_WRITERS_KEY, "0")) or drain(query))
    before = spark.conf.get(CONCURRENT_WRITERS_KEY, None)
    S.cleaned_tiers_stream(spark, table_glob(sf0001, "postings"), read_table(spark, sf0001, "denied_postings"), str(tmp_path))
    assert int(writers[0]) > 3  # Spark sorts from this number of open files on; there are three tiers
    assert spark.conf.get(CONCURRENT_WRITERS_KEY, None) == before
