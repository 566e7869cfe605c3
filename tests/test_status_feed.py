"""Status steps, periods and activity, with expectations worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest
from jobsight.operators import dashboard, updates


def at(day):
    return datetime(2024, 1, day)


@pytest.fixture
def feed(spark):
    rows = [
        (1, "A", at(1), "Open"),
        (2, "A", at(3), "Closed"),
        (2, "A", at(3), "Closed"),  # delivered twice
        (3, "A", at(2), "Open"),  # arrives late
        (4, "A", at(4), None),
        (5, "A", at(5), "Open"),
        (6, "B", at(1), "Open"),
        (7, "B", at(1), "Closed"),
    ]
    return spark.createDataFrame(rows, "update_id bigint, job_post_id string, event_time timestamp, status_jobStatus string")


def test_transitions(feed):
    got = {(r.previous_status, r.new_status): (r.n, r.n_postings) for r in updates.status_transitions(feed).collect()}
    assert got == {
        ("Open", "Open"): (1, 1),
        ("Open", "Closed"): (2, 2),
        ("Closed", None): (1, 1),
        (None, "Open"): (1, 1),
    }


def test_history(feed):
    got = sorted(tuple(r) for r in updates.status_history(feed).collect())
    assert got == [
        ("A", 1, "Open", at(1), at(3)),
        ("A", 2, "Closed", at(3), at(4)),
        ("A", 3, None, at(4), at(5)),
        ("A", 4, "Open", at(5), None),
        ("B", 1, "Closed", at(1), None),
    ]


def test_standing_at_month_ends(spark):
    rows = [
        (1, "A", datetime(2024, 1, 31, 23), "Open"),
        (3, "A", datetime(2024, 4, 1), None),
        (2, "A", datetime(2024, 4, 1), "Closed"),
        (4, "B", datetime(2024, 3, 5), "Open"),
        (5, "gone", datetime(2024, 5, 1), "Open"),
    ]
    feed = spark.createDataFrame(rows, "update_id bigint, job_post_id string, event_time timestamp, status_jobStatus string")
    postings = spark.createDataFrame([("A",), ("A",), ("B",), ("C",), (None,)], "metadata_jobPostId string")
    primary = spark.createDataFrame([("A", "Law")], "job_id string, industry string")
    got = {tuple(r[c] for c in ("month", "industry", "status_jobStatus", "n")) for r in updates.status_by_month_end(postings, feed, primary).collect()}
    assert got == {
        ("2024-01", "Law", "Open", 1),
        ("2024-02", "Law", "Open", 1),
        ("2024-03", "Law", "Open", 1),
        ("2024-04", "Law", None, 1),
        ("2024-05", "Law", None, 1),
        ("2024-03", "Unknown", "Open", 1),
        ("2024-04", "Unknown", "Open", 1),
        ("2024-05", "Unknown", "Open", 1),
    }


def test_months_by_level(spark):
    rows = [("2024-02-29", 1), ("2023-02-29", 1), ("2024-02-01", None), (None, 0), ("2024-2-1", 0)]
    df = spark.createDataFrame(rows, "metadata_newPostingDate string, minimumYearsExperience int")
    got = {(r["month"], r.experience_level): r.n for r in dashboard.posting_month_levels(df).collect()}
    assert got == {("2024-02", "0-2 years"): 1, (None, "0-2 years"): 1, ("2024-02", "Unknown"): 1, (None, "No experience"): 2}


def test_repost_activity(spark):
    rows = [(0, "Open", 10, 1), (0, "Open", None, 2), (1, None, 0, 0), (None, "Open", None, None)]
    schema = "metadata_repostCount int, status_jobStatus string, metadata_totalNumberOfView bigint, metadata_totalNumberJobApplication bigint"
    got = {tuple(r)[:2]: tuple(r)[2:] for r in dashboard.repost_activity(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        (0, "Open"): (2, 10, 3, 10.0, 1.5, 0.3),
        (1, None): (1, 0, 0, 0.0, 0.0, None),
        (None, "Open"): (1, None, None, None, None, None),
    }


def test_time_to_close_counts_open_periods_as_at_risk(spark):
    day = lambda d, hour=0: datetime(2024, 1, d, hour)
    rows = [
        (1, "a", day(1), "Open"), (2, "a", day(3), "Closed"), (3, "a", day(5), "Re-open"),  # 2 days, then open for 16
        (4, "b", day(1), "Open"), (5, "b", day(2), "Open"), (6, "b", day(5, 23), "Closed"), (7, "b", day(9), "Closed"),  # 4 days
        (8, "c", day(2), "Closed"), (9, "c", day(3), None), (10, "c", day(10), "Open"), (11, "c", day(12), "Closed"),  # 2 days
        (11, "c", day(12), "Closed"), (12, "d", day(20), "Open"), (13, "d", day(21), "Archived"),  # open for a day
    ]
    feed = spark.createDataFrame(rows, "update_id bigint, job_post_id string, event_time timestamp, status_jobStatus string")
    primary = spark.createDataFrame([("a", "Law"), ("b", "Law"), ("c", "Law")], "job_id string, industry string")
    got = sorted(tuple(r) for r in updates.time_to_close(feed, primary).collect())
    assert got == [("Law", 2, 4, 2, 0.5), ("Law", 4, 2, 1, 0.25)]
