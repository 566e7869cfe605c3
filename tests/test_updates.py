"""Merging the status feed: latest event wins, copies count once, orphans set apart."""

import datetime as dt

from jobsight.operators.updates import apply_latest, latest_events, status_upsert

T0 = dt.datetime(2024, 1, 1)


def test_latest_event_and_redelivery(spark):
    # Made-up postings and status events for the test.
    postings = spark.createDataFrame(
        [("J1", "Open", 0, "2024-02-01"), ("J2", "Closed", 1, "2024-03-01"), ("J2", "Closed", 1, "2024-03-01")],
        "metadata_jobPostId string, status_jobStatus string, metadata_repostCount int, metadata_expiryDate string",
    )
    h = dt.timedelta(hours=1)
    updates = spark.createDataFrame(
        [
            (1, "J1", T0 + 2 * h, T0 + 3 * h, "Closed", 1, "2024-02-10"),
            (2, "J1", T0 + h, T0 + 9 * h, "Re-open", 2, "2024-02-20"),  # late and older: loses
            (1, "J1", T0 + 2 * h, T0 + 3 * h, "Closed", 1, "2024-02-10"),  # re-delivered
            (3, "J1", T0 + 2 * h, T0 + 4 * h, None, None, None),  # same time, greater id: wins, nulls kept
            (4, "J9", T0, T0, "Open", 0, "2024-01-05"),  # names no posting
        ],
        "update_id bigint, job_post_id string, event_time timestamp, ingested_at timestamp, "
        "status_jobStatus string, metadata_repostCount int, metadata_expiryDate string",
    )
    current, orphans = status_upsert(postings, updates)
    got = {r["metadata_jobPostId"]: tuple(r)[1:] for r in current.collect()}
    assert got["J1"] == (None, None, None, T0 + 2 * h, 3)
    assert got["J2"] == ("Closed", 1, "2024-03-01", None, 0)
    assert [r["update_id"] for r in orphans.collect()] == [4]
    merged = apply_latest(postings, latest_events(updates))
    assert merged.count() == 3
    assert {r["status_jobStatus"] for r in merged.where("metadata_jobPostId = 'J1'").collect()} == {None}
    again = apply_latest(merged, latest_events(updates))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)
