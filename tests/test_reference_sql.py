"""Each job with a reference SQL statement matches it (DuckDB over the same tables)."""

import os

import pytest

import helpers
from jobsight.jobs import  updates
from helpers import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables absent")
    return path, helpers.duck(path)


def test_status_upsert_matches_reference_sql(spark, sf001):
    con = helpers.duck(sf001)
    current = updates.status_upsert(spark, sf001)
    helpers.assert_same(current.where("n_events > 0"), con, updates.STATUS_UPSERT_WITH_EVENTS_SQL)


def test_status_upsert_without_events_keeps_own_row(spark, sf001):
    from jobsight.plans.derived import Inputs

    current = updates.status_upsert(spark, sf001).where("n_events = 0")
    own = Inputs(spark, sf001).postings.select(
        "metadata_jobPostId", "status_jobStatus", "metadata_repostCount", "metadata_expiryDate"
    )
    cond = None
    for c in own.columns:
        e = current[c].eqNullSafe(own[c])
        cond = e if cond is None else cond & e
    assert current.join(own, cond, "left_anti").count() == 0
    assert current.where("last_event_time IS NOT NULL").count() == 0
