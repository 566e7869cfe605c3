"""Approximate jobs checked against brute-force exact answers and their error bounds."""

import os

import numpy as np
import pandas as pd
import pytest

from jobsight.jobs import salary
from helpers import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables absent")
    return path


def _realistic(spark, data_dir) -> pd.DataFrame:
    return salary.realistic_salary(spark, data_dir).select("experience_level", "average_salary").toPandas()


def _rank_window(values: np.ndarray, p: float, slack: float):
    """Observed values whose rank is within slack*n of the exact p-quantile rank."""
    v = np.sort(values)
    n = len(v)
    h = (n - 1) * p
    lo, hi = int(np.floor(h - slack * n)), int(np.ceil(h + slack * n))
    return v[max(lo, 0)], v[min(hi, n - 1)]


def test_approx_quartiles_rank_error(spark, data_dir):
    rows = _realistic(spark, data_dir)
    got = salary.approx_salary_quantiles(spark, data_dir).toPandas().set_index("experience_level")
    for level, g in rows.dropna().groupby("experience_level"):
        v = g["average_salary"].to_numpy()
        assert got.loc[level, "n"] == len(v)
        for col, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            lo, hi = _rank_window(v, p, 0.01)
            assert lo <= got.loc[level, col] <= hi, (level, col)
            assert got.loc[level, col] in set(v)


def test_approx_iqr_filter_between_admissible_fences(spark, data_dir):
    rows = _realistic(spark, data_dir)
    kept = salary.approx_iqr_filter(spark, data_dir).select("experience_level", "average_salary").toPandas()
    for level, g in rows.groupby("experience_level"):
        v = g["average_salary"].to_numpy()
        k = np.sort(kept.loc[kept["experience_level"] == level, "average_salary"].to_numpy())
        if len(v) < 10:
            assert len(k) == len(v)
            continue
        q1_lo, q1_hi = _rank_window(v, 0.25, 0.01)
        q3_lo, q3_hi = _rank_window(v, 0.75, 0.01)
        strict = (max(2.5 * q1_hi - 1.5 * q3_lo, 1000), 2.5 * q3_lo - 1.5 * q1_hi)
        loose = (max(2.5 * q1_lo - 1.5 * q3_hi, 1000), 2.5 * q3_hi - 1.5 * q1_lo)
        must = np.sort(v[(v >= strict[0]) & (v <= strict[1])])
        may = v[(v >= loose[0]) & (v <= loose[1])]
        assert len(must) <= len(k) <= len(may), level
        assert set(must) <= set(k) <= set(may), level
