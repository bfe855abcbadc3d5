"""Jobs without reference SQL, checked against brute-force versions computed
with numpy and pandas on the same silver rows."""

import math

import numpy as np
import pandas as pd

from fleetpulse.constants import THRESHOLDS
from fleetpulse.plans import jobs
from tests.conftest import data_dir


def silver_pandas(spark, folder):
    return jobs.readings_clean(spark, folder).toPandas()


def exact_rank_ok(values: np.ndarray, p: float, got: float, slack: float) -> bool:
    """``got`` is a value of the data whose rank is within ``slack`` of the
    rank of the smallest value with at least p*n values at or below it."""
    v = np.sort(values)
    n = len(v)
    target = max(1, math.ceil(p * n))
    lo = np.searchsorted(v, got, side="left") + 1
    hi = np.searchsorted(v, got, side="right")
    if lo > hi:
        return False
    return lo - slack <= target <= hi + slack


def _design(t_seconds: np.ndarray) -> np.ndarray:
    phase = 2 * np.pi * t_seconds / 300.0
    return np.column_stack([np.ones_like(phase), np.sin(phase), np.cos(phase)])


def test_drift_fit_matches_least_squares(spark):
    folder = data_dir("sf0.01")
    s = silver_pandas(spark, folder)
    thr = s.sensor_type.map(THRESHOLDS)
    fit = s[
        s.sensor_type.isin(list(THRESHOLDS))
        & ~np.isnan(s.reading_value)
        & (s.status.isna() | (s.status != "ALERT"))
        & ~(s.reading_value > thr)
    ]
    got = jobs.device_drift_fit(spark, folder).toPandas().set_index(["device_id", "sensor_type"])
    expected = {}
    for key, g in fit.groupby(["device_id", "sensor_type"]):
        if len(g) < 20:
            continue
        t = pd.to_datetime(g.event_time).astype("datetime64[us]").astype("int64").to_numpy() / 1e6
        X = _design(t)
        coef, *_ = np.linalg.lstsq(X, g.reading_value.to_numpy(), rcond=None)
        resid = g.reading_value.to_numpy() - X @ coef
        expected[key] = (len(g), coef[0], math.hypot(coef[1], coef[2]), math.sqrt((resid**2).sum() / (len(g) - 3)))
    assert set(got.index) == set(expected)
    for key, (n, b, amp, sigma) in expected.items():
        row = got.loc[key]
        assert row.n_fit == n
        assert math.isclose(row.baseline, b, rel_tol=1e-7, abs_tol=1e-7)
        assert math.isclose(row.amplitude, amp, rel_tol=1e-6, abs_tol=1e-7)
        assert math.isclose(row.resid_sigma, sigma, rel_tol=1e-6)


def test_drift_residuals_flag_far_readings(spark):
    folder = data_dir("sf0.01")
    flagged = jobs.drift_residual_anomalies(spark, folder).toPandas()
    assert (flagged.score > 2.5).all()
    assert np.allclose(flagged.residual, flagged.reading_value - flagged.fitted_value)
    fits = jobs.device_drift_fit(spark, folder).toPandas().set_index(["device_id", "sensor_type"])
    for row in flagged.head(200).itertuples():
        sigma = fits.loc[(row.device_id, row.sensor_type)].resid_sigma
        assert math.isclose(row.score, abs(row.residual) / sigma, rel_tol=1e-9)
    s = silver_pandas(spark, folder)
    scored = s.merge(fits.reset_index()[["device_id", "sensor_type"]], on=["device_id", "sensor_type"])
    scored = scored[~np.isnan(scored.reading_value)]
    assert len(flagged) < len(scored)
