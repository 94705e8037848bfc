"""Unit-root, ARCH and autocorrelation statistics against independent computations."""

import numpy as np
import pytest
from sectorlens.operators.acf import durbin_levinson
from sectorlens.operators.diagnostics import adf_critical, adf_test, arch_lm_test, ADF_CRIT_1


def test_adf_separates_stationary_from_random_walk():
    rng = np.random.default_rng(0)
    e = rng.standard_normal(1500)
    ar = np.zeros(1500)
    for t in range(1, 1500):
        ar[t] = 0.5 * ar[t - 1] + e[t]
    walk = np.cumsum(e)
    assert adf_test(ar)["stationary"] is True
    assert adf_test(walk)["stationary"] is False
    assert adf_test(np.diff(walk))["stationary"] is True


def test_adf_zero_lag_statistic_is_the_ols_t_ratio():
    rng = np.random.default_rng(4)
    x = np.cumsum(rng.standard_normal(60)) * 0.1 + rng.standard_normal(60)
    res = adf_test(x)
    p = res["lags"]
    dx = np.diff(x)
    rows = np.arange(p, len(x) - 1)
    X = np.column_stack([np.ones(len(rows)), x[rows]] + [dx[rows - j] for j in range(1, p + 1)])
    beta, *_ = np.linalg.lstsq(X, dx[rows], rcond=None)
    resid = dx[rows] - X @ beta
    s2 = resid @ resid / (len(rows) - X.shape[1])
    se = np.sqrt(s2 * np.linalg.inv(X.T @ X)[1, 1])
    assert res["stat"] == pytest.approx(beta[1] / se, rel=1e-9)
    assert res["nobs"] == len(rows)
    assert adf_critical(10**9, ADF_CRIT_1) == pytest.approx(-3.43035, abs=1e-6)


def test_short_series_give_nulls():
    assert adf_test(np.array([1.0, 2.0]))["stat"] is None
    assert arch_lm_test(np.ones(8))["lm"] is None


def test_durbin_levinson_on_ar1():
    r = 0.6 ** np.arange(6)
    pacf = durbin_levinson(r)
    assert pacf[0] == 1 and pacf[1] == pytest.approx(0.6)
    np.testing.assert_allclose(pacf[2:], 0, atol=1e-12)
