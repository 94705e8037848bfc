"""Forecast scoring jobs against brute-force pandas recomputation on the smallest tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from models import forecast_path
from sectorlens.operators import garch_kernel as K
from sectorlens.plans import study as S

KEYS = ["universe_id", "factor"]


@pytest.fixture(scope="module")
def st(spark, sf0001):
    return S.Study(spark, sf0001)


@pytest.fixture(scope="module")
def daily(st):
    return st.daily_forecasts.toPandas()


def _binom_tail(n, k):
    return sum(math.comb(n, j) for j in range(k, n + 1)) / 2 ** n


def test_daily_forecasts_follow_the_fits(st, daily):
    assert len(daily) > 0
    fits = st.fits("daily").toPandas()
    series = st.series.filter(F.col("variant") == "raw").toPandas()
    row = daily.sort_values(["universe_id", "factor", "fold", "horizon", "trade_date"]).iloc[0]
    f = fits[(fits.universe_id == row.universe_id) & (fits.factor == row.factor) & (fits.fold == row.fold)].iloc[0]
    params = np.array([f.const, f.phi, f.omega, f.alpha, f.beta])
    mu, V = forecast_path(params, f.last_y, f.last_resid, f.last_var, 21)
    assert row.pred_mean == pytest.approx(mu[row.step - 1] / 100, rel=1e-9)
    assert row.pred_vol == pytest.approx(math.sqrt(V[row.step - 1]) / 100, rel=1e-9)
    s = series[(series.universe_id == row.universe_id) & (series.factor == row.factor)].set_index("pos")
    t = 252 + 21 * int(row.fold)
    assert f.last_y == pytest.approx(s.value[t - 1] * 100)
    assert row.origin_value == pytest.approx(s.value[t - 1])


def test_regime_accuracy_and_misses_brute_force(st):
    ex = st.expanding_forecasts.toPandas()
    raw = st.series.filter(F.col("variant") == "raw").toPandas()
    pairs = ex.merge(raw[[*KEYS, "trade_date", "value"]], on=[*KEYS, "trade_date"]).sort_values([*KEYS, "trade_date"])
    acc = S.regime_accuracy_frame(S.regime_pairs(st.expanding_forecasts, st.series)).toPandas().set_index(KEYS)
    for key, g in pairs.groupby(KEYS):
        dr, dp = np.sign(np.diff(g.value.to_numpy())), np.sign(np.diff(g.pred_mean.to_numpy()))
        hit = dr == dp
        med = float(np.median(g.value))
        later = g.value.to_numpy()[1:]
        r = acc.loc[key]
        assert (r.n, r.n_pairs) == (len(g), len(g) - 1)
        assert r.dir_acc == pytest.approx(hit.mean())
        assert r["median"] == pytest.approx(med)
        if (later >= med).any():
            assert r.dir_acc_high == pytest.approx(hit[later >= med].mean())
        assert bool(r.useful) == bool(hit.mean() > 0.52)
    dm = S.regime_pairs(st.expanding_forecasts, st.series).toPandas().sort_values([*KEYS, "trade_date"])
    first = dm.groupby(KEYS).head(1)
    assert first.hit.eq(False).all() and first.pred_dir.isna().all()


def test_standardized_residuals_follow_the_recursion(st):
    fits = st.full_fits.filter(F.col("converged")).toPandas()
    series = st.series.toPandas()
    resid = st.std_resid.toPandas()
    f = fits.iloc[0]
    key = (f.universe_id, f.factor, f.variant)
    s = series[(series.universe_id == key[0]) & (series.factor == key[1]) & (series.variant == key[2])]
    y = s.sort_values("pos").value.to_numpy() * 100
    params = np.array([f.const, f.phi, f.omega, f.alpha, f.beta])
    c, phi, omega, alpha, beta = params
    _c, _p, ols = K.ols_ar1(y)
    w = 0.94 ** np.arange(min(75, len(ols)))
    b = np.sum(ols[:len(w)] ** 2 * w / w.sum())
    e = y[1:] - c - phi * y[:-1]
    s2 = np.empty_like(e)
    prev_e2, prev_s2 = b, b
    for t in range(len(e)):
        s2[t] = omega + alpha * prev_e2 + beta * prev_s2
        prev_e2, prev_s2 = e[t] ** 2, s2[t]
    mine = resid[(resid.universe_id == key[0]) & (resid.factor == key[1]) & (resid.variant == key[2])]
    np.testing.assert_allclose(mine.sort_values("trade_date").std_resid.to_numpy(), e / np.sqrt(s2), rtol=1e-9)
    ll = -0.5 * np.sum(np.log(2 * np.pi) + np.log(s2) + e ** 2 / s2)
    assert f.loglik == pytest.approx(ll, rel=1e-10)
    assert f.aic == pytest.approx(-2 * ll + 10) and f.nobs == len(e)


def test_skill_by_lead_brute_force(st, daily):
    weekly, expanding = st.weekly_forecasts.toPandas(), st.expanding_forecasts.toPandas()
    series = st.series.toPandas().set_index([*KEYS, "variant", "trade_date"]).sort_index()["value"]
    expected = {}

    def add(r, scheme, step, pred, naive):
        if not (math.isnan(pred) or math.isnan(r.actual)):
            expected.setdefault((r.universe_id, r.factor, scheme, step), []).append((r.actual - pred, r.actual - naive))

    for r in daily[daily.horizon == 1].itertuples():
        add(r, "daily", r.step, r.pred_mean, r.origin_value)
    for r in expanding.itertuples():
        past = series.loc[(r.universe_id, r.factor, "smoothed")]
        add(r, "expanding", 1, r.pred_mean, past[past.index < r.trade_date].iloc[-1])
    known = {(r.universe_id, r.factor, r.fold): r.prev_actual for r in weekly[weekly.step == 1].itertuples()}
    for r in weekly.itertuples():
        add(r, "weekly", r.step, r.pred, known[r.universe_id, r.factor, r.fold])

    got = S.skill_by_lead_frame(st.daily_forecasts, st.expanding_forecasts, st.weekly_forecasts, st.series).collect()
    assert {(r.universe_id, r.factor, r.scheme, r.step) for r in got} == set(expected) and len(got) == len(expected)
    for r in got:
        e, naive = np.array(expected[r.universe_id, r.factor, r.scheme, r.step]).T
        assert r.n == len(e) and r.closer_share == pytest.approx(np.mean(abs(e) < abs(naive)))
        assert r.rmse == pytest.approx(np.sqrt(np.mean(e ** 2))) and r.naive_rmse == pytest.approx(np.sqrt(np.mean(naive ** 2)))
        assert r.skill == pytest.approx(1 - np.mean(e ** 2) / np.mean(naive ** 2))
