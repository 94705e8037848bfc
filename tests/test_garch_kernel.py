"""The arithmetic of volatility fits: filter, gradient, parameter recovery, constraints, forecasts."""

import tracemalloc
from itertools import product

import numpy as np
import pytest

from models import fit, forecast_path, params, simulate
from sectorlens.operators import garch_kernel as K
from sectorlens.operators.local_search import minimise

MODELS = [K.Model(*m) for m in product(("garch", "gjr"), ("normal", "t"))]


def test_linear_filter_matches_loop():
    rng = np.random.default_rng(0)
    u = rng.random((4, 333))
    coef = np.array([0.0, 0.3, 0.97, 1.0])
    s0 = np.array([1.0, 2.0, 3.0, 4.0])
    ref = np.zeros_like(u)
    for p in range(4):
        prev = s0[p]
        for t in range(u.shape[1]):
            prev = coef[p] * prev + u[p, t]
            ref[p, t] = prev
    np.testing.assert_allclose(K.linear_filter(u, coef, s0), ref, rtol=1e-12)


def test_recovers_known_parameters():
    c, phi, omega, alpha, beta = params(fit(simulate(5000)))
    assert phi == pytest.approx(0.9, abs=0.02)
    assert alpha == pytest.approx(0.1, abs=0.04)
    assert beta == pytest.approx(0.8, abs=0.08)


def test_recovers_skew_tails_and_drivers():
    rng = np.random.default_rng(4)
    x = rng.standard_normal((1, 6000))
    y = simulate(6000, c=0, phi=0, omega=0.3, alpha=0.02, gamma=0.2, beta=0.75, nu=5, seed=9) + 0.7 * x[0]
    found = fit(y, K.Model("gjr", "t"), drivers=x)
    assert found["gamma"] == pytest.approx(0.2, abs=0.07) and found["nu"] == pytest.approx(5, abs=1)
    assert found["driver0"] == pytest.approx(0.7, abs=0.05) and found["phi"] == pytest.approx(0, abs=0.05)


def test_is_a_local_maximum_within_constraints():
    y = simulate(600, seed=7)
    found = fit(y)
    rng = np.random.default_rng(1)
    for _ in range(200):
        p = params(found) * (1 + 0.02 * rng.standard_normal(5))
        if p[2] <= 0 or p[3] < 0 or p[4] < 0 or p[3] + p[4] > 1:
            continue
        assert K.loglik_at(p, y) <= found["loglik"] + 1e-6
    assert K.loglik_at(params(found), y) == pytest.approx(found["loglik"], rel=1e-12)
    assert found["omega"] > 0 and found["alpha"] >= 0 and found["beta"] >= 0 and found["alpha"] + found["beta"] <= 1 + 1e-12


def plain_loglik(row, y, model):
    """The log-likelihood by the model's definition, one row after another."""
    from math import lgamma, log, pi

    b = K.backcast(K.ols_ar1(y)[2])
    alpha, gamma, beta, total = row["alpha"], row["gamma"], row["beta"], 0.0
    s2 = row["omega"] + (alpha + gamma / 2 + beta) * b
    for before, now in zip(y, y[1:]):
        e = now - row["const"] - row["phi"] * before
        if model.heavy:
            nu = row["nu"]
            total += lgamma((nu + 1) / 2) - lgamma(nu / 2) - 0.5 * log(pi * (nu - 2) * s2) - (nu + 1) / 2 * log(1 + e * e / ((nu - 2) * s2))
        else:
            total -= 0.5 * (log(2 * pi * s2) + e * e / s2)
        s2 = row["omega"] + (alpha + gamma * (e < 0)) * e * e + beta * s2
    return total


@pytest.mark.parametrize("model", MODELS)
def test_likelihood_follows_the_definition(model):
    y = simulate(300, gamma=0.05, nu=6, seed=2)
    found = fit(y, model)
    assert plain_loglik(found, y, model) == pytest.approx(found["loglik"], abs=1e-8)
    assert (found["gamma"] == 0) != model.skewed and np.isnan(found["nu"]) != model.heavy
    assert found["loglik"] >= fit(y)["loglik"] - (0.05 if model.heavy else 1e-6)


def test_degenerate_series_have_no_maximum():
    assert not K.usable(np.full(300, 2.0))
    assert not K.usable(np.arange(5.0))
    assert K.usable(np.random.default_rng(2).standard_normal(400))


def test_folds_fitted_together_equal_folds_fitted_alone():
    from sectorlens.operators.garch import STARTS, local_fits

    y = simulate(800, seed=11)
    parts = [y[:-1], y[:500], y[:793]]
    together = local_fits(K.Model(), parts, np.array(STARTS, float)).groupby("at")["loglik"].max()
    assert [*together] == pytest.approx([fit(p, starts=STARTS)["loglik"] for p in parts], abs=1e-5)


def test_optima_are_followed_through_folds_in_line(monkeypatch):
    """As good as searching every fold, for far less work; also where another optimum takes over on the way."""
    from sectorlens.operators import garch as G

    steady, turning = simulate(620, seed=11), simulate(520, phi=0.2, alpha=0.1, beta=0.2, seed=3)
    turning[460:] += np.where(np.arange(60) % 7 == 0, 9.0, 0.0)
    evaluated = []
    objective = K.objective
    monkeypatch.setattr(K, "objective", lambda model, theta, *rest: evaluated.append(len(theta)) or objective(model, theta, *rest))
    for y in (steady, turning):
        folds = [y[:t] for t in range(420, len(y))]
        work = []
        for search in (lambda: G.fits_in_line(K.Model(), folds, np.array(G.STARTS, float), np.array(G.SCOUTS, float)),
                       lambda: G.local_fits(K.Model(), folds, np.array(G.WIDE_STARTS, float))):
            evaluated.clear()
            work.append((search().groupby("at")["loglik"].max(), sum(evaluated)))
        (found, few), (wide, many) = work
        assert list(found.index) == list(range(len(folds))) and (found - wide).min() > -1e-3
        assert y is turning or few < many / 10


def test_filter_is_the_same_for_few_and_many_points():
    rng = np.random.default_rng(5)
    u, coef = rng.random((K.MANY_POINTS + 5, 90)), rng.random(K.MANY_POINTS + 5)
    few = np.concatenate([K.linear_filter(u[i:i + 5], coef[i:i + 5], coef[i:i + 5]) for i in range(0, len(u), 5)])
    np.testing.assert_allclose(K.linear_filter(u, coef, coef), few, rtol=1e-12)


def test_forecast_variance_accumulates_mean_uncertainty():
    params = np.array([1.0, 0.5, 0.2, 0.1, 0.8])
    mu, V = forecast_path(params, 3.0, 0.5, 1.2, 3)
    v1 = 0.2 + 0.1 * 0.25 + 0.8 * 1.2
    v2 = 0.2 + 0.9 * v1
    assert mu[0] == pytest.approx(1 + 0.5 * 3) and mu[1] == pytest.approx(1 + 0.5 * mu[0])
    assert V[0] == pytest.approx(v1) and V[1] == pytest.approx(v2 + 0.25 * v1)


@pytest.mark.parametrize("model", MODELS)
def test_exact_gradient_matches_finite_differences(model):
    rng = np.random.default_rng(3)
    data = K.sample([simulate(400, seed=4), simulate(60, seed=6)], [rng.standard_normal((1, n)) for n in (400, 60)])
    at = np.array([0, 1, 0, 1])
    theta = K.start_points(model, data, at, np.array([
        (np.nan, 0.1, 0.8, np.nan, np.nan), (0.3, 0.05, 0.9, np.nan, np.nan), (0.8, 0.3, 0.2, 3, 2), (np.nan, 0.2, 0.5, np.nan, 1)]))
    theta += rng.normal(0, 0.05, theta.shape)
    slope = K.objective(model, theta, data, at)[1]
    for j, step in enumerate(1e-5 * np.eye(theta.shape[1])):
        difference = K.objective(model, theta + step, data, at)[0] - K.objective(model, theta - step, data, at)[0]
        np.testing.assert_allclose(slope[:, j], difference / 2e-5, rtol=1e-5, atol=1e-7)


def test_search_leaves_saddles_and_finds_both_minima():
    def double_well(x, group):
        return (x[:, 0] ** 2 - 1) ** 2 + 0.1 * x[:, 0] + x[:, 1] ** 2, np.column_stack([4 * x[:, 0] * (x[:, 0] ** 2 - 1) + 0.1, 2 * x[:, 1]])

    start = np.array([[0.0251, 0.0], [2.0, 1.0], [-3.0, 2.0], [-0.9, 0.1]])
    points, values, rows = minimise(double_well, start, np.zeros(4, int), np.full(4, 1.0))
    assert values.min() == pytest.approx(-0.1 + 0.0, abs=0.01) and points[values.argmin(), 0] == pytest.approx(-1.01, abs=0.01)


def test_starts_with_one_phi_share_their_level(monkeypatch):
    data, medians, median = K.sample([simulate(200), simulate(150)]), [], np.median
    monkeypatch.setattr(np, "median", lambda x: medians.append(len(x)) or median(x))
    starts = np.array([[phi, alpha, 0.5, np.nan, np.nan] for phi in (0.2, 0.7) for alpha in (0.1, 0.2, 0.3)])
    found = K.start_points(K.Model(), data, np.repeat([0, 1], 6), np.tile(starts, (2, 1)))
    assert sorted(medians) == [149, 149, 199, 199]
    assert found[0, 0] == median(data.y[0] - 0.2 * data.x[0, 1])


def test_likelihood_of_long_series_goes_in_blocks(monkeypatch):
    rng = np.random.default_rng(3)
    data = K.sample([simulate(n, seed=n) for n in (3000, 2990, 2700)])
    at = np.sort(rng.integers(0, 3, 300))
    theta = np.column_stack([np.zeros(300), np.full(300, 0.9), np.full(300, 0.3), rng.uniform(0.5, 2, (300, 2))])
    assert len(data.by_row) == 3
    tracemalloc.start()
    value, slope = K.objective(K.Model(), theta, data, at)
    held = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert held < 4 * 8 * 3000 * 300  # residuals, variances and little else as long as the series
    monkeypatch.setattr(K, "LONG", 10 ** 9)
    whole = K.objective(K.Model(), theta, data, at)
    np.testing.assert_allclose(value, whole[0], rtol=1e-12)
    np.testing.assert_allclose(slope, whole[1], rtol=1e-9, atol=1e-12)
