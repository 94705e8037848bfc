"""Plain versions of the volatility models, one row or parameter point at a time."""

import numpy as np

from sectorlens.operators import garch_kernel as K
from sectorlens.operators.garch import PARAM_NAMES, WIDE_STARTS, local_fits


def simulate(n, c=5.0, phi=0.9, omega=0.5, alpha=0.1, beta=0.8, gamma=0.0, nu=None, seed=1):
    """A made-up series that follows the model."""
    rng = np.random.default_rng(seed)
    y = np.zeros(n)
    s2 = omega / (1 - alpha - gamma / 2 - beta)
    e = 0.0
    y[0] = c / (1 - phi)
    for t in range(1, n):
        s2 = omega + (alpha + gamma * (e < 0)) * e * e + beta * s2
        u = rng.standard_normal() if nu is None else rng.standard_t(nu) * np.sqrt((nu - 2) / nu)
        e = np.sqrt(s2) * u
        y[t] = c + phi * y[t - 1] + e
    return y


def fit(y, model=K.Model(), starts=WIDE_STARTS, drivers=None):
    """The best fit of one series, as a row with the estimates."""
    found = local_fits(model, [y], np.array(starts, float), [drivers] if drivers is not None else None)
    return found.loc[found["loglik"].idxmax()]


def params(row):
    return row[list(PARAM_NAMES)].to_numpy(float)


def forecast_path(params, last_y, last_resid, last_var, steps):
    """Mean ``mu[1..H]`` and forecast-error variance ``V[1..H]`` from the end of a fit."""
    c, phi, omega, alpha, beta = params
    mu = np.empty(steps)
    v = np.empty(steps)
    prev = last_y
    for h in range(steps):
        prev = c + phi * prev
        mu[h] = prev
        v[h] = omega + alpha * last_resid ** 2 + beta * last_var if h == 0 else omega + (alpha + beta) * v[h - 1]
    V = np.array([sum(phi ** (2 * j) * v[h - j] for j in range(h + 1)) for h in range(steps)])
    return mu, V
