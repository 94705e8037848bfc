"""Likelihood of AR(1) models with changing variance, for many parameter points at once (NumPy only).

The jobs in ``operators.garch`` make a row of every series or fold, model and starting
point; this module holds the arithmetic that their tasks share.

Model, with ``y`` the scaled series and the rows from the second on::

    y[t]  = c + phi * y[t-1] (+ coefficients of drivers) + e[t],     e[t] with variance s2[t]
    s2[t] = omega + (alpha + gamma * (e[t-1] < 0)) * e[t-1]^2 + beta * s2[t-1]
    s2[1] = omega + (alpha + gamma / 2 + beta) * b

``b`` is the 0.94^i-weighted mean of the first 75 squared OLS AR(1) residuals at most.
``gamma`` is 0 but in "gjr" models; errors are normal or Student's t with ``nu`` degrees of
freedom.  omega > 0; alpha, alpha + gamma and beta are at least 0; their persistence
``alpha + gamma / 2 + beta`` is at most 1.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

LN2PI = math.log(2.0 * math.pi)
BACKCAST_DECAY = 0.94
BACKCAST_ROWS = 75
# Smallest omega, in units of the series variance (fits run on standardised data).
OMEGA_FLOOR = 1e-10
# From so many points on, the filter goes row by row.
MANY_POINTS = 140
# Points that are evaluated at a time.
AT_ONCE = 512
# Plain models of series with so many rows go through them in blocks, whose arrays have AT_HAND numbers.
LONG, AT_HAND = 1000, 32768
# Rows in a run of the filter for blocks.
RUN = 8
# Degrees of freedom of Student-t errors; starts lie at START_NU.
LEAST_NU, MOST_NU, START_NU = 2.05, 500.0, 8.0


def linear_filter(u: np.ndarray, coef: np.ndarray, s0: np.ndarray) -> np.ndarray:
    """``y[t] = coef * y[t-1] + u[t]`` with ``y[-1] = s0``, row-wise; ``u`` is (P, n), the others (P,)."""
    y = u.T.copy()
    y[0] += coef * s0
    _carry_on(y, coef)
    return y.T


def _carry_on(y: np.ndarray, coef: np.ndarray) -> None:
    """Add ``coef`` times the row before to each row of ``y`` (rows, points), from the second on, in place.

    With few points, each pass instead doubles the number of rows before it that a row has
    taken up, until what would be added is too small to count.
    """
    if y.shape[1] >= MANY_POINTS:
        before, added = y[0], np.empty_like(coef)
        for row in y[1:]:
            np.multiply(before, coef, added)
            np.add(row, added, row)
            before = row
        return
    power, reach = coef, 1
    while reach < len(y) and power.max() > 1e-18:
        y[reach:] += y[:-reach] * power
        power, reach = power * power, 2 * reach


def _carry_on_in_runs(y: np.ndarray, coef: np.ndarray) -> None:
    """``_carry_on`` for blocks: runs of ``RUN`` rows all move on together, then take up what the run before ends with."""
    whole = len(y) // RUN * RUN
    if whole < 4 * RUN:
        whole = 1
    else:
        runs = y[:whole].reshape(-1, RUN, y.shape[1])
        for i in range(1, RUN):
            runs[:, i] += runs[:, i - 1] * coef
        ends, power = runs[:, -1].copy(), coef
        _carry_on_in_runs(ends, coef ** RUN)
        for i in range(RUN - 1):
            runs[1:, i] += ends[:-1] * power
            power = power * coef
        runs[:, -1] = ends
    for i in range(whole, len(y)):
        y[i] += y[i - 1] * coef


def backcast(resid: np.ndarray) -> float:
    tau = min(BACKCAST_ROWS, len(resid))
    w = BACKCAST_DECAY ** np.arange(tau)
    return float(np.sum(resid[:tau] ** 2 * (w / w.sum())))


def ols_ar1(y: np.ndarray) -> tuple[float, float, np.ndarray]:
    X = np.column_stack([np.ones(len(y) - 1), y[:-1]])
    coef, *_ = np.linalg.lstsq(X, y[1:], rcond=None)
    return float(coef[0]), float(coef[1]), y[1:] - X @ coef


@dataclass(frozen=True)
class Model:
    """Which terms a model has besides the plain ones."""

    variance: str = "garch"
    errors: str = "normal"

    @property
    def skewed(self) -> bool:
        return self.variance == "gjr"

    @property
    def heavy(self) -> bool:
        return self.errors == "t"


@dataclass
class Sample:
    """Standardised training rows of some folds, padded to one length."""

    y: np.ndarray  # (folds, rows)
    x: np.ndarray  # (folds, terms of the mean, rows): 1, the value before, drivers
    inside: np.ndarray  # (folds, rows), 1 up to the end of the fold
    b: np.ndarray
    ols: np.ndarray  # (folds, 3): constant, phi and variance of the plain AR(1)
    scale: np.ndarray  # (folds, 2 + 2 * drivers): mean and deviation of the series, then of each driver

    @property
    def rows(self) -> np.ndarray:
        return self.inside.sum(axis=1)

    @cached_property
    def by_row(self) -> list[np.ndarray]:
        """``y`` and the terms of the mean but the constant, then ``inside``, each (rows, folds)."""
        return [np.ascontiguousarray(a.T) for a in (self.y, *self.x.swapaxes(0, 1)[1:], self.inside)]


def usable(y: np.ndarray) -> bool:
    """Whether the likelihood has a maximum: it grows without end where a plain AR(1) leaves no residuals."""
    if len(y) < 4 or not np.all(np.isfinite(y)) or np.std(y) <= 1e-12 * max(1.0, float(np.max(np.abs(y)))):
        return False
    z = (y - y.mean()) / y.std()
    return float(np.mean(ols_ar1(z)[2] ** 2)) > 1e-18


def sample(series: list[np.ndarray], drivers: list[np.ndarray] | None = None) -> Sample:
    """Put usable series, each with its (drivers, rows) array of outside terms, side by side."""
    n, k = max(map(len, series)) - 1, 2 + (len(drivers[0]) if drivers else 0)
    out = Sample(np.zeros((len(series), n)), np.zeros((len(series), k, n)), np.zeros((len(series), n)), np.zeros(len(series)),
                 np.zeros((len(series), 3)), np.ones((len(series), 2 * (k - 1))))
    for i, y in enumerate(series):
        m = len(y) - 1
        out.scale[i, :2] = y.mean(), y.std()
        z = (y - out.scale[i, 0]) / out.scale[i, 1]
        c, phi, resid = ols_ar1(z)
        out.b[i], out.ols[i] = backcast(resid), (c, phi, np.mean(resid ** 2))
        out.y[i, :m], out.x[i, 0, :m], out.x[i, 1, :m], out.inside[i, :m] = z[1:], 1.0, z[:-1], 1.0
        for j, x in enumerate(drivers[i] if drivers else []):
            mean, spread = x[1:].mean(), x[1:].std()
            out.scale[i, 2 + 2 * j:4 + 2 * j] = mean, spread if spread > 0 else 1.0
            out.x[i, 2 + j, :m] = (x[1:] - mean) / out.scale[i, 3 + 2 * j]
    return out


def start_points(model: Model, data: Sample, at: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Free parameters for folds ``at`` from rows of phi, alpha, beta, const and omega on the scale of the series.

    NaN stands for phi of the plain AR(1), and for the constant and omega that suit the others.
    """
    phi, alpha, beta, const, omega = starts.T.copy()
    c, ols_phi, v = data.ols[at].T.copy()
    given = np.flatnonzero(~np.isnan(phi))
    pairs, of = np.unique(np.column_stack([at[given], phi[given]]), axis=0, return_inverse=True)
    level = np.zeros((len(pairs), 2))
    for i, (fold, slope) in enumerate(pairs):
        m = int(data.inside[int(fold)].sum())
        resid = data.y[int(fold), :m] - slope * data.x[int(fold), 1, :m]
        level[i, 0] = np.median(resid)
        level[i, 1] = np.mean((resid - level[i, 0]) ** 2)
    c[given], v[given] = level[of].T
    phi, p, (mean, sd) = np.where(np.isnan(phi), ols_phi, phi), alpha + beta, data.scale[at, :2].T
    c = np.where(np.isnan(const), c, (const - mean * (1 - phi)) / sd)
    omega = np.where(np.isnan(omega), v * np.maximum(1.0 - p, 0.02), omega / sd ** 2)
    share = np.where(p > 0, alpha / np.maximum(p, 1e-300), 0.5)
    cols = [c, phi, *np.zeros((data.x.shape[1] - 2, len(at))), np.sqrt(omega),
            np.arcsin(np.sqrt(np.clip(p, 0, 1))), np.arcsin(np.sqrt(np.clip(share, 0, 1)))]
    if model.skewed:
        cols.append(np.full(len(at), 0.7))
    if model.heavy:
        cols.append(np.full(len(at), math.asin(math.sqrt((1 / START_NU - 1 / MOST_NU) / (1 / LEAST_NU - 1 / MOST_NU)))))
    return np.column_stack(cols)


def place(theta: np.ndarray, k: int) -> np.ndarray:
    """Coordinates that are equal where free parameters, of which several stand for one model, mean the same."""
    return np.concatenate([theta[:, :k], np.abs(theta[:, k:k + 1]), np.sin(theta[:, k + 1:]) ** 2], axis=1)


def _split(model: Model, theta: np.ndarray, k: int):
    """omega, responses to shocks above and below 0, beta and nu of free parameters.

    Squared sines keep every share inside its bounds, and an optimum on a bound is an
    ordinary stationary point.
    """
    shares = np.sin(theta[:, k + 1:]) ** 2
    p, s = shares[:, 0], shares[:, 1]
    r = shares[:, 2] if model.skewed else np.full(len(theta), 0.5)
    nu = 1 / (1 / MOST_NU + (1 / LEAST_NU - 1 / MOST_NU) * shares[:, -1]) if model.heavy else None
    return theta[:, k] ** 2 + OMEGA_FLOOR, 2 * p * s * r, 2 * p * s * (1 - r), p * (1 - s), nu, (p, s, r)


def _paths(model: Model, theta: np.ndarray, data: Sample, at: np.ndarray):
    """Residuals, their squares and variances, each (rows, points), responses to shocks, beta, nu and the shares."""
    k = data.x.shape[1]
    omega, above, below, beta, nu, shares = _split(model, theta, k)
    e = data.by_row[0].take(at, axis=1)
    e -= theta[:, 0]
    for j in range(1, k):
        term = data.by_row[j].take(at, axis=1)
        term *= theta[:, j]
        e -= term
    e2 = e * e
    response = np.where(e < 0, below, above)[:-1] if model.skewed else above
    s2 = np.empty_like(e)
    s2[0] = ((above + below) / 2 + beta) * data.b[at]
    np.multiply(e2[:-1], response, out=s2[1:])
    s2 += omega
    _carry_on(s2, beta)
    return e, e2, s2, response, beta, nu, shares


def objective(model: Model, theta: np.ndarray, data: Sample, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Minus the mean log-likelihood of standardised rows, and its exact gradient, at each free parameter point.

    The variances run forwards; what a change of one variance does to the rest of the sum
    runs backwards through the same filter, so the gradient costs two filters in all.
    """
    part = _objective_in_blocks if model == Model() and data.y.shape[1] >= LONG else _objective
    found = [part(model, theta[i:i + AT_ONCE], data, at[i:i + AT_ONCE]) for i in range(0, max(len(theta), 1), AT_ONCE)]
    return np.concatenate([value for value, _ in found]), np.concatenate([slope for _, slope in found])


def _log_sum(x: np.ndarray) -> np.ndarray:
    """Sum of the logarithms in each column, taken of products of up to 8 values."""
    for _ in range(3):
        half = len(x) // 2
        if half:
            rest = x[2 * half:]
            x = x[:half] * x[half:2 * half]
            x[:len(rest)] *= rest
    return np.log(x).sum(axis=0)


def _objective(model: Model, theta: np.ndarray, data: Sample, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(theta):
        return np.zeros(0), np.zeros(theta.shape)
    with np.errstate(all="ignore"):
        e, e2, s2, response, beta, nu, (p, s, r) = _paths(model, theta, data, at)
        k, m, b = data.x.shape[1], data.rows[at], data.b[at]
        full = int(m.min())  # only later rows may lie outside their fold
        inside = data.by_row[-1][full:].take(at, axis=1)
        inverse = 1 / s2
        inverse[full:] *= inside
        logs = _log_sum(s2[:full]) + (np.log(s2[full:]) * inside).sum(axis=0)
        if model.heavy:
            room = nu - 2
            z = e2 / (room * s2)
            log_z, part = np.log1p(z), (nu + 1) / (1 + z)
            log_z[full:] *= inside
            total = -0.5 * (logs + (nu + 1) * log_z.sum(axis=0)) + m * _t_constant(nu)
            ahead, by_e = 0.5 * inverse * (part * z - 1), -part * e * inverse / room
            more = part * z / room
            more[full:] *= inside
            by_nu = m * _t_constant(nu, slope=True) + 0.5 * (more - log_z).sum(axis=0)
        else:
            ahead = e2 * inverse
            total = -0.5 * (logs + ahead.sum(axis=0) + LN2PI * m)
            by_e = -e * inverse
            ahead -= 1.0
            ahead *= inverse
            ahead *= 0.5
        _carry_on(ahead[::-1], beta)
        first = ahead[0] * b
        by_above = np.einsum("np,np->p", ahead[1:], e2[:-1]) + first
        by_below = np.einsum("np,np,np->p", ahead[1:], e2[:-1], e[:-1] < 0) + first / 2 if model.skewed else 0.0
        by_above -= by_below
        e *= 2
        later = e[:-1]
        later *= ahead[1:]
        later *= response
        by_e[:-1] += later
        grad = np.empty_like(theta)
        grad[:, 0] = -by_e.sum(axis=0)
        for j in range(1, k):
            grad[:, j] = -np.einsum("np,np->p", by_e, data.by_row[j].take(at, axis=1))
        grad[:, k] = ahead.sum(axis=0) * 2 * theta[:, k]
        by_beta = np.einsum("np,np->p", ahead[1:], s2[:-1]) + first
        mixed = 2 * r * by_above + 2 * (1 - r) * by_below
        turn = np.sin(2 * theta[:, k + 1:])
        grad[:, k + 1] = (s * mixed + (1 - s) * by_beta) * turn[:, 0]
        grad[:, k + 2] = p * (mixed - by_beta) * turn[:, 1]
        if model.skewed:
            grad[:, k + 3] = 2 * p * s * (by_above - by_below) * turn[:, 2]
        if model.heavy:
            grad[:, -1] = -by_nu * nu ** 2 * (1 / LEAST_NU - 1 / MOST_NU) * turn[:, -1]
        return _finite(-total / m, -grad / m[:, None])


def _finite(value: np.ndarray, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bad = ~np.isfinite(value) | ~np.isfinite(slope).all(axis=1)
    value[bad], slope[bad] = np.inf, 0.0
    return value, slope


def _objective_in_blocks(model: Model, theta: np.ndarray, data: Sample, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``_objective`` of plain models for long series.

    Arrays as long as the series don't fit into a core's cache, and cores that all fit models
    would wait for memory.  Only residuals and variances are kept in full here.
    """
    if not len(theta):
        return np.zeros(0), np.zeros(theta.shape)
    n, k, m, b = data.y.shape[1], data.x.shape[1], data.rows[at], data.b[at]
    size = max(RUN, AT_HAND // len(at) // RUN * RUN)
    blocks = [(start, min(start + size, n)) for start in range(0, n, size)]
    full = int(m.min())  # only later rows may lie outside their fold

    def taken(column: int, start: int, end: int) -> np.ndarray:
        return data.by_row[column][start:end].take(at, axis=1, mode="clip")

    with np.errstate(all="ignore"):
        omega, alpha, _, beta, _, (p, s, _) = _split(model, theta, k)
        e, s2 = np.empty((2, n, len(at)))
        s2[0] = (alpha + beta) * b + omega
        for start, end in blocks:
            now = taken(0, start, end)
            now -= theta[:, 0]
            for j in range(1, k):
                term = taken(j, start, end)
                term *= theta[:, j]
                now -= term
            e[start:end] = now
            first = max(start, 1)
            shocks = e[first - 1:end - 1] ** 2
            shocks *= alpha
            np.add(shocks, omega, out=s2[first:end])
            _carry_on_in_runs(s2[first - 1:end], beta)
        total, by_omega, by_alpha, by_beta, later = np.zeros((5, len(at)))
        by_mean = np.zeros((k, len(at)))
        for start, end in reversed(blocks):
            e_now, s2_now = e[start:end], s2[start:end]
            e2, inverse = e_now * e_now, 1 / s2_now
            cut = min(max(full - start, 0), end - start)
            inside = taken(-1, start + cut, end)
            inverse[cut:] *= inside
            total += _log_sum(s2_now[:cut]) + (np.log(s2_now[cut:]) * inside).sum(axis=0)
            # What a change of each variance does to the sum; the last row belongs to the next block.
            ahead = np.empty((end - start + 1, len(at)))
            ahead[-1], own = later, ahead[:-1]
            np.multiply(e2, inverse, out=own)
            total += own.sum(axis=0)
            own -= 1.0
            own *= inverse
            own *= 0.5
            _carry_on_in_runs(ahead[::-1], beta)
            by_omega += own.sum(axis=0)
            # Each shock and variance moves the variance of the row after it.
            by_alpha += np.einsum("np,np->p", ahead[1:], e2)
            by_beta += np.einsum("np,np->p", ahead[1:], s2_now)
            by_e = ahead[1:] * (2 * alpha)
            by_e -= inverse
            by_e *= e_now
            by_mean[0] += by_e.sum(axis=0)
            for j in range(1, k):
                by_mean[j] += np.einsum("np,np->p", by_e, taken(j, start, end))
            later = ahead[0].copy()
        by_alpha += later * b
        by_beta += later * b
        turn = np.sin(2 * theta[:, k + 1:])
        grad = np.column_stack([-by_mean.T, by_omega * 2 * theta[:, k], (s * by_alpha + (1 - s) * by_beta) * turn[:, 0],
                                p * (by_alpha - by_beta) * turn[:, 1]])
        return _finite(0.5 * (total + LN2PI * m) / m, -grad / m[:, None])


def _t_constant(nu: np.ndarray, slope: bool = False) -> np.ndarray:
    """What the log-density of a Student-t error with variance 1 has besides its kernel, or how that changes with nu."""
    def at(x: float) -> float:
        return math.lgamma((x + 1) / 2) - math.lgamma(x / 2) - 0.5 * math.log(math.pi * (x - 2))

    if not slope:
        return np.array([at(x) for x in nu])
    steps = [min(1e-4 * x, 0.01 * (x - 2)) for x in nu]
    return np.array([(at(x + h) - at(x - h)) / (2 * h) for x, h in zip(nu, steps, strict=True)])


def estimates(model: Model, theta: np.ndarray, data: Sample, at: np.ndarray) -> dict[str, np.ndarray]:
    """Parameters on the scale of the series, log-likelihood, and the last residual and variance."""
    k = data.x.shape[1]
    omega, above, below, beta, nu, _ = _split(model, theta, k)
    e, _, s2, *_ = _paths(model, theta, data, at)
    value, _ = objective(model, theta, data, at)
    mean, sd = data.scale[at, 0], data.scale[at, 1]
    last = data.rows[at].astype(int) - 1
    points = np.arange(len(at))
    drivers = {f"driver{j}": sd * theta[:, 2 + j] / data.scale[at, 3 + 2 * j] for j in range(k - 2)}
    away = sum((c * data.scale[at, 2 + 2 * j] for j, c in enumerate(drivers.values())), np.zeros(len(at)))
    return {"const": sd * theta[:, 0] + mean * (1 - theta[:, 1]) - away, "phi": theta[:, 1], **drivers,
            "omega": sd ** 2 * omega, "alpha": above, "gamma": below - above, "beta": beta,
            "nu": nu if nu is not None else np.full(len(at), np.nan),
            "loglik": -(value + np.log(sd)) * data.rows[at],
            "last_resid": e[last, points] * sd, "last_var": s2[last, points] * sd ** 2}


def series_paths(params: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-likelihood terms, residuals and variances of plain models (P, 5: const, phi, omega, alpha, beta) on one series."""
    c, phi, omega, alpha, beta = np.asarray(params, dtype="float64").T[:, :, None]
    b = backcast(ols_ar1(y)[2])
    e = y[None, 1:] - c - phi * y[None, :-1]
    before = np.concatenate([np.full((len(c), 1), b), e[:, :-1] ** 2], axis=1)
    s2 = linear_filter(omega + alpha * before, beta[:, 0], np.full(len(c), b))
    with np.errstate(all="ignore"):
        return -0.5 * (LN2PI + np.log(s2) + e * e / s2), e, s2


def loglik_at(params: np.ndarray, y: np.ndarray) -> float:
    """The log-likelihood of a plain model's parameters on a scaled series."""
    return float(series_paths(np.asarray(params)[None, :], y)[0].sum())


def standardized_residuals(params: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``e[t] / sqrt(s2[t])`` for rows 2..T of a plain model."""
    _, e, s2 = series_paths(np.asarray(params)[None, :], y)
    return (e / np.sqrt(s2))[0]


def robust_pvalues(params: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sandwich (Bollerslev-Wooldridge) standard errors and two-sided normal p-values of a plain model.

    Scores and the Hessian are central finite differences of the per-row terms
    with steps relative to each parameter.
    """
    k = len(params)
    steps = np.diag(np.maximum(np.abs(params), 1e-3) * 1e-4)
    h = steps.diagonal()
    single = series_paths(np.concatenate([params + steps, params - steps]), y)[0]
    scores = (single[:k] - single[k:]) / (2 * h[:, None])
    pairs = [params + a * steps[i] + b * steps[j] for i in range(k) for j in range(k) for a in (1, -1) for b in (1, -1)]
    f = series_paths(np.array(pairs), y)[0].sum(axis=1).reshape(k, k, 4)
    H = (f[..., 0] - f[..., 1] - f[..., 2] + f[..., 3]) / (4 * np.outer(h, h))
    try:
        inverse = np.linalg.inv(H)
    except np.linalg.LinAlgError:
        return np.full(k, np.nan), np.full(k, np.nan)
    cov = np.diag(inverse @ (scores @ scores.T) @ inverse)
    se = np.sqrt(np.where(cov > 0, cov, np.nan))
    return se, np.array([math.erfc(abs(z) / math.sqrt(2.0)) if np.isfinite(z) else np.nan for z in params / se])
