"""Local minima of a smooth function from many starting points, moved together."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Function = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
# A point within these distances of a better one in its group has met it.
SAME_PLACE, SAME_GAIN = 1e-2, 1e-2
# A point ends that lags this far behind the best of its group, and this many times further than it seems to gain still.
LAG, BEHIND = 3.0, 10.0


def minimise(function: Function, theta: np.ndarray, group: np.ndarray, weight: np.ndarray,
             place: Callable[[np.ndarray], np.ndarray] = lambda theta: theta, gain: float = 1e-6, most_steps: int = 400) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Move every row of ``theta`` to a local minimum; points, values and row numbers of those that got there first.

    ``function(points, groups)`` returns values and gradients.  Points of one ``group``
    share a function; one that comes upon a better one of its group ends there, as does one
    that lags too far behind to catch up.  ``place`` maps points
    to coordinates that tell whether two are the same.  ``weight`` times a value is what
    counts: a point has arrived when a full Newton step would gain
    less than ``gain`` and every direction curves upwards.  Steps follow a curvature that
    each step updates (BFGS); it is measured anew from gradients at the start and wherever a
    point seems to have arrived, so that neither saddles nor stale curvature end the search.
    """
    theta = theta.copy()
    value, slope = function(theta, group)
    inverse, way, _ = _curvature(function, theta, slope, group)
    size, checks = np.ones(len(theta)), np.zeros(len(theta), int)
    alive, arrived = np.isfinite(value), np.zeros(len(theta), bool)
    for step in range(most_steps):
        now = np.flatnonzero(alive & ~arrived)
        if not len(now):
            break
        ahead = theta[now] + size[now, None] * way[now]
        new_value, new_slope = function(ahead, group[now])
        fall = np.einsum("pi,pi->p", slope[now], way[now])
        better = new_value <= value[now] + 1e-4 * size[now] * np.minimum(fall, 0) - (fall >= 0) * 1e-15
        size[now[~better]] *= 0.2
        moved = now[better]
        _update(inverse, moved, ahead[better] - theta[moved], new_slope[better] - slope[moved])
        theta[moved], value[moved], slope[moved] = ahead[better], new_value[better], new_slope[better]
        way[moved] = -np.einsum("pij,pj->pi", inverse[moved], slope[moved])
        size[moved] = 1.0
        left = -np.einsum("pi,pi->p", slope[moved], way[moved]) * weight[moved]
        best = np.full(int(group.max()) + 1, np.inf)
        np.minimum.at(best, group[alive], value[alive])
        alive[moved[(value[moved] - best[group[moved]]) * weight[moved] > BEHIND * np.abs(left) + LAG]] = False
        doubtful = np.concatenate([moved[left < gain], now[size[now] < 1e-6]])
        doubtful = doubtful[alive[doubtful]]
        if len(doubtful):
            inverse[doubtful], way[doubtful], lowest = _curvature(function, theta[doubtful], slope[doubtful], group[doubtful])
            left = -np.einsum("pi,pi->p", slope[doubtful], way[doubtful]) * weight[doubtful]
            checks[doubtful] += 1
            size[doubtful] = 1.0
            arrived[doubtful[(left < gain) & (lowest > -1e-5) | (checks[doubtful] > 8)]] = True
        if step % 3 == 2 or len(doubtful):
            _merge(place(theta), value, group, weight, alive)
    return theta[alive], value[alive], np.flatnonzero(alive)


def _curvature(function: Function, theta: np.ndarray, slope: np.ndarray, group: np.ndarray, h: float = 1e-5):
    """Inverse curvature made positive, the Newton step, and the lowest curvature.

    Where the lowest curvature is negative and the slope is flat, the step leaves the
    saddle along it.
    """
    n, k = theta.shape
    ahead = (theta[:, None, :] + h * np.eye(k)).reshape(n * k, k)
    slopes = function(ahead, np.repeat(group, k))[1].reshape(n, k, k)
    matrix = (slopes - slope[:, None, :]) / h
    matrix = np.where(np.isfinite(matrix), (matrix + matrix.swapaxes(1, 2)) / 2, 0.0)
    bends, axes = np.linalg.eigh(matrix)
    steep = np.maximum(np.abs(bends), 1e-6 * np.maximum(1.0, np.abs(bends).max(axis=1, keepdims=True)))
    inverse = (axes / steep[:, None, :]) @ axes.swapaxes(1, 2)
    way = -np.einsum("pij,pj->pi", inverse, slope)
    saddle = (bends[:, 0] < -1e-5) & (np.abs(slope).max(axis=1) < 1e-6)
    way[saddle] += 0.1 * axes[saddle, :, 0]
    return inverse, way, bends[:, 0]


def _update(inverse: np.ndarray, moved: np.ndarray, step: np.ndarray, change: np.ndarray) -> None:
    """BFGS update of the inverse curvature, where the slope rose along the step."""
    rise = np.einsum("pi,pi->p", step, change)
    good = rise > 1e-14
    moved, step, change, rise = moved[good], step[good], change[good], rise[good]
    turned = np.einsum("pij,pj->pi", inverse[moved], change)
    both = (rise + np.einsum("pi,pi->p", change, turned)) / rise ** 2
    cross = np.einsum("pi,pj->pij", turned, step) / rise[:, None, None]
    inverse[moved] += both[:, None, None] * np.einsum("pi,pj->pij", step, step) - cross - cross.swapaxes(1, 2)


def _merge(theta: np.ndarray, value: np.ndarray, group: np.ndarray, weight: np.ndarray, alive: np.ndarray) -> None:
    """End the points that have met the best one of their group."""
    live = np.flatnonzero(alive)
    order = live[np.lexsort((value[live], group[live]))]
    first = np.concatenate([[True], group[order][1:] != group[order][:-1]])
    best = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    met = ~first & (np.abs(theta[order] - theta[best]).max(axis=1) < SAME_PLACE) \
        & ((value[order] - value[best]) * weight[order] < SAME_GAIN)
    alive[order[met]] = False
