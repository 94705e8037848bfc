"""How each load changes the z-scores of one sector series (NumPy only).

``plans.loads`` makes a table of the dates and values that each load brings to every
series and spreads the series over tasks; this module replays the loads of one series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from sectorlens.config import YEAR_ROWS, ZSCORE_EPS

SCORES = ("pbr_z", "mom_pct", "mom_z")
# Scores that differ by no more than this count as unchanged in reports.
SAME = 1e-4


def rolling_zscore(x: np.ndarray, start: int, end: int, window: int) -> np.ndarray:
    """z-scores of rows ``start`` to ``end`` within the last ``window`` rows, NaN where there are no two values."""
    rows = np.concatenate([np.full(max(window - 1 - start, 0), np.nan), x[max(start - window + 1, 0):end]])
    frames = np.lib.stride_tricks.sliding_window_view(rows, window)
    there = ~np.isnan(frames)
    n = there.sum(axis=1)
    low, high = (f(frames, axis=1, where=there, initial=i) for f, i in ((np.min, np.inf), (np.max, -np.inf)))
    with np.errstate(all="ignore"):
        mean = np.where(low == high, low, np.sum(frames, axis=1, where=there) / n)
        gaps = frames - mean[:, None]
        std = np.where(low == high, 0.0, np.sqrt(np.sum(gaps * gaps, axis=1, where=there) / (n - 1)))
        return np.where(n > 1, (x[start:end] - mean) / (std + ZSCORE_EPS), np.nan)


def momentum(close: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Percent change over ``window`` rows of the last known close, and the row that each of these closes is from."""
    known = np.maximum.accumulate(np.where(np.isnan(close), -1, np.arange(len(close))))
    filled = np.where(known >= 0, close[known], np.nan)
    change = np.full(len(close), np.nan)
    before = filled[:-window]
    change[window:] = (filled[window:] / np.where(before == 0, np.nan, before) - 1) * 100
    return change, known


def replay(rows: pd.DataFrame, since: int, window: int = YEAR_ROWS) -> tuple[pd.DataFrame, pd.DataFrame]:
    """What the loads from day ``since`` on do to the scores of a series: counts by load, and the scores that differ after all.

    ``rows`` has a row for each event: ``load`` (day number), ``kind``, ``day`` and ``value``.
    "date" adds a date to the series, "pbr" and "close" give a value and "end" removes the
    series.  After a load, only rows that it can reach are computed again: those from its
    first date to two windows after its last one.
    """
    days = np.sort(rows.loc[rows["kind"] == "date", "day"].unique())
    rows = rows[(rows["kind"] == "end") | rows["day"].isin(days)].sort_values("load", kind="stable")
    rows = rows.assign(at=np.searchsorted(days, rows["day"]), load=np.where(rows["load"] < since, since - 1, rows["load"]))
    live, dirty = np.zeros(len(days), bool), np.zeros(len(days), bool)
    values = {kind: np.full(len(days), np.nan) for kind in ("pbr", "close")}
    scores, report = np.full((len(SCORES), len(days)), np.nan), []
    loads, kinds, at, value = (rows[c].to_numpy() for c in ("load", "kind", "at", "value"))
    bounds = np.flatnonzero(np.concatenate([[True], loads[1:] != loads[:-1], [True]])) if len(loads) else []
    for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
        kind, place = kinds[lo:hi], at[lo:hi]
        was = live.copy()
        if (kind == "end").any():
            live[:] = False
            added, changed, removed = live, live, was
            dirty |= was
        else:
            live[place[kind == "date"]] = True
            for name, held in values.items():
                held[place[kind == name]] = value[lo:hi][kind == name]
            order = np.flatnonzero(live)
            touched = np.flatnonzero(np.isin(order, place))
            if not len(touched):
                continue
            pct, known = momentum(values["close"][order], window)
            # A close counts up to the next one.
            reach = int(np.searchsorted(known, touched[-1], "right"))
            first, last = int(touched[0]), min(max(reach, int(touched[-1]) + 1) + 2 * window, len(order))
            part = order[first:last]
            new = np.stack([rolling_zscore(values["pbr"][order], first, last, window), pct[first:last],
                            rolling_zscore(pct, first, last, window)])
            old = scores[:, part]
            with np.errstate(invalid="ignore"):
                apart = (np.abs(new - old) > SAME) | (np.isnan(new) != np.isnan(old))
            dirty[part] |= ~was[part] | ((new != old) & ~(np.isnan(new) & np.isnan(old))).any(axis=0)
            scores[:, part] = new
            added, removed, changed = live & ~was, np.zeros_like(live), np.zeros_like(live)
            changed[part] = was[part] & apart.any(axis=0)
        if loads[lo] < since:
            dirty[:] = False
            continue
        every = np.flatnonzero(added | changed | removed)
        if len(every):
            report.append((loads[lo], added.sum(), changed.sum(), removed.sum(), days[every[0]], days[every[-1]]))
        if not live.any() and removed.any():
            break
    counts = pd.DataFrame(report, columns=["load", "n_added", "n_changed", "n_removed", "first_day", "last_day"])
    return counts, pd.DataFrame({"day": days[dirty], "gone": ~live[dirty], **dict(zip(SCORES, scores[:, dirty], strict=True))})
