"""Report tables against values worked out by hand or by plain Python."""

import csv
import datetime as dt
import glob
import math
import os
import shutil
import tempfile
from urllib.parse import urlparse

import numpy as np
import pytest
from sectorlens.plans import dashboard, ingest, study

DAY = dt.date(2024, 5, 31)
SERIES = "universe_id long, factor string, variant string"


def test_forecast_path_follows_the_recursion(spark):
    c, phi, omega, alpha, beta, y, e, s2 = 3.0, 0.8, 0.5, 0.2, 0.7, 90.0, 1.5, 2.0
    fits = spark.createDataFrame(
        [(1, "pbr", "raw", c, phi, omega, alpha, beta, y, e, s2, True), (2, "pbr", "raw", *[None] * 8, False)],
        SERIES + ", const double, phi double, omega double, alpha double, beta double, last_y double, last_resid double, "
                 "last_var double, converged boolean")
    series = spark.createDataFrame([(u, "pbr", "raw", DAY) for u in (1, 2)], SERIES + ", trade_date date")
    got = sorted(study.forecast_path_frame(fits, series).collect(), key=lambda r: r.step)
    assert [(r.universe_id, r.origin_date, r.step) for r in got] == [(1, DAY, h) for h in range(1, 22)]
    mu, v = y, [omega + alpha * e ** 2 + beta * s2]
    for h, r in enumerate(got, 1):
        mu = c + phi * mu
        spread = sum(phi ** (2 * j) * v[h - j - 1] for j in range(h))
        assert r.pred_mean == pytest.approx(mu / 100) and r.pred_vol == pytest.approx(math.sqrt(spread) / 100)
        v.append(omega + (alpha + beta) * v[-1])


def test_coefficient_stars(spark):
    names = ["const", "phi", "omega", "alpha", "beta"]
    columns = ", ".join(f"{p}{n} double" for p in ("", "se_", "p_") for n in names)
    fits = spark.createDataFrame([(1, "mom", "raw", True, *[1.5] * 5, *[0.5] * 5, 0.009, 0.01, 0.049, 0.099, 0.1),
                                  (2, "mom", "raw", False, *[None] * 15)], f"{SERIES}, converged boolean, {columns}")
    got = study.coefficient_table(fits).collect()
    assert [(r.universe_id, r.parameter, r.stars) for r in got] == [
        (1, n, s) for n, s in zip(names, ["***", "**", "**", "*", ""], strict=True)]


def test_residual_autocorrelation_and_checklist(spark):
    x = np.random.default_rng(3).standard_normal(120)
    drift = np.cumsum(x)
    rows = [(1, "pbr", "raw", s, DAY + dt.timedelta(i), float(v)) for s, values in
            [("std_resid", x), ("std_resid_sq", drift), ("weekly_error", x[:15])] for i, v in enumerate(values)]
    acf = study.residual_autocorrelation_frame(spark.createDataFrame(rows, SERIES + ", source string, trade_date date, x double"))
    got = {(r.source, r.lag): r for r in acf.collect()}
    outside = {}
    for source, values, lags in [("std_resid", x, 40), ("std_resid_sq", drift, 40), ("weekly_error", x[:15], 14)]:
        d, squares = values - values.mean(), 0.0
        assert sorted(lag for s, lag in got if s == source) == list(range(1, lags + 1))
        for k in range(1, lags + 1):
            r, band = (d[k:] * d[:-k]).sum() / (d * d).sum(), 1.96 * math.sqrt((1 + 2 * squares) / len(d))
            assert got[source, k].acf == pytest.approx(r) and got[source, k].band == pytest.approx(band)
            outside[source] = outside.get(source, 0) + (abs(r) > band)
            squares += r * r
    keys = spark.createDataFrame([(1, "pbr", "raw"), (2, "pbr", "raw")], SERIES)
    flags = [keys.selectExpr("*", *more) for more in (["'level' AS form", "true AS stationary"], ["true AS arch_effect"],
                                                     ["true AS converged", "true AS stable"])]
    checked = {r.universe_id: r for r in study.checklist_frame(*flags, acf, keys).collect()}
    assert (checked[1].acf_outside, checked[1].acf_sq_outside) == (outside["std_resid"], outside["std_resid_sq"])
    assert outside["std_resid_sq"] > 0 and not checked[1].passed and checked[2].passed


def test_month_matrix(spark):
    rows = [(1, "pbr", "a", "2024-04", 1.5), (1, "pbr", "a", "2024-05", None), (1, "pbr", "b", "2024-05", -0.5)]
    heatmap = spark.createDataFrame(rows, "universe_id long, factor string, label string, month string, z double")
    got = dashboard.sector_month_matrix_frame(heatmap)
    assert got.columns == ["universe_id", "factor", "label", "2024-04", "2024-05"]
    assert sorted(map(tuple, got.collect())) == [(1, "pbr", "a", 1.5, None), (1, "pbr", "b", None, -0.5)]


def test_approximate_quantiles_stay_near_their_ranks(spark, sf0001):
    values = {}
    for r in ingest.current_valuations_job(spark, sf0001).where("pbr is not null").collect():
        values.setdefault((r.universe_id, r.index_name), []).append(r.pbr)
    got = ingest.approx_pbr_quantiles(spark, sf0001).collect()
    assert {(r.universe_id, r.index_name): r.n for r in got} == {k: len(v) for k, v in values.items()}
    for r in got:
        v = np.sort(values[r.universe_id, r.index_name])
        for p, x in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            first, last = np.searchsorted(v, x, "left"), np.searchsorted(v, x, "right") - 1
            assert first <= last and first - 0.01 * len(v) - 1 <= p * (len(v) - 1) <= last + 0.01 * len(v) + 1


def test_approximate_quartiles(spark):
    series = spark.createDataFrame([(1, "pbr", "raw", float(i)) for i in range(101)], SERIES + ", value double")
    r = study.describe_frame(series, approx=True).first()
    assert (r.n, r["mean"], r["min"], r.q25, r.q50, r.q75, r["max"]) == (101, 50, 0, 25, 50, 75, 100)


def test_wide_files_hold_the_panel(spark, sf0001):
    lines = ingest.wide_valuation_export(spark, sf0001)
    folder = os.path.dirname(os.path.dirname(urlparse(lines.inputFiles()[0]).path))
    found = {}
    for path in glob.glob(f"{folder}/csv/universe_id=*/year=*/part-*"):
        market = int(path.split("universe_id=")[1].split("/")[0])
        with open(path, newline="", encoding="utf-8") as file:
            header, *body = csv.reader(file)
        assert header[1:] == sorted(header[1:]) and [b[0] for b in body] == sorted(b[0] for b in body)
        for day, *cells in body:
            for name, cell in zip(header[1:], cells, strict=True):
                found[market, name, dt.date.fromisoformat(day)] = float(cell) if cell else None
    panel = ingest.refresh_valuations(spark, sf0001).collect()
    assert found == {(r.universe_id, r.index_name, r.trade_date): r.pbr for r in panel}
