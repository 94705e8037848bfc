"""Fold plans, forecasts and the ACF operator on series the tests build."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from models import fit, forecast_path
from sectorlens.operators import garch_kernel as K
from sectorlens.operators.acf import autocorrelation, partial_autocorrelation
from sectorlens.operators.folds import daily_folds, expanding_folds, weekly_folds
from sectorlens.operators.garch import fit_folds, fit_series, forecast_columns
from sectorlens.plans.study import (
    SERIES_KEYS,
    Study,
    daily_forecasts_frame,
    describe_frame,
    fitted_folds,
    weekly_as_model_series,
    weekly_series_frame,
)


def _model_series(spark, lengths, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for i, n in enumerate(lengths):
        x = 1.0 + np.cumsum(rng.normal(scale=0.02, size=n)) + rng.normal(scale=0.05, size=n)
        start = dt.date(2015, 1, 1)
        rows += [(1, f"f{i}", "raw", start + dt.timedelta(days=t), t, float(x[t])) for t in range(n)]
    return spark.createDataFrame(rows, "universe_id long, factor string, variant string, trade_date date, pos int, "
                                       "value double")


def test_fold_counts(spark):
    s = _model_series(spark, [273, 300, 252])
    got = {r.factor: r.c for r in daily_folds(s, SERIES_KEYS).groupBy("factor").agg(F.count("*").alias("c")).collect()}
    assert got == {"f0": 1, "f1": 3}
    w = _model_series(spark, [55, 56, 64])
    got = {r.factor: r.c for r in weekly_folds(w, SERIES_KEYS).groupBy("factor").agg(F.count("*").alias("c")).collect()}
    assert got == {"f1": 1, "f2": 3}
    e = expanding_folds(_model_series(spark, [10]), SERIES_KEYS).orderBy("fold").collect()
    assert [(r.train_end, r.test_start, r.test_end) for r in e] == [(8, 8, 9), (9, 9, 10)]


def test_daily_forecast_rows_per_horizon(spark):
    s = _model_series(spark, [273, 300])
    plan = daily_folds(s, SERIES_KEYS).withColumn("origin_date", F.lit(None).cast("date"))
    fits = fit_folds(s, plan, SERIES_KEYS, block_size=2)
    fc = daily_forecasts_frame(s, plan, fits)
    got = {(r.factor, r.horizon): r.c for r in fc.groupBy("factor", "horizon").agg(F.count("*").alias("c")).collect()}
    assert got == {("f0", 1): 21, ("f0", 5): 17, ("f0", 21): 1, ("f1", 1): 48, ("f1", 5): 36, ("f1", 21): 2}
    row = fc.filter((F.col("factor") == "f0") & (F.col("horizon") == 5)).orderBy("trade_date").first()
    assert row.step == 5 and row.trade_date == dt.date(2015, 1, 1) + dt.timedelta(days=252)
    assert row.target_date == dt.date(2015, 1, 1) + dt.timedelta(days=256)
    assert row.origin_date == dt.date(2015, 1, 1) + dt.timedelta(days=251)


def test_fold_fits_equal_direct_fits(spark):
    s = _model_series(spark, [300], seed=5)
    plan = daily_folds(s, SERIES_KEYS)
    fits = fit_folds(s, plan, SERIES_KEYS, block_size=2).orderBy("fold").collect()
    y = np.array([r.value for r in s.orderBy("pos").collect()]) * 100
    for f in fits:
        t = 252 + 21 * f.fold
        direct = fit(y[t - 252:t])
        assert f.converged and f.loglik == pytest.approx(direct.loglik, abs=1e-4)
        params = np.array([f.const, f.phi, f.omega, f.alpha, f.beta])
        assert K.loglik_at(params, y[t - 252:t]) == pytest.approx(f.loglik, rel=1e-10)


@pytest.mark.parametrize("scheme", ["daily", "expanding", "weekly"])
def test_no_fold_falls_short_of_its_own_wider_search(spark, scheme, sf0001):
    study = Study(spark, sf0001)
    data = weekly_as_model_series(study.weekly) if scheme == "weekly" else study.series
    values = {}
    for r in data.orderBy("pos").collect():
        values.setdefault(tuple(r[k] for k in SERIES_KEYS), []).append(r["value"] * 100)
    fits = study.fits(scheme).orderBy(*SERIES_KEYS, "fold").collect()
    plan = {(*(r[k] for k in SERIES_KEYS), r.fold): r for r in study.plan((scheme,)).collect()}
    assert len(fits) == len(plan) > 0
    wider = [(phi, a, b) for phi in (None, 0.05, 0.5, 0.9, 1.2) for a, b in ((0.1, 0.8), (0.02, 0.95), (0.5, 0.1), (0.01, 0.1), (0.2, 0.8))]
    for f in fits[::max(1, len(fits) // 40)]:
        fold = plan[(*(f[k] for k in SERIES_KEYS), f.fold)]
        y = np.array(values[tuple(f[k] for k in SERIES_KEYS)])[fold.train_start:fold.train_end]
        assert f.converged and f.loglik > fit(y, starts=wider)["loglik"] - 1e-3
        assert K.loglik_at([f.const, f.phi, f.omega, f.alpha, f.beta], y) == pytest.approx(f.loglik, abs=1e-6)


def test_series_without_a_finite_maximum(spark):
    rows = [(f, t, v) for f, values in {"constant": [2.0] * 60, "exact": [0.5 ** t for t in range(60)], "short": [1.0, 2.0, 4.0],
                                        "gap": [1.0, None, 3.0, 2.0, 5.0], "six": [1.0, 3.0, 2.0, 5.0, 4.0, 4.5]}.items()
            for t, v in enumerate(values)]
    fits = {r["f"]: r for r in fit_series(spark.createDataFrame(rows, "f string, pos int, value double"), ["f"]).collect()}
    assert {f: r["converged"] for f, r in fits.items()} == {"constant": False, "exact": False, "short": False, "gap": False, "six": True}
    assert all(fits[f][c] is None for f in ("constant", "exact") for c in ("const", "loglik", "last_var"))
    assert fits["constant"]["nobs"] == 59


def test_forecast_columns_match_numpy(spark):
    params = (0.7, 0.93, 2.5, 0.12, 0.85)
    df = spark.createDataFrame([(*params, 80.0, 3.0, 9.0)],
                               "const double, phi double, omega double, alpha double, beta double, last_y double, "
                               "last_resid double, last_var double")
    df = df.select("*", F.explode(F.sequence(F.lit(1), F.lit(21))).alias("step"))
    mu, var = forecast_columns(F.col("step"))
    got = df.select("step", mu.alias("mu"), var.alias("v")).orderBy("step").toPandas()
    emu, ev = forecast_path(np.array(params), 80.0, 3.0, 9.0, 21)
    np.testing.assert_allclose(got.mu, emu, rtol=1e-12)
    np.testing.assert_allclose(got.v, ev, rtol=1e-12)


def test_acf_and_pacf_match_numpy(spark):
    s = _model_series(spark, [120, 7], seed=2)
    acf = autocorrelation(s, SERIES_KEYS, "value", 10)
    got = acf.filter(F.col("factor") == "f0").orderBy("lag").toPandas()
    x = np.array([r.value for r in s.filter(F.col("factor") == "f0").orderBy("pos").collect()])
    d = x - x.mean()
    r = np.array([np.sum(d[k:] * d[:len(d) - k]) / np.sum(d * d) for k in range(11)])
    np.testing.assert_allclose(got.acf, r, atol=1e-12)
    band = [None] + [1.96 * np.sqrt((1 + 2 * np.sum(r[1:k] ** 2)) / len(x)) for k in range(1, 11)]
    np.testing.assert_allclose(got.band[1:].astype(float), band[1:], atol=1e-12)
    short = acf.filter(F.col("factor") == "f1").count()
    assert short == 7
    pacf = partial_autocorrelation(acf, SERIES_KEYS).filter(F.col("factor") == "f0").orderBy("lag").toPandas()
    assert pacf.pacf[1] == pytest.approx(r[1])
    phi2 = (r[2] - r[1] ** 2) / (1 - r[1] ** 2)
    assert pacf.pacf[2] == pytest.approx(phi2)


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(1, "f", "raw", float(v)) for v in (1, 2, 4, 8)],
                               "universe_id long, factor string, variant string, value double")
    r = describe_frame(df).first()
    assert (r.q25, r.q50, r.q75, r.n) == (1.75, 3.0, 5.0, 4)


def test_weekly_last_value(spark):
    d = dt.date
    rows = [(1, "f", "smoothed", d(2024, 1, 4), 1.0), (1, "f", "smoothed", d(2024, 1, 6), 3.0),
            (1, "f", "smoothed", d(2024, 1, 22), 4.0)]
    df = spark.createDataFrame(rows, "universe_id long, factor string, variant string, trade_date date, value double")
    got = [(r.week_end, r.value, r.pos) for r in weekly_series_frame(df).orderBy("week_end").collect()]
    assert got == [(d(2024, 1, 5), 1.0, 0), (d(2024, 1, 12), 3.0, 1), (d(2024, 1, 26), 4.0, 2)]


def test_forecasts_are_spread_over_tasks(spark):
    folds = spark.range(100).selectExpr("1L universe_id", "'pbr' factor", "'raw' variant", "'daily' scheme", "int(id) fold")
    found = fitted_folds(folds, folds.selectExpr("*", "2 nobs", "0D phi"), "daily")
    tasks = found.select("fold", F.spark_partition_id().alias("task")).collect()
    assert sorted(r["fold"] for r in tasks) == list(range(100))
    assert len({r["task"] for r in tasks}) > 10
