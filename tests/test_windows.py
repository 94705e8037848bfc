"""Window operators against worked examples and brute force."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from sectorlens.operators.windows import carry_forward, percent_change, with_rolling_moments, with_rolling_zscore


def _series(spark, values, key="a"):
    start = dt.date(2024, 1, 1)
    rows = [(key, start + dt.timedelta(days=i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, trade_date date, x double")


def test_rolling_zscore_worked_example(spark):
    df = with_rolling_zscore(_series(spark, [1, None, 3, 5, 5, 5]), ["k"], "x", "z", window=3)
    got = [r.z for r in df.orderBy("trade_date").collect()]
    assert got[:2] == [None, None]
    assert got[2:] == pytest.approx([0.707107, 0.707107, 0.577350, 0.0], abs=1e-6)


@pytest.mark.parametrize("window", [2, 3, 5, 7])
def test_rolling_moments_match_brute_force(spark, window):
    rng = np.random.default_rng(window)
    frames = []
    for key in ("a", "b"):
        vals = rng.normal(size=23).round(2)
        vals[rng.random(23) < 0.3] = np.nan
        vals[10:16] = 1.25  # a flat stretch
        frames.append((key, vals))
    df = None
    for key, vals in frames:
        part = _series(spark, [None if np.isnan(v) else v for v in vals], key)
        df = part if df is None else df.unionByName(part)
    got = with_rolling_moments(df, ["k"], "x", window, prefix="m").orderBy("k", "trade_date").toPandas()
    for key, vals in frames:
        s = pd.Series(vals)
        mean = s.rolling(window, min_periods=1).mean().to_numpy()
        std = s.rolling(window, min_periods=2).std().to_numpy()
        g = got[got.k == key]
        np.testing.assert_allclose(g.m_mean.astype(float).to_numpy(), mean, atol=1e-12, equal_nan=True)
        np.testing.assert_allclose(g.m_std.astype(float).to_numpy(), std, atol=1e-9, equal_nan=True)


def test_momentum_carries_forward(spark):
    df = _series(spark, [None, 10, None, 12, None])
    df = df.withColumn("ff", carry_forward(F.col("x"), ["k"])).withColumn("m", percent_change(F.col("ff"), ["k"], 1))
    got = [r.m for r in df.orderBy("trade_date").collect()]
    assert got[:2] == [None, None]
    assert got[2:] == pytest.approx([0.0, 20.0, 0.0], abs=1e-12)


def test_ewma_trend_lines_job_matches_pandas(spark, sf0001):
    from sectorlens.plans import dashboard, study

    disp = dashboard.dispersion_timeseries(spark, sf0001).toPandas()
    got = study.ewma_trend_lines(spark, sf0001).toPandas()
    for (u, f), g in disp.groupby(["universe_id", "factor"]):
        x = g.sort_values("trade_date").z_std.astype(float).reset_index(drop=True)
        for span in (20, 60, 200):
            mine = got[(got.universe_id == u) & (got.factor == f) & (got.span == span)].sort_values("trade_date")
            np.testing.assert_allclose(mine.ema.astype(float).to_numpy(), x.ewm(span=span, adjust=False).mean(),
                                       rtol=1e-10, equal_nan=True)


def test_tasks_of_windows_hold_no_more_rows_as_tables_grow(spark, monkeypatch):
    from sectorlens.operators import windows
    from sectorlens.plans.dashboard import daily_zscores_frame
    from sectorlens.sources.store import materialize

    monkeypatch.setattr(windows, "TASK_ROWS", 100)
    aligned = materialize(spark.range(4000).selectExpr(
        "id % 80 universe_id", "'a' sector", "date_add(date'2020-01-01', cast(id div 80 as int)) trade_date",
        "double(id % 7) pbr", "double(id % 5 + 1) close"), "aligned")
    scored = daily_zscores_frame(aligned, window=5).rdd.glom().map(lambda rows: [r["universe_id"] for r in rows]).collect()
    assert len(scored) == 40 and max(map(len, scored)) < 500
    assert sum(len(set(task)) for task in scored) == 80


def test_tasks_that_align_panels_hold_no_more_rows_as_tables_grow(spark, monkeypatch):
    from sectorlens.operators import windows
    from sectorlens.operators.panel import align_panels
    from sectorlens.sources.store import materialize

    monkeypatch.setattr(windows, "TASK_ROWS", 100)
    rows = spark.range(2000).selectExpr("id % 20 universe_id", "'KRX 은행' index_name", "'KODEX 은행' etf_name",
                                        "date_add(date'2020-01-01', cast(id div 20 as int)) trade_date", "double(id) pbr", "double(-id) close")
    stored = materialize(rows, "rows")
    tasks = align_panels(stored, stored).rdd.glom().map(len).collect()
    assert len(tasks) == 40 and sum(tasks) == 2000 and max(tasks) < 150


def test_files_of_stored_panels_hold_no_more_rows_as_tables_grow(spark, monkeypatch):
    from sectorlens.plans.dashboard import daily_zscores_frame, dispersion_frame
    from sectorlens.sources import store

    monkeypatch.setattr(store, "PANEL_FILE_ROWS", 100)
    aligned = store.store_panel(spark.range(0, 4000, 1, 1).selectExpr(
        "id % 8 universe_id", "'a' sector", "date_add(date'2020-01-01', cast(id div 8 as int)) trade_date",
        "double(id % 7) pbr", "double(id % 5 + 1) close"), "aligned")
    cross_sections = dispersion_frame(daily_zscores_frame(aligned, window=5), window=5)
    assert aligned.count() == 4000 and len(aligned.inputFiles()) == 40
    assert cross_sections.count() == 8000 and len(cross_sections.inputFiles()) >= 80
