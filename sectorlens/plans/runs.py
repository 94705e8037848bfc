"""End-to-end runs: the daily update and the volatility study.

Each run writes every result table to a new folder under the shared root,
named after the job that produced it, and returns one row per written table
with its row count (counted on the written files).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sectorlens.plans import bars, dashboard, ingest, study
from sectorlens.sources.store import PANEL_FILE_ROWS, materialize, new_run_dir, store_panel, write_table

RUN_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("n_rows", T.LongType()),
    T.StructField("changed", T.BooleanType()),
])


def differs(before: DataFrame, after: DataFrame) -> bool:
    """Whether two tables with the columns of ``after`` hold different rows; nulls are equal."""
    columns = after.columns
    rows = before.select(*columns, F.lit(-1).alias("_side")).unionByName(after.withColumn("_side", F.lit(1)))
    return not rows.groupBy(*columns).agg(F.sum("_side").alias("_n")).where("_n != 0").isEmpty()


def run_daily_update(spark: SparkSession, data_dir: str, previous: dict[str, str] | None = None,
                     out_dir: str | None = None, publish_dir: str | None = None) -> tuple[DataFrame, dict[str, str]]:
    """Refresh stored tables, rebuild the dashboard tables, and publish the refreshed tables that changed.

    ``previous`` maps refreshed table names to the folders of an earlier run;
    their rows are then the stored state the refresh starts from (so a second
    run over its own outputs changes nothing).  Each changed table is written to a new
    version folder under ``publish_dir``.  Returns the summary and the folders written,
    those of published tables under ``published/<name>``.
    """
    t = dashboard.Tables(spark, data_dir)
    out = out_dir or new_run_dir(spark, "daily_update_run")
    prev = {k: spark.read.parquet(v) for k, v in (previous or {}).items()}
    paths: dict[str, str] = {}
    rows = []

    def keep(name: str, table: DataFrame, before: DataFrame | None) -> None:
        paths[name] = f"{out}/{name}"
        written = write_table(table, paths[name])
        data = written.drop("loaded_at")
        changed = differs(before, data) if before is not None else not data.isEmpty()
        if changed:
            paths[f"published/{name}"] = f"{publish_dir or f'{out}/published'}/{name}/{uuid.uuid4().hex}"
            write_table(data, paths[f"published/{name}"])
        rows.append((name, written.count(), changed))

    classified = ingest.classified_table(t)
    stored = prev.get("refresh_valuations")
    if stored is None:
        stored = materialize(ingest.refresh_valuation_panel(
            ingest.stored_panel(t.pbr_history), classified.limit(0), t.index_watchlist), "stored_valuations")
    keep("refresh_valuations", ingest.refresh_valuation_panel(stored, classified, t.index_watchlist), stored)
    closes, index = prev.get("refresh_sector_closes"), prev.get("refresh_index_bars")
    keep("refresh_sector_closes", bars.sector_closes(t.etf_bars, t.etf_listings, closes), closes)
    keep("refresh_index_bars", bars.market_index_bars(t.index_bars, t.markets, index), index)

    aligned = write_table(dashboard.aligned_panels_frame(t.pbr_history, t.etf_bars, t.etf_listings),
                          f"{out}/_aligned", file_rows=PANEL_FILE_ROWS)
    z = store_panel(dashboard.daily_zscores_frame(aligned), "daily_zscores")
    disp = write_table(dashboard.dispersion_frame(z), f"{out}/dispersion_timeseries", file_rows=PANEL_FILE_ROWS)
    heat = write_table(dashboard.zscore_heatmap_frame(z, dashboard.benchmark_momentum_frame(z), aligned),
                       f"{out}/zscore_heatmap")
    stress = write_table(dashboard.stress_intervals_frame(disp), f"{out}/stress_intervals")
    asof = dashboard.index_asof_frame(aligned, dashboard.index_closes_frame(t.index_bars, t.markets))
    overlay = write_table(dashboard.market_overlay_frame(disp, stress, asof), f"{out}/market_overlay")
    for name, df in (("zscore_heatmap", heat), ("dispersion_timeseries", disp), ("stress_intervals", stress),
                     ("market_overlay", overlay)):
        paths[name] = f"{out}/{name}"
        rows.append((name, df.count(), None))
    return spark.createDataFrame(rows, RUN_SCHEMA), paths


def daily_update_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily update: refresh stored tables, rebuild dashboard tables, publish what changed."""
    summary, _paths = run_daily_update(spark, data_dir)
    return summary


STUDY_TABLES = (
    "model_input_series", "weekly_dispersion_series", "dispersion_stationarity_report", "dispersion_arch_report",
    "garch_full_fit", "walk_forward_fit_parameters", "daily_walk_forward_forecasts", "daily_backtest_metrics",
    "expanding_forecasts", "weekly_walk_forward_forecasts", "forecast_numeric_metrics",
)


def run_backtest_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Model series, diagnostics, fits, backtests and scores, each written once.

    Fits of every fold are computed once (the study materialises them) and
    reused by the forecasts; a series that fails to fit yields non-converged
    rows and the run goes on.
    """
    s = study.Study(spark, data_dir)
    out = out_dir or new_run_dir(spark, "backtest_study_run")
    fold_fits = {sc: s.fits(sc) for sc in ("daily", "expanding", "weekly")}
    fits_all = fold_fits["daily"].unionByName(fold_fits["expanding"]).unionByName(fold_fits["weekly"])
    keys = study.FACTOR_KEYS
    ex = s.expanding_forecasts.select(*keys, F.lit("expanding").alias("scheme"), F.col("pred_mean").alias("pred"),
                                      "actual", F.col("trade_date").alias("d"))
    wk = s.weekly_forecasts.select(*keys, F.lit("weekly").alias("scheme"), "pred", "actual",
                                   F.col("week_end").alias("d"))
    tables = {
        "model_input_series": s.series,
        "weekly_dispersion_series": s.weekly,
        "dispersion_stationarity_report": study.adf_report(s.series, study.SERIES_KEYS),
        "dispersion_arch_report": study.arch_lm_report(s.ar1, study.SERIES_KEYS),
        "garch_full_fit": s.full_fits.select(*study.FULL_FIT_COLS),
        "walk_forward_fit_parameters": fits_all.select(
            "universe_id", "factor", "scheme", "fold", "nobs", "const", "phi", "omega", "alpha", "beta", "loglik",
            "last_resid", "last_var", "converged"),
        "daily_walk_forward_forecasts": s.daily_forecasts,
        "daily_backtest_metrics": study.E.horizon_metrics(s.daily_forecasts, [*keys, "horizon"]),
        "expanding_forecasts": s.expanding_forecasts,
        "weekly_walk_forward_forecasts": s.weekly_forecasts,
        "forecast_numeric_metrics": study.E.numeric_metrics(ex.unionByName(wk), [*keys, "scheme"], "pred", "actual",
                                                            "d"),
    }
    rows = []
    for name in STUDY_TABLES:
        written = write_table(tables[name], f"{out}/{name}")
        rows.append((name, written.count(), None))
    return spark.createDataFrame(rows, RUN_SCHEMA).drop("changed")


def backtest_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility study: write every result table once and report row counts."""
    return run_backtest_study(spark, data_dir)
