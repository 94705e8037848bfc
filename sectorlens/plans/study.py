"""The volatility study: model series, diagnostics, GARCH fits, backtests and scores.

Model series are the cross-sector dispersion of each (market, factor): a raw
and a 3-row smoothed variant after a two-year warm-up, and a weekly series of
the smoothed one.  Parallelism comes from the number of series and folds;
each series is bounded by the (fixed) time span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlens.config import (
    DAILY_HORIZONS,
    DAILY_TEST,
    FORECAST_STEPS,
    MODEL_SCALE,
    SMOOTH_ROWS,
    TREND_SPANS,
    WARMUP_ROWS,
    WEEKLY_TEST,
)
from sectorlens.functions.dates import week_ending_friday
from sectorlens.functions.stats import sign_int
from sectorlens.operators import evaluate as E
from sectorlens.operators.acf import autocorrelation, partial_autocorrelation
from sectorlens.operators.diagnostics import adf_report, ar1_residuals, arch_lm_report
from sectorlens.operators.ewma import recursive_ewma_spans
from sectorlens.operators.folds import daily_folds, expanding_folds, weekly_folds, with_origin_date
from sectorlens.operators.garch import (
    FIT_FIELDS,
    SCOUTS,
    STARTS,
    WIDE_STARTS,
    fit_folds,
    fit_series,
    forecast_columns,
    standardized_residuals,
    with_robust_errors,
)
from sectorlens.operators.grouping import GID, spread
from sectorlens.operators.windows import dealt_by_series, moving_average, series_window, with_position
from sectorlens.plans.dashboard import FACTOR_KEYS, Tables, _dispersion
from sectorlens.sources.store import store_panel

SERIES_KEYS = ["universe_id", "factor", "variant"]


# ---------------------------------------------------------------- series


def model_input_series_frame(dispersion: DataFrame, warmup: int = WARMUP_ROWS,
                             smooth_rows: int = SMOOTH_ROWS) -> DataFrame:
    """Raw and smoothed dispersion series after the warm-up, renumbered from 0; ``dispersion`` is a stored table."""
    d = dealt_by_series(dispersion.select(*FACTOR_KEYS, "trade_date", "z_std"), FACTOR_KEYS)
    d = with_position(d, FACTOR_KEYS, name="_row")
    d = d.withColumn("_smooth", moving_average(F.col("z_std"), FACTOR_KEYS, smooth_rows))
    both = d.select(
        *FACTOR_KEYS, "trade_date", "_row",
        F.explode(F.array(
            F.struct(F.lit("raw").alias("variant"), F.col("z_std").alias("value")),
            F.struct(F.lit("smoothed").alias("variant"), F.col("_smooth").alias("value")),
        )).alias("v"),
    ).select(*FACTOR_KEYS, "v.variant", "trade_date", "_row", "v.value")
    kept = both.filter((F.col("_row") >= warmup) & F.col("value").isNotNull())
    return with_position(kept, SERIES_KEYS).select(*SERIES_KEYS, "trade_date", "pos", "value")


def weekly_series_frame(model_series: DataFrame) -> DataFrame:
    """Last smoothed value per Saturday-to-Friday week, labelled by its Friday."""
    s = model_series.filter(F.col("variant") == "smoothed")
    weeks = s.groupBy(*FACTOR_KEYS, week_ending_friday(F.col("trade_date")).alias("week_end")).agg(
        F.max_by("value", "trade_date").alias("value")
    )
    return with_position(weeks, FACTOR_KEYS, order="week_end").select(*FACTOR_KEYS, "week_end", "pos", "value")


def weekly_as_model_series(weekly: DataFrame) -> DataFrame:
    return weekly.select(*FACTOR_KEYS, F.lit("weekly").alias("variant"),
                         F.col("week_end").alias("trade_date"), "pos", "value")


def describe_frame(series: DataFrame, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per series.

    Exact quartiles interpolate between order statistics; the approximate form
    uses ``percentile_approx`` (rank error at most n / accuracy), for very many series.
    """
    q = (F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy) if approx
         else F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))))
    return series.groupBy(*SERIES_KEYS).agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), q.alias("_q"), F.max("value").alias("max"),
    ).select(*SERIES_KEYS, "n", "mean", "std", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
             F.col("_q")[2].alias("q75"), "max")


def ewma_trend_frame(dispersion: DataFrame, spans=TREND_SPANS) -> DataFrame:
    return recursive_ewma_spans(dispersion.select(*FACTOR_KEYS, "trade_date", "z_std"), FACTOR_KEYS, "z_std",
                                tuple(spans))


# ---------------------------------------------------------------- fits


def full_fit_frame(series: DataFrame) -> DataFrame:
    """One AR(1)-GARCH(1,1) fit per whole model series, with criteria."""
    fits = fit_series(series, SERIES_KEYS)
    L = F.col("loglik")
    persistence = F.col("alpha") + F.col("beta")
    return fits.withColumn("persistence", persistence).withColumn("stable", persistence < 1).withColumn(
        "aic", -2 * L + 10
    ).withColumn("bic", -2 * L + 5 * F.log(F.col("nobs").cast("double")))


FULL_FIT_COLS = ["universe_id", "factor", "variant", "nobs", "const", "phi", "omega", "alpha", "beta",
                 "persistence", "stable", "loglik", "aic", "bic", "converged"]


def coefficient_table(fits: DataFrame) -> DataFrame:
    """Estimate, robust standard error, p-value and stars per fitted parameter."""
    params = ["const", "phi", "omega", "alpha", "beta"]
    long = fits.filter(F.col("converged")).select(
        *SERIES_KEYS,
        F.explode(F.array(*[
            F.struct(F.lit(p).alias("parameter"), F.col(p).alias("estimate"), F.col(f"se_{p}").alias("std_error"),
                     F.col(f"p_{p}").alias("p_value")) for p in params
        ])).alias("c"),
    ).select(*SERIES_KEYS, "c.*")
    stars = (F.when(F.col("p_value") < 0.01, "***").when(F.col("p_value") < 0.05, "**")
             .when(F.col("p_value") < 0.1, "*").otherwise(""))
    return long.withColumn("stars", stars)


def forecast_path_frame(fits: DataFrame, series: DataFrame, steps: int = FORECAST_STEPS,
                        scale: float = MODEL_SCALE) -> DataFrame:
    last = series.groupBy(*SERIES_KEYS).agg(F.max("trade_date").alias("origin_date"))
    f = fits.filter(F.col("converged")).join(last, SERIES_KEYS).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step")
    )
    mu, var = forecast_columns(F.col("step"))
    return f.select(*SERIES_KEYS, "origin_date", F.col("step").cast("int").alias("step"),
                    (mu / scale).alias("pred_mean"), (F.sqrt(var) / scale).alias("pred_vol"))


def fold_plan_frame(series: DataFrame, weekly_series: DataFrame, schemes=("daily", "expanding", "weekly")) -> DataFrame:
    parts = []
    raw = series.filter(F.col("variant") == "raw")
    smooth = series.filter(F.col("variant") == "smoothed")
    if "daily" in schemes:
        parts.append(with_origin_date(daily_folds(raw, SERIES_KEYS), raw, SERIES_KEYS, "trade_date"))
    if "expanding" in schemes:
        parts.append(with_origin_date(expanding_folds(smooth, SERIES_KEYS), smooth, SERIES_KEYS, "trade_date"))
    if "weekly" in schemes:
        w = weekly_as_model_series(weekly_series)
        parts.append(with_origin_date(weekly_folds(w, SERIES_KEYS), w, SERIES_KEYS, "trade_date"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*SERIES_KEYS, "scheme", "fold", "train_start", "train_end", "test_start", "test_end",
                      "origin_date", "n")


# Folds in a task, and how each is searched; expanding folds are long, and a row longer than the one before.
SEARCHES = {"daily": (24, {"starts": WIDE_STARTS}), "expanding": (400, {"starts": STARTS, "scouts": SCOUTS}),
            "weekly": (32, {"starts": WIDE_STARTS})}


def fold_fits_frame(series: DataFrame, plan: DataFrame, scheme: str) -> DataFrame:
    block, search = SEARCHES[scheme]
    fits = fit_folds(series, plan.filter(F.col("scheme") == scheme), SERIES_KEYS, block, **search)
    return fits.select(*SERIES_KEYS, "scheme", "fold", *FIT_FIELDS)


def _values_at(series: DataFrame, pos_col: str, prefix: str) -> DataFrame:
    return series.select(*[F.col(k).alias(f"{prefix}{k}") for k in SERIES_KEYS],
                         F.col("pos").alias(f"{prefix}pos"), F.col("trade_date").alias(f"{prefix}date"),
                         F.col("value").alias(f"{prefix}value"))


def _join_at(df: DataFrame, series: DataFrame, pos_expr, prefix: str, how: str = "left") -> DataFrame:
    s = _values_at(series, "pos", prefix)
    cond = [df[k] == s[f"{prefix}{k}"] for k in SERIES_KEYS] + [pos_expr == s[f"{prefix}pos"]]
    return df.join(s, cond, how).drop(*[f"{prefix}{k}" for k in SERIES_KEYS], f"{prefix}pos")


def fitted_folds(plan: DataFrame, fits: DataFrame, scheme: str) -> DataFrame:
    """Folds of ``scheme`` with their fits, spread over tasks: forecasts are much work for few rows."""
    keys = [*SERIES_KEYS, "scheme", "fold"]
    return spread(plan.filter(F.col("scheme") == scheme).join(fits.drop("nobs"), keys), keys).drop(GID)


def daily_forecasts_frame(series: DataFrame, plan: DataFrame, fits: DataFrame,
                          horizons=DAILY_HORIZONS, test: int = DAILY_TEST, scale: float = MODEL_SCALE) -> DataFrame:
    folds = fitted_folds(plan, fits, "daily")
    k = F.explode(F.sequence(F.lit(0), F.lit(test - 1))).alias("k")
    h = F.explode(F.array(*[F.lit(x) for x in horizons])).alias("horizon")
    rows = folds.select("*", k).select("*", h).filter(
        (F.col("k") + F.col("horizon") <= test)
        & (F.col("test_start") + F.col("k") + F.col("horizon") - 1 < F.col("n"))
    ).withColumn("step", (F.col("k") + F.col("horizon")).cast("int"))
    mu, var = forecast_columns(F.col("step"))
    rows = rows.withColumn("pred_mean", mu / scale).withColumn("pred_vol", F.sqrt(var) / scale)
    rows = _join_at(rows, series, F.col("test_start") + F.col("k"), "c_")
    rows = _join_at(rows, series, F.col("test_start") + F.col("k") + F.col("horizon") - 1, "a_")
    rows = _join_at(rows, series, F.col("train_end") - 1, "o_")
    return rows.select(
        "universe_id", "factor", "fold", F.col("horizon").cast("int").alias("horizon"), "step",
        F.col("c_date").alias("trade_date"), F.col("o_date").alias("origin_date"),
        F.col("a_date").alias("target_date"), "pred_mean", "pred_vol", F.col("a_value").alias("actual"),
        F.col("c_value").alias("current"), F.col("o_value").alias("origin_value"),
    )


def expanding_forecasts_frame(series: DataFrame, plan: DataFrame, fits: DataFrame,
                              scale: float = MODEL_SCALE) -> DataFrame:
    folds = fitted_folds(plan, fits, "expanding")
    mu, var = forecast_columns(F.lit(1))
    rows = folds.withColumn("_mu", mu).withColumn("_var", var)
    rows = _join_at(rows, series, F.col("test_start"), "a_")
    return rows.select(
        "universe_id", "factor", F.col("a_date").alias("trade_date"),
        F.col("_mu").alias("pred_mean_scaled"), F.sqrt("_var").alias("pred_vol_scaled"),
        (F.col("_mu") / scale).alias("pred_mean"), F.col("a_value").alias("actual"),
    )


def weekly_forecasts_frame(weekly_series: DataFrame, plan: DataFrame, fits: DataFrame,
                           test: int = WEEKLY_TEST, scale: float = MODEL_SCALE) -> DataFrame:
    w = weekly_as_model_series(weekly_series)
    folds = fitted_folds(plan, fits, "weekly")
    rows = folds.select("*", F.explode(F.sequence(F.lit(0), F.lit(test - 1))).alias("k")).withColumn(
        "step", (F.col("k") + 1).cast("int"))
    mu, var = forecast_columns(F.col("step"))
    rows = rows.withColumn("pred", mu / scale).withColumn("vol", F.sqrt(var) / scale)
    rows = _join_at(rows, w, F.col("test_start") + F.col("k"), "a_")
    rows = _join_at(rows, w, F.col("test_start") + F.col("k") - 1, "p_")
    return rows.select(
        "universe_id", "factor", "fold", "step", F.col("a_date").alias("week_end"), "pred", "vol",
        F.col("a_value").alias("actual"), F.col("p_value").alias("prev_actual"),
    )


def regime_pairs(expanding: DataFrame, series: DataFrame) -> DataFrame:
    """Expanding forecasts paired with the raw series on the same date, with change directions."""
    raw = series.filter(F.col("variant") == "raw").select(*FACTOR_KEYS, "trade_date", F.col("value").alias("raw"))
    p = expanding.select(*FACTOR_KEYS, "trade_date", "pred_mean").join(raw, [*FACTOR_KEYS, "trade_date"])
    w = series_window(FACTOR_KEYS)
    return p.withColumn("actual_dir", sign_int(F.col("raw") - F.lag("raw", 1).over(w))).withColumn(
        "pred_dir", sign_int(F.col("pred_mean") - F.lag("pred_mean", 1).over(w))
    ).withColumn("hit", F.coalesce(F.col("pred_dir") == F.col("actual_dir"), F.lit(False)))


def regime_accuracy_frame(pairs: DataFrame, useful_above: float = 0.52) -> DataFrame:
    med = pairs.groupBy(*FACTOR_KEYS).agg(F.median("raw").alias("median"))
    p = pairs.join(med, FACTOR_KEYS)
    has = F.col("actual_dir").isNotNull()
    hit = F.col("hit").cast("double")
    return p.groupBy(*FACTOR_KEYS, "median").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(has).alias("n_pairs"),
        F.avg(F.when(has, hit)).alias("dir_acc"),
        F.avg(F.when(has & (F.col("raw") >= F.col("median")), hit)).alias("dir_acc_high"),
        F.avg(F.when(has & (F.col("raw") < F.col("median")), hit)).alias("dir_acc_low"),
        E.safe_corr(F.col("pred_mean"), F.col("raw")).alias("corr"),
    ).select(*FACTOR_KEYS, "n", "n_pairs", "dir_acc", "dir_acc_high", "dir_acc_low", "median", "corr",
             (F.col("dir_acc") > useful_above).alias("useful"))


def skill_by_lead_frame(daily: DataFrame, expanding: DataFrame, weekly: DataFrame, series: DataFrame) -> DataFrame:
    """Errors of each backtest's forecasts and of assuming no change, by steps ahead.

    No change means the value at the last row a fold was trained on, for all its steps.
    """
    columns = [*FACTOR_KEYS, "scheme", "step", "pred", "actual", "naive"]
    d = daily.where("horizon = 1").select(*FACTOR_KEYS, F.lit("daily").alias("scheme"), "step", F.col("pred_mean").alias("pred"),
                                          "actual", F.col("origin_value").alias("naive"))
    before = series.where("variant = 'smoothed'").select(
        *FACTOR_KEYS, "trade_date", F.lag("value").over(series_window(FACTOR_KEYS)).alias("naive"))
    e = expanding.join(before, [*FACTOR_KEYS, "trade_date"]).select(
        *FACTOR_KEYS, F.lit("expanding").alias("scheme"), F.lit(1).alias("step"), F.col("pred_mean").alias("pred"), "actual", "naive")
    first = weekly.where("step = 1").select(*FACTOR_KEYS, "fold", F.col("prev_actual").alias("naive"))
    w = weekly.join(first, [*FACTOR_KEYS, "fold"]).withColumn("scheme", F.lit("weekly")).select(columns)
    error, naive_error = F.col("actual") - F.col("pred"), F.col("actual") - F.col("naive")
    return d.unionByName(e).unionByName(w).where("pred is not null and actual is not null") \
        .groupBy(*FACTOR_KEYS, "scheme", "step").agg(
            F.count("*").alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"),
            F.sqrt(F.avg(naive_error * naive_error)).alias("naive_rmse"),
            F.avg((F.abs(error) < F.abs(naive_error)).cast("double")).alias("closer_share")) \
        .select(*FACTOR_KEYS, "scheme", "step", "n", "rmse", "naive_rmse",
                F.when(F.col("naive_rmse") > 0, 1 - F.pow(F.col("rmse") / F.col("naive_rmse"), 2)).alias("skill"), "closer_share")


def weekly_directions(weekly_fc: DataFrame) -> DataFrame:
    return weekly_fc.withColumn("pred_dir", sign_int(F.col("pred") - F.col("prev_actual"))).withColumn(
        "actual_dir", sign_int(F.col("actual") - F.col("prev_actual")))


def residual_sources(ar1: DataFrame, std_resid: DataFrame, weekly_fc: DataFrame | None) -> DataFrame:
    """Long ``(universe_id, factor, variant, source, trade_date, x)`` of residual series."""
    a = ar1.select(*SERIES_KEYS, F.lit("ar1_sq").alias("source"), "trade_date", F.col("resid_sq").alias("x"))
    s1 = std_resid.select(*SERIES_KEYS, F.lit("std_resid").alias("source"), "trade_date", F.col("std_resid").alias("x"))
    s2 = std_resid.select(*SERIES_KEYS, F.lit("std_resid_sq").alias("source"), "trade_date",
                          F.col("std_resid_sq").alias("x"))
    out = a.unionByName(s1).unionByName(s2)
    if weekly_fc is None:
        return out
    wk = weekly_fc.select(*FACTOR_KEYS, F.lit("weekly").alias("variant"), F.lit("weekly_error").alias("source"),
                          F.col("week_end").alias("trade_date"), (F.col("actual") - F.col("pred")).alias("x"))
    return out.unionByName(wk)


def residual_autocorrelation_frame(sources: DataFrame) -> DataFrame:
    keys = [*SERIES_KEYS, "source"]
    long_lags = autocorrelation(sources.filter(F.col("source") != "weekly_error"), keys, "x", 40,
                                order="trade_date", include_zero=False)
    short_lags = autocorrelation(sources.filter(F.col("source") == "weekly_error"), keys, "x", 20,
                                 order="trade_date", include_zero=False)
    return long_lags.unionByName(short_lags).select(
        *keys, "lag", "acf", "band", (F.abs("acf") <= F.col("band")).alias("inside")
    )


def checklist_frame(adf: DataFrame, arch: DataFrame, full: DataFrame, resid_acf: DataFrame,
                    series_keys: DataFrame) -> DataFrame:
    st = adf.filter(F.col("form") == "level").select(*SERIES_KEYS, "stationary")
    ar = arch.select(*SERIES_KEYS, "arch_effect")
    fs = full.select(*SERIES_KEYS, F.when(F.col("converged"), F.col("stable")).alias("stable"))
    out = resid_acf.filter(F.col("lag").between(1, 40)).groupBy(*SERIES_KEYS).agg(
        F.count_if((F.col("source") == "std_resid") & ~F.col("inside")).alias("acf_outside"),
        F.count_if((F.col("source") == "std_resid_sq") & ~F.col("inside")).alias("acf_sq_outside"),
    )
    j = series_keys.join(st, SERIES_KEYS, "left").join(ar, SERIES_KEYS, "left").join(fs, SERIES_KEYS, "left") \
        .join(out, SERIES_KEYS, "left")
    acf_o = F.coalesce("acf_outside", F.lit(0)).cast("bigint")
    acf_sq = F.coalesce("acf_sq_outside", F.lit(0)).cast("bigint")
    passed = F.coalesce(F.col("stationary") & F.col("arch_effect") & F.col("stable") & (acf_o == 0) & (acf_sq == 0),
                        F.lit(False))
    return j.select(*SERIES_KEYS, "stationary", "arch_effect", "stable", acf_o.alias("acf_outside"),
                    acf_sq.alias("acf_sq_outside"), passed.alias("passed"))


# ---------------------------------------------------------------- jobs


class Study:
    """Lazily built intermediate tables of one study over one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.t = Tables(spark, data_dir)
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build, keep: bool = True):
        """Build ``name`` once; ``keep`` writes it to the shared folder and reads it back."""
        if name not in self._cache:
            df = build()
            self._cache[name] = store_panel(df, f"study_{name}") if keep else df
        return self._cache[name]

    @property
    def dispersion(self):
        return self._get("dispersion", lambda: _dispersion(self.t))

    @property
    def series(self):
        return self._get("series", lambda: model_input_series_frame(self.dispersion))

    @property
    def weekly(self):
        return self._get("weekly", lambda: weekly_series_frame(self.series))

    def plan(self, schemes=("daily", "expanding", "weekly")):
        return fold_plan_frame(self.series, self.weekly, schemes)

    def fits(self, scheme):
        def build():
            data = weekly_as_model_series(self.weekly) if scheme == "weekly" else self.series
            return fold_fits_frame(data, self.plan((scheme,)), scheme)
        return self._get(f"fits_{scheme}", build)

    @property
    def full_fits(self):
        return self._get("full_fits", lambda: full_fit_frame(self.series))

    @property
    def daily_forecasts(self):
        return self._get("daily_fc", lambda: daily_forecasts_frame(self.series, self.plan(("daily",)),
                                                                   self.fits("daily")))

    @property
    def expanding_forecasts(self):
        return self._get("exp_fc", lambda: expanding_forecasts_frame(self.series, self.plan(("expanding",)),
                                                                     self.fits("expanding")))

    @property
    def weekly_forecasts(self):
        return self._get("wk_fc", lambda: weekly_forecasts_frame(self.weekly, self.plan(("weekly",)),
                                                                 self.fits("weekly")))

    @property
    def ar1(self):
        return self._get("ar1", lambda: ar1_residuals(self.series, SERIES_KEYS), keep=False)

    @property
    def std_resid(self):
        return self._get("std_resid", lambda: standardized_residuals(self.series, self.full_fits, SERIES_KEYS))


def model_input_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and 3-row smoothed dispersion series after the 504-row warm-up."""
    return Study(spark, data_dir).series


def weekly_dispersion_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last smoothed dispersion of each Saturday-to-Friday week, labelled by its Friday."""
    return Study(spark, data_dir).weekly


def describe_model_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, extremes and exact quartiles of every model series."""
    return describe_frame(Study(spark, data_dir).series)


def approx_describe_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``describe_model_series`` with approximate quartiles, for very many series."""
    return describe_frame(Study(spark, data_dir).series, approx=True)


def dispersion_stationarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """ADF test with AIC lag choice on each model series and its first differences."""
    return adf_report(Study(spark, data_dir).series, SERIES_KEYS)


def ar1_residuals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residuals of a least-squares AR(1) fit to each model series."""
    return Study(spark, data_dir).ar1


def dispersion_arch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engle's ARCH-LM test on the AR(1) residuals of each model series."""
    return arch_lm_report(Study(spark, data_dir).ar1, SERIES_KEYS)


def series_autocorrelation(spark: SparkSession, data_dir: str, max_lag: int = 60) -> DataFrame:
    """ACF of each model series to 60 lags with its Bartlett band."""
    return autocorrelation(Study(spark, data_dir).series, SERIES_KEYS, "value", max_lag).select(
        *SERIES_KEYS, "lag", "acf", "band")


def series_partial_autocorrelation(spark: SparkSession, data_dir: str, max_lag: int = 60) -> DataFrame:
    """Yule-Walker PACF of each model series to 60 lags with its band."""
    acf = autocorrelation(Study(spark, data_dir).series, SERIES_KEYS, "value", max_lag)
    return partial_autocorrelation(acf, SERIES_KEYS)


def ewma_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive EWMAs of the daily dispersion for spans 20, 60 and 200."""
    return ewma_trend_frame(Study(spark, data_dir).dispersion)


def garch_full_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood AR(1)-GARCH(1,1) of each whole model series."""
    return Study(spark, data_dir).full_fits.select(*FULL_FIT_COLS)


def garch_coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, robust p-value and significance stars per fitted parameter."""
    s = Study(spark, data_dir)
    return coefficient_table(with_robust_errors(s.full_fits, s.series, SERIES_KEYS))


def garch_standardized_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised residuals of each whole-series fit and their squares."""
    return Study(spark, data_dir).std_resid


def garch_forecast_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and volatility 1 to 21 steps after each whole-series fit."""
    s = Study(spark, data_dir)
    return forecast_path_frame(s.full_fits, s.series)


def walk_forward_fold_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test positions of every daily, expanding and weekly fold."""
    return Study(spark, data_dir).plan().drop("n")


def walk_forward_fit_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent fits of every fold of every backtest scheme."""
    s = Study(spark, data_dir)
    out = s.fits("daily").unionByName(s.fits("expanding")).unionByName(s.fits("weekly"))
    return out.select("universe_id", "factor", "scheme", "fold", "nobs", "const", "phi", "omega", "alpha",
                      "beta", "loglik", "last_resid", "last_var", "converged")


def daily_walk_forward_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 252/21 backtest of the raw dispersion at horizons 1, 5 and 21."""
    return Study(spark, data_dir).daily_forecasts


def expanding_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step expanding-window forecasts over the last 20% of the smoothed series."""
    return Study(spark, data_dir).expanding_forecasts


def weekly_walk_forward_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 52/4 weekly backtest, complete folds only."""
    return Study(spark, data_dir).weekly_forecasts


def weekly_direction_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly direction hit rate with an exact one-sided binomial test."""
    d = E.direction_hit_rate(weekly_directions(Study(spark, data_dir).weekly_forecasts), FACTOR_KEYS)
    return d.select(*FACTOR_KEYS, "n", "hits", "accuracy", "p_value", (F.col("p_value") < 0.05).alias("significant"))


def daily_backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors, correlation and direction agreement per series and horizon."""
    return E.horizon_metrics(Study(spark, data_dir).daily_forecasts, [*FACTOR_KEYS, "horizon"])


def forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% intervals around each daily forecast and whether the actual fell inside."""
    return E.prediction_bands(Study(spark, data_dir).daily_forecasts).select(
        *FACTOR_KEYS, "fold", "horizon", "trade_date", "pred_mean", "lower", "upper", "actual", "inside")


SIGNAL_COLS = [*FACTOR_KEYS, "fold", "horizon", "trade_date", "delta", "z", "pred_dir", "actual_dir",
               "significant", "correct"]


def forecast_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed signal, directions, significance and correctness of each daily forecast."""
    return E.forecast_signals(Study(spark, data_dir).daily_forecasts).select(*SIGNAL_COLS)


def _h21_signals(spark, data_dir):
    return E.forecast_signals(Study(spark, data_dir).daily_forecasts).filter(
        (F.col("horizon") == 21) & F.col("z").isNotNull())


def signal_direction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction accuracy of strong and weak 21-step signals with a binomial test."""
    s = _h21_signals(spark, data_dir).withColumn(
        "strength", F.when(F.col("significant"), "strong").otherwise("weak"))
    return E.direction_hit_rate(s, [*FACTOR_KEYS, "strength"])


def signal_bin_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct 21-step direction calls per |z| bin."""
    s = _h21_signals(spark, data_dir)
    label, order = E.signal_bin(F.abs(F.col("z")))
    return s.withColumn("bin", label).withColumn("bin_order", order).filter(F.col("bin").isNotNull()).groupBy(
        *FACTOR_KEYS, "bin", "bin_order").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("correct").cast("double")).alias("accuracy"))


def forecast_residual_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """30-bin histogram of forecast errors per series and horizon."""
    f = Study(spark, data_dir).daily_forecasts.withColumn("resid", F.col("actual") - F.col("pred_mean"))
    return E.histogram(f, [*FACTOR_KEYS, "horizon"], "resid", bins)


def forecast_numeric_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the expanding and weekly forecasts."""
    s = Study(spark, data_dir)
    keys = [*FACTOR_KEYS, "scheme"]
    ex = s.expanding_forecasts.select(*FACTOR_KEYS, F.lit("expanding").alias("scheme"),
                                      F.col("pred_mean").alias("pred"), "actual", F.col("trade_date").alias("d"))
    wk = s.weekly_forecasts.select(*FACTOR_KEYS, F.lit("weekly").alias("scheme"), "pred", "actual",
                                   F.col("week_end").alias("d"))
    return E.numeric_metrics(ex.unionByName(wk), keys, "pred", "actual", "d")


def forecast_skill_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the forecasts of the three backtests beat assuming no change, by steps ahead."""
    s = Study(spark, data_dir)
    return skill_by_lead_frame(s.daily_forecasts, s.expanding_forecasts, s.weekly_forecasts, s.series)


def expanding_regime_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction calls of the smoothed forecasts against the raw dispersion, by regime."""
    s = Study(spark, data_dir)
    return regime_accuracy_frame(regime_pairs(s.expanding_forecasts, s.series))


def direction_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, whether the forecast direction matched, for expanding and weekly backtests."""
    s = Study(spark, data_dir)
    ex = regime_pairs(s.expanding_forecasts, s.series).select(
        *FACTOR_KEYS, F.lit("expanding").alias("scheme"), "trade_date", "pred_dir", "actual_dir", "hit")
    wk = weekly_directions(s.weekly_forecasts).filter((F.col("pred_dir") != 0) & (F.col("actual_dir") != 0)).select(
        *FACTOR_KEYS, F.lit("weekly").alias("scheme"), F.col("week_end").alias("trade_date"), "pred_dir",
        "actual_dir", (F.col("pred_dir") == F.col("actual_dir")).alias("hit"))
    return ex.unionByName(wk)


def residual_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACF with bands of AR(1) squared residuals, standardised residuals and weekly errors."""
    s = Study(spark, data_dir)
    return residual_autocorrelation_frame(residual_sources(s.ar1, s.std_resid, s.weekly_forecasts))


def model_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stationary, clustering present, stable fit and white standardised residuals per series."""
    s = Study(spark, data_dir)
    adf = adf_report(s.series, SERIES_KEYS)
    arch = arch_lm_report(s.ar1, SERIES_KEYS)
    racf = residual_autocorrelation_frame(residual_sources(s.ar1, s.std_resid, None))
    keys = s.series.select(*SERIES_KEYS).distinct()
    return checklist_frame(adf, arch, s.full_fits, racf, keys)
