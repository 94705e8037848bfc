"""Unit-root and volatility-clustering tests run per series.

Each test needs a small least-squares fit on one series, so it runs as a
grouped pandas job keyed by the series; a series is one market-factor calendar,
bounded by the time span.  The AR(1) fit is pure SQL aggregates.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sectorlens.functions.distributions import chi2_sf, f_sf, normal_cdf
from sectorlens.operators.grouping import group_keys, spread
from sectorlens.sources.shipping import ship_package

# MacKinnon (1994) response-surface p-value approximation, constant-only
# Dickey-Fuller regression: polynomial coefficients in tau for small and large
# p-values, the switch point, and the bounds outside which p is 0 or 1.
ADF_SMALLP = (2.1659, 1.4412, 0.038269)
ADF_LARGEP = (1.7339, 0.93202, -0.12745, -0.010368)
ADF_TAU_STAR, ADF_TAU_MIN, ADF_TAU_MAX = -1.61, -18.83, 2.74
# MacKinnon (2010) finite-sample critical values, constant only:
# crit = b0 + b1/m + b2/m^2 + b3/m^3 at the 1% and 5% levels.
ADF_CRIT_1 = (-3.43035, -6.5393, -16.786, -79.433)
ADF_CRIT_5 = (-2.86154, -2.8903, -4.234, -40.040)


def _ols(y: np.ndarray, X: np.ndarray):
    beta, _res, rank, _sv = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    return beta, float(resid @ resid), int(rank)


def adf_pvalue(tau: float) -> float:
    if tau > ADF_TAU_MAX:
        return 1.0
    if tau < ADF_TAU_MIN:
        return 0.0
    coef = ADF_SMALLP if tau <= ADF_TAU_STAR else ADF_LARGEP
    return normal_cdf(sum(c * tau ** i for i, c in enumerate(coef)))


def adf_critical(m: int, coef: tuple) -> float:
    return coef[0] + coef[1] / m + coef[2] / m ** 2 + coef[3] / m ** 3


def adf_test(x: np.ndarray) -> dict:
    """Augmented Dickey-Fuller with a constant and AIC lag choice.

    Lags 0..maxlag are compared on the common sample maxlag allows; the chosen
    lag is refitted on all usable rows.  Returns nulls when too short.
    """
    null = dict(lags=None, nobs=None, stat=None, p_value=None, crit_1=None, crit_5=None, stationary=None)
    x = np.asarray(x, dtype="float64")
    N = len(x)
    if N < 4:
        return null
    maxlag = min(int(math.ceil(12.0 * (N / 100.0) ** 0.25)), N // 2 - 2)
    if maxlag < 0:
        return null
    dx = np.diff(x)

    def design(p: int, start: int):
        rows = np.arange(start, N - 1)
        cols = [np.ones(len(rows)), x[rows]] + [dx[rows - j] for j in range(1, p + 1)]
        return dx[rows], np.column_stack(cols)

    best = None
    for p in range(maxlag + 1):
        y, X = design(p, maxlag)
        n = len(y)
        if n <= X.shape[1]:
            continue
        _b, ssr, rank = _ols(y, X)
        if ssr <= 0:
            continue
        aic = 2.0 * rank + n * (math.log(2 * math.pi) + math.log(ssr / n) + 1.0)
        if best is None or aic < best[0]:
            best = (aic, p)
    if best is None:
        return null
    p = best[1]
    y, X = design(p, p)
    m, k = X.shape
    if m <= k:
        return null
    beta, ssr, _rank = _ols(y, X)
    sigma2 = ssr / (m - k)
    try:
        cov = sigma2 * np.linalg.inv(X.T @ X)
    except np.linalg.LinAlgError:
        return null
    se = math.sqrt(cov[1, 1]) if cov[1, 1] > 0 else float("nan")
    if not np.isfinite(se) or se == 0:
        return null
    tau = float(beta[1] / se)
    pv = adf_pvalue(tau)
    return dict(lags=p, nobs=m, stat=tau, p_value=pv, crit_1=adf_critical(m, ADF_CRIT_1),
                crit_5=adf_critical(m, ADF_CRIT_5), stationary=pv < 0.05)


def arch_lm_test(resid: np.ndarray, q: int = 10) -> dict:
    """Engle's ARCH-LM: regress e^2 on a constant and q of its lags."""
    null = dict(nobs=None, lm=None, lm_p=None, f=None, f_p=None, arch_effect=None)
    e2 = np.asarray(resid, dtype="float64") ** 2
    m = len(e2) - q
    if m <= q + 1:
        return null
    y = e2[q:]
    X = np.column_stack([np.ones(m)] + [e2[q - j:len(e2) - j] for j in range(1, q + 1)])
    _b, ssr, _rank = _ols(y, X)
    sst = float(((y - y.mean()) ** 2).sum())
    if sst <= 0:
        return null
    r2 = 1.0 - ssr / sst
    lm = m * r2
    f = (r2 / q) / ((1.0 - r2) / (m - q - 1)) if r2 < 1 else float("inf")
    lm_p = chi2_sf(lm, q)
    return dict(nobs=m, lm=lm, lm_p=lm_p, f=f, f_p=f_sf(f, q, m - q - 1), arch_effect=lm_p < 0.05)


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and not np.isfinite(v):
        return None
    return v


ADF_FIELDS = [("lags", T.IntegerType()), ("nobs", T.IntegerType()), ("stat", T.DoubleType()),
              ("p_value", T.DoubleType()), ("crit_1", T.DoubleType()), ("crit_5", T.DoubleType()),
              ("stationary", T.BooleanType())]


def adf_report(series: DataFrame, keys: list[str], value: str = "value", order: str = "pos") -> DataFrame:
    """ADF on each series ('level') and on its first differences ('diff')."""
    ship_package(series.sparkSession)
    key_fields = [f for f in series.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [T.StructField("form", T.StringType())]
                          + [T.StructField(n, t) for n, t in ADF_FIELDS])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        y = pdf[value].astype("float64").to_numpy()
        rows = []
        for form, x in (("level", y), ("diff", np.diff(y))):
            res = adf_test(x)
            rows.append({**{k: pdf[k].iloc[0] for k in keys}, "form": form,
                         **{n: _none(res[n]) for n, _ in ADF_FIELDS}})
        return pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    return spread(series.select(*keys, order, value), keys).groupBy(*group_keys(keys)).applyInPandas(run, schema)


ARCH_FIELDS = [("nobs", T.IntegerType()), ("lm", T.DoubleType()), ("lm_p", T.DoubleType()),
               ("f", T.DoubleType()), ("f_p", T.DoubleType()), ("arch_effect", T.BooleanType())]


def arch_lm_report(resid: DataFrame, keys: list[str], value: str = "resid", order: str = "trade_date",
                   lags: int = 10) -> DataFrame:
    """ARCH-LM per series of residuals."""
    ship_package(resid.sparkSession)
    key_fields = [f for f in resid.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [T.StructField(n, t) for n, t in ARCH_FIELDS])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        res = arch_lm_test(pdf[value].astype("float64").to_numpy(), lags)
        row = {**{k: pdf[k].iloc[0] for k in keys}, **{n: _none(res[n]) for n, _ in ARCH_FIELDS}}
        return pd.DataFrame([row], columns=[f.name for f in schema.fields])

    return spread(resid.select(*keys, order, value), keys).groupBy(*group_keys(keys)).applyInPandas(run, schema)


def ar1_residuals(series: DataFrame, keys: list[str], value: str = "value", order: str = "pos") -> DataFrame:
    """OLS AR(1) per series in SQL aggregates; residuals for t >= 1 with their mean and std.

    Series with fewer than 3 rows or a constant value give no rows.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    pairs = series.withColumn("_prev", F.lag(value, 1).over(w)).filter(F.col("_prev").isNotNull())
    fit = pairs.groupBy(*keys).agg(
        F.regr_intercept(F.col(value), F.col("_prev")).alias("const"),
        F.regr_slope(F.col(value), F.col("_prev")).alias("phi"),
        F.count(F.lit(1)).alias("_m"),
    ).filter((F.col("_m") >= 2) & F.col("phi").isNotNull())
    res = pairs.join(fit, keys).withColumn("resid", F.col(value) - F.col("const") - F.col("phi") * F.col("_prev"))
    wk = Window.partitionBy(*keys)
    return res.select(
        *keys, "trade_date", "resid", (F.col("resid") * F.col("resid")).alias("resid_sq"), "const", "phi",
        F.avg("resid").over(wk).alias("resid_mean"), F.stddev_samp("resid").over(wk).alias("resid_std"),
    )
