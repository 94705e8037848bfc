"""AR(1) models with changing variance as Spark jobs: fits, residuals and forecasts.

Every series or walk-forward fold, model and starting point is a row.  Blocks of
consecutive folds are spread over tasks, each with just the rows that its folds train on;
a task moves all its starting points uphill together, and the greatest likelihood per fold
and model is an ordinary aggregate.  The exchange is an
explicit hash repartition on the block key with a fixed partition count, so adaptive
execution cannot merge the small-but-costly groups into one task.  Forecasts are closed
forms evaluated in the JVM from the fit table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sectorlens.config import MODEL_SCALE
from sectorlens.operators import garch_kernel as K
from sectorlens.operators.grouping import GID, per_key_cogroup, spread, task_partitions
from sectorlens.operators.local_search import minimise
from sectorlens.sources.shipping import ship_package

PARAM_NAMES = ("const", "phi", "omega", "alpha", "beta")
# Starting points (phi, alpha, beta); phi None is that of the plain AR(1).
_RESPONSES = ((0.05, 0.9), (0.02, 0.3), (0.3, 0.3), (0.9, 0.05), (0.0, 0.97), (0.4, 0.6), (1.0, 0.0), (0.97, 0.01))
STARTS = tuple((None, alpha, beta) for alpha, beta in _RESPONSES)
# Around outliers, short series have several optima that differ in phi.
WIDE_STARTS = tuple((phi, alpha, beta) for phi in (None, 0.2, 0.7, 1.0, 1.4) for alpha, beta in _RESPONSES)
SCOUTS = tuple((phi, alpha, beta) for phi in (None, 0.1, 0.5, 0.8, 0.95, 1.1, 1.3)
               for alpha, beta in (*_RESPONSES, (0.1, 0.9), (0.1, 0.8), (0.02, 0.95)))
# Points that a task moves at a time.
TOGETHER = 1024
# Of long folds that differ by a row or so, one in so many is searched widely; optima this close in log-likelihood are one.
WIDE_APART, SAME_OPTIMUM = 130, 1e-3

FIT_FIELDS = ["nobs", "const", "phi", "omega", "alpha", "beta", "loglik", "last_y", "last_resid", "last_var", "converged"]
_FOUND = ("const", "phi", "omega", "alpha", "gamma", "beta", "nu", "loglik", "last_resid", "last_var")


def local_fits(model: K.Model, series: list[np.ndarray], starts: np.ndarray, drivers: list[np.ndarray] | None = None) -> pd.DataFrame:
    """The optima that the rows of ``starts`` lead to, with the number of their series as ``at``.

    A start has phi, alpha and beta, and may have the constant and omega.
    """
    data = K.sample(series, drivers)
    starts = np.column_stack([starts, np.full((len(starts), 5 - starts.shape[1]), np.nan)])
    at = np.repeat(np.arange(len(series)), len(starts))
    theta, _, rows = minimise(
        lambda points, folds: K.objective(model, points, data, folds),
        K.start_points(model, data, at, np.tile(starts, (len(series), 1))), at, data.rows[at],
        lambda points: K.place(points, data.x.shape[1]))
    return pd.DataFrame({"at": at[rows], **K.estimates(model, theta, data, at[rows])})


def fits_in_line(model: K.Model, folds: list[np.ndarray], starts: np.ndarray, scouts: np.ndarray) -> pd.DataFrame:
    """``local_fits`` of folds of which each differs by a row or so from the one before.

    The first, the last and some folds between are searched from all ``starts`` and
    ``scouts``.  Where two such neighbours have one optimum each, and going on from one leads
    to the other, that optimum is followed through the folds between them.  Anywhere else all
    folds are searched from ``starts`` and from every optimum of both neighbours.
    """
    wide = np.unique(np.linspace(0, len(folds) - 1, 1 - (1 - len(folds)) // WIDE_APART).round().astype(int))
    found = local_fits(model, [folds[i] for i in wide], np.concatenate([starts, scouts]))
    places, out = ["phi", "alpha", "beta", "const", "omega"], [found.assign(at=wide[found["at"]])]
    for i, (a, b) in enumerate(zip(wide, wide[1:])):
        first, last = found[found["at"] == i], found[found["at"] == i + 1]
        between = folds[a + 1:b + 1]
        fits = local_fits(model, between, first[places].to_numpy())
        ahead = fits.loc[fits["at"] == len(between) - 1, "loglik"].max()
        if len(first) > 1 or len(last) > 1 or not abs(ahead - last["loglik"].max()) < SAME_OPTIMUM:
            own = np.column_stack([starts, np.full((len(starts), 2), np.nan)])
            more = np.concatenate([first[places].to_numpy(), last[places].to_numpy(), own])
            size = max(1, TOGETHER // len(more))
            parts = [(at, local_fits(model, between[at:at + size], more)) for at in range(0, len(between), size)]
            fits = pd.concat([part.assign(at=part["at"] + at) for at, part in parts])
        out.append(fits.assign(at=fits["at"] + a + 1))
    return pd.concat(out, ignore_index=True)


def fit_folds(series: DataFrame, plan: DataFrame, keys: list[str], block_size: int = 8, value: str = "value",
              scale: float = MODEL_SCALE, starts: tuple = WIDE_STARTS, scouts: tuple = (),
              models: tuple[K.Model, ...] = (K.Model(),), drivers: tuple[str, ...] = ()) -> DataFrame:
    """Fit ``models`` to every fold of ``plan`` on its training rows ``[train_start, train_end)``.

    ``series``: ``keys, pos, value`` and ``drivers``, columns that the mean depends on
    besides the value before.  ``plan``: ``keys, scheme, fold, train_start, train_end``
    (other columns ignored).  Every fold is searched from all ``starts``.  With ``scouts``,
    more starting points, the folds of a block are searched by ``fits_in_line``: good for long
    folds that differ by a row or so.  Output: ``keys, scheme, fold, variance, errors``, FIT_FIELDS,
    ``gamma``, ``nu`` and ``driver0``, ``driver1`` and so on.  Without a finite maximum (a
    constant series, missing values, or rows that an AR(1) fits exactly) ``converged`` is
    false and the estimates are null.
    """
    ship_package(series.sparkSession)
    gkeys = [*keys, "scheme", "_block"]
    kinds = F.explode(F.array(*[F.struct(F.lit(m.variance).alias("variance"), F.lit(m.errors).alias("errors")) for m in models]))
    points = F.explode(F.array(*[F.struct(*[F.lit(v).cast("double").alias(n) for n, v in zip(("phi", "alpha", "beta"), s, strict=True)])
                                 for s in starts]))
    folds = plan.select(*keys, "scheme", "fold", "train_start", "train_end") \
        .withColumn("_block", (F.col("fold") / F.lit(block_size)).cast("int"))
    ranges = folds.groupBy(*gkeys).agg(F.min("train_start").alias("_lo"), F.max("train_end").alias("_hi"))
    rows = series.select(*keys, "pos", value, *drivers).join(ranges, keys) \
        .filter((F.col("pos") >= F.col("_lo")) & (F.col("pos") < F.col("_hi"))).select(*gkeys, "pos", value, *drivers)
    tasks = folds.select("*", kinds.alias("m")).select("*", "m.*", points.alias("s")).drop("m").select("*", "s.*").drop("s")
    # Fresh attribute ids on each side: both derive from ``series``, and the
    # co-group must not see them as one ambiguous self-join.
    # Blocks take seconds each: with many small tasks, cores end together.
    parts = 4 * task_partitions(series)
    rows = spread(rows.select(*[F.col(c).alias(c) for c in rows.columns]), gkeys, parts)
    tasks = spread(tasks.select(*[F.col(c).alias(c) for c in tasks.columns]), gkeys, parts)

    found = [*_FOUND, *(f"driver{i}" for i in range(len(drivers)))]
    by = [*keys, "scheme", "fold", "variance", "errors"]
    schema = T.StructType([f for f in tasks.schema.fields if f.name in by]
                          + [T.StructField("nobs", T.IntegerType()), T.StructField("last_y", T.DoubleType())]
                          + [T.StructField(n, T.DoubleType()) for n in found])
    names = schema.names

    def fit_block(rows_pdf: pd.DataFrame, tasks_pdf: pd.DataFrame) -> pd.DataFrame:
        if tasks_pdf.empty:
            return pd.DataFrame(columns=names)
        first = int(rows_pdf["pos"].min()) if len(rows_pdf) else 0
        values = np.full((1 + len(drivers), int(rows_pdf["pos"].max()) - first + 1 if len(rows_pdf) else 0), np.nan)
        values[:, rows_pdf["pos"].to_numpy() - first] = rows_pdf[[value, *drivers]].astype("float64").to_numpy().T
        values[0] *= scale
        out = []
        for (variance, errors), own in tasks_pdf.groupby(["variance", "errors"], sort=True):
            starting = own[["phi", "alpha", "beta"]].drop_duplicates().astype("float64").to_numpy()
            own = own[[*by, "train_start", "train_end"]].drop_duplicates("fold").sort_values("fold")
            parts = [values[:, a - first:b - first] for a, b in zip(own["train_start"], own["train_end"], strict=True)]
            own = own[by].assign(nobs=[max(p.shape[1] - 1, 0) for p in parts], last_y=[p[0, -1] if p.size else np.nan for p in parts])
            good = [i for i, p in enumerate(parts) if K.usable(p[0]) and np.isfinite(p[:, 1:]).all()]
            out.append(own.drop(index=own.index[good]))
            if scouts and good:
                fits = fits_in_line(K.Model(variance, errors), [parts[i][0] for i in good], starting, np.array(scouts, float))
                out.append(own.iloc[[good[i] for i in fits.pop("at")]].reset_index(drop=True).join(fits))
                continue
            together = max(1, TOGETHER // len(starting))
            for at in range(0, len(good), together):
                batch = good[at:at + together]
                fits = local_fits(K.Model(variance, errors), [parts[i][0] for i in batch], starting,
                                  [parts[i][1:] for i in batch] if drivers else None)
                out.append(own.iloc[[batch[i] for i in fits.pop("at")]].reset_index(drop=True).join(fits))
        return pd.concat(out, ignore_index=True).reindex(columns=names)

    run = per_key_cogroup(fit_block, gkeys, names)
    optima = rows.groupBy(GID).cogroup(tasks.groupBy(GID)).applyInPandas(run, schema)
    # NaN stands for null in what pandas returns.
    values = [F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in found]
    best = optima.select(*by, "nobs", "last_y", *values).groupBy(*by).agg(
        F.max("nobs").alias("nobs"), F.max_by(F.struct("last_y", *found), "loglik").alias("best"))
    return best.select(*by, "nobs", "best.*", F.col("best.loglik").isNotNull().alias("converged")) \
        .select(*by, *FIT_FIELDS, *[c for c in found if c not in FIT_FIELDS])


def whole_series(series: DataFrame, keys: list[str]) -> DataFrame:
    """A plan with one fold per series that trains on all its rows."""
    return series.groupBy(*keys).agg((F.max("pos") + 1).cast("int").alias("train_end")).select(
        *keys, F.lit("whole").alias("scheme"), F.lit(0).alias("fold"), F.lit(0).alias("train_start"), "train_end")


def fit_series(series: DataFrame, keys: list[str], **options) -> DataFrame:
    """One fit per whole series of ``keys`` and model: ``fit_folds`` without its fold columns."""
    return fit_folds(series, whole_series(series, keys), keys, **options).drop("scheme", "fold")


def with_robust_errors(fits: DataFrame, series: DataFrame, keys: list[str], value: str = "value", order: str = "pos",
                       scale: float = MODEL_SCALE) -> DataFrame:
    """Converged plain fits of whole series with sandwich errors ``se_`` and p-values ``p_`` of each parameter."""
    ship_package(series.sparkSession)
    added = [f"{kind}_{n}" for kind in ("se", "p") for n in PARAM_NAMES]
    schema = T.StructType([f for f in fits.schema.fields if f.name in keys] + [T.StructField(n, T.DoubleType()) for n in added])

    def errors(s_pdf: pd.DataFrame, f_pdf: pd.DataFrame) -> pd.DataFrame:
        if s_pdf.empty or f_pdf.empty:
            return pd.DataFrame(columns=schema.names)
        y = s_pdf.sort_values(order)[value].astype("float64").to_numpy() * scale
        found = np.concatenate(K.robust_pvalues(f_pdf[list(PARAM_NAMES)].iloc[0].astype("float64").to_numpy(), y))
        return f_pdf[keys].reset_index(drop=True).assign(**{n: [v] for n, v in zip(added, found, strict=True)})[schema.names]

    s = spread(series.select(*[F.col(c).alias(c) for c in (*keys, order, value)]), keys)
    ok = spread(fits.filter("converged").select(*[F.col(c).alias(c) for c in (*keys, *PARAM_NAMES)]), keys)
    found = s.groupBy(GID).cogroup(ok.groupBy(GID)).applyInPandas(per_key_cogroup(errors, keys, schema.names), schema)
    real = [F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in added]
    return fits.filter("converged").join(found.select(*keys, *real), keys)


def standardized_residuals(series: DataFrame, fits: DataFrame, keys: list[str], value: str = "value",
                           order: str = "pos", date_col: str = "trade_date",
                           scale: float = MODEL_SCALE) -> DataFrame:
    """``e / sqrt(s2)`` per row from the second on, for converged whole-series fits."""
    ship_package(series.sparkSession)
    key_fields = [f for f in series.schema.fields if f.name in keys]
    date_field = [f for f in series.schema.fields if f.name == date_col]
    schema = T.StructType(key_fields + date_field + [T.StructField("std_resid", T.DoubleType()),
                                                      T.StructField("std_resid_sq", T.DoubleType())])
    names = [f.name for f in schema.fields]
    ok = fits.filter(F.col("converged")).select(*keys, *PARAM_NAMES)

    def resid_one(s_pdf: pd.DataFrame, f_pdf: pd.DataFrame) -> pd.DataFrame:
        if s_pdf.empty or f_pdf.empty:
            return pd.DataFrame(columns=names)
        s_pdf = s_pdf.sort_values(order)
        y = s_pdf[value].astype("float64").to_numpy() * scale
        params = f_pdf[list(PARAM_NAMES)].iloc[0].astype("float64").to_numpy()
        z = K.standardized_residuals(params, y)
        out = s_pdf[keys + [date_col]].iloc[1:].reset_index(drop=True)
        out["std_resid"] = z
        out["std_resid_sq"] = z * z
        return out[names]

    s = spread(series.select(*[F.col(c).alias(c) for c in (*keys, order, date_col, value)]), keys)
    ok = spread(ok.select(*[F.col(c).alias(c) for c in ok.columns]), keys)
    run = per_key_cogroup(resid_one, keys, names)
    return s.groupBy(GID).cogroup(ok.groupBy(GID)).applyInPandas(run, schema)


def forecast_columns(step: Column) -> tuple[Column, Column]:
    """Mean ``mu[step]`` and forecast-error variance ``V[step]`` of y from fit columns.

    ``mu[h] = c sum_{i<h} phi^i + phi^h y_T``;
    ``v[1] = omega + alpha e_T^2 + beta s2_T``, ``v[k] = omega sum_{i<k-1} p^i + p^(k-1) v[1]``
    with ``p = alpha + beta``; ``V[h] = sum_{j<h} phi^(2j) v[h-j]``.  Evaluated
    with ``aggregate`` over short sequences, so no division by ``1 - phi``.
    """
    h = step.cast("int")
    c, phi, y_t = F.col("const"), F.col("phi"), F.col("last_y")
    omega, alpha, beta = F.col("omega"), F.col("alpha"), F.col("beta")
    v1 = omega + alpha * F.col("last_resid") * F.col("last_resid") + beta * F.col("last_var")
    p = alpha + beta

    def v_at(k: Column) -> Column:
        acc = F.aggregate(F.sequence(F.lit(0), k - 2), F.lit(0.0), lambda a, i: a + omega * F.pow(p, i))
        return F.when(k == 1, v1).otherwise(acc + F.pow(p, k - 1) * v1)

    mu = F.aggregate(F.sequence(F.lit(0), h - 1), F.lit(0.0), lambda a, i: a + c * F.pow(phi, i)) + \
        F.pow(phi, h) * y_t
    var = F.aggregate(F.sequence(F.lit(0), h - 1), F.lit(0.0),
                      lambda a, j: a + F.pow(phi, 2 * j) * v_at(h - j))
    return mu, var
