"""Autocorrelation and partial autocorrelation of many series at once.

The ACF is computed in the JVM: one window pass adds ``max_lag`` lagged copies
of the demeaned value per row, one aggregate sums the lagged products per
series (map-side partial sums), and a tiny window over the lags builds
Bartlett's band.  No row is replicated per lag.  The PACF runs the
Durbin-Levinson recursion on each series' (at most ``max_lag + 1``) ACF values.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sectorlens.config import Z95
from sectorlens.operators.grouping import group_keys, spread
from sectorlens.sources.shipping import ship_package


def autocorrelation(df: DataFrame, keys: list[str], value: str, max_lag: int,
                    order: str = "pos", include_zero: bool = True) -> DataFrame:
    """``keys, lag, acf, band, n`` for lags ``0 (or 1) .. min(max_lag, n - 1)``.

    ``r[k] = sum_{t>=k} d[t] d[t-k] / sum_t d[t]^2`` with ``d`` the value minus
    the whole-series mean; ``band[k] = 1.96 sqrt((1 + 2 sum_{1<=j<k} r[j]^2) / n)``.
    A constant series has a null ``r`` beyond lag 0.
    """
    w_all = Window.partitionBy(*keys)
    w = Window.partitionBy(*keys).orderBy(order)
    base = df.select(*keys, order, F.col(value).alias("_x")).filter(F.col("_x").isNotNull())
    d = base.withColumn("_d", F.col("_x") - F.avg("_x").over(w_all))
    lagged = d.select(*keys, "_x", *[
        (F.col("_d") * (F.col("_d") if k == 0 else F.lag("_d", k).over(w))).alias(f"_p{k}")
        for k in range(max_lag + 1)
    ])
    sums = lagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), (F.min("_x") < F.max("_x")).alias("_varies"), *[F.sum(f"_p{k}").alias(f"_s{k}") for k in range(max_lag + 1)]
    )
    long = sums.select(
        *keys, "n",
        F.explode(F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"_s{k}").alias("s")) for k in range(max_lag + 1)])
                  ).alias("e"),
        F.when(F.col("_varies"), F.col("_s0")).alias("s0"),
    ).filter(F.col("e.lag") <= F.col("n") - 1)
    acf = F.when(F.col("lag") == 0, F.lit(1.0)).otherwise(
        F.when(F.col("s0") > 0, F.col("e.s") / F.col("s0"))
    )
    out = long.select(*keys, "n", F.col("e.lag").cast("int").alias("lag"), acf.alias("acf"))
    wl = Window.partitionBy(*keys).orderBy("lag")
    prior = F.sum(F.when(F.col("lag") >= 1, F.col("acf") * F.col("acf"))).over(
        wl.rowsBetween(Window.unboundedPreceding, -1)
    )
    band = F.when(
        F.col("lag") >= 1, F.lit(Z95) * F.sqrt((1.0 + 2.0 * F.coalesce(prior, F.lit(0.0))) / F.col("n"))
    )
    out = out.withColumn("band", band)
    if not include_zero:
        out = out.filter(F.col("lag") >= 1)
    return out


def durbin_levinson(r: np.ndarray) -> np.ndarray:
    """Partial autocorrelations from autocorrelations ``r[0..K]`` (``r[0] = 1``)."""
    K = len(r) - 1
    pacf = np.full(K + 1, np.nan)
    pacf[0] = 1.0
    if K == 0 or np.isnan(r[1:]).any():
        return pacf
    phi = np.zeros(0)
    for k in range(1, K + 1):
        if k == 1:
            new = np.array([r[1]])
        else:
            num = r[k] - np.dot(phi, r[k - 1:0:-1])
            den = 1.0 - np.dot(phi, r[1:k])
            if den == 0:
                break
            pk = num / den
            new = np.concatenate([phi - pk * phi[::-1], [pk]])
        phi = new
        pacf[k] = phi[-1]
    return pacf


def partial_autocorrelation(acf: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, lag, pacf, band`` from the output of ``autocorrelation`` (with lag 0)."""
    ship_package(acf.sparkSession)
    key_fields = [f for f in acf.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [
        T.StructField("lag", T.IntegerType()), T.StructField("pacf", T.DoubleType()),
        T.StructField("band", T.DoubleType()),
    ])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        r = pdf["acf"].astype("float64").to_numpy()
        n = float(pdf["n"].iloc[0])
        pacf = durbin_levinson(r)
        out = pdf[keys].copy().reset_index(drop=True)
        out["lag"] = pdf["lag"].to_numpy().astype("int32")
        out["pacf"] = pd.Series([None if np.isnan(v) else float(v) for v in pacf], dtype="object")
        out["band"] = pd.Series([None if k == 0 else Z95 / np.sqrt(n) for k in out["lag"]], dtype="object")
        return out

    sel = spread(acf.select(*keys, "lag", "acf", "n"), keys)
    return sel.groupBy(*group_keys(keys)).applyInPandas(run, schema)
