"""Row-count window operators over ordered series.

Windows count rows, not calendar days, and a null value still occupies its row.
All of them are partitioned by the series keys, so a market's sector series is
one window partition and the planner sorts each exchange partition once for all
windows that share the same keys and order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorlens.config import YEAR_ROWS, ZSCORE_EPS

# Rows that a task of windows holds; a series always stays in one task.
TASK_ROWS = 100_000
# An exchange between more tasks than this sorts, and so holds, the rows that it passes on.
MOST_UNSORTED = 200


def series_window(keys: list[str], order: str = "trade_date") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def dealt_by_series(stored: DataFrame, keys: list[str]) -> DataFrame:
    """A stored table, dealt out by series so that a task gets some ``TASK_ROWS`` rows however many there are.

    Windows sort all rows of a task in memory, several times over.  An exchange that the
    planner sizes by compressed bytes gives a task ever more rows as the table grows.
    """
    least = stored.sparkSession.sparkContext.defaultParallelism
    return stored.repartition(max(least, -(-stored.count() // TASK_ROWS)), *keys)


def dealt_by_rows(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """``df`` dealt out by ``keys`` for aggregates and joins on them; ``rows`` is about how many rows they take in.

    Landed tables compress so well that tasks sized by bytes would hold millions of rows.
    """
    least = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(min(max(least, -(-rows // TASK_ROWS)), MOST_UNSORTED), *keys)


def with_rolling_moments(df: DataFrame, keys: list[str], x: str, window: int = YEAR_ROWS,
                         order: str = "trade_date", prefix: str = "_rm") -> DataFrame:
    """Add ``<prefix>_n, <prefix>_mean, <prefix>_std``: count, mean and sample std of the
    non-null ``x`` among the last ``window`` rows of each series (current included).

    A sliding frame makes Spark re-aggregate every frame (rows x window
    updates).  Instead each series is cut into blocks of ``window`` rows; the
    frame ending at row t is the running prefix of t's block plus the suffix of
    the previous block starting at row t - window + 1.  Prefix and suffix
    moments are running aggregates (one pass each, partitioned by series and
    block, so no extra shuffle), and the two parts are merged with the
    pairwise update of Chan, Golub and LeVeque, which has no cancellation of
    large running sums.  The result is exact up to rounding and O(rows).
    """
    pos, blk = f"{prefix}_pos", f"{prefix}_blk"
    d = df.withColumn(pos, F.row_number().over(series_window(keys, order)) - 1)
    d = d.withColumn(blk, F.floor(F.col(pos) / window))
    grow = Window.partitionBy(*keys, blk).orderBy(F.col(order).asc()).rowsBetween(Window.unboundedPreceding, 0)
    back = Window.partitionBy(*keys, blk).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    xc = F.col(x)
    d = d.select(
        "*",
        F.count(xc).over(grow).alias("_pn"), F.avg(xc).over(grow).alias("_pm"), F.var_pop(xc).over(grow).alias("_pv"),
        F.min(xc).over(grow).alias("_pl"), F.max(xc).over(grow).alias("_ph"),
    ).select(
        "*",
        F.count(xc).over(back).alias("_sn"), F.avg(xc).over(back).alias("_sm"), F.var_pop(xc).over(back).alias("_sv"),
        F.min(xc).over(back).alias("_sl"), F.max(xc).over(back).alias("_sh"),
    )
    w = series_window(keys, order)
    use_tail = (F.col(pos) % window != window - 1)
    tn = F.when(use_tail, F.lag("_sn", window - 1).over(w))
    tm = F.when(use_tail, F.lag("_sm", window - 1).over(w))
    tv = F.when(use_tail, F.lag("_sv", window - 1).over(w))
    low = F.least("_pl", F.when(use_tail, F.lag("_sl", window - 1).over(w)))
    high = F.greatest("_ph", F.when(use_tail, F.lag("_sh", window - 1).over(w)))
    d = d.select("*", F.coalesce(tn, F.lit(0)).alias("_tn"), tm.alias("_tm"), tv.alias("_tv"), low.alias("_low"), high.alias("_high"))
    pn, tn_, pm, tm_ = F.col("_pn"), F.col("_tn"), F.col("_pm"), F.col("_tm")
    n = pn + tn_
    p_m2 = F.coalesce(F.col("_pv") * pn, F.lit(0.0))
    t_m2 = F.coalesce(F.col("_tv") * tn_, F.lit(0.0))
    both = (pn > 0) & (tn_ > 0)
    mean = (F.when(both, pm + (tm_ - pm) * tn_ / n).when(pn > 0, pm).when(tn_ > 0, tm_))
    m2 = F.when(both, p_m2 + t_m2 + (tm_ - pm) * (tm_ - pm) * pn * tn_ / n).otherwise(p_m2 + t_m2)
    std = F.when(n >= 2, F.sqrt(F.greatest(m2, F.lit(0.0)) / (n - 1)))
    # Equal values have that value as their mean and no spread, without rounding.
    same = F.col("_low") == F.col("_high")
    mean = F.when(same, F.col("_low")).otherwise(mean)
    std = F.when(same & (n >= 2), 0.0).otherwise(std)
    out = d.withColumn(f"{prefix}_n", n).withColumn(f"{prefix}_mean", mean).withColumn(f"{prefix}_std", std)
    return out.drop(pos, blk, "_pn", "_pm", "_pv", "_sn", "_sm", "_sv", "_tn", "_tm", "_tv",
                    "_pl", "_ph", "_sl", "_sh", "_low", "_high")


def with_rolling_zscore(df: DataFrame, keys: list[str], x: str, out: str, window: int = YEAR_ROWS,
                        order: str = "trade_date", eps: float = ZSCORE_EPS) -> DataFrame:
    """Add ``out = (x - mean) / (std + eps)`` over the last ``window`` rows, current included.

    Mean and sample standard deviation skip nulls; the std needs two values,
    so the first value of a series is null.  A constant window gives 0.
    """
    d = with_rolling_moments(df, keys, x, window, order, prefix="_z")
    z = (F.col(x) - F.col("_z_mean")) / (F.col("_z_std") + F.lit(eps))
    return d.withColumn(out, z).drop("_z_n", "_z_mean", "_z_std")


def carry_forward(x: Column, keys: list[str], order: str = "trade_date") -> Column:
    """Last non-null value up to and including the current row."""
    w = series_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    return F.last(x, ignorenulls=True).over(w)


def percent_change(x: Column, keys: list[str], periods: int = YEAR_ROWS,
                   order: str = "trade_date") -> Column:
    """``(x / x[-periods rows] - 1) * 100``; null when either is null or the older is 0."""
    prev = F.lag(x, periods).over(series_window(keys, order))
    return (F.try_divide(x, F.when(prev != 0, prev)) - 1.0) * 100.0


def moving_average(x: Column, keys: list[str], rows: int, order: str = "trade_date") -> Column:
    """Mean of the non-null values among the last ``rows`` rows (null if none)."""
    w = series_window(keys, order).rowsBetween(-(rows - 1), 0)
    return F.avg(x).over(w)


def with_position(df: DataFrame, keys: list[str], order: str = "trade_date",
                  name: str = "pos") -> DataFrame:
    """Add the 0-based row position of each row within its series."""
    return df.withColumn(name, (F.row_number().over(series_window(keys, order)) - 1).cast("int"))


def first_difference(x: Column, keys: list[str], order: str = "trade_date") -> Column:
    return x - F.lag(x, 1).over(series_window(keys, order))
