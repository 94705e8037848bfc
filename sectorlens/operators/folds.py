"""Walk-forward fold plans: train and test positions per series, as rows.

Positions are 0-based within a series whose rows are numbered by ``pos``.
Plans come from one count per series and ``explode(sequence(...))``; no
series is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorlens.config import DAILY_TEST, DAILY_TRAIN, EXPANDING_TRAIN_SHARE, WEEKLY_TEST, WEEKLY_TRAIN

PLAN_COLS = ["scheme", "fold", "train_start", "train_end", "test_start", "test_end"]


def _lengths(series: DataFrame, keys: list[str]) -> DataFrame:
    return series.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("n"))


def sliding_folds(series: DataFrame, keys: list[str], scheme: str, train: int, step: int,
                  complete_only: bool) -> DataFrame:
    """Folds with first test row ``t = train + step * i``.

    ``complete_only``: keep folds whose whole test block fits (``t + step <= n``);
    otherwise every ``t < n`` with the test block cut at ``n``.
    """
    n = F.col("n")
    if complete_only:
        count = F.when(n >= train + step, F.floor((n - train) / step))
    else:
        count = F.when(n > train, F.ceil((n - train) / step))
    lens = _lengths(series, keys).withColumn("_k", F.coalesce(count, F.lit(0)).cast("int"))
    folds = lens.filter(F.col("_k") > 0).select(
        *keys, "n", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("fold")
    )
    t = F.lit(train) + F.lit(step) * F.col("fold")
    return folds.select(
        *keys, "n", F.lit(scheme).alias("scheme"), F.col("fold").cast("int").alias("fold"),
        (t - train).cast("int").alias("train_start"), t.cast("int").alias("train_end"),
        t.cast("int").alias("test_start"), F.least(t + step, n).cast("int").alias("test_end"),
    )


def expanding_folds(series: DataFrame, keys: list[str], scheme: str = "expanding",
                    share: float = EXPANDING_TRAIN_SHARE) -> DataFrame:
    """One fold per row from ``floor(share * n)`` to ``n - 1``, trained on all earlier rows."""
    lens = _lengths(series, keys).withColumn("_t0", F.floor(F.col("n") * share).cast("int"))
    folds = lens.filter(F.col("_t0") <= F.col("n") - 1).select(
        *keys, "n", "_t0", F.explode(F.sequence(F.col("_t0"), F.col("n") - 1)).alias("t")
    )
    return folds.select(
        *keys, "n", F.lit(scheme).alias("scheme"), (F.col("t") - F.col("_t0")).cast("int").alias("fold"),
        F.lit(0).alias("train_start"), F.col("t").cast("int").alias("train_end"),
        F.col("t").cast("int").alias("test_start"), (F.col("t") + 1).cast("int").alias("test_end"),
    )


def daily_folds(series: DataFrame, keys: list[str]) -> DataFrame:
    return sliding_folds(series, keys, "daily", DAILY_TRAIN, DAILY_TEST, complete_only=False)


def weekly_folds(series: DataFrame, keys: list[str]) -> DataFrame:
    return sliding_folds(series, keys, "weekly", WEEKLY_TRAIN, WEEKLY_TEST, complete_only=True)


def with_origin_date(plan: DataFrame, series: DataFrame, keys: list[str], date_col: str) -> DataFrame:
    """Attach the date of the last training row (position ``train_end - 1``)."""
    d = series.select(*[F.col(k).alias(f"_o_{k}") for k in keys], F.col("pos").alias("_o_pos"),
                      F.col(date_col).alias("origin_date"))
    cond = [plan[k] == d[f"_o_{k}"] for k in keys] + [plan["train_end"] - 1 == d["_o_pos"]]
    return plan.join(d, cond, "left").drop(*[f"_o_{k}" for k in keys], "_o_pos")
