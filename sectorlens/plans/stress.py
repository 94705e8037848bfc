"""Stress by week, and warnings of dispersion spikes from volatility forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlens.config import STRESS_THRESHOLD, YEAR_ROWS, ZSCORE_EPS
from sectorlens.functions.dates import week_ending_friday, weekdays_between
from sectorlens.functions.stats import normal_upper_tail
from sectorlens.operators.windows import with_rolling_moments
from sectorlens.plans.dashboard import FACTOR_KEYS, stress_intervals_frame
from sectorlens.plans.study import Study, forecast_path_frame


def weekly_stress_frame(dispersion: DataFrame, threshold: float = STRESS_THRESHOLD) -> DataFrame:
    """One row per market, factor and Saturday-to-Friday week that has a dispersion value.

    ``n_stress_days`` counts the weekdays of the whole week inside a stress interval,
    trading days or not.  ``dispersion`` is read twice, so pass a stored table.
    """
    week = week_ending_friday(F.col("trade_date")).alias("week_end")
    has_value = F.col("z_std").isNotNull()
    weeks = dispersion.groupBy(*FACTOR_KEYS, week).agg(
        F.max_by("z_std", F.when(has_value, F.col("trade_date"))).alias("last_std"),
        F.max("z_std_z").alias("max_std_z"), F.count_if(F.col("z_std_z") > threshold).alias("n_spikes")).where("last_std is not null")
    stressed = stress_intervals_frame(dispersion, threshold) \
        .select(*FACTOR_KEYS, F.explode(weekdays_between(F.col("start_date"), F.col("end_date"))).alias("day")) \
        .groupBy(*FACTOR_KEYS, week_ending_friday(F.col("day")).alias("week_end")).agg(F.count("*").alias("n_stress_days"))
    return weeks.join(stressed, [*FACTOR_KEYS, "week_end"], "left").fillna(0, ["n_stress_days"])


def early_warning_frame(dispersion: DataFrame, forecasts: DataFrame, outlook: DataFrame,
                        threshold: float = STRESS_THRESHOLD) -> DataFrame:
    """The chance of a dispersion spike at every step of past forecasts and of the outlook.

    ``forecasts`` and ``outlook`` hold ``universe_id, factor, origin_date, step, pred_mean,
    pred_vol``, the former also ``target_date``.  What counts as a spike follows from the
    year of dispersion up to ``origin_date``, so later values never change a past warning.
    """
    moments = with_rolling_moments(dispersion.select(*FACTOR_KEYS, "trade_date", "z_std"), FACTOR_KEYS, "z_std", YEAR_ROWS)
    limits = moments.select(*FACTOR_KEYS, F.col("trade_date").alias("origin_date"),
                            (F.col("_rm_mean") + threshold * (F.col("_rm_std") + ZSCORE_EPS)).alias("threshold"))
    seen = dispersion.select(*FACTOR_KEYS, F.col("trade_date").alias("target_date"),
                             F.coalesce(F.col("z_std_z") > threshold, F.lit(False)).alias("spike"))
    mean, vol, limit = F.col("pred_mean"), F.col("pred_vol"), F.col("threshold")
    chance = F.when(vol > 0, normal_upper_tail((limit - mean) / vol)).otherwise((mean > limit).cast("double"))
    return forecasts.unionByName(outlook, allowMissingColumns=True).where("pred_mean is not null and pred_vol is not null") \
        .join(limits, [*FACTOR_KEYS, "origin_date"]).join(seen, [*FACTOR_KEYS, "target_date"], "left") \
        .select(*FACTOR_KEYS, "origin_date", "step", "target_date", "pred_mean", "pred_vol", "threshold",
                chance.alias("p_spike"), "spike")


def stress_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of a dispersion spike on each of the next 21 trading days, now and at past forecasts, and what happened."""
    s = Study(spark, data_dir)
    columns = [*FACTOR_KEYS, "origin_date", "step", "pred_mean", "pred_vol"]
    past = s.daily_forecasts.where("horizon = 1").select(*columns, "target_date")
    outlook = forecast_path_frame(s.full_fits, s.series).where("variant = 'raw'").select(*columns)
    return early_warning_frame(s.dispersion, past, outlook)
