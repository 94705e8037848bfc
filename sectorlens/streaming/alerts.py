"""Dispersion-spike alerts and the weekly stress report, maintained as valuations and closes stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorlens.plans.dashboard import stress_triggers_frame
from sectorlens.plans.stress import weekly_stress_frame
from sectorlens.sources.store import new_run_dir, store_panel
from sectorlens.streaming.markets import MarketReport

ALERTS = "universe_id bigint, factor string, trade_date date, z_std_z double, stress_until date"
WEEKS = ("universe_id bigint, factor string, week_end date, last_std double, max_std_z double, "
         "n_spikes bigint, n_stress_days bigint")


def _alerts(spark: SparkSession, run_dir: str) -> MarketReport:
    return MarketReport(spark, run_dir, "alerts", ALERTS, stress_triggers_frame)


def dispersion_alerts(spark: SparkSession, data_dir: str, run_dir: str, max_files: int | None = None) -> DataFrame:
    return _alerts(spark, run_dir).follow(data_dir, max_files)


def newest_alerts(spark: SparkSession, run_dir: str) -> DataFrame:
    """The alerts that stand under ``run_dir``, without taking in what has arrived since."""
    return _alerts(spark, run_dir).newest()


def weekly_stress(spark: SparkSession, data_dir: str, run_dir: str, max_files: int | None = None) -> DataFrame:
    def build(dispersion: DataFrame) -> DataFrame:
        return weekly_stress_frame(store_panel(dispersion, "streamed_dispersion"))

    return MarketReport(spark, run_dir, "weekly_stress", WEEKS, build).follow(data_dir, max_files)


def streaming_dispersion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispersion-spike triggers per market and factor, maintained as rows stream in."""
    return dispersion_alerts(spark, data_dir, new_run_dir(spark, "streaming_dispersion_alerts"))


def streaming_weekly_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market's dispersion, spikes and days under stress by week, maintained as rows stream in."""
    return weekly_stress(spark, data_dir, new_run_dir(spark, "streaming_weekly_stress"))
