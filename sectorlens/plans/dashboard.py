"""Dashboard tables: aligned panels, z-scores, heatmap, dispersion, stress, overlay.

Each ``*_frame`` function maps DataFrames to a DataFrame; the function with
the plain name is the job that reads the stored tables from ``data_dir``.

Plan shape: the current views shuffle on their natural keys; the aligned grid
is per market; every sector window shares one exchange on
``(universe_id, sector)``; cross-sectional statistics aggregate on
``(universe_id, factor, trade_date)`` with partial aggregation; the dispersion
windows then run on ``(universe_id, factor)`` series whose length is bounded by
the number of trading days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorlens.config import (
    BENCHMARK_LABEL,
    OVERLAY_SPAN,
    STRESS_BDAYS,
    STRESS_GAP_DAYS,
    STRESS_THRESHOLD,
    YEAR_ROWS,
)
from sectorlens.functions.dates import business_day_after
from sectorlens.operators.asof import asof_latest
from sectorlens.operators.ewma import adjusted_ewma
from sectorlens.operators.intervals import merge_day_intervals, stress_days, threshold_triggers
from sectorlens.operators.panel import align_panels, sector_name_matching
from sectorlens.operators.windows import (
    carry_forward,
    dealt_by_rows,
    dealt_by_series,
    percent_change,
    series_window,
    with_rolling_zscore,
)
from sectorlens.sources.store import store_panel
from sectorlens.sources.tables import (
    current_closes,
    current_index_bars,
    current_valuations,
    read_table,
)

SECTOR_KEYS = ["universe_id", "sector"]
FACTOR_KEYS = ["universe_id", "factor"]


# ---------------------------------------------------------------- frames


def aligned_panels_frame(pbr_history: DataFrame, etf_bars: DataFrame, etf_listings: DataFrame) -> DataFrame:
    """The aligned grid of both landed tables.

    Names, dates and cells all derive from the current rows, so these are written
    once: each landed table is resolved a single time, after a count that sets the number of tasks.
    """
    pbr_history = dealt_by_rows(pbr_history, ["universe_id", "index_name", "trade_date"], pbr_history.count())
    etf_bars = dealt_by_rows(etf_bars.select("ticker", "trade_date", "close", "loaded_at"), ["ticker", "trade_date"], etf_bars.count())
    valuations = current_valuations(pbr_history).select("universe_id", "index_name", "trade_date", "pbr")
    closes = current_closes(etf_bars, etf_listings).select("universe_id", "etf_name", "trade_date", "close")
    return align_panels(store_panel(valuations, "current_valuations"), store_panel(closes, "current_closes"))


def daily_zscores_frame(aligned: DataFrame, window: int = YEAR_ROWS) -> DataFrame:
    """pbr_z, mom_pct and mom_z per aligned row; later rows never change earlier values.

    ``aligned`` is counted first, so pass a stored table.
    """
    z = with_rolling_zscore(dealt_by_series(aligned, SECTOR_KEYS), SECTOR_KEYS, "pbr", "pbr_z", window)
    z = z.withColumn("_ff", carry_forward(F.col("close"), SECTOR_KEYS))
    z = z.withColumn("mom_pct", percent_change(F.col("_ff"), SECTOR_KEYS, window))
    z = with_rolling_zscore(z, SECTOR_KEYS, "mom_pct", "mom_z", window)
    return z.select(*SECTOR_KEYS, "trade_date", "pbr_z", "mom_pct", "mom_z")


def benchmark_momentum_frame(zscores: DataFrame, window: int = YEAR_ROWS) -> DataFrame:
    """Equal-weight mean of sector momentum per market date, and its rolling z-score."""
    bench = store_panel(zscores.groupBy("universe_id", "trade_date").agg(F.avg("mom_pct").alias("bench_pct")), "benchmark")
    return with_rolling_zscore(dealt_by_series(bench, ["universe_id"]), ["universe_id"], "bench_pct", "bench_z", window)


def factor_long(zscores: DataFrame) -> DataFrame:
    """``(universe_id, factor, sector, trade_date, z)`` with factors 'pbr' and 'mom'."""
    return zscores.select(
        "universe_id", "sector", "trade_date",
        F.explode(F.array(
            F.struct(F.lit("pbr").alias("factor"), F.col("pbr_z").alias("z")),
            F.struct(F.lit("mom").alias("factor"), F.col("mom_z").alias("z")),
        )).alias("f"),
    ).select("universe_id", "f.factor", "sector", "trade_date", "f.z")


def dispersion_frame(zscores: DataFrame, window: int = YEAR_ROWS) -> DataFrame:
    """Cross-sector mean, sample dispersion and count of z per market, factor and date,
    with the rolling z-score of the dispersion (no warm-up trim)."""
    cross = factor_long(zscores).groupBy("universe_id", "factor", "trade_date").agg(
        F.avg("z").alias("z_mean"),
        F.stddev_samp("z").alias("z_std"),
        F.count("z").alias("n_sectors"),
    )
    cross = dealt_by_series(store_panel(cross, "cross_sections"), FACTOR_KEYS)
    return with_rolling_zscore(cross, FACTOR_KEYS, "z_std", "z_std_z", window).select(
        "universe_id", "factor", "trade_date", "z_mean", "z_std", "z_std_z", "n_sectors"
    )


def trailing_year_dates(aligned_dates: DataFrame) -> DataFrame:
    """Market dates on or after the market's latest date minus one calendar year."""
    last = aligned_dates.groupBy("universe_id").agg(F.max("trade_date").alias("_max"))
    return aligned_dates.join(last, "universe_id").filter(
        F.col("trade_date") >= F.add_months(F.col("_max"), -12)
    ).drop("_max")


def month_end_dates_frame(aligned: DataFrame) -> DataFrame:
    """Last kept date of each month of each market's trailing year, with the month's count."""
    dates = aligned.select("universe_id", "trade_date").distinct()
    kept = trailing_year_dates(dates)
    return kept.groupBy("universe_id", F.date_format("trade_date", "yyyy-MM").alias("month")).agg(
        F.max("trade_date").alias("month_end"), F.count(F.lit(1)).alias("n_dates")
    )


def zscore_heatmap_frame(zscores: DataFrame, bench: DataFrame, aligned: DataFrame) -> DataFrame:
    """Month-end z per (market, factor, label) for the trailing year, plus the benchmark.

    The momentum benchmark heads both maps, the PBR one included.
    """
    ends = month_end_dates_frame(aligned).select("universe_id", F.col("month_end").alias("trade_date"))
    sectors = factor_long(zscores).join(ends, ["universe_id", "trade_date"], "left_semi").select(
        "universe_id", "factor", F.col("sector").alias("label"), "trade_date", "z"
    )
    b = bench.join(ends, ["universe_id", "trade_date"], "left_semi").select(
        "universe_id",
        F.explode(F.array(F.lit("pbr"), F.lit("mom"))).alias("factor"),
        F.lit(BENCHMARK_LABEL).alias("label"),
        "trade_date",
        F.col("bench_z").alias("z"),
    )
    return sectors.unionByName(b).select(
        "universe_id", "factor", "label", "trade_date",
        F.date_format("trade_date", "yyyy-MM").alias("month"), "z",
    )


def stress_intervals_frame(dispersion: DataFrame, threshold: float = STRESS_THRESHOLD,
                           bdays: int = STRESS_BDAYS, gap_days: int = STRESS_GAP_DAYS) -> DataFrame:
    triggers = threshold_triggers(dispersion, "z_std_z", threshold)
    days = stress_days(triggers, FACTOR_KEYS, bdays)
    return merge_day_intervals(days, FACTOR_KEYS, gap_days).select(
        "universe_id", "factor", "start_date", "end_date", "n_days"
    )


def stress_triggers_frame(dispersion: DataFrame, threshold: float = STRESS_THRESHOLD,
                          bdays: int = STRESS_BDAYS) -> DataFrame:
    """Trigger dates with their z and the last business day they mark as stressed."""
    return threshold_triggers(dispersion, "z_std_z", threshold).select(
        "universe_id", "factor", "trade_date", "z_std_z",
        business_day_after(F.col("trade_date"), bdays).alias("stress_until"),
    )


def index_closes_frame(index_bars: DataFrame, markets: DataFrame) -> DataFrame:
    """Current index rows of each market's own index ticker."""
    m = markets.select("universe_id", F.col("index_ticker").alias("ticker"))
    return current_index_bars(index_bars).join(m, "ticker").select(
        "universe_id", "trade_date", "close"
    )


def index_asof_frame(aligned: DataFrame, index_closes: DataFrame) -> DataFrame:
    """Per aligned market date, the latest index row on or before it (its close may be null)."""
    dates = aligned.select("universe_id", "trade_date").distinct()
    return asof_latest(dates, index_closes, ["universe_id"], ["close"], out_date="index_date")


def index_asof_closes_frame(aligned: DataFrame, index_closes: DataFrame) -> DataFrame:
    """As-of index closes with carried null closes (and dates before the index) dropped."""
    return index_asof_frame(aligned, index_closes).filter(F.col("close").isNotNull()).select(
        "universe_id", "trade_date", "index_date", "close"
    )


def market_overlay_frame(dispersion: DataFrame, intervals: DataFrame, asof: DataFrame,
                         span: float = OVERLAY_SPAN) -> DataFrame:
    """Smoothed mean/dispersion, index cumulative log return and stress flag per row."""
    smooth = adjusted_ewma(
        dispersion.select("universe_id", "factor", "trade_date", "z_mean", "z_std"),
        FACTOR_KEYS, {"z_mean": "mean_ema", "z_std": "std_ema"}, span=span,
    )

    w = series_window(["universe_id"])
    present = asof.filter(F.col("close").isNotNull())
    logret = F.log(F.col("close") / F.lag("close", 1).over(w))
    cum = present.withColumn("_lr", F.coalesce(logret, F.lit(0.0))).withColumn(
        "index_cum", 100.0 * F.sum("_lr").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).select("universe_id", "trade_date", "index_cum")

    iv = intervals.select("universe_id", "factor", "start_date", "end_date")
    flagged = smooth.alias("s").join(
        iv.alias("i"),
        (F.col("s.universe_id") == F.col("i.universe_id"))
        & (F.col("s.factor") == F.col("i.factor"))
        & F.col("s.trade_date").between(F.col("i.start_date"), F.col("i.end_date")),
        "left_semi",
    ).select("universe_id", "factor", "trade_date").withColumn("in_stress", F.lit(True))

    return (
        smooth.join(cum, ["universe_id", "trade_date"], "left")
        .join(flagged, ["universe_id", "factor", "trade_date"], "left")
        .select(
            "universe_id", "factor", "trade_date", "mean_ema", "std_ema", "index_cum",
            F.coalesce(F.col("in_stress"), F.lit(False)).alias("in_stress"),
        )
    )


def sector_month_matrix_frame(heatmap: DataFrame) -> DataFrame:
    """Sector-by-month matrix per market and factor, one ``yyyy-MM`` column per month.

    Months are relative to each market's latest date, so the columns are the
    union of months present; a market lacking a month has null there.
    """
    return heatmap.groupBy("universe_id", "factor", "label").pivot("month").agg(F.first("z"))


# ---------------------------------------------------------------- jobs


def sector_rotation_frame(aligned: DataFrame, zscores: DataFrame) -> DataFrame:
    """Monthly returns of the most and least favoured third of each market's sectors.

    Low PBR scores and high momentum scores are favoured, the first sector in code-point
    order among equals.  Positions are taken on a market's last date of a month and
    closed on that of the next month, at the latest positive close known by then.
    """
    traded = F.last(F.when(F.col("close") > 0, F.col("close")), ignorenulls=True).over(
        series_window(SECTOR_KEYS).rowsBetween(Window.unboundedPreceding, 0))
    ends = aligned.groupBy("universe_id", F.trunc("trade_date", "month").alias("month")).agg(F.max("trade_date").alias("trade_date"))
    # Every sector has a row on every date of its market, so the next month end is the next row.
    monthly = aligned.withColumn("traded", traded).join(ends.drop("month"), ["universe_id", "trade_date"], "left_semi") \
        .withColumn("exit_date", F.lead("trade_date").over(series_window(SECTOR_KEYS))) \
        .withColumn("pct", 100 * (F.lead("traded").over(series_window(SECTOR_KEYS)) / F.col("close") - 1)) \
        .where("exit_date is not null and close > 0").select(*SECTOR_KEYS, "trade_date", "exit_date", "pct")

    score = F.round(F.when(F.col("factor") == "pbr", F.col("z")).otherwise(-F.col("z")), 6) + 0.0
    held = Window.partitionBy(*FACTOR_KEYS, "trade_date")
    ranked = factor_long(zscores).where("z is not null").join(monthly, [*SECTOR_KEYS, "trade_date"]) \
        .withColumn("score", score).withColumn("rank", F.row_number().over(held.orderBy("score", "sector"))) \
        .withColumn("n_sectors", F.count("*").over(held)).withColumn("n_held", F.floor(F.col("n_sectors") / 3))
    returns = ranked.where("n_held > 0").groupBy(
        *FACTOR_KEYS, F.col("trade_date").alias("month_end"), "exit_date", "n_sectors", "n_held").agg(
        F.avg(F.when(F.col("rank") <= F.col("n_held"), F.col("pct"))).alias("top_pct"),
        F.avg(F.when(F.col("rank") > F.col("n_sectors") - F.col("n_held"), F.col("pct"))).alias("bottom_pct"),
        F.avg("pct").alias("all_pct"))
    so_far = series_window(FACTOR_KEYS, "month_end").rowsBetween(Window.unboundedPreceding, 0)
    return returns.withColumn("spread_pct", F.col("top_pct") - F.col("bottom_pct")).withColumn(
        "top_cum_pct", 100 * F.expm1(F.sum(F.log1p(F.col("top_pct") / 100)).over(so_far)))


class Tables:
    """Lazy handles on the stored tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


def _aligned(t: Tables) -> DataFrame:
    return aligned_panels_frame(t.pbr_history, t.etf_bars, t.etf_listings)


class Dashboard:
    """Intermediates shared by several branches of one dashboard job.

    Column pruning makes each branch's copy of the upstream plan different, so
    the planner cannot reuse one exchange for them; writing the aligned grid and
    the z-scores once to the shared folder and reading them back computes each
    only once and cuts the lineage.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.t = Tables(spark, data_dir)
        self._aligned = None
        self._z = None

    @property
    def aligned(self) -> DataFrame:
        if self._aligned is None:
            self._aligned = store_panel(_aligned(self.t), "dashboard_aligned")
        return self._aligned

    @property
    def zscores(self) -> DataFrame:
        if self._z is None:
            self._z = store_panel(daily_zscores_frame(self.aligned), "dashboard_zscores")
        return self._z


def _dispersion(t: Tables) -> DataFrame:
    return dispersion_frame(daily_zscores_frame(store_panel(_aligned(t), "dashboard_aligned")))


def aligned_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market's valuation and ETF close panels on shared sectors and dates."""
    return _aligned(Tables(spark, data_dir))


def daily_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-year valuation z-score, one-year momentum and its z-score per aligned row."""
    return daily_zscores_frame(Dashboard(spark, data_dir).aligned)


def benchmark_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight sector momentum per market date and its one-year z-score."""
    return benchmark_momentum_frame(daily_zscores(spark, data_dir))


def zscore_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end PBR and momentum z-scores per sector over the trailing year, with benchmark."""
    d = Dashboard(spark, data_dir)
    return zscore_heatmap_frame(d.zscores, benchmark_momentum_frame(d.zscores), d.aligned)


def month_end_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last aligned date of each month of each market's trailing year."""
    return month_end_dates_frame(_aligned(Tables(spark, data_dir)))


def dispersion_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-sector mean and dispersion of z per market, factor and date, with its z-score."""
    return _dispersion(Tables(spark, data_dir))


def stress_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged 21-business-day stress periods after dispersion spikes."""
    return stress_intervals_frame(_dispersion(Tables(spark, data_dir)))


def index_asof_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest market-index close on or before each aligned market date."""
    t = Tables(spark, data_dir)
    return index_asof_closes_frame(_aligned(t), index_closes_frame(t.index_bars, t.markets))


def market_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed mean and dispersion, index cumulative log return and stress flag."""
    d = Dashboard(spark, data_dir)
    disp = store_panel(dispersion_frame(d.zscores), "dashboard_dispersion")
    asof = index_asof_frame(d.aligned, index_closes_frame(d.t.index_bars, d.t.markets))
    return market_overlay_frame(disp, stress_intervals_frame(disp), asof)


def sector_rotation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether monthly rotation into the cheapest or strongest third of a market's sectors pays."""
    d = Dashboard(spark, data_dir)
    return sector_rotation_frame(d.aligned, d.zscores)


def sector_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heatmap as a sector-by-month matrix with ``yyyy-MM`` column headers."""
    return sector_month_matrix_frame(zscore_heatmap(spark, data_dir))


def sector_name_matching_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised sector names per market: on both panels, valuation only or price only."""
    t = Tables(spark, data_dir)
    v = t.pbr_history.select("universe_id", F.col("index_name").alias("raw_name"))
    traded = t.etf_bars.select("ticker").distinct()
    p = t.etf_listings.join(traded, "ticker", "left_semi").select(
        "universe_id", F.col("etf_name").alias("raw_name")
    )
    return sector_name_matching(v, p)


def sector_relative_frame(zscores: DataFrame) -> DataFrame:
    """Each sector's z-scores minus the cross-sector mean of the same market and date.

    The window is one market-date (its sectors), so it is bounded by the
    number of sectors.
    """
    w = Window.partitionBy("universe_id", "trade_date")
    return zscores.select(
        "universe_id", "sector", "trade_date", "pbr_z",
        (F.col("pbr_z") - F.avg("pbr_z").over(w)).alias("rel_pbr_z"),
        "mom_z",
        (F.col("mom_z") - F.avg("mom_z").over(w)).alias("rel_mom_z"),
    )


def sector_relative_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative cheapness: sector PBR and momentum z-scores against the market's sector mean."""
    return sector_relative_frame(daily_zscores(spark, data_dir))


def changes_after_stress(dispersion: DataFrame, index_closes: DataFrame, threshold: float = STRESS_THRESHOLD,
                         horizons: tuple[int, ...] = (1, 5, 21)) -> DataFrame:
    """Percent log changes of the market index after days of high dispersion and after the others.

    Each dispersion date starts from the latest positive index close on or before it and
    looks ``horizons`` index rows ahead.
    """
    close = F.col("close")
    names = {h: f"after_{h}" for h in horizons}
    ahead = index_closes.where("close > 0").select("universe_id", "trade_date", *[
        (100 * F.log(F.lead(close, h).over(series_window(["universe_id"])) / close)).alias(name) for h, name in names.items()])
    days = dispersion.where("z_std_z is not null").select(
        "universe_id", "factor", "trade_date", F.when(F.col("z_std_z") > threshold, "stress").otherwise("calm").alias("regime"))
    changes = F.explode(F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(name).alias("pct")) for h, name in names.items()]))
    return asof_latest(days, ahead, ["universe_id"], list(names.values())) \
        .select("universe_id", "factor", "regime", changes.alias("c")).where("c.pct is not null") \
        .groupBy("universe_id", "factor", "c.horizon", "regime").agg(
            F.count("*").alias("n"), F.avg("c.pct").alias("mean_pct"), F.median("c.pct").alias("median_pct"),
            F.min("c.pct").alias("worst_pct"), F.avg((F.col("c.pct") < 0).cast("double")).alias("fall_share"))


def index_after_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the market index falls after dispersion spikes: its next changes after spikes and otherwise."""
    t = Tables(spark, data_dir)
    return changes_after_stress(_dispersion(t), index_closes_frame(t.index_bars, t.markets)).select(
        "universe_id", "factor", "horizon", "regime", "n", "mean_pct", "median_pct", "worst_pct", "fall_share")


def price_change_frame(aligned: DataFrame) -> DataFrame:
    """Log change of each sector's price by calendar year, split into re-rating and growth of book value.

    Only rows with a positive PBR and close count.  A year starts from the last such row
    before it, however old, so that the years of a sector add up to its whole change.
    """
    year = F.year("trade_date").alias("year")
    ends = aligned.where("pbr > 0 and close > 0").groupBy(*SECTOR_KEYS, year).agg(*[
        F.struct(date("trade_date").alias("date"), by("close", "trade_date").alias("close"), by("pbr", "trade_date").alias("pbr")).alias(name)
        for name, date, by in (("first", F.min, F.min_by), ("end", F.max, F.max_by))])
    spans = ends.withColumn("start", F.coalesce(F.lag("end").over(series_window(SECTOR_KEYS, "year")), "first"))
    parts = {c: 100 * F.log(F.col(f"end.{c}") / F.col(f"start.{c}")) for c in ("close", "pbr")}
    return spans.select(*SECTOR_KEYS, "year", F.col("start.date").alias("start_date"), F.col("end.date").alias("end_date"),
                        parts["close"].alias("price_pct"), parts["pbr"].alias("rerating_pct"),
                        (parts["close"] - parts["pbr"]).alias("book_pct"))


def price_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each sector earned its yearly price change or only became dearer."""
    return price_change_frame(_aligned(Tables(spark, data_dir)))
