"""Readers of the stored market tables and their current (de-duplicated) views.

The landed tables keep every load: repeated rows, stale batches and revised bars.
The ``current_*`` views resolve them to one row per natural key with a single
aggregate per key, so the only exchange is a hash shuffle on that key (with
map-side partial aggregation) and no key is ever collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "markets",
    "index_watchlist",
    "etf_listings",
    "pbr_history",
    "pbr_responses",
    "etf_bars",
    "index_bars",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def current_valuations(pbr_history: DataFrame) -> DataFrame:
    """One row per (universe_id, index_name, trade_date): the greatest batch wins.

    Rows sharing the greatest batch are identical, so ``max_by`` is exact.
    ``n_copies`` counts every stored row of the key, repeats and stale rows included.
    One ``max_by`` per column keeps every aggregation buffer fixed-width, so the
    planner uses code-generated hash aggregation with map-side partial results
    (a ``max_by`` over a struct would fall back to sort-based aggregation).
    """
    keys = ["universe_id", "index_name", "trade_date"]
    return pbr_history.groupBy(*keys).agg(
        F.max_by("pbr", "batch_id").alias("pbr"),
        F.max("batch_id").alias("batch_id"),
        F.max_by("loaded_at", "batch_id").alias("loaded_at"),
        F.count(F.lit(1)).alias("n_copies"),
    )


def current_bars(bars: DataFrame, value_cols: list[str], more_keys: list[str] = []) -> DataFrame:
    """One row per (ticker, trade_date) and ``more_keys``: the row with the latest ``loaded_at`` wins.

    Rows sharing the latest ``loaded_at`` are identical, so per-column ``max_by``
    picks one consistent row while keeping hash aggregation.
    """
    return bars.groupBy("ticker", "trade_date", *more_keys).agg(
        *[F.max_by(c, "loaded_at").alias(c) for c in value_cols]
    )


def current_closes(etf_bars: DataFrame, etf_listings: DataFrame) -> DataFrame:
    """Latest close per listed (ticker, trade_date), labelled with market and raw ETF name.

    Bars of tickers missing from the listings are dropped.  The listings are a
    dimension table; the join is left to the planner, which broadcasts it only
    when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``.
    """
    listings = etf_listings.select("ticker", "universe_id", "etf_name")
    return current_bars(etf_bars, ["close"]).join(listings, "ticker", "inner")


def current_index_bars(index_bars: DataFrame) -> DataFrame:
    """Latest OHLCV row per (ticker, trade_date) of the landed index bars."""
    return current_bars(index_bars, ["open", "high", "low", "close", "volume", "adj_close"])


def watched_names(index_watchlist: DataFrame) -> DataFrame:
    """Distinct (universe_id, index_name) pairs a market tracks, names as published."""
    return index_watchlist.select("universe_id", "index_name").distinct()


def watched_name_sets(index_watchlist: DataFrame) -> DataFrame:
    """One row per market with the sorted array of its watched names.

    A market tracks tens of indices, so the array is small; attaching it to
    response rows keeps name matching inside each row without an explode/shuffle.
    """
    return (
        watched_names(index_watchlist)
        .groupBy("universe_id")
        .agg(F.array_sort(F.collect_list("index_name")).alias("watched"))
    )
