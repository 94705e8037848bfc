"""Aligning the valuation and ETF close panels of each market.

The panels are long tables ``(universe_id, raw name, trade_date, value)``.
Alignment normalises names, keeps the sectors present on both sides, keeps the
dates present on both sides, and builds the dense (sector x date) grid per
market so that missing cells still occupy a row in later row-count windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorlens.functions.names import normalize_sector_name
from sectorlens.operators.windows import dealt_by_rows


def sector_name_matching(valuation_names: DataFrame, price_names: DataFrame) -> DataFrame:
    """Classify every normalised sector name of each market by side.

    Inputs are ``(universe_id, raw_name)`` pairs per side.  Output:
    ``universe_id, sector, side ('both'|'valuation'|'price'), raw_names, collision``,
    where ``collision`` marks a name reached by two raw names on one side.
    Names are normalised once per distinct (market, raw name), never per row.
    """
    return _classify(_name_map(valuation_names, "v"), _name_map(price_names, "p"))


def _name_map(df: DataFrame, side: str) -> DataFrame:
    """Distinct ``(universe_id, raw_name, sector)`` of one side.

    The per-market name set is collected first (tens of names per market) and
    normalised after it is exploded, so the regular expressions run once per
    distinct name; a plain ``distinct`` would let the optimiser push the
    normalisation (and filters inferred on it) down to every scanned row.
    """
    names = df.groupBy("universe_id").agg(F.collect_set("raw_name").alias("_names"))
    return names.select("universe_id", F.explode("_names").alias("raw_name")).withColumn(
        "sector", normalize_sector_name(F.col("raw_name"))
    ).withColumn("side", F.lit(side))


def _classify(v_map: DataFrame, p_map: DataFrame) -> DataFrame:
    def per_side(m: DataFrame, side: str) -> DataFrame:
        return m.groupBy("universe_id", "sector").agg(F.collect_set("raw_name").alias(f"{side}_raw"))

    both = per_side(v_map, "v").join(per_side(p_map, "p"), ["universe_id", "sector"], "full")
    side = (
        F.when(F.col("v_raw").isNotNull() & F.col("p_raw").isNotNull(), "both")
        .when(F.col("v_raw").isNotNull(), "valuation")
        .otherwise("price")
    )
    raw = F.array_sort(
        F.array_distinct(
            F.concat(
                F.coalesce("v_raw", F.array().cast("array<string>")),
                F.coalesce("p_raw", F.array().cast("array<string>")),
            )
        )
    )
    collision = (F.coalesce(F.size("v_raw"), F.lit(0)) > 1) | (F.coalesce(F.size("p_raw"), F.lit(0)) > 1)
    return both.select(
        "universe_id", "sector", side.alias("side"), raw.alias("raw_names"), collision.alias("collision")
    )


def names_by_dates(names: DataFrame, dates: DataFrame) -> DataFrame:
    """Every name of a market on each of its dates; both tables hold distinct rows with ``universe_id``.

    Names are first repeated for each month and then joined by market and month, so the
    rows of a market with very many names are made in many tasks.
    """
    dated = dates.withColumn("_month", F.trunc("trade_date", "month"))
    monthly = names.join(dated.select("universe_id", "_month").distinct(), "universe_id")
    return monthly.join(dated, ["universe_id", "_month"]).drop("_month")


def align_panels(valuations: DataFrame, closes: DataFrame) -> DataFrame:
    """Dense aligned grid ``(universe_id, sector, trade_date, pbr, close)``.

    ``valuations``: current rows ``(universe_id, index_name, trade_date, pbr)``.
    ``closes``: current rows ``(universe_id, etf_name, trade_date, close)``.
    Sectors are normalised names present on both sides without a collision;
    dates are the market's valuation dates intersected with its close dates.
    Every (sector, date) cell of a market is a row, missing values as null.
    The grid is per market, so its size is bounded by sectors x trading days.

    Both inputs are read several times, for names, dates and cells, so pass tables
    that are stored rather than long plans.  Names are normalised on the distinct
    (market, raw name) pairs and joined back through that small mapping, which
    also drops cells of unaligned names before the grid is built.
    """
    rows = valuations.count() + closes.count()
    v = valuations.select("universe_id", F.col("index_name").alias("raw_name"), "trade_date", "pbr")
    c = closes.select("universe_id", F.col("etf_name").alias("raw_name"), "trade_date", "close")

    v_map, p_map = _name_map(v, "v"), _name_map(c, "p")
    sectors = _classify(v_map, p_map).filter((F.col("side") == "both") & ~F.col("collision")).select(
        "universe_id", "sector"
    )

    def dates_of(df: DataFrame) -> DataFrame:
        days = ["universe_id", "trade_date"]
        return dealt_by_rows(df.select(*days), days, rows).distinct()

    grid = names_by_dates(sectors, dates_of(v).join(dates_of(c), ["universe_id", "trade_date"]))

    def cells(df: DataFrame, names: DataFrame, value: str) -> DataFrame:
        aligned_names = names.join(sectors, ["universe_id", "sector"], "left_semi").select(
            "universe_id", "raw_name", "sector")
        return df.join(aligned_names, ["universe_id", "raw_name"]).select(
            "universe_id", "sector", "trade_date", value)

    keys = ["universe_id", "sector", "trade_date"]
    grid, pbr, close = (dealt_by_rows(df, keys, rows) for df in (grid, cells(v, v_map, "pbr"), cells(c, p_map, "close")))
    return grid.join(pbr, keys, "left").join(close, keys, "left").select(*keys, "pbr", "close")
