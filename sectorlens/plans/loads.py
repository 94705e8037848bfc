"""Stored z-scores that follow the landed loads, and what each load did to them.

A load is all that was loaded on one calendar day.  Every load can add dates and sectors,
revise values, or end a sector whose name turns out to be ambiguous.  When a value or a date
first counts follows from aggregates over the landed rows, so that each sector
series can replay its loads by itself, in its own task.

The scores are a ``MonthlyTable``: an update writes the months with scores that differ, then
the new version, then its report.  A run that stops before the report is made up
for by the next one, which finds the same loads to apply.
"""

from __future__ import annotations

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorlens.functions.names import normalize_sector_name
from sectorlens.operators.grouping import group_keys, spread
from sectorlens.operators.panel import names_by_dates
from sectorlens.operators.score_history import SCORES, replay
from sectorlens.plans.dashboard import SECTOR_KEYS, Tables
from sectorlens.sources.shipping import ship_package
from sectorlens.sources.store import materialize, new_run_dir
from sectorlens.sources.versions import MonthlyTable, month_of

REPORT = "universe_id long, load_date date, n_added long, n_changed long, n_removed long, first_date date, last_date date"
CELL = ["universe_id", "raw_name", "trade_date"]


def _held_values(rows: DataFrame, value: str, order: str) -> DataFrame:
    """(CELL, load_date, value) for each load after which another row counts for a cell: that of the greatest ``order``."""
    so_far = Window.partitionBy(*CELL).orderBy("load_date")
    loads = rows.groupBy(*CELL, "load_date").agg(F.max_by(value, order).alias("value"), F.max(order).alias("rank"))
    held = F.max_by("value", "rank").over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    before = F.lag("held").over(so_far)
    return loads.withColumn("held", held).withColumn("same", before.eqNullSafe(F.col("held")) & (F.row_number().over(so_far) > 1)) \
        .where("not same").select(*CELL, "load_date", F.col("held").alias("value"))


def _sector_spans(sides: list[DataFrame]) -> tuple[DataFrame, list[DataFrame]]:
    """The load from which each sector has one name on both sides and that which brings a second one; names with their sectors."""
    # Written first, so that names are normalised once each and not in filters pushed down to every landed row.
    names = [materialize(side.groupBy("universe_id", "raw_name").agg(F.min("load_date").alias("since")), "landed_names")
             .withColumn("sector", normalize_sector_name(F.col("raw_name"))) for side in sides]
    firsts = [n.groupBy(*SECTOR_KEYS).agg(F.array_sort(F.collect_list("since")).alias(f"since{i}")) for i, n in enumerate(names)]
    start, end = (f(F.get("since0", F.lit(i)), F.get("since1", F.lit(i))) for i, f in enumerate((F.greatest, F.least)))
    spans = firsts[0].join(firsts[1], SECTOR_KEYS).select(*SECTOR_KEYS, start.alias("start"), end.alias("end"))
    return spans.where("end is null or start < end"), names


def series_events(valuations: DataFrame, closes: DataFrame) -> DataFrame:
    """What each load brings to each sector series: (SECTOR_KEYS, load, kind, day, value), loads and days as day numbers.

    ``valuations`` and ``closes`` are landed rows of CELL and ``load_date`` with ``pbr`` and
    ``batch_id``, or ``close`` and ``loaded_at``; they are read several times, so pass stored tables.
    """
    sides = [valuations, closes]
    spans, names = _sector_spans(sides)
    spans = materialize(spans, "sector_spans")
    dates = [s.groupBy("universe_id", "trade_date").agg(F.min("load_date").alias(f"since{i}")) for i, s in enumerate(sides)]
    shared = dates[0].join(dates[1], ["universe_id", "trade_date"]) \
        .select("universe_id", "trade_date", F.greatest("since0", "since1").alias("since"))
    grid = names_by_dates(spans, shared).withColumn("load_date", F.greatest("since", "start")) \
        .select(*SECTOR_KEYS, "load_date", F.lit("date").alias("kind"), "trade_date", F.lit(None).cast("double").alias("value"), "end")
    parts = [grid]
    for side, named, value, order in zip(sides, names, ("pbr", "close"), ("batch_id", "loaded_at"), strict=True):
        own = named.join(spans, SECTOR_KEYS).select("universe_id", "raw_name", "sector", "end")
        parts.append(_held_values(side, value, order).join(own, ["universe_id", "raw_name"]).select(
            *SECTOR_KEYS, "load_date", F.lit(value).alias("kind"), "trade_date", F.col("value").cast("double").alias("value"), "end"))
    events = parts[0].unionByName(parts[1]).unionByName(parts[2]).where("end is null or load_date < end").drop("end")
    ends = spans.where("end is not null").select(*SECTOR_KEYS, F.col("end").alias("load_date"), F.lit("end").alias("kind"))
    return events.unionByName(ends, allowMissingColumns=True).select(
        *SECTOR_KEYS, F.unix_date("load_date").alias("load"), "kind", F.coalesce(F.unix_date("trade_date"), F.lit(0)).alias("day"), "value")


def replay_loads(events: DataFrame, since: int) -> DataFrame:
    """``replay`` of every series: rows with ``load`` are its counts by load, the others scores that differ."""
    ship_package(events.sparkSession)
    schema = (f"{', '.join(f'{k} {t}' for k, t in events.dtypes[:2])}, load int, n_added long, n_changed long, n_removed long, "
              f"first_day int, last_day int, day int, gone boolean, {', '.join(f'{s} double' for s in SCORES)}")
    columns = [c.split()[0] for c in schema.split(", ")]

    def run(frames: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = [part for part in replay(rows, since) if len(part)]
        if not found:
            return pd.DataFrame(columns=columns)
        whole = {c: "Int64" for c in columns[2:9]}
        return pd.concat(found).assign(universe_id=frames[1], sector=frames[2]).reindex(columns=columns).astype(whole)

    found = spread(events, SECTOR_KEYS).groupBy(*group_keys(SECTOR_KEYS)).applyInPandas(run, schema)
    return found.select(*columns[:-3], *[F.nanvl(s, F.lit(None).cast("double")).alias(s) for s in SCORES])


class ScoreStore:
    """Z-scores and load reports under ``path``, a folder that every executor can reach; it has one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.loads = spark, f"{path}/loads"
        self.table = MonthlyTable(spark, f"{path}/scores")

    def _runs(self) -> DataFrame:
        """Reports of all runs; a row without a market holds the number of rows that had landed from a load."""
        schema = f"{REPORT}, run int, n_rows long"
        try:
            return self.spark.read.schema(schema).parquet(self.loads)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _applied(self) -> DataFrame:
        """(load_date, run, n_rows): the last run that applied each load."""
        return self._runs().where("universe_id is null").groupBy("load_date").agg(
            F.max("run").alias("run"), F.max_by("n_rows", "run").alias("n_rows"))

    def report(self) -> DataFrame:
        """What each load added, changed and removed, by market."""
        applied = self._applied().select("load_date", "run")
        return self._runs().where("universe_id is not null").join(applied, ["load_date", "run"]).select(
            *[c.split()[0] for c in REPORT.split(", ")])

    def scores(self) -> DataFrame | None:
        """The stored z-scores after the last load; null before the first."""
        rows = self.table.read()
        return None if rows is None else rows.select(*SECTOR_KEYS, "trade_date", *SCORES)

    def update(self, pbr_history: DataFrame, etf_bars: DataFrame, etf_listings: DataFrame) -> None:
        """Apply the loads from the first one on of which rows have landed since the last update.

        Only markets with rows in those loads are looked at.  Without new rows nothing is written.
        """
        day = F.to_date("loaded_at").alias("load_date")
        bars = etf_bars.join(etf_listings.select("ticker", "universe_id", F.col("etf_name").alias("raw_name")), "ticker")
        landed = pbr_history.select("universe_id", day).unionByName(bars.select("universe_id", day)) \
            .groupBy("universe_id", "load_date").agg(F.count("*").alias("n_rows"))
        landed = materialize(landed, "landed_loads")
        counts = landed.groupBy("load_date").agg(F.sum("n_rows").alias("n_rows"))
        done = self._applied().withColumnRenamed("n_rows", "n_applied")
        state = counts.join(done, "load_date", "left").agg(
            F.min(F.when(~F.col("n_rows").eqNullSafe(F.col("n_applied")), F.col("load_date"))), F.coalesce(F.max("run"), F.lit(0))).first()
        since, run = state[0], state[1] + 1
        if since is None:
            return
        new = F.col("load_date") >= F.lit(since)
        touched = landed.where(new).select("universe_id").distinct()
        valuations = pbr_history.join(touched, "universe_id", "left_semi").select(
            "universe_id", F.col("index_name").alias("raw_name"), "trade_date", "pbr", "batch_id", day)
        closes = bars.join(touched, "universe_id", "left_semi").select(*CELL, "close", "loaded_at", day)
        events = series_events(materialize(valuations, "landed_valuations"), materialize(closes, "landed_closes"))
        first = (since - pd.Timestamp(0).date()).days
        found = materialize(replay_loads(events, first), "replayed_loads")
        self._write_scores(found.where("load is null"))

        report = found.where("load is not null").groupBy("universe_id", F.date_from_unix_date("load").alias("load_date")).agg(
            *[F.sum(c).alias(c) for c in ("n_added", "n_changed", "n_removed")],
            F.date_from_unix_date(F.min("first_day")).alias("first_date"), F.date_from_unix_date(F.max("last_day")).alias("last_date"))
        report.unionByName(counts.where(new), allowMissingColumns=True).withColumn("run", F.lit(run)) \
            .coalesce(1).write.mode("append").parquet(self.loads)

    def _write_scores(self, cells: DataFrame) -> None:
        """Put the scores that differ in place of the stored ones, in the months that they fall in."""
        cells = cells.withColumn("trade_date", F.date_from_unix_date("day"))
        months = sorted(r[0] for r in cells.select(month_of("trade_date")).distinct().collect())
        if not months:
            return
        keys = [*SECTOR_KEYS, "trade_date"]
        rows, held = cells.where("not gone").select(*keys, *SCORES), self.table.read(months)
        if held is not None:
            rows = held.select(*keys, *SCORES).join(cells.select(*keys), keys, "left_anti").unionByName(rows)
        self.table.replace(rows, months)


def zscore_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the dashboard's z-scores load by load and report what each load added, changed or removed."""
    t, store = Tables(spark, data_dir), ScoreStore(spark, new_run_dir(spark, "zscore_load_history"))
    store.update(t.pbr_history, t.etf_bars, t.etf_listings)
    return store.report()
