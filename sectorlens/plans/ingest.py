"""Stored-table maintenance: refreshes, upserts, resume points and load monitoring.

The loaders land raw responses; these jobs turn them into the stored panel.  Every
refresh replaces whole market-dates, so rerunning it over its own output is a no-op,
and an empty batch changes nothing.  Written tables go to a new folder per run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorlens.config import INDEX_START, PRICE_START, VALUATION_REREAD_DAYS, VALUATION_START
from sectorlens.functions.dates import roll_back_to_friday, weekdays_between
from sectorlens.operators.panel import names_by_dates
from sectorlens.plans.dashboard import Tables
from sectorlens.sources.csv import csv_field
from sectorlens.sources.responses import (
    classify_responses,
    classify_responses_frame,
    holiday_answer,
    outcome_counts,
    parse_ok_responses,
    parsed_responses,
)
from sectorlens.sources.store import materialize, new_run_dir, write_table
from sectorlens.sources.tables import current_valuations, watched_names

VAL_KEYS = ["universe_id", "index_name", "trade_date"]


def _date(value: str | _dt.date | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(str(value)).cast("date")


# ---------------------------------------------------------------- valuations


def refresh_valuation_panel(stored: DataFrame, classified: DataFrame, index_watchlist: DataFrame) -> DataFrame:
    """Conformed panel after replacing whole market-dates with the latest usable responses.

    ``stored``: current stored rows ``(universe_id, index_name, trade_date, pbr)``.
    One output row per watched name and per date the market has stored or
    replaced; a replaced date takes every value from its response (a name the
    response lacks becomes null); other dates keep the stored value.
    """
    ok = classified.filter(F.col("outcome") == "ok").select(
        "response_id", "universe_id", F.col("trade_day").alias("trade_date"), "fetched_at")
    values = parse_ok_responses(classified, index_watchlist).select("response_id", "index_name", "pbr")
    return conform_valuation_panel(stored, ok, values, index_watchlist)


def conform_valuation_panel(stored: DataFrame, ok_responses: DataFrame, values: DataFrame,
                            index_watchlist: DataFrame) -> DataFrame:
    """Whole-date replacement from usable responses, conformed to the watched names.

    ``ok_responses``: ``response_id, universe_id, trade_date, fetched_at`` of usable
    responses; ``values``: ``response_id, index_name, pbr`` parsed from them.
    Per market-date the response fetched last wins, whatever order they came in.
    """
    chosen = ok_responses.groupBy("universe_id", "trade_date").agg(
        F.max(F.struct("fetched_at", "response_id"))["response_id"].alias("response_id")
    )
    new_vals = values.join(chosen, "response_id").select(*VAL_KEYS, F.col("pbr").alias("new_pbr"))
    dates = (
        stored.select("universe_id", "trade_date")
        .unionByName(chosen.select("universe_id", "trade_date"))
        .distinct()
    )
    grid = names_by_dates(watched_names(index_watchlist), dates)
    replaced = chosen.select("universe_id", "trade_date", F.lit(True).alias("_replaced"))
    old_vals = stored.select(*VAL_KEYS, F.col("pbr").alias("old_pbr"))
    return (
        grid.join(replaced, ["universe_id", "trade_date"], "left")
        .join(new_vals, VAL_KEYS, "left")
        .join(old_vals, VAL_KEYS, "left")
        .select(
            *VAL_KEYS,
            F.when(F.col("_replaced"), F.col("new_pbr")).otherwise(F.col("old_pbr")).alias("pbr"),
        )
    )


def stored_panel(pbr_history: DataFrame) -> DataFrame:
    return current_valuations(pbr_history).select(*VAL_KEYS, "pbr")


def changed_rows(before: DataFrame, after: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows added to or removed from a keyed table, nulls equal, doubles exact.

    One full outer join on the key (a single exchange) instead of two set
    differences; a changed value gives one 'removed' and one 'added' row.
    """
    b = before.select(*keys, F.col(value).alias("_b"), F.lit(True).alias("_in_b"))
    a = after.select(*keys, F.col(value).alias("_a"), F.lit(True).alias("_in_a"))
    j = b.join(a, keys, "full")
    same = F.col("_in_b").isNotNull() & F.col("_in_a").isNotNull() & F.col("_b").eqNullSafe(F.col("_a"))
    side = F.array(
        F.when(F.col("_in_a").isNotNull() & ~same, F.struct(F.lit("added").alias("side"), F.col("_a").alias("v"))),
        F.when(F.col("_in_b").isNotNull() & ~same, F.struct(F.lit("removed").alias("side"), F.col("_b").alias("v"))),
    )
    return (
        j.select(*keys, F.explode(side).alias("c"))
        .filter(F.col("c").isNotNull())
        .select(F.col("c.side").alias("side"), *keys, F.col("c.v").alias(value))
    )


def valuation_resume_points(stored: DataFrame, markets: DataFrame,
                            reread_days: int = VALUATION_REREAD_DAYS,
                            default_start: str = VALUATION_START) -> DataFrame:
    last = stored.groupBy("universe_id").agg(F.max("trade_date").alias("last_date"))
    return markets.select("universe_id").join(last, "universe_id", "left").select(
        "universe_id",
        F.coalesce(F.date_sub("last_date", reread_days), _date(default_start)).alias("from_date"),
    )


def classified_table(t: Tables) -> DataFrame:
    """Classified responses with their parsed records, written once for the branches that read them."""
    return materialize(classify_responses_frame(t.pbr_responses, t.index_watchlist).drop("body", "_v"),
                       "classified_responses")


def run_valuation_refresh(spark: SparkSession, t: Tables, out_dir: str) -> dict[str, DataFrame]:
    """The valuation load as a batch job; writes panel, outcome counts and resume points."""
    classified = classified_table(t)
    panel = write_table(
        refresh_valuation_panel(stored_panel(t.pbr_history), classified, t.index_watchlist),
        f"{out_dir}/valuation_panel",
    )
    counts = write_table(outcome_counts(classified), f"{out_dir}/response_outcomes")
    resume = write_table(valuation_resume_points(panel, t.markets), f"{out_dir}/valuation_resume")
    return {"panel": panel, "outcomes": counts, "resume": resume}


# ---------------------------------------------------------------- jobs


def current_valuations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored valuation panel with stale and repeated rows resolved."""
    return current_valuations(Tables(spark, data_dir).pbr_history)


def latest_valuations(spark: SparkSession, data_dir: str, n_dates: int = 5) -> DataFrame:
    """Stored valuations of each market's ``n_dates`` most recent dates, ranked 1 = latest.

    Dates are ranked on the per-market distinct dates (bounded by the calendar),
    never over a market's full row set, then joined back.
    """
    cur = current_valuations(Tables(spark, data_dir).pbr_history)
    dates = cur.select("universe_id", "trade_date").distinct()
    w = Window.partitionBy("universe_id").orderBy(F.col("trade_date").desc())
    top = dates.withColumn("date_rank", F.row_number().over(w).cast("int")).filter(F.col("date_rank") <= n_dates)
    return cur.join(top, ["universe_id", "trade_date"]).select(
        "universe_id", "index_name", "trade_date", "date_rank", "pbr"
    )


def unchanged_runs(current: DataFrame) -> DataFrame:
    """Longest stretches of two or more consecutive trading days with the same PBR, per market and index.

    A market trades on the dates on which it has any row.  A day without a row or a value
    ends an index's run.
    """
    dates = current.select("universe_id", "trade_date").distinct()
    days = dates.withColumn("day", F.row_number().over(Window.partitionBy("universe_id").orderBy("trade_date")))
    last = dates.groupBy("universe_id").agg(F.max("trade_date").alias("last_date"))
    series = Window.partitionBy("universe_id", "index_name").orderBy("day")
    goes_on = (F.lag("pbr").over(series) == F.col("pbr")) & (F.lag("day").over(series) == F.col("day") - 1)
    marked = current.join(days, ["universe_id", "trade_date"]).withColumn("new", F.when(goes_on, 0).otherwise(1))
    runs = marked.withColumn("run", F.sum("new").over(series)).where("pbr is not null") \
        .groupBy("universe_id", "index_name", "run", "pbr") \
        .agg(F.min("trade_date").alias("start_date"), F.max("trade_date").alias("end_date"), F.count("*").alias("n_days"))
    return runs.where("n_days > 1").join(last, "universe_id").select(
        "universe_id", "index_name", "start_date", "end_date", "n_days", "pbr",
        (F.col("end_date") == F.col("last_date")).alias("ongoing"))


def valuation_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of unchanged stored valuations, to flag indices whose published values stopped updating."""
    return unchanged_runs(current_valuations(Tables(spark, data_dir).pbr_history))


def valuation_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stored valuation date and stored row count per market."""
    t = Tables(spark, data_dir)
    agg = t.pbr_history.groupBy("universe_id").agg(
        F.max("trade_date").alias("last_date"), F.count(F.lit(1)).alias("n_rows")
    )
    return t.markets.select("universe_id").join(agg, "universe_id", "left").select(
        "universe_id", "last_date", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows")
    )


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date range, number of dates and sorted raw sector names of each market's panels."""
    t = Tables(spark, data_dir)
    v = t.pbr_history.select("universe_id", "trade_date", F.col("index_name").alias("name"))
    p = t.etf_bars.select("ticker", "trade_date").join(
        t.etf_listings.select("ticker", "universe_id", F.col("etf_name").alias("name")), "ticker"
    ).select("universe_id", "trade_date", "name")

    def summary(df: DataFrame, panel: str) -> DataFrame:
        dates = df.select("universe_id", "trade_date").distinct().groupBy("universe_id").agg(
            F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
            F.count("trade_date").alias("n_dates"))
        names = df.select("universe_id", "name").distinct().groupBy("universe_id").agg(
            F.sort_array(F.collect_list("name")).alias("sectors"))
        return dates.join(names, "universe_id").select(
            "universe_id", F.lit(panel).alias("panel"), "first_date", "last_date", "n_dates",
            F.size("sectors").cast("int").alias("n_sectors"), "sectors",
        )

    return summary(v, "valuation").unionByName(summary(p, "price"))


def approx_pbr_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th PBR percentiles per stored index (rank error <= n/accuracy)."""
    cur = current_valuations(Tables(spark, data_dir).pbr_history).filter(F.col("pbr").isNotNull())
    q = F.percentile_approx("pbr", [0.05, 0.5, 0.95], accuracy)
    return cur.groupBy("universe_id", "index_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "universe_id", "index_name", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p95"),
    )


def classify_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome label of every landed valuation response."""
    t = Tables(spark, data_dir)
    return classify_responses(t.pbr_responses, t.index_watchlist)


def response_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses per market and outcome."""
    t = Tables(spark, data_dir)
    return outcome_counts(classify_responses_frame(t.pbr_responses, t.index_watchlist))


def parse_valuation_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One PBR row per usable response and watched index found in it."""
    t = Tables(spark, data_dir)
    return parse_ok_responses(classify_responses_frame(t.pbr_responses, t.index_watchlist), t.index_watchlist).select(
        "response_id", "universe_id", "trade_date", "index_name", "pbr"
    )


def _holiday_answers(responses: DataFrame) -> DataFrame:
    p = parsed_responses(responses)
    return p.filter(holiday_answer(p)).select("universe_id", F.col("trade_day").alias("trade_date"))


def holiday_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-dates answered as closed, with the number of such answers."""
    t = Tables(spark, data_dir)
    answers = _holiday_answers(t.pbr_responses).filter(F.col("trade_date").isNotNull())
    ok = classify_responses(t.pbr_responses, t.index_watchlist).filter(F.col("outcome") == "ok").select(
        "universe_id", "trade_date"
    ).distinct().withColumn("also_usable", F.lit(True))
    return answers.groupBy("universe_id", "trade_date").agg(F.count(F.lit(1)).alias("n_answers")).join(
        ok, ["universe_id", "trade_date"], "left"
    ).select("universe_id", "trade_date", "n_answers", F.coalesce("also_usable", F.lit(False)).alias("also_usable"))


def missing_valuation_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays inside each market's stored range with no stored valuation row."""
    t = Tables(spark, data_dir)
    stored_dates = t.pbr_history.select("universe_id", "trade_date").distinct()
    ranges = stored_dates.groupBy("universe_id").agg(F.min("trade_date").alias("a"), F.max("trade_date").alias("b"))
    days = ranges.select("universe_id", F.explode(weekdays_between(F.col("a"), F.col("b"))).alias("trade_date"))
    missing = days.join(stored_dates, ["universe_id", "trade_date"], "left_anti")
    hol = _holiday_answers(t.pbr_responses).distinct().withColumn("known_holiday", F.lit(True))
    return missing.join(hol, ["universe_id", "trade_date"], "left").select(
        "universe_id", "trade_date", F.coalesce("known_holiday", F.lit(False)).alias("known_holiday")
    )


def refresh_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored valuation panel from landed responses and write it as a table."""
    t = Tables(spark, data_dir)
    return run_valuation_refresh(spark, t, new_run_dir(spark, "refresh_valuations"))["panel"]


def publish_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a refresh adds or removes; if there are any, the refreshed panel is published."""
    t = Tables(spark, data_dir)
    classified = classified_table(t)
    stored = materialize(stored_panel(t.pbr_history), "stored_valuations")
    before = refresh_valuation_panel(stored, classified.filter(F.lit(False)), t.index_watchlist)
    after = refresh_valuation_panel(stored, classified, t.index_watchlist)
    out = new_run_dir(spark, "publish_changed_rows")
    changes = write_table(changed_rows(before, after, VAL_KEYS, "pbr"), f"{out}/changes")
    if not changes.isEmpty():
        write_table(after, f"{out}/published/valuation_panel")
    return changes


def default_as_of(t: Tables) -> _dt.date:
    """Latest trade date landed in any bar table: the evening the loaders last ran.

    A single scalar aggregate; the explicit ``as_of`` argument overrides it.
    """
    return (
        t.etf_bars.select("trade_date").unionByName(t.index_bars.select("trade_date"))
        .agg(F.max("trade_date")).first()[0]
    )


def _as_of(t: Tables, as_of) -> Column:
    return _date(default_as_of(t) if as_of is None else as_of)


def resume_ranges(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Where each market's valuation load and each ETF's and index's price load restart."""
    t = Tables(spark, data_dir)
    asof = _as_of(t, as_of)
    val = valuation_resume_points(t.pbr_history, t.markets).select(
        F.lit("valuation").alias("source"), "universe_id", F.lit(None).cast("string").alias("ticker"),
        "from_date", F.lit(False).alias("current"),
    )
    etf_last = t.etf_bars.groupBy("ticker").agg(F.max("trade_date").alias("last"))
    etf = t.etf_listings.select("ticker", "universe_id").join(etf_last, "ticker", "left").select(
        F.lit("etf").alias("source"), "universe_id", "ticker",
        F.coalesce(F.date_add("last", 1), _date(PRICE_START)).alias("from_date"),
    )
    idx_last = t.index_bars.groupBy("ticker").agg(F.max("trade_date").alias("last"))
    idx = t.markets.select("universe_id", F.col("index_ticker").alias("ticker")).join(
        idx_last, "ticker", "left"
    ).select(
        F.lit("index").alias("source"), "universe_id", "ticker",
        F.coalesce(F.date_add("last", 1), _date(INDEX_START)).alias("from_date"),
    )
    prices = etf.unionByName(idx).select(
        "source", "universe_id", "ticker", "from_date", (F.col("from_date") > asof).alias("current")
    )
    return val.unionByName(prices)


def planned_valuation_requests(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Weekday requests of the next valuation load per market, resume date to as-of date."""
    t = Tables(spark, data_dir)
    asof = _as_of(t, as_of)
    plan = valuation_resume_points(t.pbr_history, t.markets).select(
        "universe_id",
        F.explode(weekdays_between(F.col("from_date"), roll_back_to_friday(asof))).alias("trade_date"),
    )
    stored = t.pbr_history.select("universe_id", "trade_date").distinct().withColumn("already_stored", F.lit(True))
    return plan.join(stored, ["universe_id", "trade_date"], "left").select(
        "universe_id", "trade_date", F.date_format("trade_date", "yyyyMMdd").alias("request_day"),
        F.coalesce("already_stored", F.lit(False)).alias("already_stored"),
    )


def refresh_restart_points(spark: SparkSession, data_dir: str,
                           reread_days: int = VALUATION_REREAD_DAYS) -> DataFrame:
    """Per market stopped by an expired session: committed end and the rerun's restart date."""
    t = Tables(spark, data_dir)
    c = materialize(classify_responses_frame(t.pbr_responses, t.index_watchlist).select(
        "universe_id", F.col("trade_day").alias("trade_date"), "fetched_at", "outcome"
    ), "response_outcomes")
    stops = c.filter(F.col("outcome") == "expired").groupBy("universe_id").agg(
        F.max("fetched_at").alias("stop_at"), F.max_by("trade_date", "fetched_at").alias("stop_date")
    )
    ok_before = c.filter(F.col("outcome") == "ok").join(stops, "universe_id").filter(
        F.col("fetched_at") < F.col("stop_at")
    ).groupBy("universe_id").agg(F.max("trade_date").alias("ok_end"))
    after = c.join(stops, "universe_id").filter(F.col("fetched_at") > F.col("stop_at")).select(
        "universe_id").distinct().withColumn("resumed", F.lit(True))
    stored_end = t.pbr_history.groupBy("universe_id").agg(F.max("trade_date").alias("stored_end"))
    committed = F.greatest("stored_end", "ok_end")
    return (
        stops.join(stored_end, "universe_id", "left")
        .join(ok_before, "universe_id", "left")
        .join(after, "universe_id", "left")
        .select(
            "universe_id", "stop_at", "stop_date", committed.alias("committed_end"),
            F.coalesce(F.date_sub(committed, reread_days), _date(VALUATION_START)).alias("restart_from"),
            F.coalesce("resumed", F.lit(False)).alias("resumed"),
        )
    )


def wide_valuation_lines(panel: DataFrame, index_watchlist: DataFrame) -> DataFrame:
    """CSV lines of each market's wide panel, one file per market and year.

    Columns are the market's watched names in code-point order after ``날짜``;
    dates are ISO; a missing value is an empty cell.  Every (market, year)
    file starts with the header line.  Output: ``universe_id, year, line_no
    (0 = header, then date order), line``.
    """
    names = watched_names(index_watchlist).groupBy("universe_id").agg(
        F.array_sort(F.collect_list("index_name")).alias("cols")
    )
    cells = panel.groupBy("universe_id", "trade_date").agg(
        F.map_from_entries(F.collect_list(F.struct("index_name", F.col("pbr").cast("string")))).alias("m")
    ).join(names, "universe_id")
    body = cells.select(
        "universe_id", F.year("trade_date").alias("year"), "trade_date",
        F.concat_ws(",", F.date_format("trade_date", "yyyy-MM-dd"),
                    F.transform("cols", lambda c: F.coalesce(F.col("m")[c], F.lit("")))).alias("line"),
    )
    w = Window.partitionBy("universe_id", "year").orderBy("trade_date")
    body = body.withColumn("line_no", F.row_number().over(w)).drop("trade_date")
    header = body.select("universe_id", "year").distinct().join(names, "universe_id").select(
        "universe_id", "year", F.lit(0).alias("line_no"),
        F.concat_ws(",", F.lit("날짜"), F.transform("cols", csv_field)).alias("line"),
    )
    return header.unionByName(body.select("universe_id", "year", "line_no", "line"))


def wide_valuation_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each market's refreshed valuation panel as wide date-by-index CSV files.

    One file per market and year (header first, then dates in order), so a
    task holds at most one market-year however large a market is.  Returns the
    written lines.
    """
    t = Tables(spark, data_dir)
    out = new_run_dir(spark, "wide_valuation_export")
    classified = classify_responses_frame(t.pbr_responses, t.index_watchlist)
    panel = refresh_valuation_panel(stored_panel(t.pbr_history), classified, t.index_watchlist)
    lines = write_table(wide_valuation_lines(panel, t.index_watchlist), f"{out}/lines")
    (lines.repartition("universe_id", "year").sortWithinPartitions("universe_id", "year", "line_no")
     .select("universe_id", "year", "line").write.mode("overwrite").partitionBy("universe_id", "year")
     .text(f"{out}/csv"))
    return lines


def valuation_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of re-read valuations: per index and date stored by more than one load batch,
    the first and current values, whether the value was revised, and the spread of values."""
    h = Tables(spark, data_dir).pbr_history
    keys = ["universe_id", "index_name", "trade_date"]
    agg = h.groupBy(*keys).agg(
        F.count_distinct("batch_id").alias("n_batches"),
        F.min_by("pbr", "batch_id").alias("first_pbr"),
        F.max_by("pbr", "batch_id").alias("current_pbr"),
        (F.max("pbr") - F.min("pbr")).alias("value_range"),
    ).filter(F.col("n_batches") > 1)
    return agg.withColumn("revised", ~F.col("first_pbr").eqNullSafe(F.col("current_pbr")))


def suspect_valuations(panel: DataFrame, neighbours: int = 5, factor: float = 5.0) -> DataFrame:
    """Values at least ``factor`` times the median of the values around them, or at most that fraction of it.

    The median covers up to ``neighbours`` values before and after, the value itself left
    out.  Nulls are passed over, so gaps between dates don't matter.
    """
    series = Window.partitionBy("universe_id", "index_name").orderBy("trade_date")
    around = F.array_sort(F.concat(F.collect_list("pbr").over(series.rowsBetween(-neighbours, -1)),
                                   F.collect_list("pbr").over(series.rowsBetween(1, neighbours))))
    n = F.size("around")
    middle = [F.get("around", F.floor(i).cast("int")) for i in ((n - 1) / 2, n / 2)]
    judged = panel.where("pbr is not null").select(*VAL_KEYS, "pbr", around.alias("around")).where(n > 0) \
        .select(*VAL_KEYS, "pbr", ((middle[0] + middle[1]) / 2).alias("typical"))
    return judged.where((F.col("typical") > 0) & (
        (F.col("pbr") >= factor * F.col("typical")) | (F.col("pbr") <= F.col("typical") / factor)))


def valuation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold back refreshed valuations with slipped decimals: write them and the panel without them."""
    out = new_run_dir(spark, "valuation_quarantine")
    panel = run_valuation_refresh(spark, Tables(spark, data_dir), out)["panel"]
    suspects = write_table(suspect_valuations(panel), f"{out}/suspect_valuations")
    held = suspects.select(*VAL_KEYS, F.lit(True).alias("held"))
    write_table(panel.join(held, VAL_KEYS, "left").select(*VAL_KEYS, F.when(F.col("held").isNull(), F.col("pbr")).alias("pbr")),
                f"{out}/screened_panel")
    return suspects
