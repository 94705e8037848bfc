"""Column functions and small operators on rows the tests build (odd rows included)."""

import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F

from sectorlens.functions.dates import business_days_after, roll_back_to_friday, weekdays_between, week_ending_friday
from sectorlens.functions.names import normalize_sector_name
from sectorlens.operators.panel import names_by_dates
from sectorlens.plans.dashboard import changes_after_stress
from sectorlens.plans.ingest import suspect_valuations, wide_valuation_lines

D = dt.date


def test_normalize_sector_name(spark):
    rows = [("KODEX IT",), ("KRX 에너지 화학",), ("KRX은행",), ("  KODEX 반도체\t",), ("kodex 운송",),
            ("KRX　화장품",), ("IT",), ("KODEX  KRX 철강",), ("QIX 증권",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(normalize_sector_name(F.col("s"))).collect()]
    assert got == ["정보기술", "에너지화학", "KRX은행", "반도체", "kodex운송", "화장품", "정보기술", "철강", "QIX증권"]


def test_business_days_after(spark):
    df = spark.createDataFrame([(D(2024, 1, 5),), (D(2024, 1, 6),)], "d date")
    got = [r[0] for r in df.select(business_days_after(F.col("d"), 21)).collect()]
    assert (got[0][0], got[0][-1]) == (D(2024, 1, 8), D(2024, 2, 5))
    assert (got[1][0], got[1][-1]) == (D(2024, 1, 9), D(2024, 2, 6))
    assert all(d.weekday() < 5 for d in got[0] + got[1]) and len(set(got[0])) == 21


def test_weekday_helpers(spark):
    df = spark.createDataFrame([(D(2024, 1, 6), D(2024, 1, 1), D(2024, 1, 9))], "s date, a date, b date")
    r = df.select(roll_back_to_friday(F.col("s")), weekdays_between(F.col("a"), F.col("b")),
                  weekdays_between(F.col("b"), F.col("a")), week_ending_friday(F.col("s")),
                  week_ending_friday(F.col("a"))).first()
    assert r[0] == D(2024, 1, 5)
    assert r[1] == [D(2024, 1, d) for d in (1, 2, 3, 4, 5, 8, 9)]
    assert r[2] == []
    assert r[3] == D(2024, 1, 12) and r[4] == D(2024, 1, 5)


def test_wide_csv_header_quotes_names(spark, tmp_path):
    names = ["a,b", 'say "x"', "plain"]
    watched = spark.createDataFrame([(1, n) for n in names], "universe_id bigint, index_name string")
    panel = watched.selectExpr("*", "date'2024-03-04' as trade_date", "1.37D as pbr")
    lines = wide_valuation_lines(panel, watched).orderBy("line_no").select("line")
    lines.coalesce(1).write.text(f"{tmp_path}/wide")
    with open(next(tmp_path.glob("wide/*.txt")), encoding="utf-8", newline="") as f:
        assert list(csv.reader(f)) == [["날짜", *sorted(names)], ["2024-03-04", "1.37", "1.37", "1.37"]]


def test_names_of_a_large_market_are_spread_by_month(spark):
    names = spark.range(3000).selectExpr("1L as universe_id", "concat('n', id) as sector")
    dates = spark.sql("select 1L as universe_id, explode(sequence(date'2024-01-01', date'2024-12-31', interval 7 day)) as trade_date")
    grid = names_by_dates(names, dates)
    assert grid.distinct().count() == grid.count() == 3000 * dates.count()


def test_slipped_decimals_are_suspect(spark):
    values = [1.0, 1.1, 11.0, None, 0.9, 0.0, 1.2]
    rows = [(1, "a", D(2024, 3, 1 + i), v) for i, v in enumerate(values)] + [(1, "single", D(2024, 3, 1), 50.0)]
    panel = spark.createDataFrame(rows, "universe_id bigint, index_name string, trade_date date, pbr double")
    found = suspect_valuations(panel).orderBy("trade_date").collect()
    assert [(r.index_name, r.pbr, r.typical) for r in found] == [("a", 11.0, 1.0), ("a", 0.0, 1.1)]


def test_changes_after_stress(spark):
    days = [(1, "pbr", D(2024, 3, 2), 2.0), (1, "pbr", D(2024, 3, 3), 0.5), (1, "pbr", D(2024, 3, 9), 3.0), (1, "pbr", D(2024, 2, 1), 3.0)]
    dispersion = spark.createDataFrame(days, "universe_id bigint, factor string, trade_date date, z_std_z double")
    closes = spark.createDataFrame([(1, D(2024, 3, 1), 100.0), (1, D(2024, 3, 3), 50.0), (1, D(2024, 3, 4), None), (1, D(2024, 3, 5), 100.0)],
                                   "universe_id bigint, trade_date date, close double")
    got = {(r.horizon, r.regime): (r.n, round(r.mean_pct, 3), r.fall_share) for r in changes_after_stress(dispersion, closes).collect()}
    assert got == {(1, "stress"): (1, -69.315, 1.0), (1, "calm"): (1, 69.315, 0.0)}
