"""Z-scores that follow the loads, against a full rebuild after each load."""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from sectorlens.plans import dashboard
from sectorlens.plans.loads import ScoreStore, zscore_load_history

PBR = "universe_id long, index_name string, trade_date date, pbr double, batch_id string, loaded_at timestamp"
BARS = "ticker string, trade_date date, close double, loaded_at timestamp"
LISTINGS = "ticker string, universe_id long, etf_name string"


def scores(rows):
    return {(r.universe_id, r.sector, r.trade_date): (r.pbr_z, r.mom_pct, r.mom_z) for r in rows}


def rebuilt(pbr, bars, listings):
    return scores(dashboard.daily_zscores_frame(dashboard.aligned_panels_frame(pbr, bars, listings)).collect())


def apart(a, b):
    return any((x is None) != (y is None) or x is not None and abs(x - y) > 1e-4 for x, y in zip(a, b, strict=True))


def changes(before, after):
    """Report rows by market, from two whole states."""
    out = {}
    for key in before.keys() | after.keys():
        kind = 0 if key not in before else 2 if key not in after else 1 if apart(before[key], after[key]) else None
        if kind is not None:
            out.setdefault(key[0], ([0, 0, 0], []))[0][kind] += 1
            out[key[0]][1].append(key[2])
    return {market: (*counts, min(dates), max(dates)) for market, (counts, dates) in out.items()}


def same(found, want):
    assert found.keys() == want.keys()
    for key, values in found.items():
        for a, b in zip(values, want[key], strict=True):
            assert (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)), (key, values, want[key])


def made_up_loads():
    """Six days of loads of two markets: a backlog, new dates, gaps filled late, revisions, repeats and a second name for a sector."""
    rng = random.Random(5)
    days = [dt.date(2022, 1, 3) + dt.timedelta(days=n) for n in range(620)]
    pbr, bars = [], []

    def load(n, dates, markets=(1, 2), names=("IT", "Banks")):
        at = dt.datetime(2024, 1, n, 18)
        for m in markets:
            for name in names:
                for d in dates:
                    pbr.append((m, name, d, None if rng.random() < 0.05 else rng.uniform(0.5, 2), f"{n:03}", at))
                    bars.append((f"{m}{name}", d, None if rng.random() < 0.1 else rng.uniform(50, 60), at))

    load(1, [d for d in days[:600] if d not in days[300:305]])
    load(2, days[600:610])
    load(3, days[300:305], markets=(1,))
    load(4, days[40:42] + days[610:611], names=("IT",))
    # An older batch that lands late, and rows that repeat, change nothing.
    pbr.append((1, "IT", days[50], 9.0, "000", dt.datetime(2024, 1, 5, 12)))
    bars.append((*bars[0][:3], dt.datetime(2024, 1, 1, 18)))
    pbr.append((2, "KRX Banks", days[610], 1.0, "006", dt.datetime(2024, 1, 6, 12)))
    return pbr, bars


def test_every_load_equals_a_rebuild(spark, tmp_path):
    pbr, bars = made_up_loads()
    listings = spark.createDataFrame([(f"{m}{n}", m, n) for m in (1, 2) for n in ("IT", "Banks")], LISTINGS)
    store, before, want = ScoreStore(spark, f"{tmp_path}/steps"), {}, {}

    def upto(day):
        return (spark.createDataFrame([r for r in pbr if r[-1].day <= day], PBR), spark.createDataFrame([r for r in bars if r[-1].day <= day], BARS))

    for day in range(1, 7):
        version = store.table.version()
        store.update(*upto(day), listings)
        after = rebuilt(*upto(day), listings)
        same(scores(store.scores().collect()), after)
        want |= {(market, dt.date(2024, 1, day)): row for market, row in changes(before, after).items()}
        assert {(r[0], r[1]): tuple(r)[2:] for r in store.report().collect()} == want
        assert (store.table.version() > version) == any(d.day == day for _, d in want)
        before = after
    assert not any(d.day == 5 for _, d in want) and want[2, dt.date(2024, 1, 6)][2] > 600
    # The second load brings dates at the end only.
    written = {r["month"]: r["version"] for r in store.table.parts(version=2).collect()}
    assert written["2022-01"] == written["2023-07"] == 1 and written["2023-09"] == 2

    # All loads at once give the same, and without new rows nothing is written.
    whole = ScoreStore(spark, f"{tmp_path}/whole")
    for _ in range(2):
        whole.update(*upto(6), listings)
        assert {(r[0], r[1]): tuple(r)[2:] for r in whole.report().collect()} == want
        assert whole.table.version() == 1 and len([f for f in os.listdir(whole.loads) if f.startswith("part")]) == 1
    same(scores(whole.scores().collect()), after)


def test_rows_that_land_late_redo_their_load(spark, tmp_path):
    pbr, bars = made_up_loads()
    listings = spark.createDataFrame([(f"{m}{n}", m, n) for m in (1, 2) for n in ("IT", "Banks")], LISTINGS)
    late, whole = ScoreStore(spark, f"{tmp_path}/late"), ScoreStore(spark, f"{tmp_path}/whole")
    all_pbr, all_bars = spark.createDataFrame(pbr, PBR), spark.createDataFrame(bars, BARS)
    late.update(all_pbr.where("batch_id <> '004' or universe_id = 1"), all_bars, listings)
    late.update(all_pbr, all_bars, listings)
    whole.update(all_pbr, all_bars, listings)
    assert sorted(late.report().collect()) == sorted(whole.report().collect())
    same(scores(late.scores().collect()), scores(whole.scores().collect()))


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_history_of_the_stored_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = {(r[0], r[1]): tuple(r)[2:] for r in zscore_load_history(spark, data_dir).collect()}
    t = dashboard.Tables(spark, data_dir)
    loads = sorted({d for _, d in found})
    for day in (loads[len(loads) // 2], loads[-1]):
        states = [rebuilt(*[x.where((F.to_date("loaded_at") < F.lit(day)) | (F.lit(upto) & (F.to_date("loaded_at") == F.lit(day))))
                            for x in (t.pbr_history, t.etf_bars)], t.etf_listings) for upto in (False, True)]
        assert {m: row for (m, d), row in found.items() if d == day} == changes(*states)
