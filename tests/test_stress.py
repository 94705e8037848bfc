"""Warnings of dispersion spikes on small made-up forecasts."""

import datetime as dt
import math
import statistics

import pytest
from sectorlens.plans.stress import early_warning_frame

START = dt.date(2020, 1, 1)
FORECAST = "universe_id long, factor string, origin_date date, step int, pred_mean double, pred_vol double"


def day(n):
    return START + dt.timedelta(days=n)


def test_warnings_know_only_what_was_known(spark):
    values = [1 + math.sin(t) / 5 if t % 7 else None for t in range(300)]
    dispersion = [(1, "pbr", day(t), v, 2.0 if t == 281 else 0.5) for t, v in enumerate(values)]
    past = [(1, "pbr", day(280), 1, 1.3, 0.2, day(281)), (1, "pbr", day(280), 2, 1.1, 0.0, day(282)), (1, "pbr", day(280), 3, 9.0, 0.0, day(283)),
            (1, "pbr", day(280), 4, None, 0.2, day(284)), (1, "pbr", day(20), 1, 1.3, 0.2, day(21))]
    outlook = spark.createDataFrame([(1, "pbr", day(299), 1, 1.2, 0.1), (1, "pbr", day(299), 2, 1.2, None)], FORECAST)

    def warn(rows):
        frame = spark.createDataFrame(rows, "universe_id long, factor string, trade_date date, z_std double, z_std_z double")
        found = early_warning_frame(frame, spark.createDataFrame(past, FORECAST + ", target_date date"), outlook)
        return {(r.origin_date, r.step): r for r in found.collect()}

    found = warn(dispersion)
    assert found.keys() == {(day(280), 1), (day(280), 2), (day(280), 3), (day(20), 1), (day(299), 1)}
    for (origin, _), r in found.items():
        at = (origin - START).days
        known = [v for v in values[max(0, at - 251):at + 1] if v is not None]
        assert r.threshold == pytest.approx(statistics.mean(known) + 1.65 * (statistics.stdev(known) + 1e-10))
        if r.pred_vol:
            assert r.p_spike == pytest.approx(0.5 * math.erfc((r.threshold - r.pred_mean) / r.pred_vol / math.sqrt(2)))
    assert (found[day(280), 2].p_spike, found[day(280), 3].p_spike) == (0.0, 1.0)
    assert [found[day(280), s].spike for s in (1, 2)] == [True, False]
    assert found[day(299), 1].spike is None and found[day(299), 1].target_date is None
    later = warn([r if r[2] <= day(280) else (*r[:3], 50.0, 9.0) for r in dispersion])
    assert all((later[k].threshold, later[k].p_spike) == (found[k].threshold, found[k].p_spike) for k in found if k[0] <= day(280))
