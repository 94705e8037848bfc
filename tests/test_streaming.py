"""Streaming jobs: final results equal the batch jobs, also across a stop and restart."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from sectorlens.plans import dashboard
from sectorlens.plans.stress import weekly_stress_frame
from sectorlens.streaming.alerts import dispersion_alerts, weekly_stress


def _split_copy(src_dir: str, table: str, parts: int) -> tuple[str, list[str]]:
    """A data folder whose ``table`` is a folder of ``parts`` files (others are linked)."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(src_dir):
        if not name.startswith(table + "."):
            os.symlink(os.path.join(src_dir, name), os.path.join(root, name))
    staged = os.path.join(root, "staged")
    os.makedirs(staged)
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    # Reverse order so the newest rows arrive first.
    t = t.take(list(range(t.num_rows - 1, -1, -1)))
    step = -(-t.num_rows // parts)
    files = []
    for i in range(parts):
        f = os.path.join(staged, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), f)
        files.append(f)
    os.makedirs(os.path.join(root, f"{table}.parquet"))
    return root, files


def _diff(a, b):
    return a.exceptAll(b).count() + b.exceptAll(a).count()


def test_alerts_follow_late_rows_across_a_restart(spark, sf001):
    root, files = _split_copy(sf001, "pbr_history", 3)
    target = os.path.join(root, "pbr_history.parquet")
    run_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for some in (files[:1], files[1:]):
        for f in some:
            shutil.copy(f, target)
        found = dispersion_alerts(spark, root, run_dir)
        batch = dashboard.stress_triggers_frame(dashboard.dispersion_timeseries(spark, root))
        keys = ["universe_id", "factor", "trade_date", "stress_until"]
        assert _diff(found.select(keys), batch.select(keys)) == 0
    assert found.count() > 0
    # Nothing new arrived, so no market is computed again.
    versions = os.listdir(os.path.join(run_dir, "alerts"))
    assert _diff(dispersion_alerts(spark, root, run_dir), found) == 0
    assert sorted(os.listdir(os.path.join(run_dir, "alerts"))) == sorted(versions)


def test_weekly_stress_is_corrected_by_late_rows(spark, sf001):
    root, files = _split_copy(sf001, "etf_bars", 3)
    target = os.path.join(root, "etf_bars.parquet")
    run_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    found = []
    # The oldest third arrives last.
    for some in (files[:2], files[2:]):
        for f in some:
            shutil.copy(f, target)
        found.append({tuple(r)[:3]: tuple(r)[3:] for r in weekly_stress(spark, root, run_dir).collect()})
        batch = weekly_stress_frame(dashboard.dispersion_timeseries(spark, root)).collect()
        assert found[-1].keys() == {tuple(r)[:3] for r in batch}
        assert all(found[-1][tuple(r)[:3]] == pytest.approx(tuple(r)[3:], abs=1e-9) for r in batch)
    assert any(found[0][k] != found[1][k] for k in found[0].keys() & found[1].keys())
