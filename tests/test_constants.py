"""Constant stretches that binary fractions can't state exactly, and alerts that vanish."""

from pyspark.sql import functions as F

from sectorlens.operators.acf import autocorrelation
from sectorlens.operators.windows import with_rolling_zscore
from sectorlens.streaming.alerts import ALERTS, newest_alerts


def test_constant_windows_and_series(spark):
    rows = spark.range(60).selectExpr("id pos", "'a' key", "if(id < 20, cast(id as double), 1.37D) x") \
        .unionByName(spark.range(60).selectExpr("id pos", "'b' key", "0.83D x"))
    z = {(r["key"], r["pos"]): r["z"] for r in with_rolling_zscore(rows, ["key"], "x", "z", window=7, order="pos").collect()}
    assert all(z["a", i] == 0 for i in range(26, 60)) and z["a", 25] != 0
    assert z["b", 0] is None and all(z["b", i] == 0 for i in range(1, 60))
    acf = {(r["key"], r["lag"]): r["acf"] for r in autocorrelation(rows, ["key"], "x", 3).collect()}
    assert [acf["b", k] for k in range(4)] == [1.0, None, None, None]
    assert acf["a", 1] is not None


def test_newest_version_of_alerts_counts(spark, tmp_path):
    """Made up: market 1 loses its only alert in a later version, market 2 keeps its own."""
    empty = spark.createDataFrame([], ALERTS)
    assert newest_alerts(spark, f"{tmp_path}/none").collect() == []
    for version, rows in enumerate(([(1, "pbr"), (1, None), (2, "pbr"), (2, None)], [(1, None)])):
        made = spark.createDataFrame(rows, "universe_id bigint, factor string")
        empty.drop("version").unionByName(made, allowMissingColumns=True).write.parquet(f"{tmp_path}/alerts/version={version}")
    found = newest_alerts(spark, str(tmp_path))
    assert dict(found.dtypes)["universe_id"] == "bigint"
    assert [r["universe_id"] for r in found.select(F.col("universe_id")).collect()] == [2]
