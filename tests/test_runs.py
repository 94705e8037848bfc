"""End-to-end runs: publishing only on change, and tables matching the individual jobs."""

from pyspark.sql import functions as F

from sectorlens.plans import  runs


def test_any_column_counts_as_a_change(spark):
    before = spark.createDataFrame([(1, 1.37, None), (2, None, 5)], "k int, close double, volume int")
    assert not runs.differs(before, before.orderBy("k", ascending=False))
    assert runs.differs(before, before.withColumn("volume", F.lit(5)))
    assert runs.differs(before, before.where("k = 1")) and runs.differs(before.limit(0), before)


def test_backtest_study_counts(spark, sf0001):
    summary = {r.table_name: r.n_rows for r in runs.backtest_study_run(spark, sf0001).collect()}
    assert set(summary) == set(runs.STUDY_TABLES)
    from sectorlens.plans import study
    assert summary["model_input_series"] == study.model_input_series(spark, sf0001).count()
    assert summary["walk_forward_fit_parameters"] == study.walk_forward_fold_plan(spark, sf0001).filter(
        F.col("scheme").isin("daily", "expanding", "weekly")).count()
