"""Runs of unchanged valuations, worked out by hand."""

import datetime as dt

from sectorlens.plans.ingest import unchanged_runs, valuation_staleness


def test_runs_end_at_gaps_and_missing_values(spark):
    days = [dt.date(2024, 3, d) for d in (1, 4, 5, 6, 7, 8)]  # over a weekend
    a = [(1, "a", d, x) for d, x in zip(days, [1.2, 1.2, None, 1.2, 1.3, 1.3])]
    b = [(1, "b", d, 2.0) for d in (days[0], days[1], days[3], days[4])]
    other = [(2, "a", days[0], 5.0), (2, "a", days[5], 5.0), (2, "c", days[5], 1.0)]
    found = unchanged_runs(spark.createDataFrame(a + b + other, "universe_id long, index_name string, trade_date date, pbr double"))
    assert sorted(map(tuple, found.collect())) == [
        (1, "a", days[0], days[1], 2, 1.2, False), (1, "a", days[4], days[5], 2, 1.3, True),
        (1, "b", days[0], days[1], 2, 2.0, False), (1, "b", days[3], days[4], 2, 2.0, False),
        (2, "a", days[0], days[5], 2, 5.0, True)]


def test_stored_table(spark, sf0001):
    runs = valuation_staleness(spark, sf0001)
    assert runs.dtypes == [("universe_id", "bigint"), ("index_name", "string"), ("start_date", "date"), ("end_date", "date"),
                           ("n_days", "bigint"), ("pbr", "double"), ("ongoing", "boolean")]
    runs.collect()
