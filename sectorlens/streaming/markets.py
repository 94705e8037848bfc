"""Reports per market that follow valuations and closes as they stream in.

Both landed tables are read as streams and appended, per batch id, to landed
logs.  Once all that has arrived is logged, the report of every market with new rows
is recomputed from the logs (a late row for an old date changes the rolling windows
of all later dates of that market, so the market is the unit of recomputation) and
written as a new version, with a row that names each market even if its report is
empty.  A market's newest version counts.  Versions record the batches they
cover, so a run that stopped before recomputing makes up for it the next time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from sectorlens.plans.dashboard import Tables, aligned_panels_frame, daily_zscores_frame, dispersion_frame
from sectorlens.sources.store import materialize, store_panel
from sectorlens.sources.tables import read_table
from sectorlens.streaming.common import read_batches, run_to_end, stream_table, write_batch

COVERED = "pbr_batch int, bar_batch int, version int"


class MarketReport:
    """The report that ``build`` makes of a dispersion table, kept under ``run_dir/name``.

    ``columns`` is its schema; it starts with ``universe_id`` and its second column is never null.
    """

    def __init__(self, spark: SparkSession, run_dir: str, name: str, columns: str, build: Callable[[DataFrame], DataFrame]):
        self.spark, self.run_dir, self.build = spark, run_dir, build
        self.folder, self.schema = f"{run_dir}/{name}", f"{columns}, {COVERED}"

    def follow(self, data_dir: str, max_files: int | None = None) -> DataFrame:
        """Take in all that has arrived in ``data_dir`` and return the report."""
        logs = []
        for table in ("pbr_history", "etf_bars"):
            folder = f"{self.run_dir}/{table}"
            run_to_end(stream_table(self.spark, data_dir, table, max_files),
                       lambda batch, batch_id, folder=folder: write_batch(batch, folder, batch_id), f"{self.run_dir}/checkpoint_{table}")
            schema = StructType([*read_table(self.spark, data_dir, table).schema, StructField("micro_batch", IntegerType())])
            logs.append(read_batches(self.spark, folder, schema))
        self._recompute(Tables(self.spark, data_dir).etf_listings, *logs)
        return self.newest()

    def _recompute(self, listings: DataFrame, pbr: DataFrame, bars: DataFrame) -> None:
        """Write a new version for all markets with rows in batches that no version covers yet."""
        last = read_batches(self.spark, self.folder, self.schema).agg(*[
            F.coalesce(F.max(c), F.lit(-1)) for c in ("pbr_batch", "bar_batch", "version")]).first()
        upto = [log.agg(F.coalesce(F.max("micro_batch"), F.lit(-1))).first()[0] for log in (pbr, bars)]
        if upto == list(last[:2]):
            return
        tickers = bars.where(F.col("micro_batch") > last[1]).select("ticker").distinct()
        touched = materialize(pbr.where(F.col("micro_batch") > last[0]).select("universe_id").unionByName(
            listings.join(tickers, "ticker", "left_semi").select("universe_id")).distinct(), "touched_markets")
        listed = listings.join(touched, "universe_id", "left_semi")
        aligned = aligned_panels_frame(pbr.join(touched, "universe_id", "left_semi"), bars.join(listed, "ticker", "left_semi"), listed)
        report = self.build(dispersion_frame(daily_zscores_frame(store_panel(aligned, "streamed_aligned"))))
        touched.unionByName(report, allowMissingColumns=True) \
            .withColumns({"pbr_batch": F.lit(upto[0]), "bar_batch": F.lit(upto[1])}) \
            .write.mode("overwrite").parquet(f"{self.folder}/version={last[2] + 1}")

    def newest(self) -> DataFrame:
        """The report in each market's newest version."""
        versions = read_batches(self.spark, self.folder, self.schema)
        newest = versions.groupBy("universe_id").agg(F.max("version").alias("version"))
        rows = versions.join(newest, ["universe_id", "version"]).drop("pbr_batch", "bar_batch", "version")
        return rows.where(F.col(rows.columns[1]).isNotNull())
