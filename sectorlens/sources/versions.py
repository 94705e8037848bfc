"""A stored table in monthly parts, of which an update rewrites only those it touches.

A version is a list of months with the folder that holds each.  An update writes the
months it touches to a new folder and then a new version, which counts once it is complete:
readers see all of an update or nothing, an update that stops halfway changes nothing, and
a reader of an older version goes on undisturbed.  The list has a row per month, so it is
short however large the table is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "folder string, month string, n_rows long, version long"


def month_of(date_col: str) -> Column:
    return F.date_format(date_col, "yyyy-MM")


class MonthlyTable:
    """The table at ``path``, a folder that every executor can reach; ``date_col`` decides a row's month."""

    def __init__(self, spark: SparkSession, path: str, date_col: str = "trade_date"):
        self.spark, self.path, self.date_col = spark, path.rstrip("/"), date_col

    def version(self) -> int:
        """The number of the latest complete version, 0 before the first."""
        return self._greatest("*/_SUCCESS")

    def _greatest(self, pattern: str) -> int:
        """The greatest version number among what matches below the folder of versions."""
        root = f"{self.path}/versions/"
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root + pattern)
        found = place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place)
        return max((int(f.getPath().toString().split("/versions/")[-1].split("/")[0]) for f in found or []), default=0)

    def parts(self, version: int | None = None) -> DataFrame:
        """The months of a version, the latest if none is given: where each lies, its rows, and the version that wrote it."""
        number = self.version() if version is None else version
        if not number:
            return self.spark.createDataFrame([], VERSION)
        return self.spark.read.schema(VERSION).parquet(f"{self.path}/versions/{number}")

    def read(self, months: list[str] | None = None, version: int | None = None) -> DataFrame | None:
        """The rows of all or the given months; null if there are none."""
        parts = self.parts(version)
        parts = parts if months is None else parts.where(F.col("month").isin(months))
        folders = [f"{r['folder']}/month={r['month']}" for r in parts.collect()]
        return self.spark.read.parquet(*folders) if folders else None

    def replace(self, rows: DataFrame, months: list[str]) -> int:
        """Make ``rows`` all that the given months hold, and return the new version; other months stay where they are.

        A table has one writer at a time.  The number of an update that stopped halfway is not used again.
        """
        before, number = self.version(), self._greatest("*") + 1
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        rows.withColumn("month", month_of(self.date_col)).where(F.col("month").isin(months)) \
            .repartition("month").write.partitionBy("month").parquet(folder)
        kept = self.parts(before).where(~F.col("month").isin(months))
        written = rows.sparkSession.read.schema(f"`{self.date_col}` date, month string").parquet(folder) \
            .groupBy("month").agg(F.count("*").alias("n_rows")) \
            .select(F.lit(folder).alias("folder"), "month", "n_rows", F.lit(number).cast("long").alias("version"))
        kept.unionByName(written).coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/versions/{number}")
        return number
