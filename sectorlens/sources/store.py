"""Where jobs write their result tables, and how they read them back.

Tables go to a fresh folder under the shared directory the cluster names in
``spark.checkpoint.dir`` (in local mode, the warehouse directory if none is set), so
concurrent runs never overwrite each other and nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "sectorlens.output.dir"
# Rows in a file of a panel.  A scan packs files into tasks by bytes, each counted as 4 MB more
# than it has, so this bounds the rows of its tasks however well they compress.
PANEL_FILE_ROWS = 100_000


def shared_root(spark: SparkSession) -> str:
    """Shared folder for written tables and streaming checkpoints."""
    local = spark.conf.get("spark.master", "").startswith("local")
    for key in (OUTPUT_CONF, "spark.checkpoint.dir", *(["spark.sql.warehouse.dir"] if local else [])):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    raise RuntimeError("no shared folder: set spark.checkpoint.dir")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``."""
    return f"{shared_root(spark)}/sectorlens/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, file_rows: int = 0) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading back cuts the lineage, so later steps and retries after a lost
    executor start from the written files instead of recomputing the plan.
    ``file_rows``, if not 0, is the most rows that a file gets.
    """
    writer, reader = df.write.mode("overwrite").option("maxRecordsPerFile", file_rows), df.sparkSession.read
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        # Without rows there are no partitions, and so no files that tell the columns.
        reader = reader.schema(df.select(*[c for c in df.columns if c not in partition_by], *partition_by).schema)
    writer.parquet(path)
    return reader.parquet(path)


def materialize(df: DataFrame, job: str, file_rows: int = 0) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and return it read back.

    Used for intermediate tables that several later steps read (model series,
    fits): they are computed once, and a lost executor recomputes from the
    written files rather than from the whole upstream plan.
    """
    return write_table(df, new_run_dir(df.sparkSession, job), file_rows=file_rows)


def store_panel(df: DataFrame, job: str) -> DataFrame:
    """``materialize`` a table of dated rows, which later steps deal out by series.

    Dealing rows out to many tasks holds all rows of a scan task in memory.
    """
    return materialize(df, job, PANEL_FILE_ROWS)
