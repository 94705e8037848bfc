"""Spreading grouped pandas jobs over tasks.

Grouped pandas jobs are few rows but much computation per group.  Left alone,
adaptive execution coalesces their small shuffle into one task, and a grouping
key that the optimiser has folded to a literal no longer matches an explicit
repartition.  ``spread`` hashes the group keys into one column, ``_gid``, and
repartitions on it with a fixed partition count; grouping on ``_gid`` plus the
keys is then satisfied by that partitioning, so no further exchange (and no
coalescing) is planned.  A co-group of two inputs needs its partitioning to
cover every grouping key, so co-groups group on ``_gid`` alone and
``per_key_cogroup`` separates the (astronomically rare) hash collisions by the
real keys inside the task.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GID = "_gid"


def task_partitions(df: DataFrame) -> int:
    """Four tasks per core: groups differ in cost, and many small tasks balance them."""
    return max(4 * df.sparkSession.sparkContext.defaultParallelism, 1)


def spread(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    n = partitions or task_partitions(df)
    return df.withColumn(GID, F.xxhash64(*keys)).repartition(n, GID)


def group_keys(keys: list[str]) -> list[str]:
    return [GID, *keys]


def per_key_cogroup(fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], keys: list[str],
                    columns: list[str]) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Wrap ``fn(left, right)`` so it is called once per distinct value of ``keys``."""

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty and right.empty:
            return pd.DataFrame(columns=columns)
        lk = {k: g for k, g in left.groupby(keys, sort=False, dropna=False)} if not left.empty else {}
        rk = {k: g for k, g in right.groupby(keys, sort=False, dropna=False)} if not right.empty else {}
        parts = []
        for k in set(lk) | set(rk):
            out = fn(lk.get(k, left.iloc[0:0]), rk.get(k, right.iloc[0:0]))
            if not out.empty:
                parts.append(out)
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=columns)

    return run
