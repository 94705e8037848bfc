"""Helpers that compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("markets", "index_watchlist", "etf_listings", "pbr_history", "pbr_responses",
          "etf_bars", "index_bars")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time(0) else v
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    return v


def rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def assert_same(spark_df, con, sql: str, key: list[str], rel: float = 1e-6, abs_tol: float = 1e-6):
    cols = spark_df.columns
    got = spark_df.toPandas()
    exp = con.execute(sql).df()
    assert sorted(exp.columns) == sorted(cols), (list(exp.columns), cols)
    g = {tuple(r[: len(key)]): r for r in rows(got, key + [c for c in cols if c not in key])}
    e = {tuple(r[: len(key)]): r for r in rows(exp, key + [c for c in cols if c not in key])}
    assert len(g) == len(got), "duplicate keys in result"
    assert set(g) == set(e), (sorted(set(g) - set(e))[:5], sorted(set(e) - set(g))[:5])
    bad = []
    for k, gr in g.items():
        er = e[k]
        for a, b in zip(gr, er):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    if a is not b:
                        bad.append((k, gr, er))
                        break
                elif not math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol):
                    bad.append((k, gr, er))
                    break
            elif a != b:
                bad.append((k, gr, er))
                break
    assert not bad, f"{len(bad)} mismatches, e.g. {bad[:3]}"
