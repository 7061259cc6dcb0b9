"""Helpers to compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("case_rows", "resolution_rows", "queue_rows", "answer_rows", "category_groups")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(v, 6)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return sorted((tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)), key=repr)


def _close(a, b, tol: float) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float) and not (math.isinf(x) or math.isinf(y)):
            if abs(x - y) > tol:
                return False
        elif x != y:
            return False
    return True


def assert_same(spark_df, sql: str, data_dir: str, tol: float = 1e-6):
    """Same columns and the same multiset of rows (floats within ``tol``).

    Values rounded to two places may differ by one unit when the exact value
    sits on a rounding tie and the engines sum in different orders.
    """
    got = spark_df.toPandas()
    want = duck(data_dir).execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), (len(g), len(w))
    diffs = [(a, b) for a, b in zip(g, w) if not _close(a, b, tol)]
    assert not diffs, diffs[:5]
