"""Current-case and current-resolution tables merged from every weekly export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemetrics.functions.temporal import ntz_literals
from casemetrics.functions.text import clean_text, na_to_null
from casemetrics.operators.merge import StoredVersions, merge_state
from casemetrics.plans import sqlparts as q
from casemetrics.session import state_root
from casemetrics.sources import storage
from casemetrics.sources.tables import export_inputs, read_table

CASE_VALUES = ("requester", "resolver", "gap", "site", "advisor_comments")
RESOLUTION_VALUES = ("supervisor", "category", "resolution_code")
FILE_ORDER = ("source_file", "line_no")


def _key(ts: dt.datetime) -> str:
    return ts.strftime("%Y%m%d%H%M%S")


def case_merge_rows(cases: DataFrame) -> DataFrame:
    """Case rows keyed by trimmed case ID (null keys left out), values as exported."""
    return (
        cases.select(clean_text("case_id").alias("case_id"), *[na_to_null(c).alias(c) for c in CASE_VALUES],
                     "source_file", "line_no", "exported_at")
        .where(F.col("case_id").isNotNull())
    )


def resolution_merge_rows(resolutions: DataFrame) -> DataFrame:
    return (
        resolutions.select(clean_text("case_id").alias("case_id"), clean_text("associate").alias("associate"),
                           *[na_to_null(c).alias(c) for c in RESOLUTION_VALUES],
                           "source_file", "line_no", "exported_at")
        .where(F.col("case_id").isNotNull())
    )


def merge_cases(state: DataFrame | None, rows: DataFrame) -> DataFrame:
    return merge_state(state, case_merge_rows(rows), ["case_id"], CASE_VALUES, FILE_ORDER)


def merge_resolutions(state: DataFrame | None, rows: DataFrame) -> DataFrame:
    return merge_state(state, resolution_merge_rows(rows), ["case_id", "associate"], RESOLUTION_VALUES,
                       FILE_ORDER, first_within_export=True)


def case_view(state: DataFrame) -> DataFrame:
    return state.select(
        "case_id", *CASE_VALUES,
        F.array_min("_exports").alias("first_exported_at"),
        F.array_max("_exports").alias("last_exported_at"),
        F.size("_exports").cast("bigint").alias("exports"),
    )


def resolution_view(state: DataFrame) -> DataFrame:
    return state.select(
        "case_id", "associate", *RESOLUTION_VALUES,
        F.col("_ord.exported_at").alias("last_exported_at"),
        F.size("_exports").cast("bigint").alias("exports"),
    )


def merge_exports(
    spark: SparkSession,
    table: DataFrame,
    root: str,
    merge,
    exports_per_run: int | None = None,
) -> DataFrame:
    """Apply every export that is new or has gained files to the stored state; return the state.

    Applying an export again changes nothing but for its new lines.
    """
    store = StoredVersions(spark, root)
    cur = store.current()
    merged = dict(cur["exports"]) if cur else {}
    inputs = export_inputs(table)
    todo = [e for e, digest in inputs.items() if merged.get(_key(e)) != digest]
    step = exports_per_run or max(len(todo), 1)
    for i in range(0, len(todo), step):
        chunk = todo[i:i + step]
        state = store.read()
        new = merge(state, table.where(F.col("exported_at").isin(*ntz_literals(chunk))))
        merged |= {_key(e): inputs[e] for e in chunk}
        store.commit(new, {"exports": merged})
    state = store.read()
    return state if state is not None else merge(None, table.where(F.lit(False)))


def case_history_merge(spark: SparkSession, data_dir: str, exports_per_run: int | None = None) -> DataFrame:
    """The current-case table: one row per case ID, newest export and last line winning."""
    root = f"{state_root(spark)}/case_history/{storage.dataset_id(data_dir)}"
    state = merge_exports(spark, read_table(spark, data_dir, "case_rows"), root, merge_cases, exports_per_run)
    return case_view(state)


def resolution_history_merge(spark: SparkSession, data_dir: str, exports_per_run: int | None = None) -> DataFrame:
    """The current-resolution table: one row per (case ID, associate), newest export and first line winning."""
    root = f"{state_root(spark)}/resolution_history/{storage.dataset_id(data_dir)}"
    state = merge_exports(spark, read_table(spark, data_dir, "resolution_rows"), root, merge_resolutions,
                          exports_per_run)
    return resolution_view(state)


# ---------------------------------------------------------------- reference SQL

CASE_HISTORY_MERGE_SQL = f"""
WITH k AS (SELECT {q.clean('case_id')} AS case_id, {', '.join(f"{q.na(c)} AS {c}" for c in CASE_VALUES)},
                  source_file, line_no, exported_at FROM case_rows),
r AS (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY exported_at DESC, source_file DESC, line_no DESC) AS rn,
             min(exported_at) OVER (PARTITION BY case_id) AS first_exported_at,
             max(exported_at) OVER (PARTITION BY case_id) AS last_exported_at
      FROM k WHERE case_id IS NOT NULL),
n AS (SELECT case_id, count(DISTINCT exported_at)::BIGINT AS exports FROM k WHERE case_id IS NOT NULL GROUP BY case_id)
SELECT r.case_id, {', '.join(CASE_VALUES)}, first_exported_at, last_exported_at, n.exports
FROM r JOIN n USING (case_id) WHERE rn = 1
"""

RESOLUTION_HISTORY_MERGE_SQL = f"""
WITH k AS (SELECT {q.clean('case_id')} AS case_id, {q.clean('associate')} AS associate,
                  {', '.join(f"{q.na(c)} AS {c}" for c in RESOLUTION_VALUES)}, source_file, line_no, exported_at
           FROM resolution_rows),
r AS (SELECT *, row_number() OVER (PARTITION BY case_id, associate ORDER BY exported_at DESC, source_file, line_no) AS rn,
             count(DISTINCT exported_at) OVER (PARTITION BY case_id, associate) AS exports
      FROM k WHERE case_id IS NOT NULL)
SELECT case_id, associate, {', '.join(RESOLUTION_VALUES)}, exported_at AS last_exported_at, exports::BIGINT AS exports
FROM r WHERE rn = 1
"""
