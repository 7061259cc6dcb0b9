"""Reading the export tables and selecting exports.

Each export table (case, resolution and review-queue rows) holds every weekly
export stacked together; ``exported_at`` names the export and
``(source_file, line_no)`` is the file order inside it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemetrics.functions.temporal import ntz_literal
from casemetrics.functions.text import na_to_null

EXPORT_TABLES = ("case_rows", "resolution_rows", "queue_rows")
# Columns that describe where a line came from; never cleaned.
LINEAGE_COLUMNS = ("source_file", "line_no", "exported_at")
FILE_ORDER = ("source_file", "line_no")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder laid out as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def latest_export_time(df: DataFrame) -> dt.datetime | None:
    """Greatest ``exported_at`` of a table (one scalar, computed by Spark)."""
    return df.agg(F.max("exported_at")).first()[0]


def select_export(df: DataFrame, exported_at: dt.datetime | None) -> DataFrame:
    """Rows of one export.  A literal filter reaches the Parquet scan, so
    row groups of other exports are skipped by their statistics."""
    if exported_at is None:
        return df.where(F.lit(False))
    return df.where(F.col("exported_at") == ntz_literal(exported_at))


def latest_export(df: DataFrame) -> DataFrame:
    """Rows of the newest export of a table."""
    return select_export(df, latest_export_time(df))


def null_na_cells(df: DataFrame, exclude: tuple[str, ...] = LINEAGE_COLUMNS) -> DataFrame:
    """Turn "no value" texts into null in every string column but the lineage ones."""
    string_cols = [
        f.name for f in df.schema.fields
        if f.dataType.simpleString() == "string" and f.name not in exclude
    ]
    return df.withColumns({c: na_to_null(c) for c in string_cols})


def export_times(*dfs: DataFrame) -> list[dt.datetime]:
    """Sorted distinct ``exported_at`` values over some export tables.

    The list has one entry per weekly export, so it stays tiny however large
    the tables grow.
    """
    parts = [d.select("exported_at") for d in dfs]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return sorted(r[0] for r in union.distinct().collect() if r[0] is not None)


def export_inputs(*tables: DataFrame, shared: Sequence[DataFrame] = ()) -> dict[dt.datetime, str]:
    """Every weekly export of some tables with a digest of the files that hold its lines.

    The digest changes when a file with lines of that export is added or replaced, or any
    file of the ``shared`` tables, which concern all exports.  Tables must come straight
    from files; of their columns only ``exported_at`` is read.
    """
    def files(table: DataFrame, number: int, *columns: str) -> DataFrame:
        file = [f"_metadata.{x}" for x in ("file_path", "file_size", "file_modification_time")]
        return table.select(*columns, F.xxhash64(F.lit(number), *file).cast("decimal(38,0)").alias("_file")).distinct()

    found = files(tables[0], 0, "exported_at")
    for number, table in enumerate(tables[1:], 1):
        found = found.unionByName(files(table, number, "exported_at"))
    common = [str(files(table, number).agg(F.sum("_file")).first()[0]) for number, table in enumerate(shared)]
    digests = found.where(F.col("exported_at").isNotNull()).groupBy("exported_at").agg(F.sum("_file")).collect()  # one row per week
    return {at: "/".join([str(digest), *common]) for at, digest in sorted(digests)}
