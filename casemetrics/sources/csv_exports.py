"""Loading raw CSV exports as text.

Every value is read as a string (identifiers keep leading zeros and never
turn into floats), header names are trimmed, "no value" tokens become null,
and each row keeps its place in its file.  Files with different headers are read
apart and joined by column name.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemetrics.config import NA_TOKENS
from casemetrics.functions.text import na_to_null
from casemetrics.sources import storage


class MissingColumnsError(ValueError):
    """An export lacks columns a report needs."""


def load_csv_exports(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = (),
    file_glob: str = "*.csv",
    na_tokens: Sequence[str] = NA_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """All CSV files under ``path`` matching ``file_glob``, as text.

    Adds ``source_file`` (the file name, unless the folder layout already
    provides that column) and ``file_row`` (increasing in file order within
    each file).  A column that only some files have is null in the others.
    Raises ``MissingColumnsError`` when a file lacks a required column after
    trimming header names.  ``multi_line`` allows line breaks inside cells and
    reads each file in one task; without it large files are split.
    """
    groups: dict[str, list[str]] = {}
    for file in storage.list_files(spark, path, file_glob):
        groups.setdefault(storage.first_line(spark, file), []).append(file)
    if not groups:
        raise FileNotFoundError(f"no {file_glob} files in {path}")
    parts = [_load(spark, path, files, required, na_tokens, multi_line) for files in groups.values()]
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _load(spark: SparkSession, path: str, files: list[str], required: Sequence[str], na_tokens: Sequence[str],
          multi_line: bool) -> DataFrame:
    """Files that share one header."""
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("basePath", path)
        .csv(files)
    )
    names = [c.strip() for c in raw.columns]
    if len(set(n.lower() for n in names)) != len(names):
        raise MissingColumnsError(f"header names collide after trimming: {names}")
    df = raw.toDF(*names)
    missing = [c for c in required if c not in names]
    if missing:
        raise MissingColumnsError(f"missing required columns {missing} in {path}")
    text_cols = [c for c in names if dict(df.dtypes)[c] == "string" and c != "source_file"]
    df = df.withColumns({c: na_to_null(c, tuple(na_tokens)) for c in text_cols})
    extra = {"file_row": F.monotonically_increasing_id()}
    if "source_file" not in names:
        extra["source_file"] = F.col("_metadata.file_name")
    return df.withColumns(extra)
