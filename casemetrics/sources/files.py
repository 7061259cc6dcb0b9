"""Choosing export files in a landing folder."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def newest_file(spark: SparkSession, folder: str, file_glob: str = "*.csv") -> str:
    """Path of the matching file with the latest modification time (ties: greatest path).

    The listing selects only ``path`` and ``modificationTime`` of a
    ``binaryFile`` scan, so file contents are never read.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", file_glob)
        .load(folder)
        .select("path", "modificationTime")
    )
    newest = listing.agg(F.max_by("path", F.struct("modificationTime", "path"))).first()[0]
    if newest is None:
        raise FileNotFoundError(f"no file matching {file_glob!r} in {folder}")
    return newest
