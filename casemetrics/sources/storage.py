"""Small file-system calls through Hadoop's FileSystem API.

They work on any file system Spark can write to (local, HDFS, object
stores) and are used only for listings and tiny manifest files; table data
is always read and written by Spark.
"""

from __future__ import annotations

import fnmatch
import hashlib
import json
import os

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def first_line(spark: SparkSession, path: str) -> str:
    """First line of a text file, empty for an empty file."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine() or ""
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def list_files(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Full paths of the files below a folder, at any depth, whose names match the pattern."""
    fs, p = _fs(spark, path)
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        file = files.next().getPath()
        if fnmatch.fnmatch(file.getName(), pattern):
            found.append(str(file.toString()))
    return sorted(found)


def write_json(spark: SparkSession, path: str, payload: dict) -> None:
    """Create a small JSON file; fails rather than replacing an existing one."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(json.dumps(payload, sort_keys=True).encode("utf-8")))
    finally:
        out.close()


def read_json(spark: SparkSession, path: str) -> dict:
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
    finally:
        stream.close()
    return json.loads("\n".join(lines))


def dataset_id(*parts: str) -> str:
    """Stable short name for the inputs a stored result was derived from."""
    norm = [os.path.abspath(p) if p.startswith("/") else p for p in parts]
    return hashlib.sha1("\x00".join(norm).encode("utf-8")).hexdigest()[:12]
